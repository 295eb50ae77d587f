"""Allow or block URLs using explicit rules, falling back to a trained model if no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Features,
gradients and scores are all DataFrame expressions, and classifying URLs requires no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize, scratch_scope

NGRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 1 << 14
MIN_BLOCK_SCORE = 0.5
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MOMENTUM = 0.7


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def _with_host_and_path(df: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    return df.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH, 2)}
    )


def _hash_ngrams(part: Column, number: Column) -> Column:
    """Return the n-gram features of a UTF-32 host or path. UTF-32 allows constant-time slicing."""

    def hash_ngrams_of_length(n: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(part) - 4 * n + 1, F.lit(1)), F.lit(4)
        )
        return F.transform(
            starts, lambda start: F.hash(number, F.substring(part, start, 4 * n))
        )

    hashes = F.flatten(F.transform(F.lit(list(NGRAM_LENGTHS)), hash_ngrams_of_length))
    return F.array_distinct(
        F.transform(hashes, lambda h: 1 + F.pmod(h, F.lit(N_FEATURES)))
    )


def _feature_sets() -> Column:
    """Build the intercept, host and path feature sets. Each represents a unit-norm vector."""
    anchored = (
        F.concat(F.lit("^"), F.lower(name), F.lit("$")) for name in ("host", "path")
    )
    parts = F.array(*(F.encode(part, "UTF-32") for part in anchored))
    return F.array_prepend(F.transform(parts, _hash_ngrams), F.array(F.lit(0)))


def _predict_probability(feature_sets: Column, weights: Sequence[float]) -> Column:
    weights_col = F.from_json(F.lit(json.dumps(list(weights))), "array<double>")

    def add_feature_set(log_odds: Column, features: Column) -> Column:
        total = F.aggregate(
            features, F.lit(0.0), lambda acc, feature: acc + weights_col[feature]
        )
        return log_odds + total / F.sqrt(F.size(features))

    return 1 / (1 + F.exp(-F.aggregate(feature_sets, F.lit(0.0), add_feature_set)))


def fit_url_model(
    labelled_urls: DataFrame,
    steps: int = 12,
    learning_rate: float = 2.5,
    l2: float = 0.05,
) -> list[float]:
    """Fit the intercept and `N_FEATURES` weights from `url` and the boolean label `blocked`.

    Each step computes the gradient in one aggregation, scales it by a bound on each feature's
    curvature and applies a momentum update. Rows with a null are dropped, and duplicate rows each
    count. For empty input, all weights are 0.
    """
    weights = [0.0] * (N_FEATURES + 1)
    velocity = [0.0] * (N_FEATURES + 1)
    urls = _with_host_and_path(labelled_urls.select("url", "blocked").dropna())
    with scratch_scope(labelled_urls.sparkSession):
        examples = materialize(
            urls.select("blocked", _feature_sets().alias("sets")), "urls"
        )
        for _ in range(steps):
            for feature, gradient, curvature in _compute_gradients(
                examples, weights
            ).collect():
                newton_step = (gradient - l2 * weights[feature]) / (curvature + l2)
                velocity[feature] = (
                    _MOMENTUM * velocity[feature] + learning_rate * newton_step
                )
                weights[feature] += velocity[feature]
    return weights


def _compute_gradients(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    error = F.col("blocked").cast("double") - _predict_probability(
        F.col("sets"), weights
    )
    l1_norm = F.aggregate(
        "sets", F.lit(0.0), lambda acc, features: acc + F.sqrt(F.size(features))
    )
    per_url = examples.select(error.alias("error"), l1_norm.alias("mass"), "sets")
    per_set = per_url.select("error", "mass", F.explode("sets").alias("features"))
    per_feature = per_set.withColumn("value", 1 / F.sqrt(F.size("features"))).select(
        "error", "mass", "value", F.explode("features").alias("feature")
    )
    sums = F.expr("sum(error * value) AS gradient"), F.expr(
        "sum(mass * value) / 4 AS curvature"
    )
    return per_feature.groupBy("feature").agg(*sums)


def filter_urls(
    pages: DataFrame,
    weights: Sequence[float],
    rules: Sequence[UrlRule] = (),
    min_block_score: float = MIN_BLOCK_SCORE,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_score` and `verdict` based on the `url` column.

    The host follows the first `://`, with A-Z lowercased, and the path ends at `?` or `#`. The
    longest matching rule applies, with ties broken by rule order. If no rule matches, `rule` is
    null and the URL is blocked if the model's `block_score` exceeds `min_block_score`.

    A null or empty URL, or one without `://`, has an empty host and path and is classified by the
    model. Long URLs are not truncated, and duplicate rows get the same verdict. Other columns pass
    through, including nulls, and empty input produces an empty result.
    """
    rule_matches = [F.lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        decision = F.struct(name.alias("name"), verdict.alias("verdict"))
        rule_matches.append(
            F.when(host_matches & F.col("path").startswith(rule.path), decision)
        )
    best_match = F.coalesce(*rule_matches)

    scored = _with_host_and_path(pages).withColumns(
        {
            "rule": best_match["name"],
            "block_score": _predict_probability(_feature_sets(), weights),
        }
    )
    model_verdict = F.when(F.col("block_score") > min_block_score, "block").otherwise(
        "allow"
    )
    return scored.withColumn(
        "verdict", F.coalesce(best_match["verdict"], model_verdict)
    )
