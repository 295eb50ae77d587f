"""Score document quality with an additive model over surface text features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from shelfcast.llm.text_features import FEATURE_NAMES, extract_text_features
from shelfcast.llm.texts import evaluate_once, map_text_blocks

MAX_EXAMPLES = 100_000
MIN_SCORE = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model that predicts `labels.quality` (0 or 1, keyed by `doc_id`) from document text.

    At most `max_examples` labels are sampled by id hash, which bounds both the broadcast ids and
    the collected feature rows. Null ids and labels other than 0 or 1 are ignored. Duplicate ids
    are merged into one example with their mean label. With no labels, every score is 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    features = map_text_blocks(
        lambda texts: list(extract_text_features(texts)), "array<double>"
    )
    featurized = labelled.select("doc_id", "label", features.alias("features"))
    examples = featurized.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    table = examples.toArrow().sort_by("doc_id")
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_additive_model(feature_matrix, table["label"].to_numpy(), boosting)


def score_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if `score >= min_score`).

    Requires no shuffle. The score depends only on the full text, so duplicate rows get the same
    score, as do null, empty and blank texts. Empty input returns an empty result.
    """
    score = map_text_blocks(
        lambda texts: model.probabilities(extract_text_features(texts)), "double"
    )
    scored = documents.withColumn("score", evaluate_once(score))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))
