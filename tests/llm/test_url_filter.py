"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

from __future__ import annotations

import pytest

from shelfcast.llm.queries import URL_RULES
from shelfcast.llm.url_examples import example_urls
from shelfcast.llm.url_filter import filter_urls, fit_url_model
from shelfcast.sources.scratch import create_literal_table
from tests.llm import corpora
from tests.llm.corpora import select_columns
from tests.support.compare import assert_same_rows, get_physical_plan

LONG_PATH = "/de/" + "ü1" * 50_000
RULE_MATCH_CASES = [
    (
        "https://A.Example.ORG/es/X?q=/",
        "a.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/15#top",
        "example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
    ("http://casino-example.org/es/", "casino-example.org", "/es/", "org/", "allow"),
    ("x://com/fr/\n://y", "com", "/fr/\n://y", "com/fr/", "allow"),
    (f"http://example.com{LONG_PATH}", "example.com", LONG_PATH, "com/de/", "block"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://Ä.example.com:80/de/", "Ä.example.com:80", "/de/", None, "allow"),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    *[(None, "", "", None, "allow")] * 2,
]
UNSEEN_SITES = {
    "block": "royal-casino mega-slots-jackpot pills-cheap adult-xxx free-poker ads-click".split(),
    "allow": "bird-atlas maritime-museum open-dictionary pottery tidal-charts grammar".split(),
}


@pytest.fixture(scope="module")
def weights(spark):
    nulls_df = create_literal_table(
        spark, [(None, True), ("http://a/", None)], "url string, blocked boolean"
    )
    return fit_url_model(example_urls(spark).union(nulls_df))


def run_url_filter(spark, weights, urls):
    pages_df = create_literal_table(spark, [(url,) for url in urls], "url string")
    pages_df = corpora.with_conflicting_columns(pages_df, "host", "verdict")
    return filter_urls(pages_df, weights, URL_RULES).toArrow().to_pylist()


def test_longest_matching_rule_takes_precedence(spark, weights):
    rows = run_url_filter(spark, weights, [url for url, *_ in RULE_MATCH_CASES])
    assert_same_rows(
        select_columns(rows, "url", "host", "path", "rule", "verdict"), RULE_MATCH_CASES
    )
    assert all(map(corpora.has_clashing_columns, rows))


@pytest.mark.parametrize("verdict", UNSEEN_SITES)
def test_model_classifies_unseen_sites(spark, weights, verdict):
    urls = [f"https://{site}.example.net/it/77" for site in UNSEEN_SITES[verdict]]
    rows = select_columns(run_url_filter(spark, weights, urls), "url", "verdict")
    assert rows == [(url, verdict) for url in urls]


def test_empty_tables(spark, weights):
    assert run_url_filter(spark, weights, []) == []
    assert not any(fit_url_model(example_urls(spark).limit(0)))


def test_plan_has_no_python_udfs_or_shuffles(spark, weights):
    plan = get_physical_plan(filter_urls(example_urls(spark), weights, URL_RULES))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange", "from_json")
    )
