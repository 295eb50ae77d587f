"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import pytest

from shelfcast.llm.preferences import TURNS_PER_PART, ChatTemplate, format_preferences
from shelfcast.sources.scratch import create_literal_table
from tests.llm import corpora
from tests.support.compare import get_physical_plan, find_unscalable_operators

TEMPLATE = ChatTemplate("<", ">", ";", trained_role="a", missing_role="?")
LONG_TEXT = "é" * 200_000

# conv_id -> (chosen turns, rejected turns, prompt, chosen completion, rejected completion)
PAIRS = {
    1: ("s:be u:hi a:yes", "s:be u:hi a:no", "<s>be;<u>hi;", "<a>yes;", "<a>no;"),
    2: (
        "u:q a:x u:r a:z",
        "u:q a:y u:r a:z",
        "<u>q;",
        "<a>x;<u>r;<a>z;",
        "<a>y;<u>r;<a>z;",
    ),
    3: ("u:q a:x", "u:q a:x", "<u>q;<a>x;", "", ""),
    4: ("u:q a:x", "u:q", "<u>q;", "<a>x;", ""),
    5: ("u:q a:x", "s:q a:x", "", "<u>q;<a>x;", "<s>q;<a>x;"),
    6: ("", "u:q a:x", "", "", "<u>q;<a>x;"),
    7: (
        f"u:q a:{LONG_TEXT}",
        "u:q a:\U0001f95b<a>",
        "<u>q;",
        f"<a>{LONG_TEXT};",
        "<a>\U0001f95b<a>;",
    ),
    None: ("u:q a:x", "u:q a:", "<u>q;", "<a>x;", "<a>;"),
}
EDGE_CASE_CHOSEN = [
    (8, None, None, None),
    *[(8, 0, "u", "q")] * 2,
    (8, 1, "a", "y"),
    (8, 1, "a", "x"),
]
EDGE_CASE_REJECTED = [(8, None, None, ""), (8, 0, "u", "q"), (8, 1, "a", None)]
# Timestamps as turn numbers on one side, and many distinct turns with the same turn number.
EDGE_CASE_CHOSEN += [(9, 1_700_000_000, "u", "q"), (9, 1_700_009_000, "a", "x")]
EDGE_CASE_REJECTED += [(9, 0, "u", "q"), (9, 1, "a", "y")]
DUPLICATE_KEY_TURNS = [(10, 0, "u", f"{'the same start ' * 3}{k}") for k in range(9)]
EDGE_CASE_CHOSEN += [*DUPLICATE_KEY_TURNS, *DUPLICATE_KEY_TURNS, (10, 1, "a", "x")]
EDGE_CASE_REJECTED += [*DUPLICATE_KEY_TURNS, (10, 1, "a", "y")]


def create_turns_df(spark, side, edge_case_rows):
    rows = [
        (conv_id, turn_number, *turn.split(":"))
        for conv_id, pair in PAIRS.items()
        for turn_number, turn in enumerate(pair[side].split())
    ]
    schema = "conv_id long, turn long, role string, text string"
    turns_df = create_literal_table(spark, rows[::-1] + edge_case_rows, schema)
    return corpora.with_conflicting_columns(turns_df, "side")


@pytest.fixture(scope="module")
def sides(spark):
    return create_turns_df(spark, 0, EDGE_CASE_CHOSEN), create_turns_df(
        spark, 1, EDGE_CASE_REJECTED
    )


@pytest.mark.parametrize("turns_per_part", [2, TURNS_PER_PART])
def test_plan_has_no_python_udfs_or_unscalable_operators(sides, turns_per_part):
    plan = get_physical_plan(format_preferences(*sides, turns_per_part=turns_per_part))
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and find_unscalable_operators(plan) == []
    )
