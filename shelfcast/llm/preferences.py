"""Format chosen/rejected conversation pairs for preference training.

Uses only DataFrame expressions. Text is shuffled once, or twice for very long conversations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.ranking import with_running_sums
from shelfcast.sources.scratch import materialize

TURNS_PER_PART = 1_024
_SIDES = ("chosen", "rejected")
_ORDERING_CHARS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `after_role`, text and `closing`."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = F.transform(
            turns, lambda turn: F.concat(self._header(turn), self._body(turn))
        )
        return F.array_join(rendered, "")

    def trained_spans(self, turns: Column) -> Column:
        """Return the rendered character spans of `trained_role` text, including `closing`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            span = F.struct(start.alias("start"), end.alias("end"))
            appended = F.array_append(acc["spans"], span)
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(end.alias("end"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial_value = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each pair's common prefix as the prompt and the remaining turns as completions.

    Both inputs have `conv_id` (the pairing key), `turn`, `role` and `text`. The result has
    `conv_id`, `part`, `n_prompt_turns`, `prompt`, `chosen`, `rejected`, and the loss masks
    `chosen_mask` and `rejected_mask`: the character spans of each completion that contribute to
    the loss. A row is `trainable` if both masks are non-empty.

    A side with more than `turns_per_part` turns is split across rows, regardless of its turn
    numbering, so that no task collects an unbounded conversation. Concatenating its parts in order
    reconstructs the full text.

    Turns are aligned by position and compared on role and text. A null text is treated as empty
    and a null role as `missing_role`. Identical rows are deduplicated. Distinct rows with the same
    turn number are ordered by role and text, or by a hash if their first 32 characters match.
    Null turn numbers sort first, and null ids form a single pair. Identical conversations have
    empty completions, and an unmatched conversation has an empty prompt. Text is never truncated,
    other columns are ignored, and empty inputs return an empty result.
    """
    turns = _tag_with_side(chosen, "chosen", template).union(
        _tag_with_side(rejected, "rejected", template)
    )
    parts = _partition_turns(turns, turns_per_part)

    prefix_length = F.when(_first_difference() == 0, F.size("chosen")).otherwise(
        _first_difference() - 1
    )
    n_prompt_turns = F.when(F.col("after_fork"), 0).otherwise(prefix_length).cast("int")
    split_turns = parts.withColumn("n_prompt_turns", n_prompt_turns).select(
        "key.*",
        "n_prompt_turns",
        F.slice("chosen", 1, F.col("n_prompt_turns")).alias("prompt"),
        *(
            F.slice(side, F.col("n_prompt_turns") + 1, F.size(side)).alias(side)
            for side in _SIDES
        ),
    )
    rendered = split_turns.withColumns(
        {name: template.render(F.col(name)) for name in ("prompt", *_SIDES)}
        | {f"{side}_mask": template.trained_spans(F.col(side)) for side in _SIDES}
    )
    n_spans = F.least(F.size("chosen_mask"), F.size("rejected_mask"))
    return rendered.withColumn("trainable", n_spans > 0)


def _tag_with_side(turns: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    """Return `pair`, `side` and `turn`. Wrapping the id in a struct makes joins on it null-safe."""
    turn = F.struct(
        F.col("turn").cast("long").alias("number"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return turns.select(F.struct("conv_id"), F.lit(side), turn).toDF(
        "pair", "side", "turn"
    )


def _sort_key(turn: Column) -> Column:
    """Build a compact sort key for a turn, so that ranking does not shuffle the full text."""
    return F.struct(
        turn["number"].alias("number"),
        turn["role"].alias("role"),
        F.left(turn["text"], F.lit(_ORDERING_CHARS)).alias("start"),
        F.xxhash64(turn["text"]).alias("digest"),
    )


def _partition_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per pair and part, with `key`, the turns of both sides and `after_fork`."""
    n_turns = F.greatest(*(F.count_if(F.col("side") == side) for side in _SIDES))
    turn_counts = turns.groupBy("pair").agg(n_turns.alias("n_turns"))
    long_pairs = materialize(
        turn_counts.filter(F.col("n_turns") > turns_per_part), "long-conversations"
    )

    def collect_single_part(df: DataFrame) -> DataFrame:
        return _collect_turns(df, F.lit(0).cast("long")).withColumn(
            "after_fork", F.lit(False)
        )

    if long_pairs.isEmpty():
        return collect_single_part(turns)
    keyed_turns = turns.join(long_pairs, "pair", "semi").withColumn(
        "order", _sort_key(F.col("turn"))
    )
    positions = with_running_sums(
        keyed_turns.drop("turn").distinct(), ["pair", "side"], ["order"]
    )
    ranked_turns = keyed_turns.join(positions, ["pair", "side", "order"])
    parts = _collect_turns(ranked_turns, F.expr(f"(position - 1) DIV {turns_per_part}"))
    flagged_parts = parts.join(_parts_after_divergence(parts), "key", "left")
    return collect_single_part(turns.join(long_pairs, "pair", "anti")).unionByName(
        flagged_parts
    )


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    """Collect each part's distinct turns into one sorted array per side."""

    def with_sort_key(turn: Column) -> Column:
        return F.struct(_sort_key(turn).alias("order"), turn.alias("turn"))

    def collect_sorted(side: str) -> Column:
        side_turns = F.collect_set(F.when(F.col("side") == side, F.col("turn")))
        return F.sort_array(F.transform(side_turns, with_sort_key))["turn"].alias(side)

    key = F.struct("pair.conv_id", part.alias("part")).alias("key")
    return turns.groupBy(key).agg(*map(collect_sorted, _SIDES))


def _first_difference() -> Column:
    """Return the 1-based position of the first turn where the sides differ, or 0 if they match."""

    def turns_equal(a: Column, b: Column) -> Column:
        return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])

    return F.array_position(F.zip_with("chosen", "rejected", turns_equal), False)


def _parts_after_divergence(parts: DataFrame) -> DataFrame:
    """Return the parts of long conversations whose sides diverged in an earlier part."""
    flags = parts.select("key", (_first_difference() > 0).alias("differs"))
    window = Window.partitionBy("key.conv_id").orderBy("key.part")
    has_diverged = F.max("differs").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return flags.select("key", has_diverged.alias("after_fork")).filter("after_fork")
