"""Remove passages that occur earlier in the corpus, using level-wise doubling of word windows.

A window can only be a duplicate if both of its halves are. All short windows are therefore compared
first, and only the duplicates are extended to twice their length: 5, 10, then 20 words. A shard is
pruned as soon as it has no candidates left. Doubling stops at the requested length, since windows
of that length cover every longer duplicate.

At each level, a shard sends the packed hashes of its distinct candidates to hash buckets and
receives one duplicate flag bit per hash. A passage found in a third of all documents thus costs
only one entry per shard. The texts are shuffled once, and all levels reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps

from shelfcast.llm.groups import find_group_starts
from shelfcast.llm.shards import DocumentShards
from shelfcast.llm.texts import batch_by_size
from shelfcast.llm.words import WordSpans, combine_hashes

WINDOW_WORDS = 20
# Nearly all shorter windows repeat by chance, so comparing them would not prune any candidates.
_MIN_WINDOW_WORDS = 5
_REQUEST_SCHEMA = (
    "shard int, bucket int, tags binary, doc_ids binary, candidates binary"
)
_RESPONSE_SCHEMA = "shard int, bucket int, flags binary, candidates binary"


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int | None = None
) -> DataFrame:
    """Remove from `text` every word in a sequence of `window` words that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Words
    are split on ASCII whitespace and compared exactly. Whitespace before a retained word or a
    removed span is preserved. Adds `n_words` and `n_removed`, and returns one row per input row.

    Null, empty and short texts are unchanged. Rows with the same id are ordered by text, so one row
    in each set of duplicates keeps its words. Rows with a null id sort last. Empty input produces
    an empty result.

    A task needs memory of about 40 times the shard size (see `DocumentShards`), or the text size if
    that is larger. Larger shards make the shuffle more compact. Windows are identified by their
    bucket plus 64 more hash bits, so about one in 10**13 collides, regardless of corpus size.
    """
    lengths = doubling_lengths(window)
    shards = DocumentShards(documents, shard_bytes)
    levels = [
        _WindowLevel(
            lengths[: depth + 1], length == window, n_buckets=(shards.count + 1) // 2
        )
        for depth, length in enumerate(lengths)
    ]

    def cogroup_responses(
        requests: DataFrame, level: _WindowLevel
    ) -> PandasCogroupedOps:
        responses = shards.dealt(requests, "bucket").applyInArrow(
            lambda bucket_requests: _flag_duplicate_windows(level, bucket_requests),
            _RESPONSE_SCHEMA,
        )
        return shards.grouped().cogroup(shards.dealt(responses, "shard"))

    requests = shards.grouped().applyInArrow(
        lambda rows: _build_initial_requests(levels[0], rows), _REQUEST_SCHEMA
    )
    for level, next_level in zip(levels, levels[1:]):
        build_requests = partial(_build_next_level_requests, level, next_level)
        requests = cogroup_responses(requests, level).applyInArrow(
            build_requests, _REQUEST_SCHEMA
        )
    schema = shards.result_schema("n_words long, n_removed long")
    deduplicate = partial(_deduplicate_shard, levels[-1])
    return shards.restored(
        cogroup_responses(requests, levels[-1]).applyInArrow(deduplicate, schema)
    )


def doubling_lengths(window: int) -> list[int]:
    """Return each level's length, ending with `window`. Halves of an odd length share one word."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    half = (window + 1) // 2
    return [*doubling_lengths(half), window] if half >= _MIN_WINDOW_WORDS else [window]


class _WindowLevel:
    """The window length and hash bucketing settings for one doubling level."""

    def __init__(self, lengths: Sequence[int], is_last: bool, n_buckets: int) -> None:
        self.lengths = [*range(1, lengths[0]), *lengths]
        self.length = lengths[-1]
        self.is_last = is_last
        self.n_buckets = n_buckets
        # 32 bits suffice before the last level, where a collision only causes an extra check.
        self.tag_type = np.dtype("<u8" if is_last else "<u4")


class _Shard:
    """The sorted documents of one shard, with the hash of the window starting at each word."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.texts = self.rows["text"].to_pylist()
        self.doc_ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        blocks = map(WordSpans, batch_by_size(text or b"" for text in self.texts))
        hashes, self.n_words = map(
            np.concatenate, zip(*((b.hashes(), b.counts) for b in blocks))
        )
        self.ends = np.cumsum(self.n_words)
        self.size = len(hashes)
        self._length = 1
        self._halves = (hashes, hashes)
        self._hashes = hashes

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the positions where a window of `length` words fits in its document."""
        n_invalid = np.minimum(self.n_words, length - 1)
        run_lengths = np.column_stack([self.n_words - n_invalid, n_invalid])
        return np.tile([True, False], len(run_lengths)).repeat(run_lengths.ravel())

    def window_hashes(
        self, level: _WindowLevel, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent hashes per window at `starts`. Must be called in level order."""
        for length in level.lengths[level.lengths.index(self._length) + 1 :]:
            self._halves = self._hashes, np.roll(self._hashes, self._length - length)
            self._length, self._hashes = length, combine_hashes(*self._halves)
        left, right = self._halves
        return self._hashes[starts], combine_hashes(right[starts], left[starts])


class _CandidateWindows:
    """The distinct candidate windows of a shard at one level, in request order.

    The order depends only on the texts, so it is recomputed when decoding the responses. This
    avoids shuffling window positions.
    """

    def __init__(
        self, shard: _Shard, level: _WindowLevel, candidates: np.ndarray
    ) -> None:
        self._shard = shard
        self._level = level
        self._candidates = candidates
        starts = np.flatnonzero(candidates)
        tags, bucket_hashes = shard.window_hashes(level, starts)
        bucket_hashes, order = _sort_with_indices(bucket_hashes >> 32)
        self._starts = starts[order]
        tags = tags.astype(level.tag_type)[order]
        self._firsts = find_group_starts(bucket_hashes, tags)
        self._tags = tags[self._firsts]
        buckets = (bucket_hashes[self._firsts] * level.n_buckets) >> 32
        self._cuts = find_group_starts(buckets)
        self._buckets = buckets[self._cuts].astype(np.int32)

    def _parcels(self, values: np.ndarray) -> pa.Array:
        return pa.array(
            [part.tobytes() for part in np.split(values, self._cuts)[1:]], pa.binary()
        )

    def questions(self) -> pa.Table:
        """Build one request row per bucket. The first row also round-trips the candidate mask."""
        n_rows = len(self._buckets)
        doc_ids = pa.nulls(n_rows, pa.binary())
        if self._level.is_last:
            first_doc_ids = np.repeat(self._shard.doc_ids, self._shard.n_words)[
                self._starts[self._firsts]
            ]
            doc_ids = self._parcels(first_doc_ids.astype("<i8"))
        mask = np.packbits(self._candidates).tobytes()
        return pa.table(
            {
                "shard": np.full(n_rows, self._shard.number, np.int32),
                "bucket": self._buckets,
                "tags": self._parcels(self._tags),
                "doc_ids": doc_ids,
                "candidates": pa.array([mask, *[None] * n_rows][:n_rows], pa.binary()),
            }
        )

    def repeats(self, responses: pa.Table) -> np.ndarray:
        """Return a mask of the windows that also occur elsewhere or, at the last level, earlier."""
        flags = responses.sort_by("bucket")["flags"].to_pylist()
        sizes = np.diff(self._cuts, append=len(self._firsts))
        has_match = np.concatenate(
            [_unpack_bits(*pair) for pair in zip(flags, sizes, strict=True)]
        )
        if not self._level.is_last:
            has_match |= np.diff(self._firsts, append=len(self._starts)) > 1
        is_repeated = self._candidates.copy()
        is_repeated[self._starts[self._firsts]] = has_match
        return is_repeated


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 32-bit values. Packing each with its index is faster than using `argsort`."""
    packed = values.astype(np.uint64) << 32
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return packed >> 32, (packed & 0xFFFFFFFF).view(np.int64)


def _unpack_bits(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).view(bool)


def _find_repeated_windows(
    shard: _Shard, level: _WindowLevel, responses: pa.Table
) -> np.ndarray:
    if not len(responses):
        return np.zeros(shard.size, bool)
    candidates = _unpack_bits(
        responses["candidates"].drop_null()[0].as_py(), shard.size
    )
    return _CandidateWindows(shard, level, candidates).repeats(responses)


def _build_initial_requests(level: _WindowLevel, rows: pa.Table) -> pa.Table:
    shard = _Shard(rows)
    return _CandidateWindows(shard, level, shard.fits(level.length)).questions()


def _build_next_level_requests(
    level: _WindowLevel, next_level: _WindowLevel, rows: pa.Table, responses: pa.Table
) -> pa.Table:
    shard = _Shard(rows)
    is_repeated = _find_repeated_windows(shard, level, responses)
    both_halves_repeated = is_repeated & np.roll(
        is_repeated, level.length - next_level.length
    )
    return _CandidateWindows(
        shard, next_level, both_halves_repeated & shard.fits(next_level.length)
    ).questions()


def _flag_duplicate_windows(level: _WindowLevel, requests: pa.Table) -> pa.Table:
    """Flag a bucket's cross-shard duplicates, excluding the first occurrence at the last level."""
    requests = requests.sort_by("shard")
    tags_by_shard = [
        np.frombuffer(tags, level.tag_type) for tags in requests["tags"].to_pylist()
    ]
    tags = np.concatenate(tags_by_shard)
    if level.is_last:
        doc_ids = np.frombuffer(b"".join(requests["doc_ids"].to_pylist()), "<i8")
        order = np.lexsort((doc_ids, tags))
        tags = tags[order]
    else:
        tags, order = _sort_with_indices(tags)
    match_indices = np.flatnonzero(tags[:-1] == tags[1:])
    is_duplicate = np.zeros(len(tags), bool)
    is_duplicate[order[match_indices]] = not level.is_last
    is_duplicate[order[match_indices + 1]] = True
    ends = np.cumsum([len(shard_tags) for shard_tags in tags_by_shard])
    flags = [np.packbits(bits).tobytes() for bits in np.split(is_duplicate, ends[:-1])]
    return requests.select(["shard", "bucket", "candidates"]).add_column(
        2, "flags", [flags]
    )


def _deduplicate_shard(
    level: _WindowLevel, rows: pa.Table, responses: pa.Table
) -> pa.Table:
    shard = _Shard(rows)
    n_started = np.cumsum(_find_repeated_windows(shard, level, responses))
    n_ended = np.append(np.zeros(level.length, np.int64), n_started)[: len(n_started)]
    removal_masks = np.split(n_started > n_ended, shard.ends[:-1])
    return pa.table(
        {
            "rest": shard.rows["rest"],
            "text": pa.array(
                map(_remove_words, shard.texts, removal_masks), pa.binary()
            ),
            "n_words": shard.n_words,
            "n_removed": pa.array(map(np.count_nonzero, removal_masks), pa.int64()),
        }
    )


def _remove_words(text: bytes | None, removal_mask: np.ndarray) -> bytes | None:
    """Remove the flagged words and their trailing whitespace."""
    if not removal_mask.any():
        return text
    data = np.frombuffer(text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts = np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1]))
    widths = np.diff(starts, prepend=0, append=len(data))
    filtered_text = data[np.repeat(np.append(True, ~removal_mask), widths)].tobytes()
    return filtered_text.rstrip() if removal_mask[-1] else filtered_text
