"""Exact substring deduplication across documents, using a depth-limited radix sort of all suffixes.

Suffix-array deduplication (Lee et al. 2022) only needs to know which suffixes share their first
`window` bytes, so the sort stops at that depth and its groups are exactly the duplicate windows. It
runs most significant digit first, and only shuffles a digit for suffixes in unresolved groups:

1. The leading digit of a suffix is the minimiser of its window (Roberts et al. 2004). Equal windows
   share a minimiser, as do about ten consecutive suffixes, so it is shuffled once for the whole
   run. It determines the reducer shard that sorts the group. A group confined to one document needs
   no further work.
2. The remaining suffixes are sorted by their bytes, first within their own shard. One
   representative per local group is sent to the reducer, which therefore receives a passage once
   per shard however often it is duplicated. Consecutive suffixes are sent as one text segment (a
   stretch). To limit skew, hot leading digits are repartitioned by a second digit, the hash of the
   whole window.
3. The reducers sort the suffixes they receive by their bytes, and report back to each shard which
   windows also occur in an earlier document.

Hashes are only used for partitioning. Every match is confirmed by comparing the bytes themselves.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelmill.functions.columns import column
from modelmill.llm.corpus import release_memory
from modelmill.llm.dealing import group_by_shard, shard_texts, decompress_shard
from modelmill.llm.parcels import PARCELS_SCHEMA, Routes, unpack_records
from modelmill.llm.radix import sort_suffixes
from modelmill.llm.ragged import (
    to_binary_array,
    flatten_to_bytes,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)

SHARD_BYTES = 4 << 20
MAX_FAN_OUT = 2048
HOT_KEY_THRESHOLD = 10_000
HASH_BATCH_SIZE = 1 << 15
REPORT_SCHEMA = "kept binary, n_bytes long, n_removed long, removed array<struct<start:long,length:long>>"

# Digit record fields. A digit is a (shard, key) pair. Replies swap DESTINATION and ORIGIN.
DESTINATION, KEY, ORIGIN, USES, SEVERAL_DOCS = range(5)
# Segment record fields. PLACE is the start position in the sending shard. Three bitmasks flag the
# suffixes from there on that occur in an earlier document (SEEN), repeat within their own document
# (ECHOING), or need a lookup at the reducer (ASKING). The segment's bytes start at TEXT.
PLACE, SEEN, ECHOING, ASKING, SENDER, DOC_HIGH, DOC_LOW, TEXT = range(1, 9)
DIGIT_FIELDS = SEVERAL_DOCS + 1
REPLY_FIELDS = USES + 1
VERDICT_FIELDS = ECHOING + 1


class TextShard:
    """One shard's documents, sorted by id. Positions are offsets into their concatenated bytes."""

    def __init__(self, number: int, rows: pa.Table):
        self.number = number
        self.rows = decompress_shard(rows)
        self.data, self.offsets = flatten_to_bytes(self.rows["text"].combine_chunks())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each position."""
        return self.offsets.searchsorted(positions, "right") - 1

    def without(self, positions: np.ndarray, window: int) -> pa.Table:
        """Remove the windows at the sorted `positions` and return the `REPORT_SCHEMA` columns."""
        rows = self.rows_at(positions)
        is_span_start = mark_run_starts(rows)
        is_span_start[1:] |= np.diff(positions) > window
        rows = rows[is_span_start]
        starts = positions[is_span_start]
        ends = positions[np.roll(is_span_start, -1)] + window
        edges = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        span_offsets = rows.searchsorted(np.arange(len(self.rows) + 1))
        removed_offsets = lengths_to_offsets(ends - starts)[span_offsets]
        spans = {"start": starts - self.offsets[rows], "length": ends - starts}
        report = {
            "others": self.rows["others"],
            "kept": to_binary_array(
                self.data[keep_mask], self.offsets - removed_offsets
            ),
            "n_bytes": np.diff(self.offsets),
            "n_removed": np.diff(removed_offsets),
            "removed": pa.ListArray.from_arrays(
                span_offsets, pa.record_batch(spans).to_struct_array()
            ),
        }
        return pa.table(report)


@dataclass(frozen=True)
class SuffixSort:
    """The sort's stages, in execution order. Each processes one shard and its incoming messages."""

    window: int
    routes: Routes
    crowd: int

    @property
    def reach(self) -> int:
        """Number of candidate substrings for a window's minimiser, capped at the bitmask width."""
        return min(3 * self.window // 8 + 1, 32)

    @property
    def stretch_bytes(self) -> int:
        return 4 * math.ceil((self.window + self.reach - 1) / 4)

    def send_digits(self, shard: TextShard) -> pa.Table:
        """Emit each distinct leading digit in the shard with its number of suffix runs."""
        starts, _, digits = self._runs(shard)
        order = np.argsort(digits)
        digits = digits[order]
        rows = shard.rows_at(starts)[order]
        group_starts = np.flatnonzero(mark_run_starts(digits))
        records = np.empty((DIGIT_FIELDS, len(group_starts)), np.uint32)
        records[DESTINATION], records[KEY] = (
            digits[group_starts] >> 32,
            digits[group_starts],
        )
        records[ORIGIN], records[USES] = shard.number, np.diff(
            group_starts, append=len(digits)
        )
        records[SEVERAL_DOCS] = (
            np.add.reduceat(mark_run_starts(digits, rows), group_starts, dtype=int) > 1
        )
        return self.routes.send(shard.number, records)

    def group_digits(self, reducer_id: int, messages: pa.Table) -> pa.Table:
        """Reply with the digits shared by several documents. Hot keys get `USES` set to `crowd`."""
        records = unpack_records(messages, DIGIT_FIELDS)
        group_ids = np.unique(records[KEY], return_inverse=True)[1]
        is_shared = np.bincount(group_ids, 1 + records[SEVERAL_DOCS])[group_ids] > 1
        is_hot = np.bincount(group_ids, records[USES])[group_ids] >= self.crowd
        replies = records[[ORIGIN, KEY, DESTINATION, USES]]
        replies[USES] = is_hot * self.crowd
        return self.routes.send(reducer_id, replies.compress(is_shared, axis=1))

    def send_stretches(self, shard: TextShard, replies: pa.Table) -> pa.Table:
        """Sort the shard's unresolved suffixes and send the first of each group to its reducer."""
        starts, counts, reducer_ids = self._open_stretches(
            shard, unpack_records(replies, REPLY_FIELDS)
        )
        positions = concat_ranges(starts, counts)
        rows = shard.rows_at(starts)
        first_match = self._first_equal(
            shard.data, positions, np.arange(len(positions))
        )
        suffix_rows = np.repeat(rows.astype(np.int32), counts)
        seen = suffix_rows[first_match] < suffix_rows
        repeats_in_doc = (
            ~seen
            & (np.bincount(first_match[~seen], minlength=len(positions)) > 1)[
                first_match
            ]
        )
        needs_lookup = first_match == np.arange(len(positions))

        records = np.zeros((TEXT, len(starts)), np.uint32)
        records[PLACE], records[SENDER] = starts, shard.number
        for field, flags in (
            (SEEN, seen),
            (ECHOING, repeats_in_doc),
            (ASKING, needs_lookup),
        ):
            records[field] = _pack_bitmasks(flags, counts)
        is_hot = reducer_ids < 0
        hot_records = self._singles(
            shard, _set_bit_positions(records[ASKING, is_hot], starts[is_hot])
        )
        records[ASKING, is_hot] = 0
        records[DESTINATION] = np.where(records[ASKING] > 0, reducer_ids, shard.number)
        return self.routes.send(
            shard.number, self._with_text(shard, np.hstack([records, hot_records]))
        )

    def sort_stretches(self, reducer_id: int, messages: pa.Table) -> pa.Table:
        """Sort the suffixes sent by all shards and flag those that occur in an earlier document."""
        records = unpack_records(messages, TEXT + self.stretch_bytes // 4)
        data = np.ascontiguousarray(records[TEXT:].T).view(np.uint8).ravel()
        positions = _set_bit_positions(
            records[ASKING], np.arange(records.shape[1]) * self.stretch_bytes
        )
        segment_idx, shifts = np.divmod(positions, self.stretch_bytes)
        doc_ids = (records[DOC_HIGH].astype(np.int64) << 32 | records[DOC_LOW])[
            segment_idx
        ]
        is_duplicate = self._first_equal(data, positions, doc_ids) < doc_ids
        np.add.at(
            records[SEEN],
            segment_idx[is_duplicate],
            (1 << shifts[is_duplicate]).astype(np.uint32),
        )
        matches = records[[SENDER, PLACE, SEEN, ECHOING]]
        return self.routes.send(
            reducer_id, matches.compress(matches[SEEN:].any(axis=0), axis=1)
        )

    def cut(self, shard: TextShard, messages: pa.Table) -> pa.Table:
        """Propagate matches to repeats within a document, then remove all duplicate windows."""
        matches = unpack_records(messages, VERDICT_FIELDS)
        seen = np.zeros(len(shard.data), bool)
        seen[_set_bit_positions(matches[SEEN], matches[PLACE])] = True
        repeat_positions = _set_bit_positions(matches[ECHOING], matches[PLACE])
        seen[repeat_positions] = seen[
            self._first_equal(shard.data, repeat_positions, repeat_positions)
        ]
        return shard.without(np.flatnonzero(seen), self.window)

    def _first_equal(
        self, data: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return, for each position, the minimum rank among positions with an identical window."""
        order, is_group_start = sort_suffixes(data, positions, self.window)
        min_ranks = np.empty_like(ranks)
        min_ranks[order] = np.minimum.reduceat(
            ranks[order], np.flatnonzero(is_group_start)
        )[is_group_start.cumsum() - 1]
        return min_ranks

    def _runs(self, shard: TextShard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and digit of each run of suffixes sharing a leading digit."""
        minimisers = _compute_minimisers(shard.data, self.window, self.reach)
        bounds = np.append(mark_run_starts(minimisers), True)
        bounds[shard.offsets.clip(max=len(minimisers))] = True
        bounds = np.flatnonzero(bounds)
        starts = bounds[:-1]
        max_ends = shard.offsets[shard.rows_at(starts) + 1] - self.window + 1
        counts = np.minimum(bounds[1:], max_ends) - starts
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        return (
            starts,
            counts,
            splitmix64_mix(minimisers[starts]) % (self.routes.shards << 32),
        )

    def _open_stretches(
        self, shard: TextShard, replies: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split the unresolved runs into segments of at most `reach` suffixes.

        Returns each segment's start, suffix count and reducer id, which is -1 for hot keys.
        """
        starts, counts, digits = self._runs(shard)
        reply_digits = pa.array(replies[ORIGIN].astype(np.uint64) << 32 | replies[KEY])
        reply_idx = pc.index_in(pa.array(digits), reply_digits).fill_null(-1).to_numpy()
        starts, counts, digits, reply_idx = (
            v[reply_idx >= 0] for v in (starts, counts, digits, reply_idx)
        )
        reducer_ids = np.where(
            replies[USES, reply_idx] < self.crowd, (digits >> 32).astype(np.int64), -1
        )
        n_segments = -(-counts // self.reach)
        segment_offsets = (
            concat_ranges(np.zeros_like(n_segments), n_segments) * self.reach
        )
        starts, counts, reducer_ids = (
            np.repeat(v, n_segments) for v in (starts, counts, reducer_ids)
        )
        return (
            starts + segment_offsets,
            np.minimum(counts - segment_offsets, self.reach),
            reducer_ids,
        )

    def _singles(self, shard: TextShard, positions: np.ndarray) -> np.ndarray:
        """Build single-suffix lookup records, partitioned by the hash of the whole window."""
        records = np.zeros((TEXT, len(positions)), np.uint32)
        if len(positions):
            hashes = splitmix64_mix(
                _compute_minimisers(shard.data, self.window, 1)[positions]
            )
            records[DESTINATION] = hashes % self.routes.shards
            records[PLACE], records[SENDER], records[ASKING] = (
                positions,
                shard.number,
                1,
            )
        return records

    def _with_text(self, shard: TextShard, records: np.ndarray) -> np.ndarray:
        """Attach the document id and text bytes to the segments that need a lookup."""
        lookup_idx = np.flatnonzero(records[ASKING])
        positions = records[PLACE, lookup_idx]
        doc_ids = shard.rows["id"].to_numpy()[shard.rows_at(positions)]
        records[DOC_HIGH, lookup_idx], records[DOC_LOW, lookup_idx] = (
            doc_ids >> 32,
            doc_ids,
        )
        required_bytes = np.frexp(records[ASKING, lookup_idx])[1] + self.window - 1
        padded = np.concatenate([shard.data, np.zeros(self.stretch_bytes, np.uint8)])
        text = np.zeros((records.shape[1], self.stretch_bytes), np.uint8)
        byte_mask = np.arange(self.stretch_bytes) < required_bytes[:, None]
        text[lookup_idx] = (
            sliding_window_view(padded, self.stretch_bytes)[positions] * byte_mask
        )
        return np.vstack([records, text.view("<u4").T])


def remove_duplicate_byte_spans(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    window: int = 50,
    shard_bytes: int = SHARD_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every span of `window` UTF-8 bytes that also occurs in a document with a smaller key.

    The text column is replaced by `kept` (the remaining bytes), `n_bytes`, `n_removed` and
    `removed` (the maximal removed spans), overwriting any columns with those names. `kept` is
    binary because a span boundary may fall inside a multi-byte character.

    Repetition within a single document does not trigger removal, and windows never cross document
    boundaries. Null text is treated as empty, long texts are not truncated, and empty input gives
    empty output. Keys must be integers: rows with a null key are dropped, and duplicate keys keep
    only the row with the minimum text. `shard_bytes`, `max_fan_out` and `crowd` (the hot-key
    threshold) only affect performance, never the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    report_schema = StructType.fromDDL(REPORT_SCHEMA)
    passthrough_cols = docs.drop(text, *report_schema.names).columns
    rows = docs.select(
        column(key).cast("long").alias("id"),
        column(text).cast("binary").alias("text"),
        struct(*map(column, passthrough_cols)).alias("others"),
    )
    rows, routes = shard_texts(rows, shard_bytes, max_fan_out)
    sort = SuffixSort(window, routes, crowd)
    output_schema = StructType([rows.schema["others"], *report_schema])

    def emit_digits(shard_key, texts):
        return _release_memory_and_return(
            sort.send_digits(TextShard(shard_key[0].as_py(), texts))
        )

    def shuffle_and_reduce(
        messages: DataFrame, n_fields: int, stage: Callable, n_reply_fields: int
    ) -> GroupedData:
        replies = group_by_shard(
            routes.deliver(messages, n_fields), routes
        ).applyInArrow(
            lambda shard_key, incoming: _release_memory_and_return(
                stage(shard_key[0].as_py(), incoming)
            ),
            PARCELS_SCHEMA,
        )
        return group_by_shard(routes.deliver(replies, n_reply_fields), routes)

    def cogroup_with_texts(
        replies: GroupedData, stage: Callable, schema: StructType
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def apply_stage(shard_key, texts, incoming):
            return _release_memory_and_return(
                stage(TextShard(shard_key[0].as_py(), texts), incoming).cast(
                    arrow_schema
                )
            )

        return (
            group_by_shard(rows, routes)
            .cogroup(replies)
            .applyInArrow(apply_stage, schema)
        )

    digits = group_by_shard(rows, routes).applyInArrow(emit_digits, PARCELS_SCHEMA)
    shared_digits = shuffle_and_reduce(
        digits, DIGIT_FIELDS, sort.group_digits, REPLY_FIELDS
    )
    segments = cogroup_with_texts(
        shared_digits, sort.send_stretches, StructType.fromDDL(PARCELS_SCHEMA)
    )
    n_segment_fields = TEXT + sort.stretch_bytes // 4
    matches = shuffle_and_reduce(
        segments, n_segment_fields, sort.sort_stretches, VERDICT_FIELDS
    )
    restored_cols = [col("others")[name].alias(name) for name in passthrough_cols]
    return cogroup_with_texts(matches, sort.cut, output_schema).select(
        *restored_cols, *report_schema.names
    )


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    release_memory()
    return result


def _compute_minimisers(data: np.ndarray, window: int, n_substrings: int) -> np.ndarray:
    """Return, for each window, the minimum hash of the `n_substrings` substrings that cover it."""
    minimisers = np.empty(max(len(data) - window + 1, 0), np.uint64)
    steps = _doubling_steps(window - n_substrings + 1)
    factors = splitmix64_mix(np.arange(1, len(steps) + 1, dtype=np.uint64)) | 1
    for start in range(0, len(minimisers), HASH_BATCH_SIZE):
        hashes = data[start : start + HASH_BATCH_SIZE + window - 1].astype(np.uint64)
        for step, factor in zip(steps, factors):
            hashes = hashes[:-step] * factor + hashes[step:]
        for step in _doubling_steps(n_substrings):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        minimisers[start : start + HASH_BATCH_SIZE] = hashes
    return minimisers


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a span from 1 to `length` by merging it with shifted copies."""
    return [
        min(1 << bit, length - (1 << bit)) for bit in range((length - 1).bit_length())
    ]


def _pack_bitmasks(flags: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack consecutive groups of `flags`, with sizes `counts`, into one 32-bit mask each."""
    bits = np.zeros((len(counts), 32), bool)
    bits[np.arange(32) < counts[:, None]] = flags
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


def _set_bit_positions(masks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the positions of the set bits, where bit 0 of `masks[i]` maps to `starts[i]`."""
    bits = np.flatnonzero(
        np.unpackbits(masks.astype("<u4").view(np.uint8), bitorder="little")
    )
    return starts[bits >> 5] + (bits & 31)
