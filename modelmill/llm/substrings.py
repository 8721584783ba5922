"""Duplicate substring detection by window doubling (Karp, Miller and Rosenberg 1972).

A window can only be a duplicate if both of its halves are. Short windows are therefore compared
first, and each later level checks only the remaining candidates, at twice the length.

Documents are partitioned once into shards of bounded size. At each level, a shard resolves its
local duplicates and sends one record per distinct window to the reducer shard for that window's
hash. A reducer thus gets at most one record per shard for a window, however often it is repeated.
Early levels compare short hashes, whose rare collisions only keep a candidate for one more level.
Final decisions compare 96 hash bits, in addition to those that select the reducer.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from modelmill.functions.columns import column
from modelmill.llm.corpus import release_memory
from modelmill.llm.dealing import group_by_shard, shard_texts, decompress_shard
from modelmill.llm.parcels import MAX_FAN_OUT, PARCELS_SCHEMA, Routes, unpack_records
from modelmill.llm.ragged import (
    to_binary_array,
    to_byte_strings,
    flatten_to_bytes,
    splitmix64_mix,
    mark_run_starts,
)
from modelmill.runtime import materialize

SHARD_BYTES = 8 << 20
DOUBLINGS = 2
SHORT_KEY_BITS = 24
REPORT_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, length: long>>"
)

# Window record fields. Reducer responses use the first two, and early-level records the first five.
DESTINATION, SLOT, SENDER, SETTLED, KEY, CHECK_HIGH, CHECK_LOW, DOC_HIGH, DOC_LOW = (
    range(9)
)
ANSWER_FIELDS, SHORT_FIELDS, ALL_FIELDS = 2, 5, 9


class Shard:
    """The documents of one shard, sorted by id. A slot is a word's index within the shard."""

    def __init__(self, number: int, rows: pa.Table):
        self.number = number
        self.rows = decompress_shard(rows)
        self.texts = self.rows["text"].combine_chunks()
        self.data, self.text_offsets = flatten_to_bytes(self.texts)
        in_word = (self.data != 32) & (self.data - 9 >= 5)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self._last_of_word = in_word & ~continues_word[1:]
        self.begins = np.flatnonzero(in_word & ~continues_word[:-1])
        self.slot_offsets = self.begins.searchsorted(self.text_offsets)

    @cached_property
    def documents(self) -> np.ndarray:
        """The document row index of each slot."""
        return np.repeat(
            np.arange(len(self.rows), dtype=np.int32), np.diff(self.slot_offsets)
        )

    def windows(
        self, length: int, half_slots: np.ndarray | None = None, half_length: int = 0
    ) -> np.ndarray:
        """Return window start slots, optionally only those with both halves in `half_slots`."""
        num_starts = max(len(self.begins) - length + 1, 0)
        is_candidate = self.documents[:num_starts] == self.documents[length - 1 :]
        if half_slots is not None:
            is_repeated = np.zeros(len(self.begins), bool)
            is_repeated[half_slots] = True
            is_candidate &= (
                is_repeated[:num_starts]
                & is_repeated[length - half_length :][:num_starts]
            )
        return np.flatnonzero(is_candidate)

    def hashes(
        self, slots: np.ndarray, length: int, num_hashes: int
    ) -> list[np.ndarray]:
        """Compute independent hashes of the windows at `slots`, skipping texts that have none."""
        has_window = np.zeros(len(self.rows), bool)
        has_window[self.documents[slots]] = True
        words = chain.from_iterable(
            map(bytes.split, to_byte_strings(self.texts.filter(has_window)))
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
        skipped_words = np.cumsum(np.diff(self.slot_offsets) * ~has_window)
        positions = slots - skipped_words[self.documents[slots]]
        window_hashes = []
        for seed in range(num_hashes):
            hashes, covered = word_hashes, 1
            while covered < length:
                step = min(covered, length - covered)
                hashes = (
                    splitmix64_mix(hashes[:-step] + (covered << 8 | seed))
                    + hashes[step:]
                )
                covered += step
            window_hashes.append(splitmix64_mix(hashes[positions] + seed))
        return window_hashes

    def without(self, slots: np.ndarray, length: int) -> pa.Table:
        """Remove the windows at `slots` from the texts and add the `REPORT_SCHEMA` columns."""
        slots = np.sort(slots).astype(np.int64)
        is_span_start = mark_run_starts(self.documents[slots])
        is_span_start[1:] |= np.diff(slots) > length
        start_slots = slots[is_span_start]
        end_slots = slots[np.roll(is_span_start, -1)] + length
        rows = self.documents[start_slots]
        starts_in_doc = start_slots - self.slot_offsets[rows]

        # Remove each span's trailing whitespace too, or its leading whitespace if it ends the text.
        word_ends = np.flatnonzero(self._last_of_word) + 1
        at_text_end = end_slots == self.slot_offsets[rows + 1]
        left = np.where(
            starts_in_doc > 0, word_ends[start_slots - 1], self.text_offsets[rows]
        )
        left = np.where(at_text_end, left, self.begins[start_slots])
        right = np.where(
            at_text_end,
            self.text_offsets[rows + 1],
            self.begins.take(end_slots, mode="clip"),
        )
        bounds = np.concatenate(
            [[0], np.stack([left, right], axis=1).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))

        span_offsets = rows.searchsorted(np.arange(len(self.rows) + 1))
        removed_bytes = np.concatenate([[0], np.cumsum(right - left)])[span_offsets]
        removed_words = np.concatenate([[0], np.cumsum(end_slots - start_slots)])[
            span_offsets
        ]
        texts = to_binary_array(
            self.data[keep_mask], self.text_offsets - removed_bytes
        ).cast(pa.binary())
        null_mask = self.texts.is_null().to_numpy(zero_copy_only=False)
        spans = pa.StructArray.from_arrays(
            [starts_in_doc, end_slots - start_slots], ["start", "length"]
        )
        updated_columns = {
            "text": texts.take(pa.array(np.arange(len(texts)), mask=null_mask)),
            "n_words": np.diff(self.slot_offsets),
            "n_removed": np.diff(removed_words),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
        }
        return pa.table(
            {**dict(zip(self.rows.column_names, self.rows.columns)), **updated_columns}
        )


@dataclass(frozen=True)
class RepeatLevel:
    """Duplicate windows of `length` words, as packed records routed to their source shards."""

    length: int
    answers: DataFrame


@dataclass(frozen=True)
class ShardedCorpus:
    """The output of `shard_texts`. Within a query, all levels reuse one shuffle of its rows."""

    rows: DataFrame
    routes: Routes

    def visit(
        self, level: RepeatLevel | None, func: Callable, schema: StructType | str
    ) -> DataFrame:
        """Apply `func` to each `Shard` and the slots of its duplicate windows in `level`."""
        shards = group_by_shard(self.rows, self.routes)

        def process_shard(shard_key, rows, packed_records):
            slots = (
                None
                if packed_records is None
                else unpack_records(packed_records, ANSWER_FIELDS)[SLOT]
            )
            result = func(Shard(shard_key[0].as_py(), rows), slots)
            release_memory()
            return result

        if level is None:
            return shards.applyInArrow(
                lambda shard_key, rows: process_shard(shard_key, rows, None), schema
            )
        return shards.cogroup(group_by_shard(level.answers, self.routes)).applyInArrow(
            process_shard, schema
        )

    def extend(
        self,
        previous: RepeatLevel | None,
        length: int,
        *,
        exact: bool = False,
        spare_first: bool = False,
    ) -> RepeatLevel:
        """Find duplicate windows of `length` words among those whose halves are in `previous`.

        Unless `exact` is set, the result may include a few false positives. `spare_first` excludes
        the first occurrence of each window.
        """
        routes = self.routes
        half_length = previous.length if previous else 0
        num_fields = ALL_FIELDS if exact else SHORT_FIELDS

        def emit_candidates(shard, half_slots):
            slots = shard.windows(length, half_slots, half_length)
            records = _build_window_records(
                shard, slots, length, num_fields, routes.shards
            )
            return routes.send(
                shard.number, resolve_local_duplicates(records, spare_first)
            )

        def find_duplicates(shard_key, packed_records):
            records = unpack_records(packed_records, num_fields)
            is_duplicate = records[SETTLED] > 0
            candidates = np.flatnonzero(records[SETTLED] < 2)
            is_repeat, has_duplicate = _mark_duplicates(
                records.take(candidates, axis=1)
            )
            is_duplicate[candidates[is_repeat if spare_first else has_duplicate]] = True
            return routes.send(
                shard_key[0].as_py(),
                records[[SENDER, SLOT]].compress(is_duplicate, axis=1),
            )

        candidates_df = routes.deliver(
            self.visit(previous, emit_candidates, PARCELS_SCHEMA), num_fields
        )
        duplicates_df = group_by_shard(candidates_df, routes).applyInArrow(
            find_duplicates, PARCELS_SCHEMA
        )
        return RepeatLevel(length, routes.deliver(duplicates_df, ANSWER_FIELDS))


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    window: int = 20,
    shard_bytes: int = SHARD_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove each run of `window` words that also starts earlier in its text or at a smaller key.

    The window length doubles up to `window` words, where all remaining candidates are verified.
    Adds `n_words`, `n_removed` and the `removed` word spans, replacing existing columns with those
    names. The remaining text keeps its whitespace, and null, empty and short texts are unchanged.
    Keys must be integers: null keys are dropped, and duplicate keys are deduplicated, keeping the
    row with the minimum text. Texts are never truncated, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    report_schema = StructType.fromDDL(REPORT_SCHEMA)
    passthrough_columns = [
        name for name in docs.drop(*report_schema.names).columns if name != text
    ]
    rows = docs.select(
        column(key).cast("long").alias("id"),
        column(text).cast("binary").alias("text"),
        struct(*map(column, passthrough_columns)).alias("others"),
    )
    corpus = ShardedCorpus(*shard_texts(rows, shard_bytes, max_fan_out))
    level = None
    for halvings in range(DOUBLINGS, 0, -1):
        level = corpus.extend(level, math.ceil(window / 2**halvings))
    level = corpus.extend(level, window, exact=True, spare_first=True)

    schema = StructType([*rows.drop("id").schema, *report_schema])
    arrow_schema = to_arrow_schema(schema)

    def remove_windows(shard, slots):
        return (
            shard.without(slots, window).select(arrow_schema.names).cast(arrow_schema)
        )

    def restore_column(name):
        return (
            col("text").cast("string") if name == text else col("others")[name]
        ).alias(name)

    columns = map(restore_column, docs.drop(*report_schema.names).columns)
    return corpus.visit(level, remove_windows, schema).select(
        *columns, *report_schema.names
    )


def find_longest_repeats(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shortest: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Estimate duplicate substring lengths, to help tune `window` in `remove_duplicate_substrings`.

    Doubles the window length from `shortest` words until no candidates remain. For each key,
    `longest_repeat` is the largest tested length at which a window of its text occurs at least
    twice in the corpus. Texts with no such window are omitted. Keys and edge cases are handled as
    in `remove_duplicate_substrings`.
    """
    rows = docs.select(column(key).cast("long"), column(text).cast("binary")).toDF(
        "id", "text"
    )
    corpus = ShardedCorpus(*shard_texts(rows, shard_bytes, MAX_FAN_OUT))

    def get_doc_ids(shard, slots):
        return shard.rows.select(["id"]).take(np.unique(shard.documents[slots]))

    level, length, level_dfs = None, shortest, []
    while level is None or not level.answers.isEmpty():
        level = RepeatLevel(
            length, materialize(corpus.extend(level, length, exact=True).answers)
        )
        level_dfs.append(
            corpus.visit(level, get_doc_ids, "id long").withColumn(
                "length", lit(length)
            )
        )
        length *= 2
    lengths = reduce(lambda acc, df: acc.union(df), level_dfs)
    return (
        lengths.groupBy("id")
        .agg(F.max("length").cast("long"))
        .toDF(key, "longest_repeat")
    )


def _build_window_records(
    shard: Shard, slots: np.ndarray, length: int, num_fields: int, num_reducers: int
) -> np.ndarray:
    """Build one record for each window at `slots`."""
    key_hash, *check_hashes = shard.hashes(
        slots, length, 2 if num_fields == ALL_FIELDS else 1
    )
    records = np.zeros((num_fields, len(slots)), np.uint32)
    records[DESTINATION], records[KEY] = (key_hash >> 32) * num_reducers >> 32, key_hash
    records[SLOT], records[SENDER] = slots, shard.number
    if check_hashes:
        # Flip the sign bit so that unsigned order matches the signed order of the ids.
        ids = (shard.rows["id"].to_numpy().view(np.uint64) ^ 1 << 63)[
            shard.documents[slots]
        ]
        records[CHECK_HIGH], records[CHECK_LOW] = check_hashes[0] >> 32, check_hashes[0]
        records[DOC_HIGH], records[DOC_LOW] = ids >> 32, ids
    else:
        records[KEY] >>= 32 - SHORT_KEY_BITS
    return records


def resolve_local_duplicates(records: np.ndarray, spare_first: bool) -> np.ndarray:
    """Mark the duplicates that can be identified from a shard's own records.

    Later occurrences of a window get `SETTLED` = 2: they need no hash and are routed back to their
    sender. A first occurrence gets `SETTLED` = 1 if it is already known to belong in the result,
    and still represents the window at the reducer.
    """
    is_repeat, has_duplicate = _mark_duplicates(records)
    records[SETTLED] = np.where(is_repeat, 2, has_duplicate & (not spare_first))
    records[DESTINATION] = np.where(is_repeat, records[SENDER], records[DESTINATION])
    records[KEY:] *= ~is_repeat
    return records


def _mark_duplicates(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of later occurrences (by document, then position) and of all duplicates."""
    count = records.shape[1]
    sorted_keys = np.sort(
        records[KEY].astype(np.uint64) << 32 | np.arange(count, dtype=np.uint64)
    )
    is_run_start = mark_run_starts(sorted_keys >> 32)
    order = sorted_keys.astype(np.uint32)[~(is_run_start & np.roll(is_run_start, -1))]
    if len(records) == ALL_FIELDS:
        fields = records.take(order, axis=1).astype(np.uint64)
        doc_ids = fields[DOC_HIGH] << 32 | fields[DOC_LOW]
        check_hash = fields[CHECK_HIGH] << 32 | fields[CHECK_LOW]
        order = order[np.lexsort((doc_ids, check_hash))]
    is_run_start = mark_run_starts(
        records[DESTINATION, order], *records[KEY:DOC_HIGH].take(order, axis=1)
    )
    is_repeat, has_duplicate = np.zeros((2, count), bool)
    is_repeat[order], has_duplicate[order] = ~is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_repeat, has_duplicate
