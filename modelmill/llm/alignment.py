"""Align two tokenizations of a corpus for cross-tokenizer distillation.

Each side has a hash table mapping a token's end byte offset to its index. The keys common to both
tables, in order, split both id lists into groups that decode to the same bytes. Each group links
the tokens that end at the same offset, namely the last token on each side. Link counts aggregated
over the corpus map one vocabulary to the other.

Documents are aligned within their partitions; only link counts, pre-aggregated per task, are
shuffled. One token of each linked pair is a suffix of the other, so the number of distinct links
is bounded by the total length of the two vocabularies, regardless of the corpus.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelmill.llm.corpus import (
    BATCH_BYTES,
    add_computed_columns,
    bounded_batches,
    cache_per_worker,
)
from modelmill.llm.ragged import to_binary_array, flatten_to_bytes, sums
from modelmill.llm.token_pairs import TokenizerPair, TokenBatch
from modelmill.runtime import collect_bounded

GROUPS_SCHEMA = "a_ids array<int>, b_ids array<int>, a_stops array<int>, b_stops array<int>, links binary"
SUMMARY_SCHEMA = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
MAX_DISTINCT_LINKS = 4_000_000
# Texts share hash tables up to roughly this many tokens, so the tables fit in the CPU cache.
TOKENS_PER_TABLE = 8_192
ALIGN_BATCH_BYTES = 1 << 20
LINK_BYTES = 8


@dataclass(frozen=True)
class Alignment:
    """Both tokenizations of a batch of texts, with each group's last token index on each side."""

    a: TokenBatch
    b: TokenBatch
    last_a: np.ndarray
    last_b: np.ndarray

    @classmethod
    def of(cls, tokenizers: TokenizerPair, texts: pa.Array) -> "Alignment":
        a, b = tokenizers.encode(texts)
        chunk_starts = np.unique(a.offsets[:-1] // TOKENS_PER_TABLE, return_index=True)[
            1
        ]
        last_a = [np.zeros(0, np.intp)]
        last_b = [np.zeros(0, np.intp)]
        for span in map(list, pairwise([*chunk_starts, len(texts)])):
            (start_a, stop_a), (start_b, stop_b) = a.offsets[span], b.offsets[span]
            ends_a = tokenizers.lengths[0].take(a.ids[start_a:stop_a]).cumsum()
            ends_b = tokenizers.lengths[1].take(b.ids[start_b:stop_b]).cumsum()
            indices_a, indices_b = find_common_boundaries(ends_a, ends_b)
            last_a.append(start_a + indices_a)
            last_b.append(start_b + indices_b)
        return cls(a, b, np.concatenate(last_a), np.concatenate(last_b))

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's groups."""
        return self.last_a.searchsorted(self.a.offsets)

    def links(self) -> pa.Array:
        """Encode each text's links as (A id, B id) pairs of little-endian 32-bit integers."""
        pairs = np.stack([self.a.ids[self.last_a], self.b.ids[self.last_b]], axis=1)
        return to_binary_array(
            pairs.astype("<i4", copy=False).ravel(), 2 * self.offsets
        )

    def groups(self) -> list[pa.Array]:
        """Return the columns of `GROUPS_SCHEMA`."""
        offsets = self.offsets
        to_list_array = pa.LargeListArray.from_arrays
        stops = [
            to_list_array(
                offsets, last + 1 - np.repeat(side.offsets[:-1], np.diff(offsets))
            )
            for side, last in ((self.a, self.last_a), (self.b, self.last_b))
        ]
        return [
            *(to_list_array(side.offsets, side.ids) for side in (self.a, self.b)),
            *stops,
            self.links(),
        ]

    def digests(self, id_strings: pa.Array) -> list[str]:
        """Return the SHA-256 of each text's groups serialized as `a1,a2|b1;a3|b2,b3`, or '' if none."""
        stops = np.stack([self.last_a, self.last_b], axis=1) + 1
        sizes = np.diff(stops, axis=0, prepend=0).ravel()
        is_a = np.repeat(np.tile([True, False], len(stops)), sizes)
        lookup_indices = np.empty(len(is_a), np.int32)
        last_positions = sizes.cumsum() - 1
        lookup_indices[is_a], lookup_indices[~is_a] = 3 * self.a.ids, 3 * self.b.ids
        lookup_indices[last_positions[0::2]] += 1
        lookup_indices[last_positions[1::2]] += 2
        serialized, offsets = flatten_to_bytes(id_strings.take(lookup_indices))
        spans = pairwise(offsets[self.a.offsets + self.b.offsets].tolist())
        return [
            (
                hashlib.sha256(serialized[start : end - 1]).hexdigest()
                if start < end
                else ""
            )
            for start, end in spans
        ]


def find_common_boundaries(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each of two sorted arrays, the ascending indices of the end offsets they share."""
    ends_a = pa.array(ends_a)
    ends_b = pa.array(ends_b)
    indices_a = pc.index_in(ends_b, value_set=ends_a)
    indices_b = pc.index_in(ends_a, value_set=ends_b)
    return indices_a.drop_null().to_numpy(), indices_b.drop_null().to_numpy()


@dataclass(frozen=True)
class Aligner:
    """Aligns the output of tokenizer A (byte-level BPE) and tokenizer B (SentencePiece BPE).

    Both encode the text with a leading space and treat special-token strings as plain text, adding
    no special tokens. A text has no tokens if it is null or empty, or if either tokenizer fails to
    round-trip its bytes. Rows are aligned independently and without truncation, including duplicate
    rows and rows with no id. The output drops the text column and overwrites existing columns with
    the same names. Empty input yields empty output.
    """

    byte_level_json: str
    piece_model: bytes

    @classmethod
    def load(cls, byte_level_path: str, piece_model_path: str) -> "Aligner":
        """Read both tokenizer files on the driver. Executors do not need a copy."""
        return cls(
            Path(byte_level_path).read_text("utf-8"),
            Path(piece_model_path).read_bytes(),
        )

    def align(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the `GROUPS_SCHEMA` columns. Group i ends before `a_stops[i]` and `b_stops[i]`."""
        return self._annotate(
            docs, text, lambda alignment, _: alignment.groups(), GROUPS_SCHEMA
        )

    def summarize(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Like `align`, but reduce the groups to the counts and digest in `SUMMARY_SCHEMA`."""

        def build_summary(alignment, tokenizers):
            counts = map(
                np.diff, (alignment.a.offsets, alignment.b.offsets, alignment.offsets)
            )
            return [*counts, alignment.digests(tokenizers.numerals), alignment.links()]

        return self._annotate(docs, text, build_summary, SUMMARY_SCHEMA)

    def _annotate(
        self, docs: DataFrame, text: str, build_columns: Callable, schema: str
    ) -> DataFrame:
        get_tokenizers = cache_per_worker(
            docs.sparkSession, TokenizerPair, self.byte_level_json, self.piece_model
        )

        def align_batch(texts):
            return build_columns(
                Alignment.of(get_tokenizers(), texts), get_tokenizers()
            )

        return add_computed_columns(
            docs, text, align_batch, schema, ALIGN_BATCH_BYTES, drop=[text]
        )


def count_links(links_df: DataFrame) -> DataFrame:
    """Aggregate the `links` column into a `count` per (`a_id`, `b_id`) pair.

    `is_best` flags the pairs with the highest count for each B id, including ties.
    """
    partial_counts_df = links_df.select("links").mapInArrow(
        _count_partition_links, "a_id int, b_id int, count long"
    )
    counts_df = partial_counts_df.groupBy("a_id", "b_id").agg(
        F.sum("count").alias("count")
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts_df.withColumn("is_best", col("count") == max_count)


def score_links(links_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace `links` with `n_links`, `n_best` and `count_sum` by looking up links in `counts_df`.

    `counts_df` may come from another corpus. Links missing from it have count 0 and are not best.
    """
    counts_table = collect_bounded(
        counts_df, MAX_DISTINCT_LINKS, "the table of link counts"
    )
    lookup_keys = (
        counts_table["b_id"].to_numpy().astype(np.int64) << 32
        | counts_table["a_id"].to_numpy()
    )
    lookup_values = [
        np.append(counts_table[name].to_numpy(), 0) for name in ("is_best", "count")
    ]
    broadcast_lookup = links_df.sparkSession.sparkContext.broadcast(
        (lookup_keys, lookup_values)
    )

    def score_batch(links):
        (lookup_keys, lookup_values), (keys, offsets) = (
            broadcast_lookup.value,
            _encode_link_keys(links),
        )
        indices = (
            pc.index_in(keys, value_set=pa.array(lookup_keys))
            .fill_null(len(lookup_keys))
            .to_numpy()
        )
        return [
            np.diff(offsets),
            *(sums(values.take(indices), offsets) for values in lookup_values),
        ]

    schema = "n_links long, n_best long, count_sum long"
    return add_computed_columns(
        links_df, "links", score_batch, schema, 4 * BATCH_BYTES, drop=["links"]
    )


def _encode_link_keys(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one int64 key per link (B id in the high bits, A id in the low) and the row offsets."""
    data, offsets = flatten_to_bytes(links)
    return data.copy().view("<i8"), offsets // LINK_BYTES


def _count_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros((2, 0), np.int64)
    for batch in bounded_batches(batches, "links", 4 * BATCH_BYTES):
        new_keys, new_counts = pc.value_counts(
            _encode_link_keys(batch["links"])[0]
        ).flatten()
        combined = pa.table(
            {"key": np.append(keys, new_keys), "n": np.append(counts, new_counts)}
        )
        merged = combined.group_by("key", use_threads=False).aggregate([("n", "sum")])
        keys = merged["key"].to_numpy()
        counts = merged["n_sum"].to_numpy()
    a_ids = keys.astype(np.int32)
    b_ids = (keys >> 32).astype(np.int32)
    yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "count": counts})
