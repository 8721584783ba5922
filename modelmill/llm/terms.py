"""Term counting on fixed-width ids, with late materialization of the text (Abadi et al. 2007).

A term's id is a hash of its bytes, so any task can compute it without a lookup. Counts are shuffled
by id only. A separate aggregation tracks the minimum and maximum term for each hash. If they are
equal, that is the term's text. If they differ, the hash has a collision, and each colliding term is
assigned its own negative id. The counts are therefore exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from modelmill.llm.corpus import bounded_batches
from modelmill.llm.ragged import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    owners,
    mark_run_starts,
)
from modelmill.operators.joins import lookup_join
from modelmill.runtime import materialize

DIGEST_BITS = 63
COUNT_BATCH_BYTES = 4 << 20
MAX_PENDING_TERM_BYTES = 16 << 20
TERM_COUNTS_SCHEMA = "group long, term binary, n long, n_docs long"

_BYTES = np.arange(256, dtype=np.uint8)
_LOWERCASE_TABLE = np.frombuffer(_BYTES.tobytes().lower(), np.uint8)
# Maps each byte to its normalized form within a term, or to zero if it is a delimiter.
_TERM_BYTE_TABLE = np.where(
    (_BYTES >= 0x80) | (_LOWERCASE_TABLE - ord("a") < 26), _LOWERCASE_TABLE, 0
)


@dataclass(frozen=True)
class Lexicon:
    """Maps `term_id` to `term`. `entries` holds all terms, `split` those with hash collisions."""

    entries: DataFrame
    split: DataFrame | None
    digest_bits: int

    @classmethod
    def of(cls, texts: DataFrame, digest_bits: int = DIGEST_BITS) -> "Lexicon":
        """Assign ids to the terms in the `text` column, rescanning it only if hashes collide."""
        if not 1 <= digest_bits <= DIGEST_BITS:
            raise ValueError(f"a digest has from 1 to {DIGEST_BITS} bits")
        terms = texts.select("text").mapInArrow(_distinct_terms, "term binary")
        terms = terms.withColumn("term_id", _term_digest(digest_bits))
        terms_by_id = materialize(
            terms.groupBy("term_id").agg(
                F.min("term").alias("term"),
                (F.min("term") != F.max("term")).alias("collided"),
            )
        )
        collision_free = terms_by_id.filter("not collided").select("term_id", "term")
        colliding_ids = terms_by_id.filter("collided").select("term_id")
        if colliding_ids.isEmpty():
            return cls(collision_free, None, digest_bits)
        # Materialize before assigning ids so that a retried task produces the same ids.
        colliding_terms = materialize(
            terms.join(colliding_ids, "term_id", "semi").select("term").distinct()
        )
        reassigned = colliding_terms.select(
            (-1 - monotonically_increasing_id()).alias("term_id"), "term"
        )
        reassigned = materialize(reassigned)
        return cls(collision_free.union(reassigned), reassigned, digest_bits)

    def count(self, texts: DataFrame) -> DataFrame:
        """Return term frequency `n` and document frequency `n_docs` per `group` and `term_id`."""
        partial_counts = texts.select("group", "text").mapInArrow(
            _count_partition_terms, TERM_COUNTS_SCHEMA
        )
        term_id = _term_digest(self.digest_bits)
        if self.split is not None:
            lookup_bytes = self.split.agg(F.sum(length("term") + 48)).first()[0]
            partial_counts = lookup_join(
                partial_counts, self.split, ["term"], lookup_bytes
            )
            term_id = coalesce("term_id", term_id)
        grouped = partial_counts.groupBy("group", term_id.alias("term_id"))
        return grouped.agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))

    def spell(self, df: DataFrame) -> DataFrame:
        """Join on `term_id` to add each term's text as a `term` column."""
        return df.join(self.entries, "term_id").withColumn(
            "term", col("term").cast("string")
        )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize `texts`, returning a flat array of terms and the offset of each text's first term.

    A term is a maximal run of ASCII letters and non-ASCII characters, with A to Z lowercased.
    """
    data, text_offsets = flatten_to_bytes(texts)
    normalized = _TERM_BYTE_TABLE.take(data)
    in_term = normalized != 0
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[text_offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    inclusive_ends = np.flatnonzero(in_term & ~continues_term[1:])
    terms = to_binary_array(
        normalized[in_term], lengths_to_offsets(inclusive_ends + 1 - starts)
    )
    return terms, starts.searchsorted(text_offsets)


def _term_digest(bits: int) -> Column:
    return shiftrightunsigned(xxhash64("term"), 64 - bits)


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's terms, deduplicated within each buffer of `MAX_PENDING_TERM_BYTES`."""
    to_batch = partial(pa.record_batch, names=["term"])
    pending = empty = pa.array([], pa.large_binary())
    for batch in bounded_batches(batches, "text", COUNT_BATCH_BYTES):
        pending = pa.chunked_array([pending, split_terms(batch["text"])[0]]).unique()
        if pending.nbytes > MAX_PENDING_TERM_BYTES:
            yield to_batch([pending.cast(pa.binary())])
            pending = empty
    yield to_batch([pending.cast(pa.binary())])


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts (`TERM_COUNTS_SCHEMA`) for every few megabytes of text.

    Sorting by group first reduces the number of output rows.
    """
    sorted_batches = (batch.sort_by("group") for batch in batches)
    for batch in bounded_batches(sorted_batches, "text", COUNT_BATCH_BYTES):
        terms, offsets = split_terms(batch["text"])
        encoded = terms.dictionary_encode()
        term_doc_keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32 | owners(offsets)
        )
        codes = term_doc_keys >> 32
        groups = batch["group"].to_numpy()[term_doc_keys.astype(np.int32)]
        run_starts = np.flatnonzero(mark_run_starts(codes, groups))
        yield pa.record_batch(
            {
                "group": groups[run_starts],
                "term": encoded.dictionary.take(codes[run_starts]).cast(pa.binary()),
                "n": np.diff(run_starts, append=len(term_doc_keys)),
                "n_docs": np.add.reduceat(
                    mark_run_starts(term_doc_keys), run_starts, dtype=np.int64
                ),
            }
        )
