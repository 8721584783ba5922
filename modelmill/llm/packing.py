"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into pools of bounded size. Each pool is bin-packed by an island-model
genetic algorithm (`genetic.Island`), with one Spark group per island. Between epochs, each island's
best packing migrates to the next island in a ring. Only lengths and bin numbers are shuffled, never
tokens. All randomness is seeded by pool, island and epoch, so task retries are deterministic. The
search concentrates a pool's unused capacity in one sequence, its remnant, and the remnants of all
pools are packed together in a second pass.
"""

import json
import math
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from modelmill.functions.columns import column
from modelmill.functions.randomness import uniform_int
from modelmill.llm.corpus import bounded_batches, cache_per_worker, deduplicate_by_key
from modelmill.llm.genetic import Island
from modelmill.llm.ragged import (
    to_binary_array,
    to_byte_strings,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from modelmill.llm.segments import SegmentEncoder
from modelmill.operators.joins import lookup_join
from modelmill.runtime import materialize, target_task_count

PIECES_SCHEMA = "id long, piece int, start long, length long, ids binary"
PLACEMENTS_SCHEMA = "sequence_id long, offset long, remnant boolean"
PACKINGS_SCHEMA = (
    "pool long, island int, sizes binary, bins long, spread long, packing binary"
)
TOKENIZE_BATCH_BYTES = 8 << 20
SEGMENTS_PER_BATCH = 5_000
PLACEMENT_BYTES = 56


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island generates `children` packings per epoch."""

    pool_size: int = 8192
    islands: int = 3
    population: int = 5
    epochs: int = 3
    children: int = 80
    seed: int = 0


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into `PIECES_SCHEMA` rows.

    `ids` holds little-endian 32-bit token ids. For a document longer than `capacity`, the first
    piece holds the remainder and all later pieces are full.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs_df.sparkSession, _build_batch_tokenizer, definition
    )

    def split_batch(batch):
        token_lists = get_encoder()(batch["text"])
        offsets = token_lists.offsets.to_numpy()
        token_ids = np.insert(
            token_lists.values.to_numpy(), offsets[1:], end_id
        ).astype("<i4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
            + piece_indices * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        tokens = to_binary_array(token_ids, lengths_to_offsets(ends - starts)).cast(
            pa.binary()
        )
        doc_ids = np.repeat(batch["id"].to_numpy(), piece_counts)
        columns = [
            doc_ids,
            piece_indices.astype(np.int32),
            starts,
            ends - starts,
            tokens,
        ]
        return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

    def split_partition(batches):
        return map(split_batch, bounded_batches(batches, "text", TOKENIZE_BATCH_BYTES))

    texts_df = docs_df.select(
        column(key).cast("long").alias("id"), column(text).alias("text")
    )
    return deduplicate_by_key(texts_df, "id", "text").mapInArrow(
        split_partition, PIECES_SCHEMA
    )


def place_pieces(
    pieces_df: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each piece.

    Rows must be unique on (`id`, `piece`) and have a `length` from 1 to `capacity`. No pool uses
    more sequences than best-fit decreasing would.
    """
    placed_df, num_pools = _place_in_pools(pieces_df, capacity, evolution)
    if num_pools == 1:
        return placed_df.drop("remnant")
    placed_df = materialize(placed_df)
    remnants = placed_df.filter("remnant").groupBy(col("sequence_id").alias("id"))
    remnants = remnants.agg(lit(0).alias("piece"), F.sum("length").alias("length"))
    # Remnants move whole, so the sequence count cannot grow. Merged ones reuse their smallest id.
    merged_id = F.min("id").over(Window.partitionBy("sequence_id"))
    moves_df = _place_in_pools(remnants, capacity, evolution)[0].select(
        "id", merged_id, "offset"
    )
    moved_df = placed_df.filter("remnant").join(
        moves_df.toDF("sequence_id", "home", "shift"), "sequence_id"
    )
    moved_df = moved_df.withColumns(
        {"sequence_id": col("home"), "offset": expr("offset + shift")}
    )
    return (
        placed_df.filter("not remnant")
        .unionByName(moved_df.drop("home", "shift"))
        .drop("remnant")
    )


def _place_in_pools(
    pieces_df: DataFrame, capacity: int, evolution: EvolutionConfig
) -> tuple[DataFrame, int]:
    """Return the placed pieces and the pool count. `remnant` flags each pool's emptiest sequence."""
    pieces_df = materialize(pieces_df)
    num_pools = max(math.ceil(pieces_df.count() / evolution.pool_size), 1)
    pooled_df = pieces_df.withColumn(
        "pool", uniform_int(num_pools, "pools", evolution.seed, "id", "piece")
    )

    def init_islands(pool, members):
        lengths = np.sort(members["length"].to_numpy()).astype(np.int32)
        if lengths[0] < 1 or lengths[-1] > capacity:
            raise ValueError(f"the lengths of pieces must be from 1 to {capacity}")
        pool_fields = {
            "pool": pool[0].as_py(),
            "sizes": lengths[lengths < capacity].tobytes(),
        }
        return _to_packings_table(
            [{**pool_fields, "island": island} for island in range(evolution.islands)]
        )

    islands_df = (
        pooled_df.select("pool", "length")
        .groupBy("pool")
        .applyInArrow(init_islands, PACKINGS_SCHEMA)
    )
    # Islands are small but CPU-heavy, so set the partition count explicitly rather than by size.
    num_tasks = min(num_pools * evolution.islands, target_task_count(pieces_df))
    for epoch in range(evolution.epochs):
        run_epoch = partial(_evolve_island, capacity, evolution, epoch)
        islands_df = islands_df.repartition(num_tasks, "pool", "island")
        islands_df = islands_df.groupBy("pool", "island").applyInArrow(
            run_epoch, PACKINGS_SCHEMA
        )
    best_packing = F.min(struct("bins", "spread", "packing"))["packing"]
    best_packings_df = islands_df.groupBy("pool").agg(best_packing.alias("packing"))

    schema = StructType([*pieces_df.schema, *StructType.fromDDL(PLACEMENTS_SCHEMA)])
    cogrouped = pooled_df.groupBy("pool").cogroup(best_packings_df.groupBy("pool"))
    return (
        cogrouped.applyInArrow(partial(_apply_best_packing, capacity), schema),
        num_pools,
    )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are the key, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`.
    `with_ids` adds the piece's `ids`, which tokenizes the texts twice rather than storing tokens. A
    null or empty text yields only `end_id`, and pieces of equal length are placed in key order.
    Keys are integers. Rows with a null key are dropped, and duplicate keys keep the smallest text.
    Other columns are ignored, and empty input returns no rows.
    """
    pieces_df = split_into_pieces(
        docs_df, tokenizer_path, key=key, text=text, capacity=capacity, end_id=end_id
    )
    pieces_df = pieces_df.withColumn("ids_crc32", crc32("ids"))
    placed_df = place_pieces(pieces_df.drop("ids"), capacity, evolution)
    if with_ids:
        placements_df = materialize(
            placed_df.select("id", "piece", "sequence_id", "offset")
        )
        size_bytes = placements_df.count() * PLACEMENT_BYTES
        joined_df = lookup_join(
            pieces_df, placements_df, ["id", "piece"], size_bytes, like=placements_df
        )
        placed_df = joined_df.select(*placed_df.columns, "ids")
    return placed_df.withColumnRenamed("id", key)


def assemble_sequences(packed_df: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with its `ids` and its pieces' `keys` and `lengths` in order."""
    piece = struct("offset", column(key).alias("key"), "length", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    token_ids = aggregate("all.ids", lit(b""), lambda acc, x: concat(acc, x))
    array_cols = col("all.key").alias("keys"), col("all.length").alias("lengths")
    return sequences_df.select("sequence_id", token_ids.alias("ids"), *array_cols)


def _build_batch_tokenizer(definition: str):
    """Build a function from texts to token id lists that encodes repeated words once where safe."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts):
        texts = [text.decode(errors="replace") for text in to_byte_strings(texts)]
        token_ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        for start in range(0, len(texts), SEGMENTS_PER_BATCH):
            batch = texts[start : start + SEGMENTS_PER_BATCH]
            encoded = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoded.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(batch))
            )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.hstack(counts)), np.hstack(token_ids)
        )

    return (
        SegmentEncoder(encode_texts)
        if _preserves_segment_boundaries(definition)
        else encode_texts
    )


def _preserves_segment_boundaries(definition: str) -> bool:
    """Check whether the tokenizer is plain byte-level, so no token spans a segment boundary."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            not token["rstrip"] and token["content"].split() == [token["content"]]
            for token in config.get("added_tokens", ())
        )
    )


def _to_packings_table(rows: list[dict]) -> pa.Table:
    types = [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
    names = ["pool", "island", "sizes", "bins", "spread", "packing"]
    return pa.Table.from_pylist(rows, pa.schema(zip(names, types)))


def _evolve_island(
    capacity: int, evolution: EvolutionConfig, epoch: int, place, residents
):
    """Run one epoch on one island and migrate a copy of its best packing to the next island."""
    pool, island_id = (key_part.as_py() for key_part in place)
    sizes = residents["sizes"][0].as_py()
    rng = np.random.default_rng([evolution.seed, pool, island_id, epoch])
    island = Island(np.frombuffer(sizes, np.int32).astype(np.int64), capacity, rng)
    if epoch:
        packings = sorted(residents["packing"].to_pylist())
        population = [np.frombuffer(packing, np.int32) for packing in packings]
    else:
        population = island.founders(evolution.population)
    population = island.evolve(population, evolution.children)[: evolution.population]

    def to_row(packing, target_island):
        bins, spread = island.cost(packing)
        packing_fields = {"bins": bins, "spread": spread, "packing": packing.tobytes()}
        return {"pool": pool, "island": target_island, "sizes": sizes, **packing_fields}

    migrant = to_row(population[0], (island_id + 1) % evolution.islands)
    return _to_packings_table(
        [migrant, *(to_row(packing, island_id) for packing in population)]
    )


def _apply_best_packing(capacity: int, pool, members, champion):
    """Apply a pool's best packing. Each full-length piece gets its own sequence."""
    members = members.sort_by(
        [(name, "ascending") for name in ("length", "id", "piece")]
    )
    lengths = members["length"].to_numpy()
    packing = np.frombuffer(champion["packing"][0].as_py(), np.int32)
    full_piece_bins = (
        packing.max(initial=-1) + 1 + np.arange((lengths == capacity).sum())
    )
    bins = np.concatenate([packing, full_piece_bins]).astype(np.int64)
    order = np.lexsort((-lengths, bins))
    prefix_sums = lengths_to_offsets(lengths[order])[:-1]
    bin_bounds = run_offsets(bins[order])
    placed = members.drop_columns("pool").take(order)
    placed = placed.append_column(
        "sequence_id", pa.array(pool[0].as_py() << 32 | bins[order])
    )
    offsets = prefix_sums - np.repeat(prefix_sums[bin_bounds[:-1]], np.diff(bin_bounds))
    placed = placed.append_column("offset", pa.array(offsets))
    emptiest_bin = np.bincount(bins, lengths).argmin()
    return placed.append_column("remnant", pa.array(bins[order] == emptiest_bin))
