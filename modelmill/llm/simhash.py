"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and vantage-point trees.

Identical fingerprints are deduplicated first, so exact copies cost no more than one document. The
top levels of the trees partition the rest into overlapping shards, each searched with its own tree.
The top levels are built from a sample, which affects only shard balance: every match is found.
If that bounded sample leaves the shards too large, the executors split them with further subtrees.
"""

import math
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from modelmill.functions.columns import column
from modelmill.functions.randomness import uniform, uniform_int
from modelmill.llm.components import (
    EDGE_BYTES,
    EDGES_SCHEMA,
    connected_components,
    contract_edges,
)
from modelmill.llm.corpus import add_computed_columns, deduplicate_by_key
from modelmill.llm.ragged import to_byte_strings
from modelmill.llm.vantage import NODE_DTYPE, Band, assign_to_leaves
from modelmill.operators.joins import lookup_join
from modelmill.runtime import collect_bounded, materialize, target_task_count

HASH_SEED = 42
SHINGLES_PER_BATCH = 32_768
SHARD_SIZE = 32_768
SMALL_SHARD_SIZE = 4096
SAMPLED_PER_SHARD = 128
MAX_SAMPLE = 500_000
LANE_ROWS = 65_536
SHARD_KEYS = ["band", "shard"]
SHARDED_SCHEMA = "id long, fingerprint long, band int, shard long"


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes.

    A-Z is lowercased. A text shorter than a shingle is one shingle; one with no words hashes to 0.
    """
    words = text.lower().split()
    length = min(shingle, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def with_fingerprints(
    docs: DataFrame, *, text: str = "text", shingle: int = 4
) -> DataFrame:
    """Add a `fingerprint` column with the 64-bit SimHash of each full text as a signed long."""

    def compute_fingerprints(texts):
        fingerprints = [
            fingerprint(text_bytes, shingle) for text_bytes in to_byte_strings(texts)
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    return add_computed_columns(docs, text, compute_fingerprints, "fingerprint long")


def build_similarity_edges(
    points: DataFrame, max_bits: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_bits` bits.

    `points` has `id` and `fingerprint` columns, and its fingerprints should be distinct. Each
    shard emits a spanning forest instead of all its matching pairs.
    """
    count = points.count()
    # Smaller shards overlap more, so they are used only where tasks would otherwise stay idle.
    shard_size = min(
        shard_size, max(count // target_task_count(points), SMALL_SHARD_SIZE)
    )
    bands = Band.covering(max_bits)
    target_rate = SAMPLED_PER_SHARD / shard_size
    rate = min(target_rate, MAX_SAMPLE / (count + 1))
    sharded_df = _assign_shards(points.select("id", "fingerprint"), bands, rate)
    while rate < target_rate:
        rows_per_shard = SAMPLED_PER_SHARD / rate
        rate = min(target_rate, MAX_SAMPLE / rows_per_shard)
        sharded_df = _split_shards(
            sharded_df, bands, rate, math.ceil(rows_per_shard / LANE_ROWS)
        )

    def search_shard(shard_key, rows):
        ids = rows["id"].to_numpy()
        pairs = bands[shard_key[0].as_py()].close_pairs(_fingerprints_as_uint64(rows))
        return pa.table(
            contract_edges((ids[left], ids[right]) for left, right in pairs)
        )

    return sharded_df.groupBy(*SHARD_KEYS).applyInArrow(search_shard, EDGES_SCHEMA)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 4,
    max_bits: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's key, `fingerprint` and `component_id` (its group's smallest key).

    Documents match if their fingerprints are within Hamming distance `max_bits`. Null and empty
    texts have fingerprint 0 and match like any other. Keys must be integers: null keys are dropped,
    and duplicate keys are deduplicated, keeping the minimum text. Other columns are ignored.
    Texts are never truncated, and empty input gives empty output.
    """
    if shingle < 1 or not 0 <= max_bits < 64:
        raise ValueError(
            "shingles need a word at least, and max_bits must be from 0 to 63"
        )
    texts = docs.select(
        column(key).cast("long").alias("id"), column(text).alias("text")
    )
    fingerprints = with_fingerprints(
        deduplicate_by_key(texts, "id", "text"), shingle=shingle
    )
    fingerprints = materialize(fingerprints.drop("text"))
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(build_similarity_edges(points, max_bits, shard_size))
    duplicates = materialize(
        points.join(roots, points["id"] == roots["node"], "left")
        .filter((col("copies") > 1) | col("root").isNotNull())
        .select("fingerprint", coalesce("root", "id").alias("root"))
    )
    return lookup_join(
        fingerprints, duplicates, ["fingerprint"], duplicates.count() * EDGE_BYTES
    ).select(
        col("id").alias(key),
        "fingerprint",
        coalesce("root", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **grouping_options
) -> DataFrame:
    """Keep only the row with the smallest key in each of the `near_duplicate_groups`, unchanged."""
    docs = deduplicate_by_key(docs, key, text)
    groups = near_duplicate_groups(docs, key=key, text=text, **grouping_options).toDF(
        "id", "bits", "first"
    )
    duplicates = materialize(groups.filter("id != first").select("id", "first"))
    rows = docs.select(column(key).cast("long").alias("id"), struct("*").alias("row"))
    joined_df = lookup_join(rows, duplicates, ["id"], duplicates.count() * EDGE_BYTES)
    return joined_df.filter(col("first").isNull()).select("row.*")


def _assign_shards(points: DataFrame, bands: list[Band], rate: float) -> DataFrame:
    """Shard points into `SHARDED_SCHEMA` rows with one tree per band, sampled at `rate`."""
    sample_df = points.filter(
        uniform("vantage points", 0, "fingerprint") < rate
    ).select("fingerprint")
    sample = np.sort(
        _fingerprints_as_uint64(
            collect_bounded(sample_df, 2 * MAX_SAMPLE, "the sample of fingerprints")
        )
    )
    trees = [band.shard_tree(sample, SAMPLED_PER_SHARD) for band in bands]
    broadcast_trees = points.sparkSession.sparkContext.broadcast(trees)

    def assign_batches(batches):
        for batch in batches:
            for band, tree in enumerate(broadcast_trees.value):
                positions, leaves = assign_to_leaves(
                    tree, _fingerprints_as_uint64(batch)
                )
                rows = batch.take(positions).append_column(
                    "band", np.full_like(leaves, band)
                )
                yield rows.append_column("shard", leaves.astype(np.int64))

    return points.mapInArrow(assign_batches, SHARDED_SCHEMA)


def _split_shards(
    dealt: DataFrame, bands: list[Band], rate: float, lanes: int
) -> DataFrame:
    """Split each shard with a subtree built from a sample of its rows, taken at `rate`.

    Rows are salted into `lanes` buckets, each cogrouped with a copy of the subtree, so that no
    task has to load an entire oversized shard.
    """

    def build_subtree(shard_key, sample):
        tree = bands[shard_key[0].as_py()].shard_tree(
            np.sort(_fingerprints_as_uint64(sample)), SAMPLED_PER_SHARD
        )
        return (
            sample.select(SHARD_KEYS)
            .slice(0, 1)
            .append_column("tree", [[tree.tobytes()]])
        )

    def assign_rows(rows, tree_rows):
        tree = (
            np.frombuffer(tree_rows["tree"][0].as_py(), NODE_DTYPE)
            if len(tree_rows)
            else np.zeros(1, NODE_DTYPE)
        )
        positions, leaves = assign_to_leaves(tree, _fingerprints_as_uint64(rows))
        return rows.drop_columns("lane").take(positions).append_column("leaf", [leaves])

    sample_df = dealt.filter(uniform("vantage points", 0, "fingerprint") < rate)
    trees = sample_df.groupBy(*SHARD_KEYS).applyInArrow(
        build_subtree, "band int, shard long, tree binary"
    )
    trees = trees.withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
    salted_df = dealt.withColumn(
        "lane", uniform_int(lanes, "lanes", 0, "fingerprint").cast("int")
    )
    cogrouped = salted_df.groupBy(*SHARD_KEYS, "lane").cogroup(
        trees.groupBy(*SHARD_KEYS, "lane")
    )
    split_df = cogrouped.applyInArrow(assign_rows, f"{SHARDED_SCHEMA}, leaf int")
    # Hash collisions are harmless: the colliding leaves are searched as one shard.
    return split_df.withColumn("shard", xxhash64("shard", "leaf")).drop("leaf")


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
