import re

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct
from xxhash import xxh64_intdigest

from modelmill.llm import simhash
from modelmill.llm.components import EDGES_SCHEMA, connected_components
from modelmill.llm.jobs import simhash_components
from modelmill.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    near_duplicate_groups,
)
from modelmill.llm.vantage import Band, assign_to_leaves
from modelmill.runtime import create_local_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_rows, read_table_as_dict, words

CLUSTER_BITS = 0x36DB6


def reference_fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 4])
        for i in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: np.ndarray) -> np.ndarray:
    """Return the smallest index in each fingerprint's component (edges: Hamming distance <= 4)."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels[min_labels]
    return labels


def make_clustered_fingerprints() -> np.ndarray:
    """Generate distinct fingerprints: random points with neighbours, a long chain and a dense cluster."""
    rng = np.random.default_rng(0)

    def random_masks(count, bits):
        return np.bitwise_or.reduce(
            1 << rng.integers(64, size=(bits, count), dtype=np.uint64)
        )

    scattered = rng.integers(1 << 64, size=900, dtype=np.uint64)
    chain = np.bitwise_xor.accumulate(random_masks(150, 4))
    cluster = scattered[0] ^ (
        rng.integers(1 << 64, size=700, dtype=np.uint64) & CLUSTER_BITS
    )
    parts = [
        scattered,
        scattered ^ random_masks(900, 4),
        scattered[:300] ^ random_masks(300, 5),
        chain,
        cluster,
    ]
    return rng.permutation(np.unique(np.concatenate(parts)))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_sharded_tree_search_finds_exactly_the_pairs_within_radius(radius):
    points = make_clustered_fingerprints()
    actual_pairs = set()
    for band in Band.covering(radius):
        positions, shards = assign_to_leaves(band.shard_tree(points[::10], 60), points)
        assert np.bincount(shards).max() < len(points) / 3
        for shard in np.unique(shards):
            members = positions[shards == shard]
            for left, right in band.close_pairs(points[members]):
                actual_pairs.update(
                    zip(members[left].tolist(), members[right].tolist())
                )
    within_radius = np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    assert actual_pairs == set(map(tuple, np.argwhere(within_radius).tolist()))


def test_components_span_shards_and_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    fingerprints = make_clustered_fingerprints()
    rows = enumerate(fingerprints.view(np.int64).tolist())
    points_df = create_local_dataframe(spark, rows, "id long, fingerprint long")
    roots = dict(
        connected_components(
            build_similarity_edges(points_df, 4, shard_size=400)
        ).collect()
    )
    assert [roots.get(i, i) for i in range(len(fingerprints))] == reference_components(
        fingerprints
    ).tolist()


def test_oversized_shards_from_capped_sample_are_split_preserving_components(
    spark, monkeypatch
):
    for name, value in {
        "MAX_SAMPLE": 150,
        "SAMPLED_PER_SHARD": 40,
        "LANE_ROWS": 200,
    }.items():
        monkeypatch.setattr(simhash, name, value)
    max_shard_sizes = []
    original_split = simhash._split_shards

    def spy_split_shards(*args):
        sharded_df = original_split(*args)
        # No overlapping split reduces the pair count in the dense cluster, so count it as one member.
        member_count = count_distinct(col("fingerprint").bitwiseAND(~CLUSTER_BITS))
        max_shard_sizes.append(
            max(
                row[-1]
                for row in sharded_df.groupBy(*simhash.SHARD_KEYS)
                .agg(member_count)
                .collect()
            )
        )
        return sharded_df

    monkeypatch.setattr(simhash, "_split_shards", spy_split_shards)
    fingerprints = make_clustered_fingerprints()
    rows = enumerate(fingerprints.view(np.int64).tolist())
    points_df = create_local_dataframe(spark, rows, "id long, fingerprint long")
    roots = dict(
        connected_components(
            build_similarity_edges(points_df, 4, shard_size=80)
        ).collect()
    )
    assert [roots.get(i, i) for i in range(len(fingerprints))] == reference_components(
        fingerprints
    ).tolist()
    assert len(max_shard_sizes) == 2 and max_shard_sizes[1] < 160 < max_shard_sizes[0]


def test_edges_are_treated_as_undirected(spark):
    edges_df = create_local_dataframe(
        spark, [(1, 5), (9, 5), (7, 8), (8, 7), (-2, 9)], EDGES_SCHEMA
    )
    roots = dict(connected_components(edges_df).collect())
    assert roots == {-2: -2, 1: -2, 5: -2, 9: -2, 7: 7, 8: 7}


def test_job_matches_brute_force(spark, small):
    ids, texts = zip(
        *sorted(read_table_as_dict(small, "documents", "doc_id", "text").items())
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_components(np.array(fingerprints, np.uint64))
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, roots)
    ]
    assert sorted(map(tuple, simhash_components(spark, small).collect())) == expected


def test_edge_case_rows_are_grouped_and_deduplicated(odd_docs):
    fingerprints = np.array(
        [reference_fingerprint(text) for text in EDGE_CASE_TEXTS], np.uint64
    )
    roots = reference_components(fingerprints).tolist()
    expected = list(
        zip(range(len(fingerprints)), fingerprints.view(np.int64).tolist(), roots)
    )
    assert sorted(map(tuple, near_duplicate_groups(odd_docs).collect())) == expected
    deduped_rows = sorted(map(tuple, drop_near_duplicates(odd_docs).collect()))
    assert deduped_rows == [edge_case_rows()[root] for root in sorted(set(roots))]


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
