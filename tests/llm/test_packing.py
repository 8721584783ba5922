import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from modelmill.llm.genetic import Island
from modelmill.llm.jobs import (
    PACKING_TOKENIZER,
    packed_sequences,
    resolve_tokenizer_path,
)
from modelmill.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from modelmill.runtime import create_local_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, documents, read_table_as_dict


def reference_chunks(
    texts: dict, capacity: int, tokenizer_name: str = PACKING_TOKENIZER
) -> dict:
    """Return each chunk's start offset and token ID bytes, keyed by (doc ID, chunk index)."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for chunk_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks[doc_id, chunk_idx] = start, ids[start:end].tobytes()
    return chunks


def validate_and_get_lengths(rows, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, then return their lengths."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def assert_chunks_match(rows, expected: dict):
    actual_rows = [
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ]
    expected_rows = [
        (*key, start, len(ids) // 4, zlib.crc32(ids))
        for key, (start, ids) in expected.items()
    ]
    assert sorted(actual_rows) == sorted(expected_rows)


def make_triplet_items(n_bins: int) -> np.ndarray:
    """Generate item sizes that exactly fill `n_bins` bins of 1,000 in triplets, defeating best fit."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, n_bins)
    small = rng.integers(250, (1000 - large) // 2 + 1)
    return np.concatenate([large, small, 1000 - large - small])


def test_offspring_assign_every_item_once_within_capacity():
    island = Island(make_triplet_items(30), 1000, np.random.default_rng(0))
    receiver, *donors = island.founders(6)
    for donor in donors * 10:
        receiver = island.mutate(island.cross(receiver, donor))
        bin_loads = island.fills(receiver)
        assert receiver.min() == 0 and 0 < bin_loads.min() and bin_loads.max() <= 1000


def test_crossover_inherits_fuller_bin():
    island = Island(np.array([6, 4, 3, 5]), 10, np.random.default_rng(0))
    child = island.cross(np.int32([0, 1, 0, 2]), np.int32([0, 0, 1, 2]))
    assert child[0] == child[1] != child[2] == child[3]


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    sizes = make_triplet_items(60)
    rows = [(idx, 0, size) for idx, size in enumerate(sizes.tolist())]
    chunks = create_local_dataframe(spark, rows, "id long, piece int, length long")
    placements = place_pieces(chunks, 1000).collect()
    greedy = Island(sizes, 1000, np.random.default_rng(0)).founders(1)[0]
    assert len(validate_and_get_lengths(placements, 1000)) <= 63 < greedy.max() + 1
    assert sorted(placements) == sorted(
        place_pieces(chunks.repartition(3), 1000).collect()
    )


def test_leftover_chunks_are_repacked_across_pools(spark):
    chunks = spark.range(600).selectExpr("id", "0 as piece", "1 + id % 9 as length")
    placements = place_pieces(chunks, 200, EvolutionConfig(pool_size=50)).collect()
    assert sorted(row[:3] for row in placements) == sorted(map(tuple, chunks.collect()))
    # Packed separately, 12 pools of ~250 tokens would need two sequences each; the lower bound is 15.
    assert len(validate_and_get_lengths(placements, 200)) <= 16


def test_job_packs_documents_near_optimally(spark, small):
    rows = packed_sequences(spark, small).collect()
    assert_chunks_match(
        rows,
        reference_chunks(
            read_table_as_dict(small, "documents", "doc_id", "text"), 2048
        ),
    )
    lengths = validate_and_get_lengths(rows, 2048)
    assert len(lengths) <= -(-sum(lengths) // 2048) + 1


def test_packs_and_assembles_edge_case_documents_across_pools(odd_docs):
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    config = EvolutionConfig(pool_size=100, epochs=2)
    packed = pack_documents(
        odd_docs, tokenizer_path, capacity=64, evolution=config
    ).cache()
    rows = packed.collect()
    expected = reference_chunks(dict(enumerate(EDGE_CASE_TEXTS)), 64)
    assert_chunks_match(rows, expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        validate_and_get_lengths(rows, 64)
    )
    for row in rows:
        chunk_bytes = sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
        assert chunk_bytes == expected[row.doc_id, row.piece][1]


def test_other_tokenizer_type_encodes_full_texts(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS[:10]))
    tokenizer_name = "word_bpe_49k.json"
    packed = pack_documents(
        documents(spark, texts), resolve_tokenizer_path(tokenizer_name), with_ids=False
    )
    assert_chunks_match(packed.collect(), reference_chunks(texts, 2048, tokenizer_name))


def test_handles_empty_input_and_rejects_oversized_chunks(spark, no_docs):
    assert (
        pack_documents(no_docs, resolve_tokenizer_path(PACKING_TOKENIZER)).count() == 0
    )
    oversized = create_local_dataframe(
        spark, [(1, 0, 11)], "id long, piece int, length long"
    )
    with pytest.raises(Exception, match="from 1 to 10"):
        place_pieces(oversized, 10).collect()
