from collections import Counter

import pytest
from xxhash import xxh64_digest

from modelmill.llm.jobs import document_shards
from modelmill.llm.sharding import ShardTable, iter_preferred_slots
from tests.llm.texts import read_table_as_dict

SHARD_NAMES = [f"shard-{idx:05d}" for idx in range(64)]


def test_shards_claim_slots_round_robin_in_preference_order():
    preferences = {name: list(iter_preferred_slots(name, 13)) for name in "abc"}
    assert all(
        sorted(permutation) == list(range(13)) for permutation in preferences.values()
    )
    owners = {}
    for name in ("abc" * 5)[:13]:
        owners[[slot for slot in preferences[name] if slot not in owners][0]] = name
    assert ShardTable.fill("cabba", 13).owners == tuple(
        owners[slot] for slot in range(13)
    )


def test_slots_are_balanced_and_removing_a_shard_remaps_few_keys():
    table = ShardTable.fill(SHARD_NAMES)
    assert set(Counter(table.owners).values()) == {1024, 1025}
    assert 1 / 65 < table.moved_share(ShardTable.fill(SHARD_NAMES[1:])) < 1.5 / 64


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 9), ("", 7), ("abc", 2), ("a", 1)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_job_assigns_documents_to_shards_by_hash_slot(spark, tiny, tmp_path):
    owners = ShardTable.fill(SHARD_NAMES).owners
    rows = document_shards(spark, tiny, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in rows} == read_table_as_dict(
        tiny, "documents", "doc_id", "text"
    )
    for row in rows:
        key_hash = int.from_bytes(
            xxh64_digest(row.doc_id.to_bytes(8, "little"), 42), signed=True
        )
        assert (row.slot, row.shard) == (
            key_hash % len(owners),
            owners[key_hash % len(owners)],
        )


def test_assigns_all_edge_case_rows_without_shuffle(odd_docs, no_docs):
    table = ShardTable.fill("abcde", 101)
    sharded = table.place(odd_docs, "doc_id")
    assert (
        "hashpartitioning"
        not in sharded._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(sharded.columns) == sorted(odd_docs.columns)
    rows = sharded.collect()
    assert len(rows) == odd_docs.count() and {row.shard for row in rows} <= set("abcde")
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert table.place(no_docs, "doc_id").count() == 0
