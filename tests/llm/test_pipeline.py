from functools import partial

import pytest

import corpus_pipeline
from modelmill.sources.tables import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_rows, read_table_as_dict

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(autouse=True)
def restored_batch_size(spark, settings):
    """Restore the Arrow batch size, which the stages lower, so it does not leak into other tests."""
    conf_key = corpus_pipeline.ARROW_BATCH_SETTING
    settings({conf_key: spark.conf.get(conf_key)})


def test_each_stage_consumes_previous_stage_output(spark, small, tmp_path):
    packed = corpus_pipeline.run(spark, small, str(tmp_path)).collect()
    docs = read_table(spark, small, "documents")
    tables = [
        docs,
        *(read_table(spark, str(tmp_path), name) for name in list(STAGES)[:-1]),
    ]
    assert all(table.dtypes == docs.dtypes for table in tables)
    raw, non_toxic, lang_filtered, deduped, trimmed = (
        {r.doc_id: r for r in table.collect()} for table in tables
    )
    assert raw.items() > non_toxic.items() >= lang_filtered.items() > deduped.items()

    labels = read_table_as_dict(small, "labels", "doc_id", "toxic")
    toxic_ids, clean_ids = (
        {doc_id for doc_id in labels if labels[doc_id] == label} for label in (1, 0)
    )
    assert len(toxic_ids & non_toxic.keys()) < 0.2 * len(toxic_ids)
    assert len(clean_ids & lang_filtered.keys()) > 0.97 * len(clean_ids)
    assert len({row.text for row in deduped.values()}) == len(deduped)

    shortened = [row for doc_id, row in trimmed.items() if row != deduped[doc_id]]
    assert shortened and all(0 < row.n_chars == len(row.text) for row in shortened)
    assert {row.doc_id for row in packed} == trimmed.keys()
    assert all(len(row.ids) == 4 * row.length for row in packed)


def test_interrupted_run_resumes_and_restores_session_config(
    spark, tiny, tmp_path, monkeypatch
):
    calls = []
    original_batch_size = spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING)

    def drop_multiples(divisor, spark, docs, sf_dir):
        spark.conf.set(corpus_pipeline.ARROW_BATCH_SETTING, 1000)
        calls.append(divisor)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return docs.filter(docs.doc_id % divisor != 0)

    stages = [
        (f"by_{divisor}", partial(drop_multiples, divisor)) for divisor in (2, 3, 5, 7)
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, tiny, str(tmp_path))
    resumed, rerun = (
        set(corpus_pipeline.run(spark, tiny, str(tmp_path)).collect()) for _ in "12"
    )
    assert resumed == rerun and calls == [2, 3, 5, 5, 7, 2, 3, 5, 7]
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == original_batch_size


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, tiny, odd_docs, no_docs, name
):
    assert STAGES[name](spark, no_docs, tiny).count() == 0
    result = STAGES[name](spark, odd_docs, tiny)
    rows = [tuple(row) for row in result.collect()]
    ids = [row[0] for row in rows]
    assert name == "packing" or result.dtypes == odd_docs.dtypes
    assert name in ("substring_dedup", "packing") or set(rows) <= set(edge_case_rows())
    blank_ids = {0, 1, 2}
    duplicate_id = len(EDGE_CASE_TEXTS) - 1
    assert blank_ids & set(ids) == {"language_id": set(), "near_dedup": {0}}.get(
        name, blank_ids
    )
    if name.endswith("dedup"):
        assert (
            len(ids) == len(set(ids) - {None, duplicate_id}) and duplicate_id - 1 in ids
        )
