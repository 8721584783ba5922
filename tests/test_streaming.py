import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from modelmill.statements import collect_sql_statements
from modelmill.streaming import jobs
from modelmill.streaming.upserts import UpsertTable
from tests.support import assert_same_rows, run_sql

SOURCES = {
    "stream_prospect_upsert": "prospect_lines",
    "stream_account_scoring": "credit_accounts",
    "stream_epoch_monitor": "batch_logs",
    "stream_daily_confusion": "model_scores",
}


@pytest.mark.parametrize("name", SOURCES)
def test_stream_recovers_from_interrupted_batch(spark, awkward, tmp_path, name):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    table = f"{SOURCES[name]}.parquet"
    shutil.copytree(
        Path(awkward, "tree_nodes.parquet"), data_dir / "tree_nodes.parquet"
    )
    (data_dir / table).mkdir()
    first_file, *remaining_files = sorted(Path(awkward, table).iterdir())

    def ingest_and_verify(files):
        for file in files:
            shutil.copy(file, data_dir / table)
        result_df = getattr(jobs, name)(
            spark, str(data_dir), output_dir, files_per_batch=1
        )
        assert_same_rows(
            result_df.toArrow(), run_sql(collect_sql_statements()[name], data_dir)
        )

    ingest_and_verify([first_file])
    # Clear the commit log so the first batch appears interrupted and is replayed.
    for commit_file in (output_dir / "progress/commits").iterdir():
        commit_file.unlink()
    ingest_and_verify(remaining_files)


def test_running_stream_processes_new_files(spark, awkward, tmp_path):
    source_dir = tmp_path / "batch_logs.parquet"
    source_dir.mkdir()
    first_file, *remaining_files = sorted(Path(awkward, source_dir.name).iterdir())
    shutil.copy(first_file, source_dir)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_epoch_monitor, spark, str(tmp_path), every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            for file in remaining_files:
                (source_dir / file.name).hardlink_to(file)
                query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    expected = run_sql(collect_sql_statements()["stream_epoch_monitor"], tmp_path)
    assert_same_rows(future.result().toArrow(), expected)


def test_upsert_keeps_latest_records_across_replay_and_compaction(spark, tmp_path):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "key int, at int, value string")

    table = UpsertTable(
        str(tmp_path), make_batch().schema, ["key"], latest=["at"], max_parts=2
    )
    assert table.read(spark).collect() == []
    batches = [
        make_batch((1, 5, "kept"), (2, 1, "replaced")),
        make_batch((1, 4, "late and older")),
        make_batch((2, 2, "newer"), (3, 1, "added")),
        make_batch((3, 0, "late and older")),
    ]
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(batches[batch_id], batch_id)
    assert sorted(table.read(spark).collect()) == [
        (1, 5, "kept"),
        (2, 2, "newer"),
        (3, 1, "added"),
    ]


def test_orphan_files_are_not_read_or_deleted(spark, tmp_path):
    # Simulate an orphan file left by an interrupted write.
    orphan_file = tmp_path / "batch_00000000/part.parquet"
    orphan_file.parent.mkdir()
    orphan_file.write_text("not Parquet")
    df = spark.range(2)
    table = UpsertTable(str(tmp_path), df.schema, ["id"])
    table.upsert(df, 0)
    assert table.read(spark).count() == 2 and orphan_file.exists()


def test_next_compaction_deletes_superseded_dirs_from_current_run_only(spark, tmp_path):
    df = spark.range(2)
    UpsertTable(str(tmp_path), df.schema, ["id"]).upsert(df, 0)
    table = UpsertTable(str(tmp_path), df.schema, ["id"], max_parts=2)
    for batch_id in range(1, 5):
        table.upsert(df, batch_id)
    assert sorted(int(path.name[-1]) for path in tmp_path.glob("batch_*")) == [
        0,
        2,
        3,
        4,
    ]
    assert table.read(spark).count() == 2
