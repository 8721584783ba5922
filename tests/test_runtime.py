from pathlib import Path
from types import SimpleNamespace

import pytest

from modelmill import runtime
from modelmill.__main__ import main, parse_setting
from modelmill.jobs import discover_jobs, get_job_summary
from tests.support import load


def make_session_stub(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {runtime.CHECKPOINT_SETTING: configured_dir}
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_session_stub("yarn", "hdfs:///shared/")
    assert runtime.get_shared_dir(session) == "hdfs:///shared" and checkpoint_dirs == [
        "hdfs:///shared/"
    ]


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(make_session_stub("yarn", None)[0])


def test_collect_bounded_enforces_row_limit(spark):
    assert runtime.collect_bounded(spark.range(3), 3, "the table").num_rows == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        runtime.collect_bounded(spark.range(3), 2, "the table")


def test_job_docs_are_up_to_date():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    for name, job in discover_jobs().items():
        assert f"| `{name}` | {get_job_summary(job)} |" in job_docs


def test_settings_parse_as_literals_or_strings():
    assert dict(map(parse_setting, ["a=1e-3", "b=conv_vae", "c=(1, 2)"])) == {
        "a": 0.001,
        "b": "conv_vae",
        "c": (1, 2),
    }


def test_cli_runs_job_and_writes_result(spark, tiny, tmp_path):
    main(["fixed_size_shards", tiny, "--output", str(tmp_path), "--set", "rows=1000"])
    assert load(tmp_path, "result").n_rows.max() == 1000
    assert (tmp_path / "fixed_shards/part_0000.parquet").exists()


def test_compilable_methods_sets_and_restores_huge_method_limit(spark):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_limit = spark.conf.get(conf_key)
    with runtime.compilable_methods(spark):
        assert spark.conf.get(conf_key) == "8000"
    assert spark.conf.get(conf_key) == original_limit
