import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from modelmill.plans.catalog.columns import column_manifest
from modelmill.plans.credit.preparation import fold_feature_matrix, shard_rebalance
from modelmill.plans.marketing import exports
from modelmill.plans.marketing.preparation import bank_prepare_fold
from modelmill.plans.marketing.prospects import prospect_csv_ingest
from modelmill.plans.marketing.tables import NUMBER_COLUMNS
from modelmill.plans.wide.datasets import synthetic_dataset_build, wide_split_to_shards
from modelmill.sources.files import Folder
from modelmill.sources.shards import read_shards
from modelmill.sources.synthetic import synthetic_classification
from tests.support import assert_standard_normal, to_sorted_pandas, load, values


def list_visible_files(directory):
    return sorted(path.name for path in directory.iterdir() if path.name[0] not in "._")


def test_folder_overwrites_and_lists_files(spark, tmp_path):
    folder = Folder.at(spark, f"{tmp_path}/with blank")
    assert folder.read("a/b") is None and folder.names() == []
    for content in (b"old", b"new"):
        folder.write("a/b", content)
    assert (tmp_path / "with blank/a/b").read_bytes() == folder.read("a/b") == b"new"
    assert folder.names("a") == ["b"]


def test_shards_are_ordered_and_rerun_removes_stale_files(spark, awkward, tmp_path):
    exports.fixed_size_shards(spark, awkward, tmp_path, rows=20)
    assert len(list_visible_files(tmp_path / "fixed_shards")) == 62
    options = {"compression": "gzip"}
    exports.fixed_size_shards(
        spark, awkward, tmp_path, rows=500, writer_options=options
    )
    shard_dir = tmp_path / "fixed_shards"
    assert list_visible_files(shard_dir) == [
        f"part_000{shard}.parquet" for shard in range(3)
    ]
    written = pd.concat(
        [pd.read_parquet(shard_dir / name) for name in list_visible_files(shard_dir)]
    )
    expected = load(awkward, "bank_contacts").sort_values(
        "contact_id", ignore_index=True
    )
    pd.testing.assert_frame_equal(written.reset_index(drop=True), expected)
    metadata = pq.read_metadata(shard_dir / "part_0000.parquet")
    assert metadata.row_group(0).column(0).compression == "GZIP"


def test_read_shards_rejects_incomplete_directory(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/half")
    with pytest.raises(FileNotFoundError):
        read_shards(spark, f"{tmp_path}/half")


def test_ragged_shards_have_one_row_group_each(spark, small, tmp_path):
    result = to_sorted_pandas(
        exports.ragged_shards(spark, small, tmp_path), "contact_id"
    )
    assert result.row_no.tolist() == list(range(len(load(small, "bank_contacts"))))
    assert result.shard.is_monotonic_increasing
    shard_sizes = result.groupby("shard").shard_rows.first()
    assert shard_sizes[:-1].between(5_000, 9_999).all()
    for shard, size in shard_sizes.items():
        metadata = pq.read_metadata(
            tmp_path / f"ragged_shards/part_{shard:04d}.parquet"
        )
        assert (metadata.num_rows, metadata.num_row_groups) == (size, 1)


def test_shard_rebalance_applies_function_once_per_shard(spark, tiny, tmp_path):
    def count_rows(shard_pdf):
        return pd.DataFrame({"id": shard_pdf.shard[:1], "n": len(shard_pdf)})

    options = {
        "rows": 100,
        "fetch": 2,
        "function": count_rows,
        "schema": "id long, n int",
    }
    assert values(shard_rebalance(spark, tiny, tmp_path, **options), "n") == [
        109,
        108,
        108,
    ]
    assert load(tmp_path, "fetched_shard").shard.tolist() == [2] * 108


def test_bank_prepare_fold_supports_credit_dataset(spark, tiny, tmp_path):
    fold_df = bank_prepare_fold(spark, tiny, tmp_path, dataset="credit", fold=0)
    assert "default.payment.next.month" in fold_df.columns
    assert fold_df.count() == len(load(tiny, "credit_accounts"))


def test_overwriting_fold_leaves_other_folds_unchanged(spark, tiny, tmp_path):
    fold_feature_matrix(spark, tiny, tmp_path, write=(0, 1))
    files_before = [set(tmp_path.glob(f"credit/fold{fold}/*/*.csv")) for fold in (0, 1)]
    reloaded_df = fold_feature_matrix(spark, tiny, tmp_path, write=(1,))
    files_after = [set(tmp_path.glob(f"credit/fold{fold}/*/*.csv")) for fold in (0, 1)]
    assert files_before[0] == files_after[0] and not files_before[1] & files_after[1]
    written = pd.concat(map(pd.read_csv, files_after[1]))
    assert len(written) == reloaded_df.count() == len(load(tiny, "credit_accounts"))
    assert written.columns[-1] == "default.payment.next.month"


def test_csv_ingest_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        lines = to_sorted_pandas(
            prospect_csv_ingest(spark, awkward, tmp_path), "file_id", "line_no"
        )
    assert len(load(tmp_path, "prospects")) == lines.accepted.sum()
    quarantine = load(tmp_path, "quarantine")
    assert list(quarantine) == ["file_id", "line_no", "line_text"]
    assert len(quarantine) == (~lines.accepted).sum() > 0


def test_synthetic_classification_has_expected_distribution(spark):
    result = to_sorted_pandas(synthetic_classification(spark, 6_002, seed=5), "row_id")
    features = np.stack(result.features)
    assert sorted(result.cluster_no.value_counts()) == [1_500, 1_500, 1_501, 1_501]
    assert (result.label != result.cluster_no % 2).mean() == pytest.approx(
        0.05, abs=0.014
    )
    assert np.linalg.matrix_rank(features[:, :102], tol=1e-6) == 100
    assert features[:, :100].var() == pytest.approx(100 / 3 + 0.25, rel=0.03)
    for column in features[:, 102:].T:
        assert_standard_normal(column)
