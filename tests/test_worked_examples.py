"""Run jobs end to end on small tables and compare the results with hand-computed values."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelmill.jobs import discover_jobs
from tests.support import write_part_file

SPECIAL_CHARS_TEXT = ' "a",\\\nNULL '
PROSPECT_LINE_TEMPLATE = "{},{},,x,x,x,x,x,x,x,x,1,1,1,1,x"
TABLES = {
    "bank_contacts": {
        "contact_id": [10, 20, 30, 40, 50],
        "age": [30] * 5,
        "job": ["b", "unknown", "a", "b", None],
        "marital": ["007", "", SPECIAL_CHARS_TEXT, None, None],
        "duration": [1, 2, 4, 20, None],
        "y": ["yes", "no", "no", "unknown", "Yes"],
    },
    "prospect_lines": {
        "file_id": [1] * 4,
        "line_no": [1, 1, 2, 3],
        "line_text": [
            *[PROSPECT_LINE_TEMPLATE.format(1, 30)] * 2,
            PROSPECT_LINE_TEMPLATE.format('"2"', 4.5),
            "too,short",
        ],
    },
    "credit_accounts": {
        "account_id": [1, 2, 3],
        "sex": [1, 2, None],
        "limit_bal": [10.0, 30.0, math.inf],
        "bill_amt1": [5.0, 5.0, 7.0],
        "split": ["train", "train", "test"],
    },
    "tree_nodes": {
        "node_id": [0, 1, 2, 3, 4, 5],
        "tree_no": [0, 0, 0, 1, 1, 1],
        "node_depth": [0, 1, 1] * 2,
        "is_leaf": [False, True, True] * 2,
        "feature": ["limit_bal", "", "", "sex", "", ""],
        "threshold": [30.0, 0, 0, 2, 0, 0],
        "yes_id": [1, 1, 2, 4, 4, 5],
        "no_id": [2, 1, 2, 5, 4, 5],
        "missing_id": [1, 1, 2, 5, 4, 5],
        "gain": [1.0, 0, 0, 2, 0, 0],
        "leaf_value": [0, -1.0, 2, 0, 1, -3],
    },
    "wide_samples": {
        "sample_id": [1, 2, 3, 4, 5],
        "feature_0": [1.0, 2.0, 4.0, 10.0, math.nan],
    },
    "model_scores": {
        "score_id": [3, 3, 5, 8, 9],
        "run_id": [1, 1, 1, 2, 2],
        "search_id": [7] * 5,
        "fold": [0] * 5,
        "label": [1, 1, 0, 1, 0],
        "score": [0.0, 0.0, 0.5, 1.0, 0.5],
    },
    "batch_logs": {
        **dict.fromkeys(["run_id", "worker", "epoch"], [0] * 4),
        "phase": ["train"] * 4,
        "batch_no": [0, 7, 7, 20],
        "batch_rows": [10, 10, 10, 30],
        "loss": [3.0, 1.0, 1.0, math.nan],
        "correct": [5, None, None, 25],
    },
}
SAMPLE_STD = math.sqrt(238.75 / 3)
BANDWIDTH = SAMPLE_STD * 4**-0.2
FIRST_DENSITY = (
    sum(math.exp(-((3 + offset / BANDWIDTH) ** 2) / 2) for offset in (0, 1, 3, 19)) / 4
)

# Job name -> (filter condition, selected columns, expected rows in sorted order).
EXAMPLES = {
    "bank_response_by_category": (
        "column_name = 'job'",
        "category n_no n_yes response_rate mean_duration",
        [("a", 1, 0, 0, 4), ("b", 2, 1, 1 / 3, (1 + 2 + 17) / 3)],
    ),
    "bank_profile_report": (
        "column_name in ('job', 'duration')",
        "col_position kind n_rows n_null n_unknown n_distinct mode_value mode_count",
        [(1, "text", 5, 1, 1, 3, "b", 2), (10, "number", 5, 1, 0, 4, "1", 1)],
    ),
    "category_value_counts": (
        "column_name = 'y'",
        "count_rank category n_rows",
        [(1, "no", 2), (2, "Yes", 1), (3, "unknown", 1), (4, "yes", 1)],
    ),
    "outlier_fences": (
        "column_name = 'duration'",
        "q1 q3 lower_fence upper_fence n_above std_before mean_after max_after",
        [(1.75, 8, -7.625, 17.375, 1, SAMPLE_STD, 6, 17)],
    ),
    "numeric_histograms": (
        "true",
        "left_edge n_rows density",
        [(1, 3, 9 / 76), (22 / 3, 0, 0), (41 / 3, 1, 3 / 76), (29.5, 5, 1)],
    ),
    "density_curves": (
        "point_no = 0",
        "x density",
        [(1 - 3 * BANDWIDTH, FIRST_DENSITY / (BANDWIDTH * math.sqrt(2 * math.pi)))],
    ),
    "category_vocabularies": (
        "column_name = 'job'",
        "category first_id first_seen_code sorted_code",
        [("a", 30, 2, 0), ("b", 10, 0, 1), ("unknown", 20, 1, 2)],
    ),
    "bank_clean_encode": (
        "true",
        "contact_id job duration y",
        [
            (10, 1, 1, 2),
            (20, 1, 2, 1),
            (30, 0, 4, 1),
            (40, 1, 17, 1),
            (50, None, None, 0),
        ],
    ),
    "bank_feature_correlation": (
        "column_a = 'job' and column_b = 'duration'",
        "n_rows correlation",
        [(4, 2 / math.sqrt(0.75 * 166))],
    ),
    "indexed_csv_export": (
        "contact_id <= 30",
        "row_no contact_id marital",
        [(0, 10, "007"), (1, 20, None), (2, 30, SPECIAL_CHARS_TEXT)],
    ),
    "prospect_csv_types": (
        "col_position < 4",
        "col_position inferred_type n_values n_empty",
        [
            (0, "bigint", 2, 0),
            (1, "double", 2, 0),
            (2, "empty", 0, 2),
            (3, "string", 2, 0),
        ],
    ),
    "standard_scale_amounts": (
        "true",
        "account_id scaled[0] scaled[1] scaled[2]",
        [(1, -1, 0, None), (2, 1, 0, None), (3, None, 2, None)],
    ),
    "saved_trees_scoring": (
        "true",
        "margin account_id probability y_predicted",
        [(-4, 3, 1 / (1 + math.e**4), 0), (-1, 2, 1 / (1 + math.e), 0), (0, 1, 0.5, 0)],
    ),
    "top_feature_projection": (
        "account_id > 1",
        "account_id feature_names[0] features[0] features[1]",
        [(2, "sex", 2, 30), (3, "sex", None, None)],
    ),
    "describe_features": (
        "column_name = 'feature_0'",
        "n_values n_missing mean_value std_dev q1 q2 q3",
        [(4, 1, 4.25, math.sqrt(16.25), 1.75, 3, 5.5)],
    ),
    "missing_value_counts": (
        "column_name in ('marital', 'limit_bal', 'feature_0')",
        "column_name n_missing",
        [("feature_0", 1), ("limit_bal", 1), ("marital", 2)],
    ),
    "cross_entropy": (
        "true",
        "run_id n_rows mean_loss",
        [(1, 2, (100 + math.log(2)) / 2), (2, 2, math.log(2) / 2)],
    ),
    "search_leaderboard": ("true", "place run_id mean_f1", [(1, 2, 1), (2, 1, 1 / 3)]),
    "row_range_slice": ("true", "row_no score_id", [(2, 8), (3, 9)]),
    "running_batch_metrics": (
        "true",
        "batch_no n_batches running_loss running_accuracy",
        [(0, 1, 3, 50), (20, 3, 2, 75)],
    ),
}


@pytest.fixture(scope="module")
def tables(tiny, tmp_path_factory):
    """Write the example rows using each table's full schema, with nulls in unspecified columns."""
    data_dir = tmp_path_factory.mktemp("examples")
    for name, columns in TABLES.items():
        rows = [dict(zip(columns, row)) for row in zip(*columns.values(), strict=True)]
        write_part_file(
            data_dir,
            name,
            pa.Table.from_pylist(rows, pq.read_schema(f"{tiny}/{name}.parquet")),
        )
    return str(data_dir)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_matches_hand_computed_values(spark, tables, job):
    condition, columns, expected = EXAMPLES[job]
    rows = (
        discover_jobs()[job](spark, tables)
        .filter(condition)
        .selectExpr(*columns.split())
        .collect()
    )
    assert sorted(map(tuple, rows)) == [pytest.approx(row) for row in expected]
