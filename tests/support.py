"""Test helpers for table I/O, result comparison and reference metric implementations."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def load(data_dir, table_name) -> pd.DataFrame:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pandas()


def write_part_file(data_dir, table_name, table, part_name="part"):
    """Write one Parquet part file to a table's directory."""
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    Path(data_dir, f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, Path(data_dir, f"{table_name}.parquet", f"{part_name}.parquet")
    )


def to_sorted_pandas(df, *sort_columns) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas and sort it by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def values(df, column, sort_column="id") -> list:
    return [row[column] for row in df.orderBy(sort_column).collect()]


def final_plan(df) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def counting_jobs(spark, counts: list):
    """Append the number of Spark jobs run inside the block to `counts`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))


def run_sql(statement, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for got, wanted in zip(actual.to_pylist(), expected.to_pylist()):
        assert _values_match(
            list(got.values()), list(wanted.values())
        ), f"{got} != {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-11)
    return got == wanted and type(got) is type(wanted)


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive_scores = scores[labels == 1, None]
    negative_scores = scores[labels == 0]
    return (
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    ).mean()


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def brute_force_neighbours(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each point's k nearest neighbours, breaking ties by lowest index."""
    indices, distances = [], []
    for query_index, point in enumerate(points):
        distance = np.sqrt(sum(np.square(points - point).T))
        order = np.argsort(distance, kind="stable")
        nearest = order[order != query_index][:k]
        indices.append(nearest)
        distances.append(distance[nearest])
    return np.array(indices), np.array(distances)


def assert_standard_normal(samples: np.ndarray):
    """Assert that the sample mean and variance are within five standard errors of 0 and 1."""
    assert abs(samples.mean()) < 5 / math.sqrt(samples.size)
    assert abs(samples.var() - 1) < 5 * math.sqrt(2 / samples.size)
