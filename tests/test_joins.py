import pytest
from pyspark.sql.functions import spark_partition_id

from modelmill.operators import joins
from modelmill.operators.joins import lookup_join
from tests.support import assert_same_rows


@pytest.fixture
def sides(spark):
    left_df = spark.range(9_000).selectExpr(
        "id", "case id % 3 when 0 then 5 when 1 then id end as k"
    )
    return left_df, spark.range(4_000).selectExpr("id as k", "-id as found")


@pytest.mark.parametrize("table_bytes", [0, joins.BROADCAST_BYTES + 1])
def test_lookup_join_matches_left_join(sides, table_bytes, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 100)
    left_df, lookup_df = sides
    expected_df = left_df.join(lookup_df, "k", "left").select("id", "k", "found")
    assert_same_rows(
        lookup_join(left_df, lookup_df, ["k"], table_bytes).toArrow(),
        expected_df.toArrow(),
    )


def test_skewed_and_null_keys_are_spread_across_partitions(
    sides, monkeypatch, settings
):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 30)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = lookup_join(*sides, ["k"], joins.BROADCAST_BYTES + 1)
    partition_ids = (
        joined_df.select(spark_partition_id().alias("task"), "found").toPandas().task
    )
    assert partition_ids.value_counts().max() < 2_000
