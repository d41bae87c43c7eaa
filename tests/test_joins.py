"""Tests for null-aware anti joins and skew join handling."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup, semi_join, null_aware_anti_join
from orderloom.operators.responses import get_latest_per_key
from tests.support.rows import assert_same_rows, collect_rows, session_conf


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("Initial Plan")[0]


def get_skew_join_stage(plan):
    """Return the plan operators between a skew join and the next downstream shuffle."""
    downstream_plan, _ = plan.split("skew=true")
    return downstream_plan.split("Exchange")[-1]


def test_null_aware_anti_join_matches_sql_not_in(spark):
    values = [1, 2, None]
    subsets = [subset for size in range(4) for subset in combinations(values, size)]
    schema = "scope int, value int"
    right_rows = [
        (scope, value) for scope, subset in enumerate(subsets) for value in subset * 2
    ]
    right_df = spark.createDataFrame(right_rows, schema)
    left_df = spark.createDataFrame(
        [(i, v) for i in range(len(subsets)) for v in values], schema
    )
    not_in_df = spark.sql(
        "SELECT * FROM {rows} r"
        " WHERE value NOT IN (SELECT value FROM {listed} WHERE scope = r.scope)",
        rows=left_df,
        listed=right_df,
    )
    assert_same_rows(
        not_in_df,
        collect_rows(null_aware_anti_join(left_df, right_df, "scope", "value")),
    )


@pytest.fixture
def tiny_skew_limits(spark, as_on_a_cluster):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with session_conf(spark, skew_conf):
        yield


@pytest.fixture
def hot_rows(spark, tiny_skew_limits):
    """Return a skewed DataFrame in which half of the rows share one join key."""
    columns = (
        "if(id % 2 = 0, 7, id) AS key",
        "sha(string(id)) AS fetched_at",
        "id AS seq",
    )
    return spark.range(0, 60_000, 1, 8).selectExpr(*columns)


def test_lookup_on_aggregated_table_splits_skewed_partition(spark, hot_rows, capsys):
    lookup_df = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    joined_df = lookup(hot_rows, lookup_df, "key")
    aggregated_df = joined_df.groupBy("key").agg(F.max("fetched_at"), F.max("count"))
    assert "partial_max" in get_skew_join_stage(get_final_plan(aggregated_df, capsys))
    assert "skew=true" not in get_final_plan(
        hot_rows.join(lookup_df, "key", "left"), capsys
    )


def test_latest_per_key_limits_skew_join_output_before_shuffle(spark, hot_rows, capsys):
    matched_df = semi_join(hot_rows, spark.range(1000).toDF("key"), "key")
    assert "WindowGroupLimit" in get_skew_join_stage(
        get_final_plan(get_latest_per_key(matched_df, "key"), capsys)
    )
