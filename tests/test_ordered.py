"""Test that chunked scans match window functions, even when a skewed key spans most chunks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import ordered
from orderloom.operators.ids import IdAllocator, get_max_id
from tests.support.rows import assert_same_rows, collect_rows, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Return a DataFrame where one key has two thirds of the rows and a column has all-null chunks."""
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 50, 25) AS key",
        "nullif(pmod(hash(id), 40), 0) AS time",
        "id",
        "pmod(hash(id, 1), 9) - 3 AS amount",
        "if(id % 1100 = 1 OR id % 21 = 0, pmod(hash(id, 2), 1000), NULL) AS sparse",
    )


def test_scans_match_window_functions(rows):
    amount, sparse = F.col("amount"), F.col("sparse")
    scanned_df = ordered.scan(
        rows,
        ["key"],
        ["time", "id"],
        so_far=ordered.RunningSum(amount),
        to_come=ordered.RemainingSum(amount),
        before=ordered.PreviousNonNull(sparse),
        after=ordered.NextNonNull(sparse),
        record=ordered.PrecedingMax(sparse),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    expected_df = rows.withColumns(
        {
            "so_far": F.sum(amount).over(window),
            "to_come": F.sum(amount).over(window.rowsBetween(0, end)),
            "before": F.last(sparse, True).over(window.rowsBetween(start, -1)),
            "after": F.first(sparse, True).over(window.rowsBetween(1, end)),
            "record": F.max(sparse).over(window.rowsBetween(start, -1)),
        }
    )
    assert_same_rows(scanned_df, collect_rows(expected_df))


def test_skewed_key_is_split_into_balanced_chunks(spark, rows):
    scanned_df = ordered.scan(
        rows, ["key"], ["time", "id"], place=ordered.RunningSum(F.lit(1))
    )
    sizes = [spark.read.parquet(chunk).count() for chunk in scanned_df.inputFiles()]
    assert len(sizes) == 8 and max(sizes) < 600


@pytest.mark.parametrize("partitions", [1, 5])
def test_new_ids_are_consecutive_and_in_code_point_order(spark, partitions):
    keys = sorted(f"{letter}{number}" for letter in " aZé～🛏" for number in range(100))
    rows = [(7, "stored"), *((None, key) for key in reversed(keys))]
    df = spark.createDataFrame(rows, "id bigint, key string").repartition(partitions)
    with_ids_df = IdAllocator(40).assign(df, "id", ["key"])
    assert values(with_ids_df, "id", "key") == [(7, "stored"), *enumerate(keys, 41)]


def test_empty_input(spark, rows):
    empty_df = rows.filter("id < 0")
    assert ordered.scan(
        empty_df, ["key"], ["id"], last=ordered.PreviousNonNull(F.col("id"))
    ).isEmpty()
    assert IdAllocator(0).assign(empty_df, "id", ["key"]).isEmpty()
    assert get_max_id(empty_df.select("id")) == 0
