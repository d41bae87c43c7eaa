"""Joins and keyed table updates that stay parallel under heavy key skew.

No broadcast hints are used. Spark broadcasts a side that is below its size threshold, and
otherwise shuffles and splits the skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JoinKeys = str | Sequence[str]

_PARTITION_COUNT_UPPER_BOUND = 10_000_000
# Maximum output rows per input row before a join key is salted across more tasks.
_FAN_OUT_THRESHOLD = 32


def _as_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def clear_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from Spark's planner without moving any rows."""
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join rows, whose keys may be skewed, to a table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A table just grouped by the join key would skip its shuffle and prevent the split,
    so its partitioning is cleared first.
    """
    return rows.join(clear_partitioning(table), _as_list(on), how)


def fan_out_join(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Perform a many-to-many inner join, salting keys with a high fan-out.

    AQE detects skew from a task's input bytes, not its output rows, so a key with many rows in
    ``table`` is salted in proportion to its row count.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_salts = F.least(
        F.ceil(F.count("*") / _FAN_OUT_THRESHOLD), F.lit(num_partitions)
    ).alias("_salts")
    hot_keys = table.groupBy(on).agg(required_salts).filter("_salts > 1")
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = lookup(rows, hot_keys, on).withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), num_salts)
    )
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = (
        lookup(table, hot_keys, on).withColumn("_salt", salt_values).drop("_salts")
    )
    return lookup(salted, replicated, [on, "_salt"], "inner").drop("_salt", "_salts")


def semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in ``other``. Either side may be skewed."""
    return lookup(rows, other.select(_as_list(on)).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Either side may be skewed."""
    return lookup(rows, other.select(_as_list(on)).distinct(), on, "left_anti")


def anti_join_history(
    batch: DataFrame, history: DataFrame | None, on: JoinKeys
) -> DataFrame:
    """Return the batch rows whose key is not in a much larger history. The batch is read twice.

    The history is first filtered to the batch's keys, which avoids shuffling it for a small batch.
    """
    if history is None:
        return batch
    return anti_join(batch, semi_join(history, batch, on), on)


def flag_key_exists(
    rows: DataFrame, other: DataFrame, on: JoinKeys, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether the row's key exists in ``other``."""
    keys = other.select(_as_list(on)).distinct().withColumn(output_col, F.lit(True))
    return lookup(rows, keys, on).withColumn(output_col, F.isnotnull(output_col))


def null_aware_anti_join(
    rows: DataFrame, other: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the rows whose value is ``NOT IN`` the values of the same group in ``other``.

    As in SQL, a null is unknown and could equal any value. A row is kept if its group is absent
    from ``other``, or if its value has no match and neither it nor any of the group's values in
    ``other`` is null. Uses two equi-joins instead of comparing all pairs within a group.
    """
    null_flags = other.groupBy(group_col).agg(
        F.bool_or(F.isnull(value_col)).alias("_lists_null")
    )
    unmatched = lookup(
        anti_join(rows, other, [group_col, value_col]), null_flags, group_col
    )
    not_in_condition = (
        f"_lists_null IS NULL OR (NOT _lists_null AND {value_col} IS NOT NULL)"
    )
    return unmatched.filter(not_in_condition).drop("_lists_null")


def update_where(
    rows: DataFrame, condition: Column, values: dict[str, Column]
) -> DataFrame:
    """Update the rows that meet ``condition``, evaluating all values against the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_matching(
    table: DataFrame, incoming: DataFrame, on: str, values: dict[str, Column]
) -> DataFrame:
    """Return the full table, updating each matched row with ``values`` from its incoming row."""
    new_values = F.struct(*(value.alias(name) for name, value in values.items())).alias(
        "_new"
    )
    joined = lookup(table, incoming.select(on, new_values), on)
    assignments = {name: F.col(f"_new.{name}") for name in values}
    return update_where(joined, F.isnotnull("_new"), assignments).select(table.columns)


def replace_rows(
    table: DataFrame | None, rows: DataFrame, on: str, keys: DataFrame | None = None
) -> DataFrame:
    """Delete the table rows matching ``keys`` (default: the keys of ``rows``) and insert ``rows``.

    The keys should be distinct. Pass ``None`` for a table that does not exist yet.
    """
    if table is None:
        return rows
    replaced_keys = (rows if keys is None else keys).select(on)
    return (
        lookup(table, replaced_keys, on, "left_anti")
        .select(table.columns)
        .unionByName(rows)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
