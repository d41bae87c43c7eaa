"""Deduplicate and select ERP responses without parsing their bodies.

A response is identified by ``seq``; rows with the same ``seq`` are duplicates. Responses are
ordered by ``fetched_at``, then ``seq``. ``call_key`` is the normalized request key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.rules import route
from orderloom.functions.text import ColumnOrName, fold
from orderloom.operators.joins import semi_join, clear_partitioning

RESPONSE_ORDER = ("fetched_at", "seq")


def with_call_key(df: DataFrame) -> DataFrame:
    """Add ``call_key`` to requests or responses."""
    return df.withColumn("call_key", fold("request_key"))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``seq``. Each task drops its local duplicates before the shuffle."""
    return responses.dropDuplicates(["seq"])


def get_first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark applies the limit of one row per key in every task before the shuffle, so a hot key
    shuffles one row per task instead of its full history. Without ``clear_partitioning``, Spark
    would skip that step after a join on the key, even if the join is later split for skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        clear_partitioning(df)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_latest_per_key(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return the latest row for each key."""
    return get_first_per_key(df, keys, [F.desc(name) for name in RESPONSE_ORDER])


def latest_value(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Aggregate to the latest response's ``value``, optionally filtered by ``condition``."""
    position = F.struct(*RESPONSE_ORDER)
    return F.max_by(
        value, position if condition is None else F.when(condition, position)
    )


def select_response_positions(df: DataFrame, key: str) -> DataFrame:
    """Select only the key and the response ordering columns."""
    return df.select(key, *RESPONSE_ORDER)


def get_latest_unapplied(
    df: DataFrame, applied: DataFrame | None, key: str
) -> DataFrame:
    """Return the latest row for each key, unless ``applied`` has the same or a later position.

    ``df`` is read twice so that only the applied positions for its keys are shuffled.
    """
    if applied is None:
        return get_latest_per_key(df, key)
    positions = select_response_positions(semi_join(applied, df, key), key).withColumn(
        "_applied", F.lit(True)
    )
    order_by = [F.desc(name) for name in (*RESPONSE_ORDER, "_applied")]
    latest = get_first_per_key(
        df.unionByName(positions, allowMissingColumns=True), [key], order_by
    )
    return latest.filter("_applied IS NULL").drop("_applied")


def flag_current_responses(successful: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for the latest successful response for each key."""
    current = successful.groupBy("call_key").agg(latest_value("seq").alias("seq"))
    flags = current.select("seq", F.lit(True).alias("is_current"))
    return successful.join(flags, "seq", "left").fillna(False, "is_current")


def join_latest_responses(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each ``call_key`` to its latest response, adding an ``attempts`` count and ``route``.

    The route is ``ok`` if that response succeeded, and ``failed`` if it failed or is missing.
    """
    attempts = responses.groupBy("call_key").agg(
        F.count_distinct("seq").alias("attempts")
    )
    latest = get_latest_per_key(responses, "call_key").select(
        "call_key", "seq", "http_status", "body"
    )
    joined = keys.join(latest, "call_key", "left").join(attempts, "call_key", "left")
    return joined.fillna(0, "attempts").withColumn("route", route())
