"""Track changes in each key's payloads across consecutive responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import is_distinct_from
from orderloom.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    RemainingSum,
    RunningSum,
    scan,
)
from orderloom.operators.responses import RESPONSE_ORDER


def build_validity_periods(
    versions: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 periods: one row per run of a key's responses with equal ``tracked_cols``.

    Each row also has a 1-based ``period_no``, ``valid_from``, ``valid_to`` (null for the current
    period), a count of ``responses``, and the ``previous`` period's values as a struct.
    """
    values = F.struct(*tracked_cols)
    with_previous = scan(
        versions.select(key, *RESPONSE_ORDER, *tracked_cols),
        [key],
        RESPONSE_ORDER,
        previous=PreviousNonNull(values),
        remaining=RemainingSum(F.lit(1)),
    )
    period_starts = scan(
        with_previous.filter(is_distinct_from(values, "previous")),
        [key],
        RESPONSE_ORDER,
        period_no=RunningSum(F.lit(1)),
        following=NextNonNull(F.struct("fetched_at", "remaining")),
    )
    return period_starts.select(
        key,
        F.col("period_no").cast("int").alias("period_no"),
        *tracked_cols,
        F.col("fetched_at").alias("valid_from"),
        F.col("following.fetched_at").alias("valid_to"),
        (F.col("remaining") - F.coalesce("following.remaining", F.lit(0))).alias(
            "responses"
        ),
        "previous",
    )


def get_revised_lines(versions: DataFrame, *fields: str) -> DataFrame:
    """Return the old and new lines of each payload that differs from its key's previous one.

    Payloads are compared on ``lines`` and ``fields``; unchanged ones are dropped before being
    exploded. Each row has the later response's columns, the ``previous`` one's ``seq`` and
    ``fields`` as a struct, and one ``line`` with its ``pos`` and an ``is_new`` flag.
    """
    compared_cols = (*fields, "lines")
    with_previous = scan(
        versions.select("call_key", *RESPONSE_ORDER, *compared_cols),
        ["call_key"],
        RESPONSE_ORDER,
        previous=PreviousNonNull(F.struct("seq", *compared_cols)),
    )
    revised = with_previous.filter(
        is_distinct_from(F.struct(*compared_cols), F.col("previous").dropFields("seq"))
    )
    return revised.select(
        "call_key",
        *RESPONSE_ORDER,
        *fields,
        F.col("previous").dropFields("lines").alias("previous"),
        F.inline(
            F.concat(_tag_lines("previous.lines", False), _tag_lines("lines", True))
        ),
    )


def _tag_lines(lines_col: str, is_new: bool) -> Column:
    is_new_flag = F.lit(is_new).alias("is_new")
    return F.transform(
        lines_col,
        lambda line, pos: F.struct(is_new_flag, pos.alias("pos"), line.alias("line")),
    )


def change_type(old_col: str, new_col: str) -> Column:
    """Return ``added`` if the old value is null, ``removed`` if the new one is, else ``changed``."""
    return (
        F.when(F.isnull(old_col), "added")
        .when(F.isnull(new_col), "removed")
        .otherwise("changed")
    )
