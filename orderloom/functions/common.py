"""General-purpose column expressions."""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import ColumnOrName
from orderloom.schemas import TOTAL_TYPE


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_true_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null. Later conditions are not evaluated."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def all_true_names(**conditions: Column) -> Column:
    """Return an array of the names of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def total(quantity: ColumnOrName) -> Column:
    """Sum a quantity column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(quantity), F.lit(0)).cast(TOTAL_TYPE)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, ignoring daylight saving shifts."""
    return (end - start).cast("bigint")


def whole_second(moment: Column) -> Column:
    """Truncate a timestamp to second precision."""
    fraction = F.extract(F.lit("SECOND"), moment) % 1
    return moment - F.make_dt_interval(secs=fraction)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.date_sub(F.to_date(day), F.weekday(day))
