"""Edge case tests for row-level column functions."""

from datetime import date, datetime
from decimal import Decimal
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom import Settings
from orderloom.functions import common, rules, text
from orderloom.schemas import QUANTITY_TYPE
from tests.support.rows import collect_rows
from tests.support.sync_model import demand


def apply_column_function(spark, function, data_type, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(function(F.col("value")).alias("result")))
    ]


CASES = {
    "fold": (
        text.fold,
        "string",
        {"BÉD  ": "béd", " Bed\t": " bed\t", "  ": "", None: None},
    ),
    "line_value": (
        text.line_value,
        "string",
        {"007": 7, " -7 ": -7, "999999999": 999999999}
        | dict.fromkeys(["7A", "+7", "7\n", "\t7", "7.0", "", "1000000000", "٧", None]),
    ),
    "order_status": (
        rules.order_status,
        "string",
        {"cancelled ": "CANCELLED", "Complete": "COMPLETE"}
        | dict.fromkeys(["Completed", " complete", "Open", None], "RELEASED"),
    ),
    "item_is_active": (
        rules.item_is_active,
        "string",
        {"true": True, "True ": True, "1": False, "yes": False, None: False},
    ),
    "is_successful": (
        rules.is_successful,
        "int",
        {200: True, 201: False, 404: False, None: False},
    ),
    "is_deletable": (
        rules.is_deletable,
        "int",
        {0: True, None: False, 1: False, -1: False},
    ),
    "is_updatable": (
        rules.is_updatable,
        "int",
        {0: True, None: True, 1: False, -1: False},
    ),
    "job_quantity": (
        rules.job_quantity,
        QUANTITY_TYPE,
        {
            Decimal("2.9"): 2,
            Decimal("-2.9"): -2,
            Decimal("0.9"): 0,
            Decimal("2147483647.9"): 2147483647,
            Decimal("-2147483648.9"): -2147483648,
            Decimal("2147483648"): None,
            None: None,
        },
    ),
    "week_start": (
        common.week_start,
        "timestamp_ntz",
        {
            datetime(2024, 12, 30): date(2024, 12, 30),
            datetime(2025, 1, 5, 23): date(2024, 12, 30),
        },
    ),
    # This timestamp falls in a daylight saving gap in the session time zone.
    "whole_second": (
        common.whole_second,
        "timestamp_ntz",
        {datetime(2024, 9, 8, 0, 30, 59, 999999): datetime(2024, 9, 8, 0, 30, 59)},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_edge_cases(spark, name):
    function, data_type, expected = CASES[name]
    assert apply_column_function(spark, function, data_type, expected) == list(
        expected.values()
    )


def test_picking_location_uses_configured_aliases(spark):
    def resolve_locations(aliases):
        config = Settings(warehouse_aliases=aliases)
        warehouses = ["a ", "B", "CPTM", None]
        return apply_column_function(
            spark, lambda col: rules.picking_location(col, config), "string", warehouses
        )

    assert resolve_locations((("A", "B"), ("B", "C"))) == ["B", "C", "CPTM", None]
    assert resolve_locations(()) == ["a ", "B", "CPTM", None]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(), min_size=30))
def test_percent_encoding(spark, texts):
    texts = [*texts, "a b/c", "%7E+*~", "".join(map(chr, range(128)))]
    expected = [quote(value, safe="") for value in texts]
    assert (
        apply_column_function(spark, text.percent_encode, "string", texts) == expected
    )


def decimals(limit, places):
    return st.decimals(-limit, limit, places=places) | st.decimals(
        -300, 300, places=places
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            decimals(10**15, 3), decimals(10**15, 3).filter(bool), decimals(10**13, 5)
        ),
        min_size=50,
    )
)
def test_demand_equals_exact_decimal_arithmetic(spark, cases):
    assert compute_demands(spark, cases) == [demand(*case) for case in cases]


def test_demand_rounds_twice_and_returns_null_on_overflow(spark):
    cases = [
        ("0.001", "201", "1"),
        ("1", "3", "2"),
        ("9999999999999999", "0.001", "99999"),
    ]
    actual = compute_demands(spark, [tuple(map(Decimal, case)) for case in cases])
    assert actual == [Decimal("0.00001"), Decimal("0.66667"), None]


def compute_demands(spark, cases):
    schema = f"quantity_required decimal(19,3), recipe_yield decimal(19,3), quantity {QUANTITY_TYPE}"
    demand_df = spark.createDataFrame(cases, schema).select(
        rules.component_demand("quantity")
    )
    return [row[0] for row in demand_df.collect()]
