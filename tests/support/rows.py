"""Helpers for reading Spark and Parquet rows as dictionaries and comparing them."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from orderloom.resources import RESOURCES
from orderloom.schemas import TABLE_SCHEMAS

INPUT_TABLES = [*TABLE_SCHEMAS, *(resource.table for resource in RESOURCES)]


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Return the selected columns as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def group_rows(rows, key):
    """Group rows by a column name or key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def assert_same_rows(df, expected, ignore=()):
    """Assert that rows match as multisets on all DataFrame columns not in ``ignore``."""
    columns = [name for name in df.columns if name not in ignore]
    actual_counts, expected_counts = (
        Counter(tuple(row[name] for name in columns) for row in rows)
        for rows in (collect_rows(df), expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{columns}\nextra {extra[:4]}\nmissing {missing[:4]}"


def assert_equals_sql(df, data_dir, query):
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    types = {field.name: field.type for field in df.limit(0).toArrow().schema}
    assert types == {field.name: field.type for field in expected.schema}
    assert_same_rows(df, expected.to_pylist())


@contextmanager
def written_frames():
    """Yield a list that records every DataFrame written in the block."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_and_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_and_init):
        yield written_dfs


@contextmanager
def session_conf(spark, conf):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
