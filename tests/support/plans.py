"""Helpers for capturing the query plans of DataFrames that jobs write."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "GlobalLimit",
)


@contextmanager
def explained():
    """Yield a buffer that captures the plan of every DataFrame written or explained in the block."""
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    plans = StringIO()
    with patch.object(DataFrameWriter, "__init__", explain_and_init), redirect_stdout(
        plans
    ):
        yield plans
