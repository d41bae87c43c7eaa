"""Check that jobs match their reference SQL in column names, types and rows."""

from functools import partial

import pytest

from orderloom import plain_sql
from orderloom.cli import jobs
from tests.support.parallel import run_selected_cases
from tests.support.plans import UNSCALABLE_OPERATORS, explained
from tests.support.rows import assert_equals_sql

JOBS = {name: job for name, job in jobs().items() if plain_sql.has_job_sql(name)}


def compare(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    result_df.explain()
    assert_equals_sql(result_df, data_dir, plain_sql.load_job_sql(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    with explained() as plans:
        compare_job = partial(compare, spark, data_dir)
        results = run_selected_cases(request, test_job_equals_its_sql, compare_job)
    return results, plans.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_job_equals_its_sql(comparisons, name):
    results, _ = comparisons
    results[name].result()


def test_query_plans_have_no_unscalable_operators(comparisons):
    _, plans = comparisons
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "assign_document_ids",
        "fetch_retry_episodes",
        "item_history",
        "job_demand_at_creation",
        "order_revision_diffs",
        "outstanding_component_picks",
        "stream_job_confirmations",
        "sync_items",
    ],
)
def test_ordered_job_matches_reference_sql_with_chunked_keys(spark, odd_dir, name):
    compare(spark, odd_dir, name)
