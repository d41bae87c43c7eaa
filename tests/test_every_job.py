"""Check that jobs run on empty tables and their physical plans have no unscalable operators."""

import inspect

import pytest

from orderloom.cli import jobs
from tests.support.parallel import run_selected_cases
from tests.support.plans import UNSCALABLE_OPERATORS, explained
from tests.support.world import World

EMPTY_INPUT_ROW_COUNTS = {
    "build_erp_requests": 1,
    "publish_snapshot": 3,
    "resume_stopped_sync": 4,
}


def needs_only_an_input_folder(job):
    parameters = list(inspect.signature(job).parameters.values())
    return all(parameter.default is not parameter.empty for parameter in parameters[2:])


JOBS = {name: job for name, job in jobs().items() if needs_only_an_input_folder(job)}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Return each job's result rows and the query plans of all written and returned DataFrames."""
    empty_dir = World().write(tmp_path_factory.mktemp("empty"))

    def run_job(name):
        result_df = JOBS[name](spark, empty_dir)
        result_df.explain()
        return result_df.collect()

    with explained() as plans:
        results = run_selected_cases(request, test_job_runs_on_empty_tables, run_job)
    return results, plans.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(runs, name):
    results, _ = runs
    assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("operator", UNSCALABLE_OPERATORS)
def test_plans_have_no_unscalable_operators(runs, operator):
    _, plans = runs
    assert "Physical Plan" in plans
    assert [line for line in plans.splitlines() if operator in line] == []
