"""Helpers for running small Spark jobs concurrently, since a single job leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def run_in_parallel(func, cases):
    """Run ``func(case)`` concurrently for all cases and return the completed futures by case."""
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_selected_cases(request, test_func, check):
    """Run ``check(name)`` for each selected case of a test and return the completed futures."""
    cases = (item for item in request.session.items if item.function is test_func)
    return run_in_parallel(
        check, sorted({case.callspec.params["name"] for case in cases})
    )
