"""Tests that every job with a reference SQL query matches DuckDB on both typical and edge-case data."""

import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tabspark.cli import find_jobs
from tests.helpers import assert_matches_sql, get_physical_plan

JOBS = find_jobs()


def sql_of(name):
    module = f"{JOBS[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently because a small job leaves most cores idle."""
    data_dirs = {"ordinary": small_dir, "awkward": awkward_dir}

    def compare(name, tables):
        result_df = JOBS[name](spark, data_dirs[tables])
        assert_matches_sql(result_df, data_dirs[tables], sql_of(name))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", list(filter(sql_of, JOBS)))
def test_job_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
