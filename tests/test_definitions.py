"""Verify that every job with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadline.catalog import JOBS
from leadline.definitions import get_definition_sql, definition_texts
from tests.comparison import assert_same_rows, run_sql

DEFINED_JOBS = [name for name in JOBS if name in definition_texts()]


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir):
    """Run the selected comparisons concurrently, since a single small job underutilizes Spark."""

    def compare(name: str) -> None:
        expected = run_sql(get_definition_sql(name), medium_dir)
        assert expected.num_rows > 0
        assert_same_rows(JOBS[name](spark, medium_dir), expected)

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
