"""Check that every job with reference SQL returns exactly the same result as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from decantry.catalog import all_jobs, get_reference_sql
from tests.support import assert_same_table, get_data_dir, run_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, odd):
    """Run the selected comparisons in a thread pool, since each one uses only a single core."""
    datasets = {
        "given tables": (spark, get_data_dir("sf0.001")),
        "odd rows": (strained, odd),
    }

    def compare_to_reference(name: str, tables: str) -> None:
        (session, data_dir), job = datasets[tables], JOBS_WITH_SQL[name]
        assert_same_table(job(session, data_dir), run_reference_sql(job, data_dir))

    cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case.id: pool.submit(compare_to_reference, **case.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given tables", "odd rows"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[f"{name}-{tables}"].result()
