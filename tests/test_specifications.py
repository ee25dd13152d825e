"""Every job with a SQL specification matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sparkmart.jobs import discover_jobs
from sparkmart.scratch import new_scratch_dir
from sparkmart.session import session_defaults
from sparkmart.specifications import list_specifications
from tests.comparison import assert_matches_specification
from tests.frames import NO_COALESCE_SETTINGS

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_specifications()
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield a comparison future per selected job on one dataset. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )

    def check_job(name: str) -> None:
        job_kwargs = (
            {"archive": new_scratch_dir(spark, "archive")}
            if name == "ingest_outcomes"
            else {}
        )
        assert_matches_specification(
            JOBS[name](spark, data_dir, **job_kwargs), data_dir, name
        )

    # AQE would coalesce the edge-case tables' shuffles into one partition, hiding bugs at partition boundaries.
    settings = NO_COALESCE_SETTINGS if request.param == "awkward_dir" else {}
    with session_defaults(spark, settings), ThreadPoolExecutor(4) as pool:
        yield {
            case["job"]: pool.submit(check_job, case["job"])
            for case in cases
            if case["comparisons"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_specification(comparisons, job):
    comparisons[job].result()
