"""Test that jobs return the same rows when shuffle output is lost mid-stage and recomputed."""

import pytest

from plantseries.llm import jobs
from tests.losses import losing_shuffles, session_with_pending_tasks
from tests.support import collect_sorted_tuples

SHUFFLE_JOBS = [job for job in jobs.JOBS if job is not jobs.encode_and_decode]


@pytest.mark.parametrize("job", SHUFFLE_JOBS, ids=lambda job: job.__name__)
def test_job_recovers_from_lost_shuffle_output(spark, sample_dir, job):
    expected = collect_sorted_tuples(job(spark, sample_dir))
    with losing_shuffles(spark):
        assert (
            collect_sorted_tuples(job(session_with_pending_tasks(spark), sample_dir))
            == expected
        )
