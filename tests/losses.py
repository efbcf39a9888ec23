"""Fault injection helpers that simulate shuffle output loss from executor failure in a local session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession


def session_with_pending_tasks(spark: SparkSession) -> SparkSession:
    """Return a session with more shuffle partitions than cores, so a failure affects both running and pending tasks."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 3
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Mark the only worker as lost whenever a Spark job starts a shuffle read, at most once per job.

    Skip the test as inconclusive if every failure was injected too late to trigger a stage retry.
    """
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    stop_event, affected_jobs = Event(), {}

    def inject_failures() -> None:
        while not stop_event.wait(0.002):
            active_jobs = tracker.getActiveJobsIds()
            if affected_jobs.keys().isdisjoint(active_jobs):
                stages_by_job = {
                    job: list(tracker.getJobInfo(job).stageIds) for job in active_jobs
                }
                if any(len(stages) > 1 for stages in stages_by_job.values()):
                    scheduler.workerRemoved("worker", host, "lost for a test")
                    affected_jobs.update(stages_by_job)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stages = (
        tracker.getStageInfo(stage)
        for stages in affected_jobs.values()
        for stage in stages
    )
    if not any(stage and stage.currentAttemptId for stage in stages):
        pytest.skip("No stage had to run again")
