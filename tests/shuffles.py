"""Measure the rows shuffled by Spark jobs with automatic broadcast joins disabled."""

from collections.abc import Iterator
from contextlib import contextmanager

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def counting_shuffles(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each stage's shuffle write record count."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    counts = []

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    try:
        yield counts
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early, so their info may be missing.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    counts += [
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_stage_ids
    ]
