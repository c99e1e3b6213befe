"""Collect Spark execution metrics that are not visible in a job's output."""

from uuid import uuid4


def count_shuffled_rows(spark, action) -> int:
    """Return the total shuffle records written by the Spark jobs that `action` starts from this thread."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Ignore stages no longer in the status store; Spark evicts skipped stages first.
    retained_stages = filter(tracker.getStageInfo, stages)
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in retained_stages
    )
