"""Helpers for collecting Spark stage metrics in tests."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the total input row count across its stages."""
    return sum(stage.inputRecords() for stage in _run_and_collect_stages(spark, job))


def count_shuffle_write_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the total shuffle write row count across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_collect_stages(spark, job)
    )


def count_max_shuffle_tasks(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the maximum task count of any stage that reads shuffle data."""
    return max(
        stage.numTasks()
        for stage in _run_and_collect_stages(spark, job)
        if stage.shuffleReadRecords()
    )


def _run_and_collect_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(group_id)
    stage_ids = {
        stage_id
        for job_info in map(tracker.getJobInfo, job_ids)
        for stage_id in job_info.stageIds
    }
    # Long sessions evict skipped stages first, regardless of age. All completed stages must still be present.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    n_completed = sum(stage.status().name() == "COMPLETE" for stage in stages)
    assert n_completed == sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return stages
