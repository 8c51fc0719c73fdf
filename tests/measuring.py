"""Helpers for collecting a call's stage metrics and physical plans from Spark's status stores."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_rows_read(
    spark: SparkSession, action: Callable[..., object], *args: object
) -> int:
    """Run ``action(*args)`` and return the total number of rows read by file scans."""
    return sum(
        stage.inputRecords() for stage in _collect_stage_metrics(spark, action, *args)
    )


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[..., object], *args: object
) -> int:
    """Run ``action(*args)`` and return the total shuffle bytes written."""
    return sum(
        stage.shuffleWriteBytes()
        for stage in _collect_stage_metrics(spark, action, *args)
    )


def _collect_stage_metrics(
    spark: SparkSession, action: Callable[..., object], *args: object
) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Spark evicts skipped stages from the status store first, so their info may be missing.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def capture_physical_plans(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run ``action`` and return the descriptions of all physical plans it executed."""

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    spark.range(1).collect()
    baseline_id = iter_executions_newest_first().next().executionId()
    plans = []
    action()
    executions = iter_executions_newest_first()
    while (execution := executions.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())
    return "\n".join(plans)
