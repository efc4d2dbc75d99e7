"""Helpers for collecting Spark job and stage metrics in tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    jobs: int = 0
    records_read: int = 0
    fewest_tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics for jobs run in the block, populated on exit. No other jobs may run concurrently."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    scheduler = jvm_context.dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, scheduler.numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_attempts = [
        jvm_context.statusStore().lastStageAttempt(s)
        for s in stage_ids
        if tracker.getStageInfo(s)
    ]
    metrics.jobs = len(job_ids)
    metrics.records_read = sum(stage.inputRecords() for stage in stage_attempts)
    metrics.fewest_tasks = min(stage.numTasks() for stage in stage_attempts)
