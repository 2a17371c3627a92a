"""Helpers for collecting a job's shuffle write metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_max_shuffle_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the maximum number of shuffle records written by any stage."""
    return max(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, job)
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total shuffle bytes written across all stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, job)
    )


def _collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    job()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    # Spark may already have evicted skipped stages from the status store.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
