"""Scratch storage in the checkpoint directory shared by all executors."""

import tempfile
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.tables import CODEC, TableArea

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def temp_workspace(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary directory for intermediate tables that is deleted on exit."""
    return FileSystem(spark, get_checkpoint_dir(spark)).temporary_folder()


def get_output_area(spark: SparkSession, output_dir: str | None) -> TableArea:
    """Return the area at ``output_dir``, defaulting to a new path in the checkpoint directory."""
    return TableArea(spark, output_dir or make_unique_path(get_checkpoint_dir(spark)))


def materialise(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet under ``folder`` or the checkpoint directory, and read it back.

    Unlike caching, this survives executor loss and gives downstream queries column pruning and
    accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    path = make_unique_path(folder or get_checkpoint_dir(spark))
    frame.write.parquet(path, compression=CODEC)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint_result(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it stays readable after its temporary workspace is deleted.

    Spark manages the files. With ``spark.cleaner.referenceTracking.cleanCheckpoints`` enabled, it
    deletes them once the DataFrame is no longer referenced.
    """
    checkpoint_dir = get_checkpoint_dir(frame.sparkSession)
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


def make_unique_path(folder: str) -> str:
    """Generate a unique path under ``folder``."""
    return f"{folder}/tallyhouse-{uuid4().hex}"
