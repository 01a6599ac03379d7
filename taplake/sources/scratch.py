"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from taplake.sources.filesystem import FileSystem


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the application exits."""
    return f"{_get_temporary_folder(spark, _get_checkpoint_dir(spark).rstrip('/'))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage, lets multiple consumers reuse one computation, and gives the optimizer
    size statistics, so the result is broadcast only when it is actually small.
    """
    spark = df.sparkSession
    path = temporary_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=8)
def _get_temporary_folder(spark: SparkSession, shared_folder: str) -> str:
    return FileSystem(spark, shared_folder).temporary_folder(shared_folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    local_temp_dir = tempfile.mkdtemp(prefix="taplake-")
    atexit.register(shutil.rmtree, local_temp_dir, ignore_errors=True)
    sc.setCheckpointDir(local_temp_dir)
    return sc.getCheckpointDir()
