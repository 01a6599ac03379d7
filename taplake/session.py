"""Helpers for creating and configuring Spark sessions and running concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# The settings below do not affect results: every job also runs in an externally created session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Daily runs and micro-batches repeat the same wide plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Page bodies are about 20 kB each, so the default batch size of 4,096 uses hundreds of megabytes per task.
PAGE_SCAN_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "512"}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the sketches for all countries and days in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    **PAGE_SCAN_SETTINGS,
}


def build_session(
    app_name: str = "taplake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for the lake. ``settings`` and ``spark-submit`` options override ``SQL_DEFAULTS``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in _get_unset_settings(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply ``session_settings`` only for keys that are not already set on the session."""
    return session_settings(spark, _get_unset_settings(spark, values))


def with_isolated_defaults(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Rebind the DataFrame to a copy of its session with extra defaults, so other threads are unaffected."""
    new_session = df.sparkSession.newSession()
    for key, value in {
        **values,
        **df.sparkSession.conf.getAll,
    }.items() - new_session.conf.getAll.items():
        # Settings that cannot be set per session are application-level, so both sessions already share them.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return (
        new_session.range(0)
        .filter("false")
        .drop("id")
        .unionByName(df, allowMissingColumns=True)
    )


def _get_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
