"""Change detection between two snapshots: row-level diffs, cell-level diffs and change counts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taplake.functions.dates import date_literal
from taplake.functions.records import record_digest
from taplake.operators import diff
from taplake.operators.snapshots import date_before, last_date, filter_by_date
from taplake.plans.lake import Lake
from taplake.plans.listings import build_snapshot
from taplake.schema import BASELINE_DATE
from taplake.sources.tables import read_table


def _read_baseline_and_latest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, date | None]:
    """Return the baseline rows, the landing rows for the latest snapshot date, and that date."""
    landing = read_table(spark, data_dir, "landing_records")
    latest_date = last_date(landing)
    return (
        read_table(spark, data_dir, "baseline_records"),
        filter_by_date(landing, latest_date),
        latest_date,
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brewery records inserted, updated or deleted between the two latest snapshots."""
    landing = read_table(spark, data_dir, "landing_records")
    latest_date = last_date(landing)
    old, new = (
        build_snapshot(filter_by_date(landing, day))
        for day in (date_before(landing, latest_date), latest_date)
    )
    return diff.snapshot_diff(old, new, ["id"])


def _compare_with_baseline(
    spark: SparkSession, data_dir: str, diff_fn: Callable[..., DataFrame]
) -> DataFrame:
    baseline, latest, _ = _read_baseline_and_latest(spark, data_dir)
    return diff_fn(build_snapshot(baseline), build_snapshot(latest), ["id"])


def diff_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breweries that are in the latest snapshot but not in the baseline."""
    return _compare_with_baseline(spark, data_dir, diff.inserted_rows)


def diff_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline breweries missing from the latest snapshot, with their baseline values."""
    return _compare_with_baseline(spark, data_dir, diff.deleted_rows)


def diff_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breweries present in both the baseline and the latest snapshot, with their latest values."""
    return _compare_with_baseline(spark, data_dir, diff.surviving_rows)


def diff_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breweries whose latest record differs from the baseline, with their latest values."""
    return _compare_with_baseline(spark, data_dir, diff.updated_rows)


def diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field that differs between the baseline and the latest snapshot."""
    return _compare_with_baseline(spark, data_dir, diff.changed_cells)


def change_notice(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the latest snapshot's insert, update and delete counts relative to the baseline."""
    baseline, latest, run_date = _read_baseline_and_latest(spark, data_dir)
    old, new = (
        build_snapshot(df, values=[record_digest().alias("digest")])
        for df in (baseline, latest)
    )
    notices = Lake.at(spark, lake_dir)["change_notices"]
    version = run_date or BASELINE_DATE
    notices.write(diff.change_summary(diff.snapshot_diff(old, new, ["id"])), version)
    return notices.read(version).select(date_literal(run_date).alias("run_date"), "*")
