"""The landing layer: raw copies of the source data, partitioned by date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.dates import date_literal
from taplake.functions.raw_json import element_texts
from taplake.functions.records import is_late_arrival, typed_fields
from taplake.operators.skew import replicate_rows
from taplake.operators.snapshots import (
    Calendar,
    distinct_dates,
    last_date,
    latest_rows,
    filter_by_date,
)
from taplake.plans.lake import Lake
from taplake.schema import BASELINE_DATE, RECORD_FIELDS
from taplake.session import PAGE_SCAN_SETTINGS, run_concurrently, session_defaults
from taplake.sources.api_logs import (
    METADATA_PAGE,
    compute_extract_progress,
    page_fetch_summary,
    prefilter_pages,
    plan_extracts,
)
from taplake.sources.scratch import materialize
from taplake.sources.snapshot_files import read_snapshot_files, write_snapshot_files
from taplake.sources.storage import read_stored, replace_partitions, replace_table
from taplake.sources.tables import read_table


def land_extracts(
    lake: Lake, extracts: DataFrame, pages: DataFrame, run_dates: Sequence[date]
) -> None:
    """Overwrite the given dates in the landing layer with each feed's latest complete extract per date.

    Each element is written as a JSON line, preserving its numbers and its null, missing and extra keys. The ``pulls``
    table records every attempt: its declared total, its first bad page, whether it landed, and the HTTP status of the
    failed request.
    """
    attempts = extracts.filter(F.col("run_date").isin(list(run_dates)))
    pages = prefilter_pages(attempts, pages)
    with session_defaults(lake.spark, PAGE_SCAN_SETTINGS):
        progress = materialize(
            compute_extract_progress(
                plan_extracts(attempts), pages, page_fetch_summary()
            ),
            "progress",
        )
        landed_extracts = latest_rows(
            progress.filter("complete"), ["feed_id", "run_date"], "extract_id"
        )
        run_concurrently(
            lake.spark,
            lambda: lake["pulls"].write_many(
                _build_extract_report(progress, landed_extracts, attempts, pages),
                run_dates,
            ),
            lambda: lake["landing_lines"].write_many(
                landing_lines(landed_extracts, pages), run_dates
            ),
        )


def _build_extract_report(
    progress: DataFrame,
    landed_extracts: DataFrame,
    extracts: DataFrame,
    pages: DataFrame,
) -> DataFrame:
    request_keys = ["extract_id", "page"]
    statuses = pages.select(*request_keys, "http_status").union(
        extracts.select("extract_id", F.lit(METADATA_PAGE), "http_status")
    )
    failed_page = F.when(F.col("declared_total").isNull(), METADATA_PAGE).otherwise(
        F.col("first_bad_page")
    )
    return (
        progress.withColumn("page", failed_page)
        .join(
            statuses.groupBy(*request_keys).agg(
                F.max("http_status").alias("http_status")
            ),
            request_keys,
            "left",
        )
        .join(
            landed_extracts.select("extract_id", F.lit(True).alias("landed")),
            "extract_id",
            "left",
        )
        .fillna({"landed": False})
        .select(
            "run_date",
            "feed_id",
            "extract_id",
            "declared_total",
            "first_bad_page",
            "landed",
            "http_status",
        )
    )


def landing_lines(landed_extracts: DataFrame, pages: DataFrame) -> DataFrame:
    """Build one JSON line per element of the complete extracts, using raw text as parsing would hide missing keys.

    A single shuffle of the page bodies deduplicates them, joins the required pages and distributes large extracts.
    """
    exploded_elements = F.posexplode(element_texts("body")).alias("index", "element")
    metadata_json = F.to_json(
        F.struct("feed_id", "extract_id", "page", (F.col("index") + 1).alias("ordinal"))
    )
    line = F.concat(
        F.lit("{"),
        F.btrim(metadata_json, F.lit("{}")),
        F.lit(',"record":'),
        "element",
        F.lit("}"),
    )
    request_keys = ["extract_id", "page"]
    required_pages = replicate_rows(
        landed_extracts.select("run_date", "feed_id", "extract_id", "page_count"),
        "page_count",
        "page",
    )
    return (
        pages.select(*request_keys, "body")
        .dropDuplicates(request_keys)
        .join(
            required_pages.withColumn("page", F.col("page").cast("int")), request_keys
        )
        .select("run_date", "feed_id", *request_keys, exploded_elements)
        .select("run_date", line.alias("value"))
    )


def api_to_landing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest every run date in the API logs in one pass and return the records cast to the record schema."""
    lake = Lake.at(spark, lake_dir)
    extracts = read_table(spark, data_dir, "api_extracts")
    land_extracts(
        lake,
        extracts,
        read_table(spark, data_dir, "api_pages"),
        distinct_dates(extracts, "run_date"),
    )
    landing = lake["landing"].read_all()
    return landing.select(
        "feed_id", "run_date", "extract_id", "page", "ordinal", *typed_fields("record")
    )


def json_snapshot_scan(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export the baseline and all landing snapshots as dated JSON array files, then read them back."""
    path = Lake.at(spark, lake_dir).path("landing/snapshot_files")
    columns = ["snapshot_date", "row_id", *RECORD_FIELDS]
    baseline = read_table(spark, data_dir, "baseline_records").withColumn(
        "snapshot_date", date_literal(BASELINE_DATE)
    )
    landing = read_table(spark, data_dir, "landing_records")
    write_snapshot_files(
        landing.select(*columns).union(baseline.select(*columns)), path
    )
    return read_snapshot_files(spark, path).drop("row_id")


def reload_day(landing: DataFrame, path: str, snapshot_date: date | None) -> None:
    """Overwrite a single date partition with all rows for that date, including late arrivals."""
    replace_partitions(
        filter_by_date(landing, snapshot_date),
        path,
        "snapshot_date",
        "json",
        rebalance=False,
    )


def landing_day_replace(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, reruns: int = 2
) -> DataFrame:
    """Load the on-time rows, reload the latest date to include its late arrivals, and summarize the stored data.

    Returns one row per date and feed. The reload is idempotent, so any ``reruns >= 1`` gives the same result.
    """
    path = Lake.at(spark, lake_dir).path("landing/typed_records")
    landing = read_table(spark, data_dir, "landing_records")
    replace_table(
        landing.filter(~is_late_arrival()),
        path,
        "snapshot_date",
        "json",
        rebalance=False,
    )
    latest_date = last_date(landing)
    for _ in range(reruns):
        reload_day(landing, path, latest_date)
    return (
        read_stored(spark, path, landing.schema, "json")
        .groupBy("snapshot_date", "feed_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("id").alias("distinct_ids"),
            F.max("row_id").alias("max_row_id"),
        )
    )


def previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, late record count and previous snapshot date for each feed and run date."""
    landing = read_table(spark, data_dir, "landing_records")
    daily_counts = landing.groupBy(
        "feed_id", F.col("snapshot_date").alias("run_date")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(is_late_arrival()).alias("late_records"),
    )
    prior_dates_window = (
        Window.partitionBy("feed_id")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_date = F.max(F.when(F.col("records") > 0, F.col("run_date"))).over(
        prior_dates_window
    )
    return (
        Calendar.of(landing)
        .fill(daily_counts, ["feed_id"], "run_date")
        .fillna(0, ["records", "late_records"])
        .withColumn("previous_date", previous_date)
        .withColumn("gap_days", F.datediff("run_date", "previous_date"))
    )
