"""Bronze layer: one row per brewery ever ingested, with removed breweries soft-deleted (status ``deleted``).

Countries are cleaned after change detection, so a change to a country's leading space counts as an update.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.dates import date_literal
from taplake.functions.records import (
    clean_country,
    id_digest,
    is_active,
    short_record_digest,
)
from taplake.operators.diff import (
    CHANGE_TYPES,
    change_counts,
    change_summary,
    merge_snapshot,
)
from taplake.operators.history import track_changes
from taplake.operators.sieve import with_labels
from taplake.operators.snapshots import (
    Calendar,
    distinct_dates,
    last_date,
    filter_by_date,
)
from taplake.plans.lake import UNDATED, Lake
from taplake.plans.listings import (
    mark_superseded,
    filter_by_feed_dates,
    build_snapshot,
    build_snapshots_by_id,
)
from taplake.schema import BASELINE_DATE, FEED_KEY, RECORD_FIELDS, VALUE_FIELDS
from taplake.session import run_concurrently
from taplake.sources.scratch import materialize
from taplake.sources.storage import replace_table
from taplake.sources.tables import read_table

BRONZE_COLUMNS = (*RECORD_FIELDS, "status")


def merge_with_baseline(
    lake: Lake, baseline: DataFrame, landing: DataFrame, run_date: date
) -> None:
    """Build bronze for ``run_date`` by merging the baseline with that date's landing rows from all feeds.

    Also writes the date's change counts and the rows dropped for a null or duplicate id.
    """
    old, new, resolved = _merge_digests(baseline, filter_by_date(landing, run_date))

    def write_bronze() -> None:
        merged = merge_snapshot(
            build_snapshot(old), build_snapshot(new), ["id"]
        ).unionByName(resolved)
        lake["bronze"].write(merged.withColumn("country", clean_country()), run_date)
        lake["change_notices"].write(
            change_summary(lake["bronze"].read(run_date)), run_date
        )

    run_concurrently(
        lake.spark,
        write_bronze,
        partial(_report_dropped_rows, lake, old, new, run_date),
    )


def _merge_digests(
    baseline: DataFrame, landed: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Detect changes by comparing digests, then label the records, to avoid shuffling full rows.

    Returns the baseline rows and the landing rows that still need a full merge (mostly duplicate ids, plus null ids),
    followed by the merged rows for all other ids.
    """
    inputs = [
        df.select("row_id", *RECORD_FIELDS, id_digest().alias("id_digest"))
        for df in (baseline, landed)
    ]
    agg_exprs = F.max(short_record_digest()).alias("digest"), F.count("*").alias(
        "copies"
    )
    old, new = (
        df.filter(F.col("id").isNotNull()).groupBy("id_digest").agg(*agg_exprs)
        for df in inputs
    )
    merged = merge_snapshot(
        old.withColumn("old_copies", F.col("copies")),
        new,
        ["id_digest"],
        carry=["old_copies"],
    )
    outcome = F.when(F.greatest("copies", "old_copies") > 1, "repeated").otherwise(
        F.col("change_type")
    )
    outcomes = [*CHANGE_TYPES, "unchanged", "repeated"]
    old, new = with_labels(
        inputs, merged.withColumn("label", outcome), "id_digest", outcomes
    )

    label = F.col("label")
    needs_full_merge = F.coalesce(label, F.lit("repeated")) == "repeated"
    status = F.when(label.isin("updated", "deleted"), label).otherwise("ok")
    resolved = new.filter(~needs_full_merge).union(old.filter(label == "deleted"))
    resolved = resolved.select(
        *RECORD_FIELDS, status.alias("status"), label.alias("change_type")
    )
    return old.filter(needs_full_merge), new.filter(needs_full_merge), resolved


def _report_dropped_rows(
    lake: Lake, baseline: DataFrame, landed: DataFrame, run_date: date
) -> None:
    combined = baseline.select(F.lit("baseline").alias("side"), "row_id", "id").union(
        landed.select(F.lit("landing"), "row_id", "id")
    )
    reason = F.when(F.col("id").isNull(), "null_id").when(
        F.col("superseded"), "repeated_id"
    )
    flagged = mark_superseded(combined, ["side"]).select(
        *combined.columns, reason.alias("reason")
    )
    lake["dropped_rows"].write(flagged.dropna(subset="reason"), run_date)


def landing_to_bronze(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the latest landing snapshot with the baseline and return the stored bronze table."""
    lake = Lake.at(spark, lake_dir)
    landing = read_table(spark, data_dir, "landing_records")
    run_date = last_date(landing) or BASELINE_DATE
    merge_with_baseline(
        lake, read_table(spark, data_dir, "baseline_records"), landing, run_date
    )
    return lake["bronze"].read(run_date).select(*BRONZE_COLUMNS)


def landing_to_bronze_previous_day(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge each feed's latest snapshot with its own previous one, so a missed day causes no data loss."""
    lake = Lake.at(spark, lake_dir)
    landing = read_table(spark, data_dir, "landing_records")
    dates_desc = F.sort_array(F.collect_set("snapshot_date"), asc=False)
    feed_dates = landing.groupBy("feed_id").agg(
        F.get(dates_desc, 0).alias("run_date"),
        F.get(dates_desc, 1).alias("previous_date"),
    )
    feed_dates, date_cols = materialize(feed_dates, "feed-dates"), (
        "previous_date",
        "run_date",
    )
    old, new = (
        build_snapshot(
            filter_by_feed_dates(landing, feed_dates, date_col),
            ["feed_id"],
            [*VALUE_FIELDS, *date_cols],
        )
        for date_col in date_cols
    )
    merged = merge_snapshot(old, new, FEED_KEY)
    bronze = replace_table(
        merged.withColumn("country", clean_country()), lake.path("bronze/by_feed")
    )
    replace_table(
        bronze.groupBy(*feed_dates.columns).agg(*change_counts()),
        lake.path("reports/changes_by_feed"),
    )
    return bronze.select(*feed_dates.columns, *BRONZE_COLUMNS)


def upsert_snapshot(lake: Lake, landing: DataFrame, run_date: date) -> None:
    """Upsert the landing rows for ``run_date`` into the current bronze table, writing that date's version.

    Existing rows are already cleaned, so here the snapshot is cleaned before the comparison. This is
    a no-op if ``run_date`` is on or before the last applied date.
    """
    bronze = lake["bronze"]
    last_applied_date = bronze.latest()
    if last_applied_date is None or last_applied_date < run_date:
        new = build_snapshot(
            filter_by_date(landing, run_date).withColumn("country", clean_country())
        )
        bronze.write(merge_snapshot(bronze.read_latest(), new, ["id"]), run_date)


def bronze_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest snapshot into bronze, retaining tombstones and reactivating ids that reappear."""
    lake = Lake.at(spark, lake_dir)
    if not lake["bronze"].versions():
        lake["bronze"].write(read_table(spark, data_dir, "bronze_breweries"), UNDATED)
    landing = read_table(spark, data_dir, "landing_records")
    upsert_snapshot(lake, landing, last_date(landing) or BASELINE_DATE)
    return lake["bronze"].read_latest().select(*BRONZE_COLUMNS)


def backfill(
    lake: Lake,
    baseline: DataFrame,
    landing: DataFrame,
    start_date: date,
    end_date: date,
) -> None:
    """Backfill ``tracked_bronze`` from ``start_date`` to ``end_date``, matching the result of daily merges.

    The whole range is applied in one pass and versioned by its latest snapshot date. Dates that were
    already applied are skipped, so a backfill can be stopped and resumed at any point. Raises
    ``ValueError`` if a snapshot before ``start_date`` is still pending.
    """
    table = lake["tracked_bronze"]
    if not table.versions():
        initial_state = build_snapshot(baseline).selectExpr(
            "*",
            "'ok' as status",
            "date(null) as last_change_date",
            "0L as change_count",
        )
        table.write(with_clean_country(initial_state), UNDATED)
    snapshot_date = F.col("snapshot_date")
    pending = landing.filter(
        (snapshot_date > date_literal(table.latest()))
        & (snapshot_date <= date_literal(end_date))
    )
    earliest, latest = pending.agg(F.min(snapshot_date), F.max(snapshot_date)).first()
    if earliest is None:
        return
    if earliest < start_date:
        raise ValueError(
            f"{earliest} has landed and must be applied before {start_date}"
        )
    table.write(
        with_clean_country(
            _apply_snapshots(table.read_latest(), pending, Calendar.of(pending))
        ),
        latest,
    )


def with_clean_country(rows: DataFrame) -> DataFrame:
    """Clean ``country``, keeping the raw value in ``served_country`` for the next comparison."""
    return rows.withColumns(
        {"served_country": F.col("country"), "country": clean_country()}
    )


def _apply_snapshots(
    existing: DataFrame, landing: DataFrame, calendar: Calendar
) -> DataFrame:
    """Apply snapshots to the existing rows, which are assigned step 0 if active and step -1 otherwise."""
    step = F.col("step")
    last_step = calendar.last_step
    initial_state = existing.withColumns(
        {
            "country": F.col("served_country"),
            "step": F.when(is_active(), 0).otherwise(-1),
            "row_id": F.lit(0),
        }
    )
    incoming = calendar.with_step(landing)
    value_cols = [*VALUE_FIELDS, "last_change_date", "change_count"]
    snapshots = build_snapshots_by_id(
        incoming.unionByName(initial_state, allowMissingColumns=True),
        ["step"],
        value_cols,
    )
    is_changed = (step > 0) & (F.col("change_type") != "unchanged")
    is_deleted_next = step.between(0, last_step - 1) & F.col("then_absent")
    last_change_step = F.max(F.when(is_deleted_next, step + 1).when(is_changed, step))
    status = (
        F.when(F.max(step) < last_step, "deleted")
        .when(F.max_by("change_type", step) == "updated", "updated")
        .otherwise("ok")
    )
    return (
        track_changes(snapshots, ["id"], VALUE_FIELDS)
        .groupBy("id")
        .agg(
            F.max_by("current", step).alias("record"),
            status.alias("status"),
            last_change_step.alias("last_change"),
            F.max("last_change_date").alias("last_change_date"),
            (
                F.zeroifnull(F.max("change_count"))
                + F.count_if(is_changed)
                + F.count_if(is_deleted_next)
            ).alias("change_count"),
        )
        .transform(calendar.with_dates, changed_on="last_change")
        .withColumn("last_change_date", F.coalesce("changed_on", "last_change_date"))
        .select("id", "record.*", "status", "last_change_date", "change_count")
    )


def bronze_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    days_per_run: int = 7,
) -> DataFrame:
    """Rebuild bronze from the baseline and all landing snapshots, saving progress every ``days_per_run`` dates."""
    lake = Lake.at(spark, lake_dir)
    baseline, landing = (
        read_table(spark, data_dir, name)
        for name in ("baseline_records", "landing_records")
    )
    dates = distinct_dates(landing) or [BASELINE_DATE]
    for offset in range(0, len(dates), days_per_run):
        batch_dates = dates[offset : offset + days_per_run]
        backfill(lake, baseline, landing, batch_dates[0], batch_dates[-1])
    return lake["tracked_bronze"].read_latest().drop("served_country")
