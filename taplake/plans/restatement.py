"""Build daily bronze snapshots and restate past dates when late rows arrive.

Each bronze snapshot contains every id seen so far, so a correction propagates to all later dates. The dates are
computed together in a single shuffle of digests by id, rather than in sequential merges. Each full record is then
fetched once for all the dates on which it is unchanged.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.dates import date_literal
from taplake.functions.records import (
    id_digest,
    is_active,
    is_late_arrival,
    short_record_digest,
)
from taplake.operators.diff import change_counts
from taplake.operators.history import track_changes
from taplake.operators.sieve import split_by_bloom_filter
from taplake.operators.snapshots import Calendar, distinct_dates, latest_rows
from taplake.plans.bronze import with_clean_country
from taplake.plans.lake import Lake
from taplake.plans.listings import build_snapshots_by_id
from taplake.schema import RECORD_FIELDS
from taplake.sources.scratch import materialize
from taplake.sources.storage import constant_table
from taplake.sources.tables import read_table

_BRONZE_KEY = ["run_date", "id_digest"]
_SOURCE_VALUE_COLUMNS = ["served_country", "digest"]


def store_daily_bronze(lake: Lake, landing: DataFrame, dates: Sequence[date]) -> None:
    """Write bronze snapshots and change counts for consecutive dates, starting from the preceding stored snapshot."""
    source_df, fingerprints = _roll_bronze_forward(lake, landing, dates)
    lake["bronze"].write_many(_join_full_records(fingerprints, source_df), dates)
    _refresh_change_counts(lake, dates)


def restate_bronze(landing: DataFrame, run_date: date, lake_dir: str) -> DataFrame:
    """Recompute bronze snapshots and change counts from ``landing`` for ``run_date`` and all later dates.

    Returns each added or changed ``run_date`` and ``id``, with ``status_before``, ``status_after`` and
    ``record_changed``. Only changed dates are rewritten, and each stays readable until its new version is complete.
    If interrupted, call this again to finish the restatement.
    """
    lake = Lake(landing.sparkSession, lake_dir)
    bronze = lake["bronze"]
    dates = sorted(
        day for day in {*bronze.versions(), *distinct_dates(landing)} if day >= run_date
    )

    def read_bronze() -> DataFrame:
        return (
            bronze.read_all()
            .filter(F.col("run_date") >= date_literal(run_date))
            .withColumn("id_digest", id_digest())
        )

    source_df, expected_df = _roll_bronze_forward(lake, landing, dates)
    diff_df = materialize(
        _symmetric_difference(
            _select_fingerprints(read_bronze()), expected_df.drop("step")
        ),
        "bronze-differences",
    )
    if changed_dates := distinct_dates(diff_df, "run_date"):
        rebuilt_df = _join_full_records(
            split_by_bloom_filter(expected_df, diff_df, _BRONZE_KEY)[0], source_df
        )
        unchanged_df = split_by_bloom_filter(read_bronze(), diff_df, _BRONZE_KEY)[
            1
        ].select(*rebuilt_df.columns)
        bronze.write_many(
            rebuilt_df.union(unchanged_df).filter(
                F.col("run_date").isin(changed_dates)
            ),
            changed_dates,
        )
    _refresh_change_counts(lake, dates)

    before_df = diff_df.filter("was_stored")
    upserted_keys = diff_df.filter("not was_stored").select(*_BRONZE_KEY)
    after_df = _select_fingerprints(
        split_by_bloom_filter(read_bronze(), upserted_keys, _BRONZE_KEY)[0], "id"
    ).join(upserted_keys.hint("merge"), _BRONZE_KEY, "left_semi")
    previous_values = before_df.select(
        *_BRONZE_KEY,
        F.col("status").alias("status_before"),
        F.col("digest").alias("digest_before"),
    )
    record_changed = (~F.col("digest").eqNullSafe(F.col("digest_before"))).alias(
        "record_changed"
    )
    return (
        after_df.join(previous_values.hint("merge"), _BRONZE_KEY, "left")
        .select(
            "run_date",
            "id",
            "status_before",
            F.col("status").alias("status_after"),
            record_changed,
        )
        .filter("record_changed or status_before != status_after")
    )


def bronze_restatement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build daily bronze snapshots from on-time rows, then restate the second date to include its late arrivals.

    Returns the bronze rows that changed on or after that date.
    """
    lake = Lake.at(spark, lake_dir)
    landing = read_table(spark, data_dir, "landing_records")
    dates = distinct_dates(landing)
    if not set(dates) <= set(lake["change_notices"].versions()):
        store_daily_bronze(lake, landing.filter(~is_late_arrival()), dates)
    restatement_date = dates[1] if len(dates) > 1 else date.max
    is_visible = ~is_late_arrival() | (
        F.col("snapshot_date") == date_literal(restatement_date)
    )
    return restate_bronze(landing.filter(is_visible), restatement_date, lake.root)


def _roll_bronze_forward(
    lake: Lake, landing: DataFrame, dates: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Return the source rows for ``dates``, and each bronze row's fingerprint with the ``step`` of its source record.

    Rows from the previous bronze snapshot are assigned step 0 if active and step -1 otherwise.
    """
    start_date = min(dates, default=date.max)
    calendar = Calendar.of(_build_date_table(lake, dates), "run_date")
    previous_bronze = (
        lake["bronze"]
        .read_latest(before=start_date)
        .withColumns(
            {
                "country": F.coalesce("served_country", "country"),
                "step": F.when(is_active(), 0).otherwise(-1),
                "row_id": F.lit(0),
            }
        )
    )
    incoming_df = calendar.with_step(
        landing.filter(F.col("snapshot_date") >= date_literal(start_date))
    )
    source_df = incoming_df.unionByName(previous_bronze, allowMissingColumns=True)
    hashed_df = with_clean_country(source_df).withColumns(
        {"id": id_digest(), "digest": short_record_digest()}
    )
    snapshots = build_snapshots_by_id(hashed_df, ["step"], _SOURCE_VALUE_COLUMNS)

    step = F.col("step")
    as_of_step = F.col("at")
    change_type = F.col("change_type")
    id_window = Window.partitionBy("id").orderBy(step)
    next_step = F.lead(step, default=len(dates) + 1).over(id_window)
    record_step = F.max(
        F.when(~F.col("previous").eqNullSafe(F.col("current")), step)
    ).over(id_window)
    fingerprints = (
        track_changes(snapshots, ["id"], _SOURCE_VALUE_COLUMNS)
        .withColumns(
            {
                "since": F.greatest(step, F.lit(1)),
                "until": next_step - 1,
                "record_step": record_step,
            }
        )
        .filter("since <= until")
        .withColumn("at", F.explode(F.sequence("since", "until")))
        .withColumn(
            "change_type",
            F.when(as_of_step == step, change_type)
            .when(as_of_step == step + 1, "deleted")
            .otherwise("unchanged"),
        )
        .withColumn(
            "status",
            F.when(as_of_step > step, "deleted")
            .when(change_type == "updated", "updated")
            .otherwise("ok"),
        )
        .transform(calendar.with_dates, run_date="at")
        .withColumnRenamed("id", "id_digest")
        .select(
            *_BRONZE_KEY,
            "status",
            "change_type",
            *_SOURCE_VALUE_COLUMNS,
            F.col("record_step").alias("step"),
        )
    )
    return source_df, materialize(fingerprints, "bronze-outlines")


def _join_full_records(fingerprints: DataFrame, source_df: DataFrame) -> DataFrame:
    """Expand fingerprints to full bronze rows. Never broadcast fingerprints: they are far larger in memory than on disk."""
    join_keys = ["id_digest", "step"]
    daily_state = F.struct("change_type", "status", "run_date")
    candidate_df, _ = split_by_bloom_filter(
        source_df.withColumn("id_digest", id_digest()), fingerprints, join_keys
    )
    records = latest_rows(
        candidate_df.select(*join_keys, "row_id", *RECORD_FIELDS), join_keys
    )
    states_by_record = fingerprints.groupBy(*join_keys).agg(
        F.collect_list(daily_state).alias("days")
    )
    return with_clean_country(
        records.join(states_by_record.hint("merge"), join_keys).select(
            *RECORD_FIELDS, F.inline("days")
        )
    )


def _symmetric_difference(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return the fingerprints present in only one input, with ``was_stored`` indicating which.

    Repartitions by id because rows with the same id are similar and compress well together in the shuffle.
    """
    combined_df = stored_df.withColumn("was_stored", F.lit(True)).unionByName(
        expected_df.withColumn("was_stored", F.lit(False))
    )
    return (
        combined_df.repartition("id_digest")
        .groupBy(*stored_df.columns)
        .agg(F.count("*").alias("count"), F.some("was_stored").alias("was_stored"))
        .filter("count = 1")
        .drop("count")
    )


def _refresh_change_counts(lake: Lake, dates: Sequence[date]) -> None:
    """Write change counts for the dates whose counts are missing or older than their bronze snapshot."""
    bronze = lake["bronze"]
    notices = lake["change_notices"]
    if stale_dates := [
        day
        for day in dates
        if (notices.finished_at(day) or 0) < (bronze.finished_at(day) or 0)
    ]:
        changes = (
            bronze.read_all()
            .filter(F.col("run_date").isin(stale_dates))
            .select("run_date", "change_type")
        )
        padded_changes = changes.unionByName(
            _build_date_table(lake, stale_dates), allowMissingColumns=True
        )
        notices.write_many(
            padded_changes.groupBy("run_date").agg(*change_counts()), stale_dates
        )


def _select_fingerprints(bronze: DataFrame, *extra_cols: str) -> DataFrame:
    """Select a compact fingerprint of each bronze row for change detection."""
    return bronze.select(
        *_BRONZE_KEY,
        "status",
        "change_type",
        "served_country",
        short_record_digest().alias("digest"),
        *extra_cols,
    )


def _build_date_table(lake: Lake, dates: Sequence[date]) -> DataFrame:
    date_array = F.lit([day.isoformat() for day in dates]).cast("array<date>")
    return constant_table(lake.spark, F.explode(date_array).alias("run_date"))
