"""Brewery directory history: change logs, record versions and point-in-time snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.dates import date_literal, utc_timestamp
from taplake.functions.records import clean_country, record_digest
from taplake.operators.diff import (
    CHANGE_TYPES,
    cell_changes,
    change_counts,
    changed_fields,
)
from taplake.operators.history import change_events, track_changes, versions
from taplake.operators.skew import lookup_join
from taplake.operators.snapshots import Calendar, last_date
from taplake.plans.lake import Lake
from taplake.plans.listings import (
    build_daily_snapshots,
    filter_by_feed_dates,
    build_snapshot,
)
from taplake.schema import RECORD_FIELDS, VALUE_FIELDS
from taplake.sources.scratch import materialize
from taplake.sources.storage import replace_table
from taplake.sources.tables import read_table


def change_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the CDC log of inserts, updates and deletes, which can be replayed to rebuild any snapshot."""
    landing = read_table(spark, data_dir, "landing_records")
    calendar = Calendar.of(landing)
    changes = track_changes(
        build_daily_snapshots(landing, calendar, [*VALUE_FIELDS, "row_id"]),
        ["id"],
        VALUE_FIELDS,
    )
    is_update = F.col("change_type") == "updated"
    changes_with_fields = changes.select(
        "id",
        "row_id",
        "step",
        "change_type",
        "then_absent",
        F.when(is_update, changed_fields("previous", "current", VALUE_FIELDS)).alias(
            "fields"
        ),
    )
    events = change_events(changes_with_fields, calendar.last_step).filter(
        "change_type != 'unchanged'"
    )
    change_log = calendar.with_dates(events, snapshot_date="step").select(
        "snapshot_date",
        "id",
        "change_type",
        F.when(is_update, F.col("fields")).alias("changed_fields"),
        "row_id",
    )
    return replace_table(
        change_log, Lake.at(spark, lake_dir).path("bronze/change_feed"), "snapshot_date"
    )


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated, deleted and unchanged breweries by snapshot date and country."""
    landing = read_table(spark, data_dir, "landing_records")
    calendar = Calendar.of(landing)
    snapshots = build_daily_snapshots(
        landing, calendar, [record_digest().alias("digest"), clean_country()]
    )
    events = change_events(
        track_changes(snapshots, ["id"], ["digest"]), calendar.last_step
    ).filter("step > 1")
    return (
        calendar.with_dates(events, snapshot_date="step")
        .groupBy("snapshot_date", "country")
        .agg(*change_counts([*CHANGE_TYPES, "unchanged"]))
    )


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates by date and field as ``filled`` (from null), ``cleared`` (to null) or ``edited`` (neither).

    Helps diagnose spikes in updates, such as when a source stops sending phone numbers.
    """
    landing = read_table(spark, data_dir, "landing_records")
    calendar = Calendar.of(landing)
    was_null, is_null = (
        F.expr(f"{side}_text is null and {side}_number is null")
        for side in ("old", "new")
    )
    return (
        track_changes(
            build_daily_snapshots(landing, calendar, VALUE_FIELDS), ["id"], VALUE_FIELDS
        )
        .filter("change_type = 'updated'")
        .select(
            "step",
            F.inline(
                cell_changes(
                    "previous", "current", landing.select(*VALUE_FIELDS).dtypes
                )
            ),
        )
        .transform(calendar.with_dates, snapshot_date="step")
        .groupBy("snapshot_date", "field")
        .agg(
            F.count_if(was_null).alias("filled"),
            F.count_if(is_null).alias("cleared"),
            F.count_if(~was_null & ~is_null).alias("edited"),
        )
    )


def record_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return one SCD Type 2 row per brewery version; ``valid_from`` is inclusive, ``valid_to`` exclusive."""
    landing = read_table(spark, data_dir, "landing_records")
    calendar = Calendar.of(landing)
    changes = track_changes(
        build_daily_snapshots(landing, calendar, VALUE_FIELDS), ["id"], VALUE_FIELDS
    )
    dated_versions = calendar.with_dates(
        versions(changes, ["id"]), valid_from="from_step", valid_to="to_step"
    )
    history = dated_versions.select(
        *RECORD_FIELDS, "version_no", "valid_from", "valid_to"
    )
    return replace_table(history, Lake.at(spark, lake_dir).path("bronze/history"))


def get_snapshots_as_of(landing: DataFrame, as_of: Column) -> DataFrame:
    """Return each feed's latest snapshot as of a timestamp, excluding records that landed later."""
    visible_records = landing.filter(F.col("landed_at") <= as_of)
    latest_dates = materialize(
        visible_records.groupBy("feed_id").agg(
            F.max("snapshot_date").alias("snapshot_date")
        ),
        "feed-dates",
    )
    latest_records = filter_by_feed_dates(
        visible_records, latest_dates, "snapshot_date"
    )
    return build_snapshot(
        latest_records, latest_dates.columns, ["row_id", *VALUE_FIELDS]
    ).select(*latest_dates.columns, "row_id", *RECORD_FIELDS)


def directory_as_of(
    spark: SparkSession, data_dir: str, days_back: int = 2
) -> DataFrame:
    """Return the brewery directory as of 12:00 UTC, ``days_back`` days before the latest snapshot."""
    landing = read_table(spark, data_dir, "landing_records")
    return get_snapshots_as_of(
        landing,
        utc_timestamp(date_literal(last_date(landing)), days=-days_back, hours=12),
    )


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as from planning to micro."""
    landing = read_table(spark, data_dir, "landing_records")
    history_window = Window.partitionBy("id").orderBy("step")
    return (
        build_daily_snapshots(
            landing, Calendar.of(landing), [F.col("brewery_type").alias("to_type")]
        )
        .withColumns(
            {
                "from_type": F.lag("to_type").over(history_window),
                "appearance": F.row_number().over(history_window),
            }
        )
        .filter("appearance > 1 and from_type is distinct from to_type")
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("transitions"), F.count_distinct("id").alias("breweries")
        )
        .withColumn(
            "share",
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_type")),
        )
    )


def returning_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries that reappear after a gap. ``feed_outage`` flags false deletes where the whole feed was missing."""
    landing = read_table(spark, data_dir, "landing_records")
    calendar = Calendar.of(landing)
    last_seen_step = F.col("previous_step")
    return_step = F.col("step")
    snapshots = build_daily_snapshots(
        landing, calendar, [record_digest().alias("digest"), "feed_id"]
    )
    reappearances = (
        track_changes(snapshots, ["id"], ["digest", "feed_id"])
        .filter(return_step > last_seen_step + 1)
        .withColumn("feed_id", F.col("previous.feed_id"))
        .transform(calendar.with_dates, last_seen="previous_step", returned_on="step")
    )
    steps_by_feed = (
        landing.select("feed_id", "snapshot_date")
        .distinct()
        .transform(calendar.with_step)
        .groupBy("feed_id")
        .agg(F.collect_list("step").alias("feed_steps"))
    )
    return lookup_join(reappearances, steps_by_feed, ["feed_id"]).select(
        "id",
        "last_seen",
        "returned_on",
        (return_step - last_seen_step - 1).alias("missed_snapshots"),
        (F.col("digest") != F.col("previous.digest")).alias("changed"),
        (
            ~F.exists(
                "feed_steps",
                lambda step: (step > last_seen_step) & (step < return_step),
            )
        ).alias("feed_outage"),
    )
