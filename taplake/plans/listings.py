"""Build snapshots of the brewery directory: drop null ids and deduplicate to the latest row per id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.operators.sieve import split_by_bloom_filter
from taplake.operators.skew import lookup_join
from taplake.operators.snapshots import (
    Calendar,
    distinct_dates,
    latest_rows,
    latest_rows_partitioned_by_key,
)
from taplake.schema import VALUE_FIELDS
from taplake.sources.scratch import materialize


def build_snapshot(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    values: Sequence[Column | str] = VALUE_FIELDS,
) -> DataFrame:
    """Return ``values`` from the row with the highest ``row_id`` per non-null id and ``group_cols``."""
    return latest_rows(
        _select_snapshot_candidates(df, group_cols, values),
        ["id", *group_cols],
        "_order",
    ).drop("_order")


def build_daily_snapshots(
    landing: DataFrame, calendar: Calendar, values: Sequence[Column | str]
) -> DataFrame:
    """Build a snapshot across all feeds for each landing date, identified by its calendar ``step``.

    Each id's rows are co-located and sorted, ready for ``history.track_changes``.
    """
    return build_snapshots_by_id(calendar.with_step(landing), ["step"], values)


def build_snapshots_by_id(
    df: DataFrame, group_cols: Sequence[str], values: Sequence[Column | str]
) -> DataFrame:
    """Return the same rows as ``build_snapshot``, partitioned by id."""
    return latest_rows_partitioned_by_key(
        _select_snapshot_candidates(df, group_cols, values), "id", group_cols, "_order"
    ).drop("_order")


def filter_by_feed_dates(
    landing: DataFrame, feeds: DataFrame, date_col: str
) -> DataFrame:
    """Filter each feed's rows to its date in the materialized ``feeds`` table, adding that table's other columns.

    The dates are also applied as a literal filter, so the scan skips the files of all other dates.
    """
    filtered_df = landing.filter(
        F.col("snapshot_date").isin(distinct_dates(feeds, date_col))
    )
    return lookup_join(
        filtered_df,
        feeds.withColumn("snapshot_date", F.col(date_col)),
        ["feed_id", "snapshot_date"],
    )


def repeated_ids(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the non-null ids duplicated within ``group_cols``, with their highest ``row_id`` as ``last_row``.

    The result is computed from the key columns only and materialized. It is usually small enough to join back to
    the full rows without shuffling them.
    """
    counts = df.groupBy(*group_cols, "id").agg(
        F.max("row_id").alias("last_row"), F.count("id").alias("_rows")
    )
    return materialize(counts.filter("_rows > 1").drop("_rows"), "repeated-ids")


def mark_superseded(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a ``superseded`` flag, true when a later row has the same non-null id within ``group_cols``.

    Only rows with a possibly duplicated id are joined, so the others are neither shuffled nor sorted.
    """
    join_keys = [*group_cols, "id"]
    duplicates = repeated_ids(df, group_cols)
    candidate_df, unique_df = split_by_bloom_filter(df, duplicates, join_keys)
    is_superseded = (F.col("row_id") < F.col("last_row")).eqNullSafe(True)
    flagged_df = (
        lookup_join(candidate_df, duplicates, join_keys, "left")
        .withColumn("superseded", is_superseded)
        .drop("last_row")
    )
    return flagged_df.unionByName(unique_df.withColumn("superseded", F.lit(False)))


def _select_snapshot_candidates(
    df: DataFrame, group_cols: Sequence[str], values: Sequence[Column | str]
) -> DataFrame:
    return df.filter(F.col("id").isNotNull()).select(
        "id", *group_cols, *values, F.col("row_id").alias("_order")
    )
