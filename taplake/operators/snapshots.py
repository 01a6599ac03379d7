"""Deduplication of ingested rows into snapshots, and a calendar of snapshot dates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.dates import date_literal
from taplake.operators.skew import HOT_KEY_ROWS, find_hot_keys, lookup_join
from taplake.sources.scratch import materialize


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str = "row_id"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` value.

    Uses an aggregate rather than a window, so duplicates of a hot key are combined before the shuffle.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), order_by).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def latest_rows_partitioned_by_key(
    rows: DataFrame,
    key: str,
    subkeys: Sequence[str],
    order_by: str,
    hot_threshold: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Deduplicate like ``latest_rows`` on a non-null ``key`` and ``subkeys``, but partition by ``key`` alone and sort.

    A downstream window over the key then needs no second shuffle. Only the rows of hot keys, if there
    are any, are shuffled twice: they are pre-aggregated so that no window holds more than about
    ``hot_threshold`` rows, or one per value of ``subkeys``.
    """
    if not (hot_keys := find_hot_keys(rows, key, hot_threshold)).isEmpty():
        hot_keys = materialize(hot_keys, "hot-keys")
        deduplicated = latest_rows(
            lookup_join(rows, hot_keys, [key], "left_semi"), [key, *subkeys], order_by
        )
        rows = lookup_join(rows, hot_keys, [key], "left_anti").unionByName(deduplicated)
    key_window = Window.partitionBy(key).orderBy(*subkeys, order_by)
    is_last = (
        ~F.lead(F.struct(*subkeys)).over(key_window).eqNullSafe(F.struct(*subkeys))
    )
    return rows.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")


def filter_by_date(
    rows: DataFrame, day: date | None, column: str = "snapshot_date"
) -> DataFrame:
    """Filter to one date, using a literal to allow predicate pushdown. Returns no rows if ``day`` is None."""
    return rows.filter(F.col(column) == date_literal(day))


def first_date(rows: DataFrame, column: str = "snapshot_date") -> date | None:
    """Return the earliest date in a column, or None for an empty table."""
    return rows.agg(F.min(column)).first()[0]


def last_date(rows: DataFrame, column: str = "snapshot_date") -> date | None:
    """Return the latest date in a column, or None for an empty table."""
    return rows.agg(F.max(column)).first()[0]


def date_before(
    rows: DataFrame, day: date | None, column: str = "snapshot_date"
) -> date | None:
    """Return the latest date in a column strictly before ``day``, or None if there is none, as on a first run."""
    return last_date(rows.filter(F.col(column) < date_literal(day)), column)


def distinct_dates(rows: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Return a column's distinct dates in ascending order, for jobs that run once or write one folder per date."""
    return sorted(day for (day,) in rows.select(column).dropna().distinct().collect())


@dataclass(frozen=True)
class Calendar:
    """A materialized table mapping each distinct ``_date`` in a column to its 1-based index, ``_step``.

    Days without a run are omitted. It has at most one row per day regardless of the data size, so it is broadcast.
    """

    days: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, column: str = "snapshot_date") -> "Calendar":
        """Build a calendar from a date column."""
        dates = rows.select(F.col(column).alias("_date")).dropna().distinct()
        return cls(
            materialize(
                dates.withColumn("_step", F.row_number().over(Window.orderBy("_date"))),
                "calendar",
            )
        )

    @cached_property
    def last_step(self) -> int:
        """The number of dates."""
        return self.days.count()

    def with_step(self, rows: DataFrame, column: str = "snapshot_date") -> DataFrame:
        """Add the ``step`` of a date column, dropping rows whose date is not in the calendar."""
        return rows.join(F.broadcast(self.days.toDF(column, "step")), column)

    def with_dates(self, rows: DataFrame, **step_columns: str) -> DataFrame:
        """Add a date column for each ``date_column=step_column`` argument. Out-of-range steps map to null."""
        for date_column, step_column in step_columns.items():
            days = F.broadcast(self.days.toDF(date_column, "_step"))
            rows = rows.join(days, F.col(step_column) == F.col("_step"), "left").drop(
                "_step"
            )
        return rows

    def fill(
        self, rows: DataFrame, keys: Sequence[str], column: str = "snapshot_date"
    ) -> DataFrame:
        """Fill each key's missing calendar dates with null-valued rows. ``rows`` must be unique by key and date."""
        values = F.struct(
            *(name for name in rows.columns if name not in (*keys, column))
        )
        step = F.col("step")
        key_window = Window.partitionBy(*keys).orderBy("step")
        is_last = F.lead(step).over(key_window).isNull()
        step_range = F.sequence(
            F.lag(step, default=0).over(key_window) + 1,
            F.when(is_last, self.last_step).otherwise(step),
        )
        filled = (
            self.with_step(rows, column)
            .withColumn("_covered", step_range)
            .withColumn("_at", F.explode("_covered"))
            .select(*keys, "_at", F.when(F.col("_at") == step, values).alias("_values"))
        )
        return self.with_dates(filled, **{column: "_at"}).select(
            *keys, column, "_values.*"
        )
