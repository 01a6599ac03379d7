"""Date arithmetic that does not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null of date type if ``day`` is None."""
    return F.lit(day and day.isoformat()).cast("date")


def utc_timestamp(
    date_column: Column | str, *, days: int = 0, hours: int = 0
) -> Column:
    """Return midnight UTC at the start of the given date, offset by ``days`` and ``hours``."""
    return F.timestamp_seconds(
        F.unix_date(date_column).cast("bigint") * 86_400 + (days * 24 + hours) * 3_600
    )
