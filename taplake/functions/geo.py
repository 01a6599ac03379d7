"""Expressions over the ``longitude`` and ``latitude`` columns, in degrees."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) <= sys.float_info.max, F.col(column))


def has_valid_coordinates() -> Column:
    """Check whether both coordinates are in range. Never true if either is null or NaN."""
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def longitude_distance(lon1: Column, lon2: Column) -> Column:
    """Return the shortest distance in degrees between two longitudes, which may cross the antimeridian."""
    delta = F.abs(lon1 - lon2)
    return F.least(delta, 360 - delta)


def unit_vector() -> list[Column]:
    """Convert coordinates to ``x``, ``y``, ``z`` on the unit sphere, avoiding the antimeridian discontinuity."""
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    return [
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    ]
