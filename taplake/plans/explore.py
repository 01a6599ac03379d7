"""Exploratory queries on a lake layer: filtering, sorting, and data for bar charts, histograms and maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.geo import has_valid_coordinates
from taplake.functions.records import is_active
from taplake.operators import profile
from taplake.schema import COORDINATES, TEXT_FIELDS
from taplake.sources.tables import read_table

# Saved search for small northern breweries with a website. The last entry is the city filter, left blank.
SAVED_FILTERS = (
    "brewery_type in ('micro', 'nano', 'brewpub')",
    "latitude between 0 and 60",
    "contains(name, 'Brew')",
    "website_url is not null",
    "",
)
SAVED_COLUMNS = (
    "name",
    "city",
    "country",
    "longitude",
    "latitude",
    "snapshot_date",
    "row_id",
)

CHARTED_FIELDS = ("brewery_type", "country", "state", "city", "name")
CELL_DEGREES = (16, 4, 1)


def filter_mappable_records(bronze: DataFrame) -> DataFrame:
    """Return active bronze rows with valid coordinates."""
    return bronze.filter(is_active() & has_valid_coordinates())


def filter_project(
    spark: SparkSession,
    data_dir: str,
    conditions: Sequence[str] = SAVED_FILTERS,
    columns: Sequence[str] = SAVED_COLUMNS,
) -> DataFrame:
    """Return the selected columns of landing rows that match all conditions, along with the match count."""
    return profile.filter_project(
        read_table(spark, data_dir, "landing_records"), conditions, columns
    )


def sort_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing row's ascending and descending sort position by name, for pagination."""
    df = read_table(spark, data_dir, "landing_records").select("row_id", "id", "name")
    return profile.sort_by_column(df, "name", key="row_id")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each value in the landing table's main text fields, ordered by value."""
    return profile.value_counts(
        read_table(spark, data_dir, "landing_records"), CHARTED_FIELDS
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 100-bin histograms of longitude and latitude in the landing table."""
    return profile.histogram(
        read_table(spark, data_dir, "landing_records"), COORDINATES
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every record field in the bronze table."""
    return profile.column_profile(
        read_table(spark, data_dir, "bronze_breweries"), TEXT_FIELDS, COORDINATES
    )


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin coordinates into a grid at three zoom levels, returning each cell's point count and most frequent type."""
    cell_cols = ["cell_degrees", "cell_x", "cell_y"]
    cell_x, cell_y = (
        F.floor(F.col(axis) / F.col("cell_degrees")).cast("int") for axis in COORDINATES
    )
    return (
        filter_mappable_records(read_table(spark, data_dir, "bronze_breweries"))
        .withColumn("cell_degrees", F.explode(F.lit(list(CELL_DEGREES))))
        .withColumns({"cell_x": cell_x, "cell_y": cell_y})
        .groupBy(*cell_cols, "brewery_type")
        .count()
        .groupBy(*cell_cols)
        .agg(
            F.sum("count").alias("points"),
            profile.most_frequent("brewery_type", "count").alias("top_type"),
        )
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, per_country: int = 25
) -> DataFrame:
    """Return a deterministic sample of coordinates, stratified by country and weighted to represent all points."""
    coordinates = filter_mappable_records(
        read_table(spark, data_dir, "bronze_breweries")
    ).select("id", "country", *COORDINATES)
    return profile.stratified_sample(coordinates, ["country"], "id", per_country)
