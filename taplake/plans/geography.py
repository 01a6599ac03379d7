"""Region clustering and country inference from listing coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.geo import has_valid_coordinates, unit_vector
from taplake.functions.records import assign_train_test_split
from taplake.operators.clustering import AXES, Point, assign, fit_centroids
from taplake.operators.profile import most_frequent
from taplake.plans.explore import filter_mappable_records
from taplake.plans.lake import Lake
from taplake.sources.storage import constant_table, read_stored, replace_table
from taplake.sources.tables import read_table

CENTROID_SCHEMA = "region_no int, centre array<double>"

# The base grid has at most 721 by 361 half-degree cells. Cell size doubles per level until one cell covers the globe.
CELLS_PER_DEGREE = 2
GRID_LEVELS = 11


def fit_region_centroids(locations: DataFrame, path: str, num_regions: int = 8) -> None:
    """Fit region centroids to the locations and write them to ``path``."""
    centroids = fit_centroids(locations.select(*unit_vector()), num_regions)
    indexed_centroids = F.posexplode(_centroids_literal(centroids)).alias(
        "region_no", "centre"
    )
    replace_table(constant_table(locations.sparkSession, indexed_centroids), path)


def assign_regions(locations: DataFrame, path: str) -> DataFrame:
    """Return each id's region and centroid using the stored centroids, in one scan with no shuffle."""
    centroids = [
        region.centre
        for region in sorted(
            read_stored(locations.sparkSession, path, CENTROID_SCHEMA).collect()
        )
    ]
    centroid = F.get(_centroids_literal(centroids), "cluster")
    return assign(locations.select("id", *unit_vector()), centroids).select(
        "id",
        F.col("cluster").alias("region_no"),
        *(centroid[index].alias(f"centre_{axis}") for index, axis in enumerate(AXES)),
    )


def _centroids_literal(centroids: Sequence[Point]) -> Column:
    return F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )


def virtual_regions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster active breweries into eight regions, so silver can be partitioned without geographic reference data."""
    locations = filter_mappable_records(read_table(spark, data_dir, "bronze_breweries"))
    path = Lake.at(spark, lake_dir).path("models/region_centres")
    fit_region_centroids(locations, path)
    return assign_regions(locations, path)


def country_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a country for each bronze row with valid coordinates, as a fallback for missing or misspelt values.

    Each row gets the most frequent training label in its smallest enclosing cell of a hierarchical grid that
    has training data. This suppresses outliers in dense areas and falls back to coarser cells in sparse ones.
    """
    known_countries = read_table(spark, data_dir, "country_regions").select(
        "country", F.lit(True).alias("is_known")
    )
    cell = F.struct(
        F.floor((F.col("longitude") + 180) * CELLS_PER_DEGREE).alias("x"),
        F.floor((F.col("latitude") + 90) * CELLS_PER_DEGREE).alias("y"),
    )
    records = (
        read_table(spark, data_dir, "bronze_breweries")
        .filter(has_valid_coordinates())
        .join(known_countries, "country", "left")
        .select(
            "id",
            "country",
            assign_train_test_split(F.col("is_known")),
            cell.alias("cell"),
        )
    )
    label_counts = records.groupBy(
        "cell", F.when(F.col("split") == "train", F.col("country")).alias("vote")
    ).count()
    top_labels = (
        label_counts.dropna()
        .select("*", _enclosing_cells())
        .groupBy("enclosing", "vote")
        .agg(F.sum("count").alias("votes"))
        .groupBy("enclosing")
        .agg(most_frequent("vote", "votes").alias("winner"))
    )
    country_by_cell = (
        label_counts.select("cell")
        .distinct()
        .select("cell", _enclosing_cells())
        .join(top_labels, "enclosing")
        .groupBy("cell")
        .agg(F.min_by("winner", "enclosing.level").alias("suggested_country"))
    )
    return records.join(F.broadcast(country_by_cell), "cell", "left").drop("cell")


def _enclosing_cells() -> Column:
    """Explode ``cell`` into its enclosing cells, one row per grid level."""
    enclosing_cell_sql = "level -> struct(level, shiftright(cell.x, level) as x, shiftright(cell.y, level) as y)"
    return F.explode(
        F.expr(f"transform(sequence(0, {GRID_LEVELS - 1}), {enclosing_cell_sql})")
    ).alias("enclosing")
