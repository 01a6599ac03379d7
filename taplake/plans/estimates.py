"""Low-cost approximate monitoring metrics over the full landing history, computed with sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.records import clean_country
from taplake.operators import sketches
from taplake.operators.snapshots import distinct_dates
from taplake.plans.lake import Lake
from taplake.schema import COORDINATES, TEXT_FIELDS
from taplake.sources.tables import read_table

HIGH_CARDINALITY_FIELDS = ("name", "phone", "website_url", "postal_code", "city")

# Allowing for sketch error, this reports every value in at least 0.5% of rows and none in fewer than 0.4%.
FREQUENT_ITEM_THRESHOLD = 0.0045

COORDINATE_PERCENTILES = (1, 25, 50, 75, 99)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each text field per snapshot date."""
    return sketches.approx_distinct(
        read_table(spark, data_dir, "landing_records"), ["snapshot_date"], TEXT_FIELDS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in high-cardinality fields, such as placeholders or a chain's shared phone number."""
    return sketches.approx_frequent(
        read_table(spark, data_dir, "landing_records"),
        HIGH_CARDINALITY_FIELDS,
        FREQUENT_ITEM_THRESHOLD,
    )


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coordinate percentiles per country, for map bounds that are robust to outliers."""
    coordinates = read_table(spark, data_dir, "landing_records").select(
        clean_country(), *COORDINATES
    )
    return sketches.approx_percentiles(
        coordinates, ["country"], COORDINATES, COORDINATE_PERCENTILES
    )


def store_id_sketches(lake: Lake, landing: DataFrame) -> None:
    """Write an HLL sketch of ids per country for each date in ``landing``, leaving other dates unchanged."""
    daily_sketches = (
        landing.filter(F.col("id").isNotNull())
        .groupBy(clean_country(), F.col("snapshot_date").alias("run_date"))
        .agg(F.count("*").alias("records"), sketches.distinct_sketch("id").alias("ids"))
    )
    lake["id_sketches"].write_many(daily_sketches, distinct_dates(landing))


def ids_to_date(lake: Lake) -> DataFrame:
    """Estimate daily and cumulative distinct id counts per country using only the stored sketches."""
    cumulative_window = Window.partitionBy("country").orderBy("run_date")
    return (
        lake["id_sketches"]
        .read_all()
        .select(
            "country",
            F.col("run_date").alias("snapshot_date"),
            "records",
            F.hll_sketch_estimate("ids").alias("ids_on_day"),
            F.hll_sketch_estimate(F.hll_union_agg("ids").over(cumulative_window)).alias(
                "ids_to_date"
            ),
        )
    )


def approx_ids_to_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the cumulative number of distinct breweries per country and snapshot date."""
    lake = Lake.at(spark, lake_dir)
    store_id_sketches(lake, read_table(spark, data_dir, "landing_records"))
    return ids_to_date(lake)
