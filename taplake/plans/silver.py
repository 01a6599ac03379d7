"""Silver layer: a fact table partitioned by country, with type, address and additional dimensions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.codes import decode_label
from taplake.functions.text import empty_to_null
from taplake.operators import star
from taplake.plans.lake import UNDATED, Lake
from taplake.schema import (
    ADDITIONAL_COLUMNS,
    ADDRESS_COLUMNS,
    BREWERY_TYPES,
    FACT_SCHEMA,
    FACT_COLUMNS,
    FEED_KEY,
    RECORD_FIELDS,
)
from taplake.session import run_concurrently
from taplake.sources.refreshable import RefreshableTable
from taplake.sources.storage import replace_table
from taplake.sources.tables import read_table

SILVER_PROJECTIONS = {
    "fact": FACT_COLUMNS,
    "address_dim": ADDRESS_COLUMNS,
    "additional_dim": ADDITIONAL_COLUMNS,
}
SILVER_TABLES = (*SILVER_PROJECTIONS, "type_dim")


def write_silver(lake: Lake, bronze_df: DataFrame, run_date: date) -> None:
    """Split bronze into the four star schema tables and write them concurrently, overwriting the run date.

    If bronze has a ``feed_id`` column, it is carried through as part of the key.
    """
    feed_columns = ["feed_id"] if "feed_id" in bronze_df.columns else []
    projections = {
        name: [*columns, *feed_columns] for name, columns in SILVER_PROJECTIONS.items()
    }
    tables = star.split_star(
        star.encode(bronze_df, "brewery_type", BREWERY_TYPES), projections
    )
    tables["type_dim"] = star.build_label_dimension(
        lake.spark, BREWERY_TYPES, "type_id", "brewery_type"
    )

    def write_table(name: str) -> None:
        lake[name].write(
            tables[name], run_date, partition_by="country" if name == "fact" else None
        )

    run_concurrently(
        lake.spark, *(partial(write_table, name) for name in SILVER_TABLES)
    )


def read_silver(lake: Lake, run_date: date) -> DataFrame:
    """Join the four silver tables for a run date into denormalized records."""
    fact_df, address_df, additional_df = (
        lake[name].read(run_date).fillna({"feed_id": 0}) for name in SILVER_PROJECTIONS
    )
    return (
        fact_df.withColumnsRenamed(
            {"brewery_type": "type_id", "country": "fact_country"}
        )
        .join(lake["type_dim"].read(run_date), "type_id", "left")
        .join(address_df, list(FEED_KEY), "left")
        .join(additional_df, list(FEED_KEY), "left")
        .select(*RECORD_FIELDS, "status", "type_id", "fact_country")
    )


def bronze_to_silver(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date = UNDATED,
) -> DataFrame:
    """Write the existing bronze table as a star schema and read it back as denormalized records."""
    lake = Lake.at(spark, lake_dir)
    write_silver(lake, read_table(spark, data_dir, "bronze_breweries"), run_date)
    return read_silver(lake, run_date)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide view for analysts: each fact row with its address and type label, using the address's country."""
    fact_df, address_df = (
        read_table(spark, data_dir, name)
        for name in ("silver_fact", "silver_addresses")
    )
    wide_df = star.decode(
        star.star_join(fact_df, [address_df], "id"), "brewery_type", BREWERY_TYPES
    )
    return wide_df.select("id", "name", "status", *ADDRESS_COLUMNS[1:], "brewery_type")


def fact_country_scan(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    region: str = "Middle",
) -> DataFrame:
    """Write the fact table partitioned by country and read back one region, pruning all other partitions."""
    table_path = Lake.at(spark, lake_dir).path("silver/fact_by_country")
    fact_df = replace_table(
        read_table(spark, data_dir, "silver_fact"), table_path, "country"
    )
    regions_df = read_table(spark, data_dir, "country_regions")
    countries_df = regions_df.filter(F.col("region_name") == region).select("country")
    # The lookup has one row per country, and Spark reuses the broadcast for dynamic partition pruning.
    return fact_df.join(F.broadcast(countries_df), "country", "left_semi").select(
        *fact_df.columns
    )


def silver_by_region(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the fact table as a few balanced region partitions instead of many skewed country partitions."""
    bronze_df = star.encode(
        read_table(spark, data_dir, "bronze_breweries"), "brewery_type", BREWERY_TYPES
    )
    region = F.coalesce(empty_to_null("region_name"), F.lit("Unassigned"))
    fact_df = bronze_df.join(
        read_table(spark, data_dir, "country_regions"), "country", "left"
    ).select(
        "id",
        "name",
        region.alias("region_name"),
        "country",
        "state",
        "brewery_type",
        "status",
    )
    return replace_table(
        fact_df, Lake.at(spark, lake_dir).path("silver/fact_by_region"), "region_name"
    )


def silver_partition_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the stored fact table from bronze, rewriting only the country partitions that changed.

    The table is initialized from ``silver_fact`` if it does not exist. Returns the action taken for each country.
    """
    fact_table = RefreshableTable(
        spark,
        Lake.at(spark, lake_dir).path("silver/standing_fact"),
        FACT_SCHEMA,
        "country",
    )
    if not fact_table.exists():
        fact_table.replace(read_table(spark, data_dir, "silver_fact"))
    bronze_df = star.encode(
        read_table(spark, data_dir, "bronze_breweries"), "brewery_type", BREWERY_TYPES
    )
    return fact_table.refresh(bronze_df.select(*FACT_COLUMNS))


def silver_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver ids that would distort gold: nulls, duplicates, orphans, invalid codes and country mismatches.

    The tables are unioned and aggregated instead of joined, so duplicate ids cannot cause join fan-out.
    """
    country = F.coalesce("country", F.lit("")).alias("country")
    is_invalid_code = decode_label("brewery_type", BREWERY_TYPES).isNull()
    union_df = (
        read_table(spark, data_dir, "silver_fact")
        .select("id", country, is_invalid_code.alias("bad_code"))
        .union(
            read_table(spark, data_dir, "silver_addresses").select(
                "id", country, F.lit(None)
            )
        )
    )
    n_facts = F.col("facts")
    n_addresses = F.col("addresses")
    id_counts_df = (
        union_df.groupBy("id", "country")
        .agg(
            F.count("bad_code").alias("facts"),
            F.count_if(F.col("bad_code").isNull()).alias("addresses"),
            F.count_if("bad_code").alias("bad_codes"),
        )
        .groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in ("facts", "addresses", "bad_codes")),
            F.count_if(n_addresses > 0).alias("address_countries"),
            F.sum(F.when(n_addresses == 0, n_facts)).alias("facts_elsewhere"),
        )
    )
    has_id = F.col("id").isNotNull()
    n_countries = F.col("address_countries")
    violation_counts = {
        "null_fact_id": F.when(~has_id, n_facts),
        "null_address_id": F.when(~has_id, n_addresses),
        "repeated_fact": F.when(has_id & (n_facts > 1), n_facts),
        "repeated_address": F.when(has_id & (n_addresses > 1), n_addresses),
        "no_address": F.when(has_id & (n_addresses == 0), n_facts),
        "no_fact": F.when(has_id & (n_facts == 0), n_addresses),
        "bad_type_code": F.when(has_id, F.col("bad_codes")),
        "country_mismatch": F.when(
            has_id,
            F.when(n_countries > 1, n_facts).when(
                n_countries == 1, F.col("facts_elsewhere")
            ),
        ),
    }
    return (
        id_counts_df.withColumns(violation_counts)
        .unpivot("id", list(violation_counts), "problem", "row_count")
        .filter("row_count > 0")
        .select("problem", "id", "row_count")
    )
