"""Data quality checks on typed records: keys, domains, nulls, volumes, spellings and coordinates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.geo import longitude_distance, has_valid_coordinates
from taplake.functions.records import known_type, record_digest
from taplake.functions.text import normalize_text, is_blank, strip_leading
from taplake.operators import rules
from taplake.operators.ordering import exact_percentiles
from taplake.operators.profile import unpivot_columns, most_frequent, summarize_columns
from taplake.operators.skew import lookup_join
from taplake.plans.lake import Lake
from taplake.plans.listings import mark_superseded, repeated_ids
from taplake.schema import (
    BREWERY_TYPES,
    COORDINATES,
    MANDATORY_FIELDS,
    RECORD_FIELDS,
    TEXT_FIELDS,
)
from taplake.sources.storage import replace_table
from taplake.sources.tables import read_table

VOLUME_BASELINE_SNAPSHOTS = 7
VOLUME_TOLERANCE = 0.25

MIN_CITY_POSITIONS = 5
MAX_DEGREES_FROM_CITY = 1


def snapshot_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate's rules on each date's typed rows across feeds: unique id, mandatory fields, known types.

    The gate validates one feed at a time, so it cannot detect ids duplicated across feeds; this report does.
    """
    checks = [
        rules.unique("id"),
        *map(rules.not_null, MANDATORY_FIELDS),
        rules.in_domain("type_domain", "brewery_type", BREWERY_TYPES),
    ]
    return rules.validate(
        read_table(spark, data_dir, "landing_records"), checks, by=["snapshot_date"]
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids duplicated within a date. ``versions`` is 1 for exact duplicates and higher for conflicting records."""
    landing = read_table(spark, data_dir, "landing_records")
    keys = ["snapshot_date", "id"]
    return (
        lookup_join(landing, repeated_ids(landing, ["snapshot_date"]), keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(record_digest()).alias("versions"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )


def type_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected brewery types and missing allowed types for each feed and date."""
    keys = ["feed_id", "snapshot_date"]
    type_counts = (
        read_table(spark, data_dir, "landing_records")
        .groupBy(*keys, "brewery_type")
        .count()
    )
    unexpected_df = type_counts.filter(known_type().isNull()).select(
        *keys,
        "brewery_type",
        F.lit("unexpected").alias("problem"),
        F.col("count").alias("records"),
    )
    missing_types = F.array_except(
        F.lit(list(BREWERY_TYPES)), F.collect_set(known_type())
    )
    missing_df = type_counts.groupBy(*keys).agg(missing_types.alias("unused"))
    return unexpected_df.union(
        missing_df.select(*keys, F.explode("unused"), F.lit("missing"), F.lit(0))
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks per date and field, with the prior date's null rate. Any null fails a mandatory field."""
    landing = read_table(spark, data_dir, "landing_records")
    counts = summarize_columns(
        landing,
        ["snapshot_date"],
        RECORD_FIELDS,
        lambda field: [
            F.count("*").alias("records"),
            (F.count("*") - F.count(field)).alias("null_count"),
            F.count_if(is_blank(field) if field in TEXT_FIELDS else F.lit(False)).alias(
                "blank_count"
            ),
        ],
    )
    return counts.withColumn(
        "null_share", F.col("null_count") / F.col("records")
    ).withColumns(
        {
            "previous_null_share": F.lag("null_share").over(
                Window.partitionBy("field").orderBy("snapshot_date")
            ),
            "passed": (F.col("null_count") == 0)
            | ~F.col("field").isin(*MANDATORY_FIELDS),
        }
    )


def record_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Split landing rows into accepted and quarantined tables, and return the quarantined rows with their reasons.

    This prevents a few invalid rows from blocking the rest of their snapshot.
    """
    lake = Lake.at(spark, lake_dir)
    landing = read_table(spark, data_dir, "landing_records")
    quarantine_rules = {
        "null_id": F.col("id").isNull(),
        "null_name": F.col("name").isNull(),
        "null_location": F.expr(
            "address_1 is null or city is null or country is null or state is null"
        ),
        "unknown_type": known_type().isNull(),
        "superseded": F.col("superseded"),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in quarantine_rules.items()),
    )
    flagged_df = mark_superseded(landing, ["snapshot_date"]).select(
        *landing.columns, reasons.alias("reasons")
    )
    quarantined_df = replace_table(
        flagged_df.filter("reasons != ''"), lake.path("landing/quarantined")
    )
    accepted_df = flagged_df.filter("reasons = ''").drop("reasons")
    replace_table(
        accepted_df, lake.path("landing/accepted"), "snapshot_date", rebalance=False
    )
    return quarantined_df.select("row_id", "feed_id", "snapshot_date", "id", "reasons")


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots whose size deviates from the feed's rolling median, before a partial load causes deletes."""
    baseline_window = (
        Window.partitionBy("feed_id")
        .orderBy("snapshot_date")
        .rowsBetween(-VOLUME_BASELINE_SNAPSHOTS, -1)
    )
    listing_count = F.col("listings")
    median_count = F.col("usual")
    alert = (
        F.when(listing_count < (1 - VOLUME_TOLERANCE) * median_count, "low")
        .when(listing_count > (1 + VOLUME_TOLERANCE) * median_count, "high")
        .otherwise("none")
    )
    return (
        read_table(spark, data_dir, "landing_records")
        .groupBy("feed_id", "snapshot_date")
        .agg(F.count_distinct("id").alias("listings"))
        .withColumn(
            "sizes", F.sort_array(F.collect_list(listing_count).over(baseline_window))
        )
        .withColumn(
            "usual",
            F.expr(
                "(get(sizes, (size(sizes) - 1) div 2) + get(sizes, size(sizes) div 2)) / 2"
            ),
        )
        .select(
            "feed_id",
            "snapshot_date",
            listing_count,
            median_count,
            alert.alias("alert"),
        )
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country spellings that differ only in case or whitespace, and flag those that bronze cleaning fixes."""
    spellings = (
        read_table(spark, data_dir, "landing_records")
        .filter(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", normalize_text("spelling"))
    )
    inconsistent_countries = (
        spellings.groupBy("folded")
        .agg(
            most_frequent("spelling", "row_count").alias("usual_spelling"),
            F.count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    canonical_spelling = F.col("usual_spelling")
    fixed_by_strip = (F.col("spelling") != canonical_spelling) & (
        strip_leading("spelling") == canonical_spelling
    )
    return lookup_join(spellings, inconsistent_countries, ["folded"]).select(
        "spelling",
        "folded",
        "row_count",
        canonical_spelling,
        fixed_by_strip.alias("fixed_by_strip"),
    )


def position_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries whose coordinates are incomplete, out of range, zero or far from their city's median."""
    city_keys = ["country", "state", "city"]
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    coordinate_error = (
        F.when(longitude.isNull() | latitude.isNull(), "incomplete")
        .when(~has_valid_coordinates(), "out_of_range")
        .when((longitude == 0) & (latitude == 0), "zero")
    )
    flagged_df = (
        read_table(spark, data_dir, "bronze_breweries")
        .filter(longitude.isNotNull() | latitude.isNotNull())
        .select("id", coordinate_error.alias("problem"), *COORDINATES, *city_keys)
    )
    valid_df = flagged_df.filter(F.col("problem").isNull()).dropna(subset=city_keys)
    city_medians = (
        exact_percentiles(
            unpivot_columns(valid_df, COORDINATES, city_keys),
            [*city_keys, "field"],
            "field_value",
            [50],
        )
        .filter(F.col("value_count") >= MIN_CITY_POSITIONS)
        .groupBy(*city_keys)
        .agg(
            *(
                F.max(F.when(F.col("field") == axis, F.col("p50"))).alias(
                    f"city_{axis}"
                )
                for axis in COORDINATES
            )
        )
    )
    distance_degrees = F.greatest(
        longitude_distance(longitude, F.col("city_longitude")),
        F.abs(latitude - F.col("city_latitude")),
    )
    outliers = lookup_join(valid_df, city_medians, city_keys).filter(
        distance_degrees > MAX_DEGREES_FROM_CITY
    )
    return (
        outliers.withColumn("problem", F.lit("far_from_city"))
        .unionByName(
            flagged_df.filter(F.col("problem").isNotNull()), allowMissingColumns=True
        )
        .drop(*city_keys)
    )
