"""Gold layer: brewery counts by location and type.

By default, counts include deleted breweries, and unknown types are grouped under null.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.dates import date_literal
from taplake.functions.records import clean_country, is_active, known_type
from taplake.operators import star
from taplake.operators.ordering import top_n_per_group
from taplake.operators.snapshots import (
    Calendar,
    first_date,
    latest_rows,
    filter_by_date,
)
from taplake.plans.lake import UNDATED, Lake
from taplake.plans.listings import build_snapshot
from taplake.schema import BASELINE_DATE, BREWERY_TYPES, FEED_KEY
from taplake.sources.storage import replace_table
from taplake.sources.tables import read_table

GOLD_GROUP_COLUMNS = ("country", "brewery_type")
COUNT_COLUMN = "num_of_breweries"


def gold_group() -> Column:
    """Return a record's gold grouping key as a struct of country and brewery type."""
    return F.struct(clean_country(), known_type())


def write_gold(
    lake: Lake,
    fact: DataFrame,
    addresses: DataFrame,
    run_date: date,
    join_keys: Sequence[str] = ("id",),
) -> None:
    """Count fact rows by address country and type label, and write the result to gold for ``run_date``."""
    decoded_fact = star.decode(fact, "brewery_type", BREWERY_TYPES)
    lake["gold"].write(
        star.count_star_join(
            decoded_fact, addresses, join_keys, "brewery_type", "country", COUNT_COLUMN
        ),
        run_date,
    )


def publish_gold(lake: Lake, run_date: date, include_deleted: bool = True) -> None:
    """Write gold for ``run_date`` from the lake's silver tables, where an id may appear in multiple feeds.

    ``FEED_KEY`` is unique in both tables, so each is repartitioned by it once for both the aggregation and the join.
    """
    fact, addresses = (
        lake[name].read(run_date).fillna({"feed_id": 0}).repartition(*FEED_KEY)
        for name in ("fact", "address_dim")
    )
    write_gold(
        lake,
        fact if include_deleted else fact.filter(is_active()),
        addresses,
        run_date,
        FEED_KEY,
    )


def silver_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date = UNDATED,
) -> DataFrame:
    """Write and return brewery counts by country and type from the stored silver star schema."""
    lake = Lake.at(spark, lake_dir)
    fact, addresses = (
        read_table(spark, data_dir, name)
        for name in ("silver_fact", "silver_addresses")
    )
    write_gold(lake, fact, addresses, run_date)
    return lake["gold"].read(run_date)


def gold_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and deleted breweries by country and type, with each type's share of the country's active total."""
    return (
        read_table(spark, data_dir, "bronze_breweries")
        .groupBy("country", known_type())
        .agg(
            F.count_if(is_active()).alias(COUNT_COLUMN),
            F.count_if(~is_active()).alias("num_deleted"),
        )
        .withColumn(
            "country_share",
            F.try_divide(
                F.col(COUNT_COLUMN),
                F.sum(COUNT_COLUMN).over(Window.partitionBy("country")),
            ),
        )
    )


def gold_location_rollup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return counts at city, state, country and world level, per type and across all types.

    Rows are pre-aggregated by city and type, so the eight grouping sets expand the counts instead of the full table.
    """
    location_columns = ["country", "state", "city"]
    location_groupings = [
        location_columns[:depth] for depth in range(len(location_columns) + 1)
    ]
    location_level = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in reversed(location_columns)),
        F.lit("world"),
    )
    all_types = F.grouping("brewery_type") == 1
    rollup = (
        read_table(spark, data_dir, "bronze_breweries")
        .groupBy(*location_columns, known_type())
        .count()
        .groupingSets(
            location_groupings
            + [[*columns, "brewery_type"] for columns in location_groupings],
            *location_columns,
            "brewery_type",
        )
        .agg(
            location_level.alias("location_level"),
            all_types.alias("all_types"),
            F.sum("count").alias(COUNT_COLUMN),
        )
        .select(
            "location_level",
            *location_columns,
            "all_types",
            "brewery_type",
            COUNT_COLUMN,
        )
    )
    return replace_table(rollup, Lake.at(spark, lake_dir).path("gold/location_rollup"))


def gold_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot brewery counts to one row per country and one column per type."""
    return (
        read_table(spark, data_dir, "bronze_breweries")
        .groupBy("country")
        .agg(
            *(
                F.count_if(F.col("brewery_type") == label).alias(f"n_{label}")
                for label in BREWERY_TYPES
            ),
            F.count_if(known_type().isNull()).alias("n_other"),
            F.count("*").alias(COUNT_COLUMN),
        )
    )


def gold_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by snapshot date, country and type, with the net change from the previous snapshot."""
    landing = read_table(spark, data_dir, "landing_records")
    snapshots = build_snapshot(
        landing, ["snapshot_date"], [clean_country(), known_type()]
    )
    counts = star.count_by(
        snapshots, ["snapshot_date", *GOLD_GROUP_COLUMNS], "id", COUNT_COLUMN
    )
    previous_count = F.lag(COUNT_COLUMN).over(
        Window.partitionBy(*GOLD_GROUP_COLUMNS).orderBy("snapshot_date")
    )
    return (
        Calendar.of(landing)
        .fill(counts, GOLD_GROUP_COLUMNS)
        .fillna(0, [COUNT_COLUMN])
        .select(
            "snapshot_date",
            *GOLD_GROUP_COLUMNS,
            COUNT_COLUMN,
            (F.col(COUNT_COLUMN) - previous_count).alias("net_change"),
        )
    )


def refresh_gold(
    lake: Lake, bronze: DataFrame, landing: DataFrame, run_date: date
) -> None:
    """Incrementally update the gold counts of ``bronze`` with the inserts and group changes landed on ``run_date``.

    Group changes are stored alongside the counts so later runs can look up each brewery's current group.
    Does nothing if ``run_date`` is on or before the last applied date.
    """
    gold = lake["gold"]
    deltas_table = lake["gold_moves"]
    group_changes_table = lake["gold_movers"]
    last_applied_date = gold.latest()
    if last_applied_date is None:
        gold.write(
            star.count_by(
                bronze.select("id", clean_country(), known_type()),
                GOLD_GROUP_COLUMNS,
                "id",
                COUNT_COLUMN,
            ),
            UNDATED,
        )
    elif last_applied_date >= run_date:
        return
    incoming_groups = build_snapshot(
        filter_by_date(landing, run_date), values=[gold_group().alias("new")]
    )
    current_groups = bronze.select("id", gold_group().alias("old"))
    if applied_dates := gold.versions(after=UNDATED):
        latest_changes = latest_rows(
            group_changes_table.read(*applied_dates), ["id"], "moved_on"
        ).select("id", F.col("new").alias("old"))
        current_groups = current_groups.join(latest_changes, "id", "left_anti").union(
            latest_changes
        )
    group_changes = incoming_groups.join(current_groups, "id", "left").filter(
        "old is distinct from new"
    )
    group_changes_table.write(
        group_changes.withColumn("moved_on", date_literal(run_date)), run_date
    )
    deltas_table.write(
        star.count_transitions(group_changes_table.read(run_date)), run_date
    )
    gold.write(
        star.apply_count_deltas(
            gold.read_latest(), deltas_table.read(run_date), COUNT_COLUMN
        ),
        run_date,
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the first landed snapshot to the gold counts of bronze; return each group's old count, deltas and new count."""
    lake = Lake.at(spark, lake_dir)
    landing = read_table(spark, data_dir, "landing_records")
    run_date = first_date(landing) or BASELINE_DATE
    refresh_gold(
        lake, read_table(spark, data_dir, "bronze_breweries"), landing, run_date
    )
    metrics = (
        lake["gold"]
        .read_latest(before=run_date)
        .withColumnRenamed(COUNT_COLUMN, "count_before")
        .unionByName(lake["gold_moves"].read(run_date), allowMissingColumns=True)
        .unionByName(lake["gold"].read(run_date), allowMissingColumns=True)
    )
    return metrics.groupBy(*GOLD_GROUP_COLUMNS).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("count_before", "entered", "departed", COUNT_COLUMN)
        )
    )


def top_cities(
    spark: SparkSession, data_dir: str, cities_per_country: int = 5
) -> DataFrame:
    """Return each country's top cities by active brewery count, with their share of the country total."""
    city_counts = (
        read_table(spark, data_dir, "bronze_breweries")
        .filter(is_active() & F.col("country").isNotNull() & F.col("city").isNotNull())
        .groupBy("country", "state", "city")
        .agg(F.count("*").alias(COUNT_COLUMN))
    )
    order_by = [F.desc(COUNT_COLUMN), "city", F.asc_nulls_last("state")]
    ranked_cities = top_n_per_group(
        city_counts, ["country"], order_by, cities_per_country, "city_rank"
    )
    country_totals = city_counts.groupBy("country").agg(
        F.sum(COUNT_COLUMN).alias("in_country")
    )
    return ranked_cities.join(country_totals, "country").select(
        "country",
        "city_rank",
        "state",
        "city",
        COUNT_COLUMN,
        (F.col(COUNT_COLUMN) / F.col("in_country")).alias("country_share"),
    )
