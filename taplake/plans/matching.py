"""Entity resolution: match listings with different ids that belong to the same brewery or operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.records import is_active
from taplake.functions.text import (
    digest,
    empty_to_null,
    normalize_text,
    is_blank,
    phone_digits,
)
from taplake.operators.graph import chain_origins, group_by_shared_keys
from taplake.operators.near_match import find_fuzzy_row_pairs
from taplake.operators.snapshots import Calendar
from taplake.sources.scratch import materialize
from taplake.sources.tables import read_table

ADDRESS_KEY = ("country", "city", "address_1")


def duplicate_listings(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find pairs of active listings with the same address and fuzzy-matching names, which gold double-counts."""
    listings = read_table(spark, data_dir, "bronze_breweries").filter(is_active())
    for field in ("name", *ADDRESS_KEY):
        listings = listings.filter(~is_blank(field))
    blocking_key = digest([normalize_text(field) for field in ADDRESS_KEY])
    pairs = find_fuzzy_row_pairs(
        listings.select(
            "id", blocking_key.alias("block"), normalize_text("name").alias("text")
        ),
        max_edits,
    )
    return pairs.withColumnRenamed("distance", "name_distance")


def linked_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings connected by a shared phone number or website, to count operators rather than listings."""
    listings = read_table(spark, data_dir, "bronze_breweries").filter(is_active())
    return group_by_shared_keys(
        listings, "id", [phone_digits("phone"), empty_to_null("website_url")]
    )


def id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace id replacements, which appear as a delete plus an insert, to each brewery's original and final id."""
    lifespans = materialize(
        _get_id_lifespans(read_table(spark, data_dir, "landing_records")), "lives"
    )
    chains = chain_origins(_match_id_replacements(lifespans)).toDF(
        "id", "origin_id", "hops"
    )
    final_ids = chains.groupBy("origin_id").agg(
        F.max_by("id", "hops").alias("final_id")
    )
    origins = final_ids.withColumns({"id": F.col("origin_id"), "hops": F.lit(0)})
    return lifespans.join(
        chains.join(final_ids, "origin_id").unionByName(origins), "id", "left"
    ).select(
        "id",
        F.coalesce("origin_id", "id").alias("origin_id"),
        F.coalesce("final_id", "id").alias("final_id"),
        F.zeroifnull("hops").alias("hops"),
    )


def _get_id_lifespans(landing: DataFrame) -> DataFrame:
    """Return each id's first step (``arrived``) and last step + 1 (``gone``), with its name and address at each end."""
    step = F.col("step")
    identity = F.when(F.col("name").isNotNull(), F.struct("name", *ADDRESS_KEY))
    first_identity = F.min_by(identity, F.struct(step, F.bitwise_not("row_id")))
    last_identity = F.max_by(identity, F.struct(step, "row_id"))
    return (
        landing.filter(F.col("id").isNotNull())
        .transform(Calendar.of(landing).with_step)
        .groupBy("id")
        .agg(
            F.struct(F.min(step).alias("step"), first_identity.alias("identity")).alias(
                "arrived"
            ),
            F.struct(
                (F.max(step) + 1).alias("step"), last_identity.alias("identity")
            ).alias("gone"),
        )
    )


def _match_id_replacements(lifespans: DataFrame) -> DataFrame:
    """Match new ids to old ids where a name and address has exactly one insert and one delete at the same step.

    Inserts and deletes are counted in one aggregation, so listings sharing an identity are never expanded into pairs.
    """
    return (
        lifespans.selectExpr(
            "stack(2, arrived, id, null, gone, null, id) as (event, new, old)"
        )
        .filter(F.col("event.identity").isNotNull())
        .groupBy(
            *(f"event.identity.{field}" for field in ("name", *ADDRESS_KEY)),
            "event.step",
        )
        .agg(
            *(
                F.when(F.count(id_col) == 1, F.max(id_col)).alias(id_col)
                for id_col in ("new", "old")
            )
        )
        .select("new", "old")
        .dropna()
    )
