"""Source API health reports built from the request logs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.raw_json import (
    JSON_OBJECT_TYPE,
    allow_duplicate_keys,
    json_type,
    string_value,
)
from taplake.operators.ordering import exact_percentiles
from taplake.operators.skew import lookup_join, replicate_rows
from taplake.schema import MANDATORY_FIELDS, PAGE_SIZE, RECORD_FIELDS
from taplake.sources.api_logs import page_elements, page_length, plan_extracts
from taplake.sources.scratch import materialize
from taplake.sources.tables import read_table


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract's required pages with the logged responses and flag the pages to refetch."""
    planned_df = plan_extracts(read_table(spark, data_dir, "api_extracts"))
    required_df = replicate_rows(
        planned_df.select("extract_id", "declared_total", "page_count"),
        "page_count",
        "page",
    ).select(
        "extract_id",
        F.col("page").cast("int"),
        F.least(
            F.lit(PAGE_SIZE), F.col("declared_total") - PAGE_SIZE * (F.col("page") - 1)
        ).alias("expected"),
    )
    logged_df = (
        read_table(spark, data_dir, "api_pages")
        .select(
            "extract_id",
            "page",
            F.col("http_status").eqNullSafe(200).alias("succeeded"),
            page_length().alias("elements"),
        )
        .dropDuplicates(["extract_id", "page"])
    )
    outcome = (
        F.when(F.col("succeeded").isNull(), "missing")
        .when(~F.col("succeeded"), "http_error")
        .when(F.col("elements").isNull(), "not_array")
        .otherwise("ok")
    )
    expected_count = F.col("expected")
    return required_df.join(logged_df, ["extract_id", "page"], "full_outer").select(
        "extract_id",
        "page",
        outcome.alias("outcome"),
        "elements",
        F.zeroifnull(expected_count).cast("int").alias("expected"),
        (
            expected_count.isNotNull() & ~expected_count.eqNullSafe(F.col("elements"))
        ).alias("refetch"),
    )


def count_json_keys(pages_df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``json_key`` and ``json_type`` pair on each extract's valid pages.

    The row with a null key holds the element count. To avoid shuffling response bodies, members are counted
    as they are parsed, and the counts are then divided by the number of times the page was logged.
    """
    allow_duplicate_keys(pages_df.sparkSession)
    page_key = ["extract_id", "page"]
    null_sentinel = F.array(F.lit(None).cast("struct<key: string, value: variant>"))
    members_with_sentinel = F.coalesce(
        F.concat(null_sentinel, F.map_entries("members")), null_sentinel
    )
    raw_counts_df = (
        pages_df.select(
            *page_key, F.explode(page_elements(JSON_OBJECT_TYPE)).alias("members")
        )
        .select(*page_key, F.explode(members_with_sentinel).alias("member"))
        .groupBy(
            *page_key,
            F.col("member.key").alias("json_key"),
            json_type(F.col("member.value")).alias("json_type")
        )
        .count()
    )
    log_counts_df = pages_df.groupBy(*page_key).agg(F.count("*").alias("copies"))
    return (
        raw_counts_df.join(log_counts_df, page_key)
        .groupBy("extract_id", "json_key", "json_type")
        .agg(F.sum(F.expr("count div copies")).alias("occurrences"))
    )


def record_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null and non-string values per extract and field, to diagnose quality gate failures."""
    key = F.col("json_key")
    value_type = F.col("json_type")

    def sum_occurrences(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))

    target_fields = F.when(key.isNull(), F.lit(list(RECORD_FIELDS))).when(
        key.isin(*RECORD_FIELDS), F.array(key)
    )
    counts_df = (
        count_json_keys(read_table(spark, data_dir, "api_pages"))
        .withColumn("field", F.explode(target_fields))
        .groupBy("extract_id", "field")
        .agg(
            sum_occurrences(key.isNull()).alias("records"),
            (sum_occurrences(key.isNull()) - sum_occurrences(key.isNotNull())).alias(
                "absent_count"
            ),
            sum_occurrences(value_type == "null").alias("null_count"),
            sum_occurrences(~value_type.isin("null", "string")).alias(
                "non_string_count"
            ),
        )
    )
    has_valid_values = ~F.col("field").isin(*MANDATORY_FIELDS) | (
        F.col("null_count") + F.col("non_string_count") == 0
    )
    return counts_df.withColumn(
        "passed", (F.col("absent_count") == 0) & has_valid_values
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed each day, to detect new fields and type changes early."""
    extracts_df = read_table(spark, data_dir, "api_extracts").select(
        "extract_id", "feed_id", "run_date"
    )
    key_counts_df = count_json_keys(read_table(spark, data_dir, "api_pages")).dropna(
        subset="json_key"
    )
    return (
        lookup_join(key_counts_df, extracts_df, ["extract_id"])
        .groupBy("run_date", "json_key", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct("feed_id").alias("feeds"),
        )
        .withColumns(
            {
                "is_expected": F.col("json_key").isin(*RECORD_FIELDS),
                "first_seen": F.min("run_date").over(
                    Window.partitionBy("json_key", "json_type")
                ),
            }
        )
    )


def page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids returned on multiple pages of one extract, which indicates the source changed during pagination."""
    allow_duplicate_keys(spark)
    ids = F.transform(
        page_elements("struct<id: variant>"),
        lambda element: string_value(element["id"]),
    )
    return (
        read_table(spark, data_dir, "api_pages")
        .select("extract_id", "page", F.array_compact(ids).alias("ids"))
        .dropDuplicates(["extract_id", "page"])
        .select("extract_id", "page", F.explode("ids").alias("id"))
        .groupBy("extract_id", "id", "page")
        .count()
        .groupBy("extract_id", "id")
        .agg(
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            F.count("*").alias("page_count"),
            F.sum("count").alias("occurrences"),
        )
        .filter("page_count > 1")
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts, retried feeds, failed page requests and exact latency percentiles per run date."""
    extracts_df = read_table(spark, data_dir, "api_extracts")
    attempts_df = (
        extracts_df.groupBy("run_date", "feed_id")
        .count()
        .groupBy("run_date")
        .agg(
            F.count("*").alias("feeds"),
            F.sum("count").alias("attempts"),
            F.count_if(F.col("count") > 1).alias("retried_feeds"),
        )
    )
    pages_df = read_table(spark, data_dir, "api_pages").select(
        "extract_id", "page", "http_status", "elapsed_ms"
    )
    dated_pages_df = lookup_join(
        pages_df.distinct(),
        extracts_df.select("extract_id", "run_date"),
        ["extract_id"],
    )
    requests_df = materialize(
        dated_pages_df.select("run_date", "http_status", "elapsed_ms"), "requests"
    )
    outcomes_df = requests_df.groupBy("run_date").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        F.count_if(F.col("http_status") != 200).alias("http_errors"),
    )
    latency_df = exact_percentiles(requests_df, ["run_date"], "elapsed_ms", [50, 95])
    return (
        attempts_df.join(outcomes_df, "run_date", "left")
        .fillna(0)
        .join(
            latency_df.selectExpr("run_date", "p50 as p50_ms", "p95 as p95_ms"),
            "run_date",
            "left",
        )
    )
