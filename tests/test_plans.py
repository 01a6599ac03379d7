"""Physical plan checks that guard the scalability of jobs on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from taplake.operators.skew import find_hot_keys, lookup_join, many_to_many_join
from taplake.operators.snapshots import distinct_dates
from taplake.plans import (
    bronze,
    changes,
    explore,
    gold,
    history,
    landing,
    quality,
    restatement,
    silver,
    source_health,
)
from taplake.session import session_settings
from taplake.sources.tables import read_table
from tests.support import day, executed_plan, plan_nodes, capture_executed_plans

# Simulate large tables: disable automatic broadcasts and partition coalescing, and lower the skew thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


def largest_task_share(df):
    """Return the largest fraction of rows produced by one task. Counts on the driver to leave the plan unchanged."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts().max() / len(partition_ids)


def test_lookup_join_splits_skewed_key(spark):
    df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) as key", "xxhash64(id) as payload"
    )
    counts_df = df.groupBy("key").count()
    assert largest_task_share(df.join(counts_df, "key")) > 1 / 3
    assert largest_task_share(lookup_join(df, counts_df, ["key"])) < 0.15


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    left_df = spark.range(20).selectExpr("'hot' as key", "id as a")
    right_df = spark.range(5_000).selectExpr("'hot' as key", "id as b")
    assert (
        largest_task_share(
            many_to_many_join(left_df, right_df, ["key"], "left", tile_rows=50)
        )
        < 0.25
    )


def test_sampling_detects_only_the_hot_key(spark):
    assert find_hot_keys(
        spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) as key"), "key"
    ).collect() == [(-1,)]


def test_snapshot_diff_joins_once_and_reuses_deduplication_partitioning(
    spark, sample_dir
):
    plan = executed_plan(changes.snapshot_diff(spark, sample_dir))
    assert (plan.count("Join"), plan.count("Exchange hashpartitioning")) == (1, 2)
    assert plan.count("EqualTo(snapshot_date,") == 2


def test_history_shuffles_rows_once(spark, sample_dir):
    plan = executed_plan(history.daily_change_counts(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(id#") == 1 and plan.count(
        "Join"
    ) == plan.count("BroadcastHashJoin")


def test_landing_prunes_page_log_and_shuffles_bodies_once(spark, odd_dir, lake):
    log_dfs = [
        read_table(spark, odd_dir, name) for name in ("api_extracts", "api_pages")
    ]
    plans = capture_executed_plans(
        spark, lambda: landing.land_extracts(lake, *log_dfs, [day(12)])
    )
    scans = [
        node
        for plan in plans
        for node in plan_nodes(plan, "Scan parquet")
        if "api_pages" in node
    ]
    assert scans and all("GreaterThanOrEqual(extract_id," in scan for scan in scans)
    # Page bodies are shuffled only as buffers of the single aggregation that deduplicates them.
    assert not any(
        "body#" in node for plan in plans for node in plan_nodes(plan, "Exchange")
    )
    assert (
        sum(
            "partial_first(body#" in node
            for plan in plans
            for node in plan_nodes(plan, "SortAggregate")
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [bronze.landing_to_bronze_previous_day, history.directory_as_of]
)
def test_date_filter_is_pushed_down_to_full_record_scans(spark, odd_dir, job):
    plans = capture_executed_plans(spark, lambda: job(spark, odd_dir).collect())
    scans = [
        node
        for plan in plans
        for node in plan_nodes(plan, "Scan parquet")
        if "landing_records" in node
    ]
    wide_scans = [scan for scan in scans if "phone#" in scan]
    assert wide_scans and all(
        re.search(r"(In|EqualTo)\(snapshot_date, ?\[?2025", scan) for scan in wide_scans
    )


def test_daily_bronze_lead_windows_exclude_payload_columns(spark, odd_dir, lake):
    df = read_table(spark, odd_dir, "landing_records")
    plans = capture_executed_plans(
        spark, lambda: restatement.store_daily_bronze(lake, df, distinct_dates(df))
    )
    windows = [
        node for plan in plans for node in plan_nodes(plan, "Window") if "lead(" in node
    ]
    assert windows and not any("phone#" in node for node in windows)


def test_quarantine_sorts_full_rows_only_for_candidate_duplicate_lookup(spark, odd_dir):
    plans = capture_executed_plans(
        spark, lambda: quality.record_quarantine(spark, odd_dir)
    )
    sorts = [
        (plan, node)
        for plan in plans
        for node in plan_nodes(plan, "Sort")
        if "phone#" in node
    ]
    assert sorts and all(
        "isnull(id#" in node and "bit_or(" in plan for plan, node in sorts
    )


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = executed_plan(gold.gold_type_matrix(spark, sample_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<brewery_type:string,country:string>"
    ]


@pytest.mark.parametrize("job", [gold.top_cities, explore.scatter_sample])
def test_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search("WindowGroupLimit.*Partial", executed_plan(job(spark, sample_dir)))


@pytest.mark.parametrize(
    "job",
    [
        explore.sort_by_column,
        explore.value_counts,
        explore.histogram,
        gold.gold_daily_trend,
        history.returning_ids,
        quality.position_outliers,
        silver.star_join,
        silver.silver_partition_refresh,
        source_health.fetch_health,
        source_health.page_fetch_audit,
        source_health.schema_drift,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, odd_dir, job):
    plan = executed_plan(job(spark, odd_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InPandas", plan
    )
