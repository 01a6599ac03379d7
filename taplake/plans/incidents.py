"""Incident reporting: which pipeline stage failed and which run date each layer is still serving."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.dates import date_literal
from taplake.operators.snapshots import distinct_dates
from taplake.plans.daily import landed_day_stages
from taplake.plans.drills import FaultInjectingLake
from taplake.plans.gold import COUNT_COLUMN
from taplake.plans.lake import Lake
from taplake.plans.stages import Stage, StageFailed, run_stages, serving_date
from taplake.sources.tables import read_table

FAILURE_MESSAGES = {
    "bronze": "Error: Failed to create bronze tables",
    "silver": "Error: Failed to create silver tables",
    "gold": "Error: Failed to create gold table",
}
# Inject the silver failure into a dimension table, leaving a completed fact table that must not be served.
_TABLE_TO_FAIL = {"bronze": "bronze", "silver": "address_dim", "gold": "gold"}


def run_and_report(
    lake: Lake, run_date: date, landing: DataFrame, baseline: DataFrame
) -> None:
    """Run bronze, silver and gold for a date, recording each outcome in ``stage_reports`` instead of raising.

    On failure, the underlying error is recorded in ``stopped_runs`` under the same date.
    """
    stages = landed_day_stages(lake, run_date, landing, baseline)
    try:
        run_stages(lake, run_date, stages)
        completed_count = len(stages)
    except StageFailed as exc:
        completed_count = [stage.name for stage in stages].index(exc.stage)
    outcomes = ["done"] * completed_count + ["failed"] + ["skipped"] * len(stages)
    reports = (
        _build_stage_report(lake, run_date, stage, outcome)
        for stage, outcome in zip(stages, outcomes)
    )
    lake["stage_reports"].write(reduce(DataFrame.union, reports), run_date)


def _build_stage_report(
    lake: Lake, run_date: date, stage: Stage, outcome: str
) -> DataFrame:
    served_date = serving_date(lake, stage.tables, before=run_date + timedelta(days=1))
    table = lake[stage.tables[0]]
    return (table.read(served_date) if served_date else table.read()).agg(
        F.lit(stage.name).alias("stage"),
        F.lit(outcome).alias("outcome"),
        date_literal(served_date).alias("serving_date"),
        (
            F.zeroifnull(F.sum(COUNT_COLUMN)) if stage.name == "gold" else F.count("*")
        ).alias("breweries"),
        F.lit(FAILURE_MESSAGES[stage.name] if outcome == "failed" else None)
        .cast("string")
        .alias("message"),
    )


def stage_failure_notices(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    forced_failures: Sequence[str | None] = (None, "bronze", "silver", "gold"),
) -> DataFrame:
    """Process each landed date, cycling through ``forced_failures`` to inject faults, and return the stage reports."""
    lake = Lake.at(spark, lake_dir)
    landing, baseline = (
        read_table(spark, data_dir, name)
        for name in ("landing_records", "baseline_records")
    )
    for run_date, stage in zip(
        distinct_dates(landing), cycle(forced_failures or [None])
    ):
        failing_tables = [_TABLE_TO_FAIL[stage]] if stage else []
        run_and_report(
            FaultInjectingLake(spark, lake.root, failing_tables),
            run_date,
            landing,
            baseline,
        )
    reports = lake["stage_reports"].read_all()
    return reports.select("run_date", *reports.drop("run_date").columns)
