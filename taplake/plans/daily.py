"""Daily pipeline: landing, data quality validation, bronze, silver and gold.

Feeds are validated independently, so a failed feed never blocks the others.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.dates import date_literal
from taplake.functions.records import is_active, typed_fields
from taplake.operators.diff import change_counts, merge_snapshot
from taplake.operators.skew import lookup_join
from taplake.operators.snapshots import distinct_dates, date_before, last_date
from taplake.plans.bronze import BRONZE_COLUMNS, merge_with_baseline, with_clean_country
from taplake.plans.drills import INJECTED_FAILURE_MESSAGE, FaultInjectingLake
from taplake.plans.gate import check_landed_extracts
from taplake.plans.gold import publish_gold
from taplake.plans.lake import Lake
from taplake.plans.landing import land_extracts
from taplake.plans.listings import build_snapshot
from taplake.plans.silver import SILVER_TABLES, write_silver
from taplake.plans.stages import Stage, StageFailed, run_stages
from taplake.schema import BASELINE_DATE, FEED_KEY, INPUT_TABLES
from taplake.session import run_concurrently
from taplake.sources.api_logs import METADATA_PAGE
from taplake.sources.paged import PullPolicy, pull_feeds
from taplake.sources.storage import empty_table
from taplake.sources.tables import read_table


class NoValidFeedsError(RuntimeError):
    """Raised when no feed both landed and passed validation."""


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a daily run.

    Attributes:
        rolling: Compare with the previous bronze version, so a failed feed keeps its last valid rows.
            Otherwise every date is compared with the baseline and a failed feed has no rows.
        every_type_required: Block feeds that are missing a known type, as well as those with an unknown type.
        stop_if_nothing_passed: Fail instead of publishing when no feed passes validation. The next
            attempt for that date then pulls the feeds again.
        publish: Build silver and gold after bronze.
        include_deleted: Include deleted breweries in the gold counts.
        redo: Rerun stages that have already completed for the date.
    """

    rolling: bool = False
    every_type_required: bool = True
    stop_if_nothing_passed: bool = False
    publish: bool = True
    include_deleted: bool = True
    redo: bool = False


def run_feeds(
    feeds: DataFrame,
    policy: PullPolicy,
    run_date: date,
    lake_dir: str,
    baseline: DataFrame | None = None,
    options: RunOptions = RunOptions(rolling=True),
) -> DataFrame:
    """Process one date from extraction to gold and return its run log. ``feeds`` needs ``feed_id`` and ``url``."""
    lake = Lake(feeds.sparkSession, lake_dir)
    baseline = (
        empty_table(lake.spark, INPUT_TABLES["baseline_records"])
        if baseline is None
        else baseline
    )
    return run_day(
        lake,
        run_date,
        partial(log_pulls, lake, feeds, run_date, policy),
        baseline,
        options,
    )


def log_pulls(
    lake: Lake, feeds: DataFrame, run_date: date, policy: PullPolicy
) -> tuple[DataFrame, DataFrame]:
    """Pull the feeds, overwrite the extract and page logs for ``run_date`` only, and return those stored logs."""
    extracts, pages = pull_feeds(feeds, run_date, policy)
    extract_log = lake["extract_log"]
    page_log = lake["page_log"]
    run_concurrently(
        lake.spark,
        partial(extract_log.write, extracts.drop("run_date"), run_date),
        partial(page_log.write, pages, run_date),
    )
    return extract_log.read(run_date).withColumn(
        "run_date", date_literal(run_date)
    ), page_log.read(run_date)


def run_day(
    lake: Lake,
    run_date: date,
    extract_fn: Callable[[], tuple[DataFrame, DataFrame]],
    baseline: DataFrame,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run the pipeline for one date and return its ``run_log``.

    ``extract_fn`` returns the extract log and the page log, and is called only if the landing stage needs to run.
    The run log holds each feed's outcome (not_landed, blocked or loaded), its change counts and, on failure, the
    cause and the failed request's page and status. Reruns are idempotent after either an interruption or a success,
    unless an earlier date was reprocessed in rolling mode in the meantime.
    """
    stages = [
        Stage(
            "landing",
            ["pulls", "landing"],
            lambda: land_extracts(lake, *extract_fn(), [run_date]),
        ),
        Stage("validation", ["verdicts"], partial(_validate, lake, run_date, options)),
        Stage(
            "bronze",
            ["bronze"],
            partial(_load_valid_feeds, lake, run_date, baseline, options),
            options.rolling,
        ),
        Stage("report", ["run_log"], partial(_write_run_log, lake, run_date)),
    ]
    if options.publish:
        stages += _publishing_stages(lake, run_date, options.include_deleted)
    was_validated = lake["verdicts"].finished_at(run_date) is not None
    needs_retry = (
        options.stop_if_nothing_passed
        and was_validated
        and _read_valid_feeds(lake, run_date).isEmpty()
    )
    run_stages(lake, run_date, stages, redo=options.redo or needs_retry)
    return lake["run_log"].read(run_date)


def run_landed_day(
    lake: Lake,
    run_date: date,
    landing: DataFrame,
    baseline: DataFrame,
    redo: bool = False,
) -> list[str]:
    """Build bronze, silver and gold from existing landing rows, skipping validation.

    Returns the names of the stages that ran.
    """
    return run_stages(
        lake, run_date, landed_day_stages(lake, run_date, landing, baseline), redo
    )


def landed_day_stages(
    lake: Lake, run_date: date, landing: DataFrame, baseline: DataFrame
) -> list[Stage]:
    """Build the stages for ``run_landed_day``."""
    merge = partial(merge_with_baseline, lake, baseline, landing, run_date)
    bronze_stage = Stage("bronze", ["bronze", "change_notices", "dropped_rows"], merge)
    return [bronze_stage, *_publishing_stages(lake, run_date, include_deleted=True)]


def _read_valid_feeds(lake: Lake, run_date: date) -> DataFrame:
    return (
        lake["verdicts"]
        .read(run_date)
        .filter(F.col("cause").isNull())
        .select("feed_id")
    )


def _validate(lake: Lake, run_date: date, options: RunOptions) -> None:
    check_landed_extracts(lake, run_date, options.every_type_required)
    if options.stop_if_nothing_passed and _read_valid_feeds(lake, run_date).isEmpty():
        feeds_per_cause = (
            _feed_outcomes(lake, run_date).groupBy("cause").count().collect()
        )
        raise NoValidFeedsError(
            f"no feed got through; feeds per cause: {dict(feeds_per_cause)}"
        )


def _load_valid_feeds(
    lake: Lake, run_date: date, baseline: DataFrame, options: RunOptions
) -> None:
    valid_feeds = _read_valid_feeds(lake, run_date)
    new = lookup_join(lake["landing"].read(run_date), valid_feeds, ["feed_id"]).select(
        "feed_id", *typed_fields("record")
    )
    if not options.rolling:
        bronze = merge_snapshot(
            build_snapshot(
                lookup_join(baseline, valid_feeds, ["feed_id"]), ["feed_id"]
            ),
            new,
            FEED_KEY,
        )
    elif previous_date := lake["bronze"].latest(before=run_date):
        existing = (
            lake["bronze"]
            .read(previous_date)
            .withColumn("country", F.coalesce("served_country", "country"))
        )
        bronze = _merge_feeds(existing, new, valid_feeds)
    else:
        initial_state = build_snapshot(baseline, ["feed_id"]).selectExpr(
            "*", "'ok' as status", "0L as updated_count"
        )
        bronze = _merge_feeds(initial_state, new, valid_feeds)
    lake["bronze"].write(with_clean_country(bronze), run_date)


def _merge_feeds(existing: DataFrame, new: DataFrame, feeds: DataFrame) -> DataFrame:
    """Merge the given feeds' snapshots into bronze, leaving rows from all other feeds unchanged."""
    merged = merge_snapshot(
        lookup_join(existing, feeds, ["feed_id"]),
        new,
        FEED_KEY,
        carry=["updated_count"],
    )
    updated_count = F.zeroifnull("updated_count") + (
        F.col("change_type") == "updated"
    ).cast("bigint")
    unchanged = lookup_join(existing, feeds, ["feed_id"], "left_anti").withColumn(
        "change_type", F.lit("unchanged")
    )
    return merged.withColumn("updated_count", updated_count).union(
        unchanged.select(*merged.columns)
    )


def _feed_outcomes(lake: Lake, run_date: date) -> DataFrame:
    """Return each pulled feed's ``outcome``, any failure ``cause``, and the failed request if it did not land."""
    no_metadata = F.col("declared_total").isNull()
    failure = F.struct(
        F.when(no_metadata, "no_metadata").otherwise("bad_page").alias("cause"),
        F.when(no_metadata, METADATA_PAGE)
        .otherwise(F.col("first_bad_page"))
        .alias("failed_page"),
        "http_status",
    )
    last_failure = F.when(~F.some("landed"), F.max_by(failure, "extract_id"))
    feeds = (
        lake["pulls"].read(run_date).groupBy("feed_id").agg(last_failure.alias("fault"))
    )
    outcome = (
        F.when(F.col("fault").isNotNull(), "not_landed")
        .when(F.col("cause").isNotNull(), "blocked")
        .otherwise("loaded")
    )
    cause = F.coalesce("fault.cause", "cause")
    return feeds.join(lake["verdicts"].read(run_date), "feed_id", "left").select(
        "feed_id",
        outcome.alias("outcome"),
        cause.alias("cause"),
        "fault.failed_page",
        "fault.http_status",
    )


def _write_run_log(lake: Lake, run_date: date) -> None:
    counts = (
        lake["bronze"]
        .read(run_date)
        .groupBy("feed_id")
        .agg(
            *change_counts(),
            F.count_if(is_active()).alias("live_rows"),
            F.count("*").alias("bronze_rows"),
        )
    )
    run_log = _feed_outcomes(lake, run_date).join(counts, "feed_id", "left")
    lake["run_log"].write(run_log.fillna(0, counts.columns[1:]), run_date)


def _publishing_stages(
    lake: Lake, run_date: date, include_deleted: bool
) -> list[Stage]:
    def build_silver() -> None:
        write_silver(lake, lake["bronze"].read(run_date), run_date)

    build_gold = partial(publish_gold, lake, run_date, include_deleted)
    return [
        Stage("silver", SILVER_TABLES, build_silver),
        Stage("gold", ["gold"], build_gold),
    ]


def _read_request_logs_and_baseline(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    extracts, baseline = (
        read_table(spark, data_dir, name)
        for name in ("api_extracts", "baseline_records")
    )
    return extracts, read_table(spark, data_dir, "api_pages"), baseline


def daily_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Process one logged date (the latest by default) against the baseline and return its stored gold table."""
    lake = Lake.at(spark, lake_dir)
    extracts, pages, baseline = _read_request_logs_and_baseline(spark, data_dir)
    run_date = run_date or last_date(extracts, "run_date") or BASELINE_DATE
    run_day(lake, run_date, lambda: (extracts, pages), baseline)
    return lake["gold"].read(run_date)


def daily_run_series(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally load every logged date into bronze and return the stored run log."""
    run_log = _load_all_days(spark, data_dir, lake_dir)["run_log"].read_all()
    return run_log.select(
        "feed_id",
        "run_date",
        "outcome",
        "inserted",
        "deleted",
        "live_rows",
        "bronze_rows",
    )


def rolling_bronze(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load every logged date and return the last valid record, status and update count per feed and brewery."""
    bronze = _load_all_days(spark, data_dir, lake_dir)["bronze"].read_latest()
    return bronze.select("feed_id", *BRONZE_COLUMNS, "updated_count")


def _load_all_days(spark: SparkSession, data_dir: str, lake_dir: str | None) -> Lake:
    """Load every logged date into bronze.

    Landing does not depend on earlier dates, so all pending dates are landed in a single pass over the logs.
    """
    lake = Lake.at(spark, lake_dir)
    extracts, pages, baseline = _read_request_logs_and_baseline(spark, data_dir)
    run_dates = distinct_dates(extracts, "run_date") or [BASELINE_DATE]
    if pending_dates := sorted(set(run_dates) - set(lake["landing"].versions())):
        land_extracts(lake, extracts, pages, pending_dates)
    for run_date in run_dates:
        run_day(
            lake,
            run_date,
            lambda: (extracts, pages),
            baseline,
            RunOptions(rolling=True, publish=False),
        )
    return lake


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery in a scratch lake: fail the latest run partway through silver, resume it and return gold.

    The previous date is processed first, so an earlier gold version stays available to readers.
    """
    lake = Lake.at(spark, None)
    landing, baseline = (
        read_table(spark, data_dir, name)
        for name in ("landing_records", "baseline_records")
    )
    run_date = last_date(landing) or BASELINE_DATE
    if previous_date := date_before(landing, run_date):
        run_landed_day(lake, previous_date, landing, baseline)
    try:
        run_landed_day(
            FaultInjectingLake(spark, lake.root, SILVER_TABLES[1:]),
            run_date,
            landing,
            baseline,
        )
    except StageFailed as exc:
        if INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
    run_landed_day(lake, run_date, landing, baseline)
    return lake["gold"].read_latest()
