"""The command line: run or rebuild a day, run one job, or look at a stored table."""

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from taplake.operators import profile
from taplake.operators.diff import CHANGE_TYPES
from taplake.operators.snapshots import filter_by_date
from taplake.plans.daily import RunOptions, run_feeds, run_landed_day
from taplake.plans.lake import Lake
from taplake.plans.restatement import restate_bronze
from taplake.plans.stages import StageFailed
from taplake.schema import BASELINE_DATE, INPUT_TABLES
from taplake.session import build_session
from taplake.sources.paged import PullPolicy
from taplake.sources.snapshot_files import read_snapshot_files, list_snapshot_dates
from taplake.sources.storage import constant_table, empty_table, read_stored

# Feed id used when the lake is loaded from a single URL.
DEFAULT_FEED_ID = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 for a failed stage and 2 for an invalid path, column or condition."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("taplake").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except StageFailed as error:
        print(error, file=sys.stderr)
        return 1
    except (AnalysisException, FileNotFoundError) as error:
        print(str(error).splitlines()[0], file=sys.stderr)
        return 2
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.url:
        feeds = constant_table(
            spark,
            F.lit(DEFAULT_FEED_ID).alias("feed_id"),
            F.lit(options.url).alias("url"),
        )
    else:
        feeds = spark.read.parquet(options.feeds)
    run_options = RunOptions(
        rolling=options.rolling,
        every_type_required=not options.allow_missing_types,
        stop_if_nothing_passed=True,
        include_deleted=not options.live_only,
        redo=options.redo,
    )
    policy = PullPolicy(connections=options.connections)
    run_log = run_feeds(
        feeds,
        policy,
        options.date,
        options.lake,
        _read_baseline(spark, options),
        run_options,
    )
    counts = [F.sum(change_type).alias(change_type) for change_type in CHANGE_TYPES]
    run_log.groupBy("outcome", "cause").agg(F.count("*").alias("feeds"), *counts).show(
        truncate=False
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    earlier_dates = [
        day for day in list_snapshot_dates(spark, options.files) if day < options.date
    ]
    comparison_date = (
        max(earlier_dates, default=None) if options.previous else BASELINE_DATE
    )
    lake = Lake(spark, options.lake)
    new_df, old_df = (
        _read_snapshot_files(spark, options.files, day)
        for day in (options.date, comparison_date)
    )
    run_landed_day(lake, options.date, new_df, old_df, redo=True)
    lake["change_notices"].read(options.date).show()


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    landing = read_stored(spark, options.landing, INPUT_TABLES["landing_records"])
    restate_bronze(landing, options.date, options.lake).groupBy(
        "run_date"
    ).count().orderBy("run_date").show(1_000)


def _read_snapshot_files(
    spark: SparkSession, snapshot_dir: str, day: date | None
) -> DataFrame:
    """Read the snapshot for ``day``, raising if its file is missing. Return no rows if ``day`` is None."""
    if day and day not in list_snapshot_dates(spark, snapshot_dir):
        raise FileNotFoundError(f"{snapshot_dir} holds no snapshot file dated {day}")
    return filter_by_date(read_snapshot_files(spark, snapshot_dir), day)


def _read_baseline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.baseline_files:
        records = _read_snapshot_files(spark, options.baseline_files, BASELINE_DATE)
        return records.withColumn("feed_id", F.lit(DEFAULT_FEED_ID).cast("bigint"))
    schema = INPUT_TABLES["baseline_records"]
    return (
        read_stored(spark, options.baseline, schema)
        if options.baseline
        else empty_table(spark, schema)
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    accepts_lake_dir = "lake_dir" in inspect.signature(options.job).parameters
    result = options.job(
        spark, options.data, **({"lake_dir": options.lake} if accepts_lake_dir else {})
    )
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _find_job(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        job = getattr(
            importlib.import_module(f"taplake.plans.{module_name}"), function_name
        )
        is_job = list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    except (ImportError, AttributeError, TypeError):
        is_job = False
    if not is_job:
        raise argparse.ArgumentTypeError(f"taplake.plans has no job {name}")
    return job


def _read_matching_rows(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    df = spark.read.parquet(options.table)
    return profile.filter_project(df, options.where, df.columns).drop("match_count")


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    df = _read_matching_rows(spark, options)
    key = options.key or df.columns[0]
    order = profile.sort_order(
        options.sort or key, key, ascending=not options.descending
    )
    page = profile.sorted_page(df, order, options.start, options.rows)
    page.select(*(options.columns or df.columns)).show(options.rows, truncate=False)
    print(f"{df.count()} rows match")


def _chart(spark: SparkSession, options: argparse.Namespace) -> None:
    df = _read_matching_rows(spark, options)
    columns = [options.column]
    if isinstance(df.select(*columns).schema[0].dataType, NumericType):
        distribution = profile.histogram(df, columns).orderBy("bin")
    else:
        distribution = profile.value_counts(df, columns).orderBy("value_order")
    distribution.drop("field").show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="taplake", description=__doc__)
    commands = parser.add_subparsers(required=True)
    _add_run_arguments(
        commands.add_parser(
            "run", help="pull the feeds and take one day through to gold"
        )
    )
    _add_rebuild_arguments(
        commands.add_parser(
            "rebuild", help="build a day's bronze, silver and gold from snapshot files"
        )
    )
    _add_restate_arguments(
        commands.add_parser(
            "restate", help="redo a past day's bronze and that of all later days"
        )
    )
    _add_job_arguments(
        commands.add_parser("job", help="run one job on a folder of input tables")
    )
    _add_browse_arguments(
        commands.add_parser("show", help="print a sorted stretch of a table"),
        commands.add_parser("chart", help="print a column's histogram or value counts"),
    )
    return parser


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run)
    parser.add_argument("--lake", required=True, help="the lake folder")
    parser.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the run date, as YYYY-MM-DD",
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="the address of a single paged service")
    source.add_argument("--feeds", help="a Parquet table of feed_id and url")
    baseline = parser.add_mutually_exclusive_group()
    baseline.add_argument(
        "--baseline", help="a Parquet table of row_id, feed_id and the record fields"
    )
    baseline.add_argument(
        "--baseline-files",
        help="for a single service, a folder that holds 19000101_data.json",
    )
    parser.add_argument(
        "--connections", type=int, help="the most requests to have open at once"
    )
    parser.add_argument(
        "--rolling",
        action="store_true",
        help="compare with the previous bronze, not the baseline",
    )
    parser.add_argument(
        "--allow-missing-types",
        action="store_true",
        help="pass feeds that lack a known type",
    )
    parser.add_argument(
        "--live-only", action="store_true", help="leave deleted breweries out of gold"
    )
    parser.add_argument(
        "--redo",
        action="store_true",
        help="pull and build the date again even if it has landed",
    )


def _add_rebuild_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_rebuild)
    parser.add_argument("--lake", required=True, help="the lake folder")
    parser.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the snapshot's date, as YYYY-MM-DD",
    )
    parser.add_argument(
        "--files", required=True, help="a folder of YYYYMMDD_data.json files"
    )
    parser.add_argument(
        "--previous",
        action="store_true",
        help="compare with the snapshot before, not the baseline",
    )


def _add_restate_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_restate)
    parser.add_argument("--lake", required=True, help="the lake folder")
    parser.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the first date to redo, as YYYY-MM-DD",
    )
    parser.add_argument(
        "--landing",
        required=True,
        help="a Parquet table of the landed rows, late ones included",
    )


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_job)
    parser.add_argument(
        "job",
        type=_find_job,
        help="a module and function of taplake.plans, such as gold.top_cities",
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--lake", help="the folder for the tables that the job stores")
    parser.add_argument(
        "--out",
        help="a new folder for the result; without it the first rows are printed",
    )


def _add_browse_arguments(
    show_parser: argparse.ArgumentParser, chart_parser: argparse.ArgumentParser
) -> None:
    for parser in (show_parser, chart_parser):
        parser.add_argument("table", help="a Parquet file or folder")
        parser.add_argument(
            "--where",
            action="append",
            default=[],
            help="a Spark SQL condition; may be repeated",
        )
        parser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )

    show_parser.set_defaults(command=_show)
    show_parser.add_argument(
        "--columns", nargs="+", help="the columns to print, in this order"
    )
    show_parser.add_argument("--sort", help="the column to sort by")
    show_parser.add_argument("--descending", action="store_true")
    show_parser.add_argument(
        "--key", help="the unique column that settles ties; by default the first"
    )
    show_parser.add_argument(
        "--start", type=int, default=0, help="the position of the first row, from 0"
    )

    chart_parser.set_defaults(command=_chart)
    chart_parser.add_argument(
        "column", help="a text column to count or a numeric one to bin"
    )
