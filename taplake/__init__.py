"""A snapshot data lake on Spark: ingest paginated JSON, validate it, and build bronze, silver and gold tables.

The most commonly used APIs are re-exported here. The jobs are in ``taplake.plans`` and
``taplake.streaming``.
"""

from taplake.operators.diff import (
    change_summary,
    changed_cells,
    merge_snapshot,
    snapshot_diff,
)
from taplake.operators.profile import (
    column_profile,
    filter_project,
    histogram,
    sort_by_column,
    value_counts,
)
from taplake.operators.rules import QualityError, enforce, validate
from taplake.operators.snapshots import latest_rows
from taplake.operators.star import count_by, decode, encode, split_star, star_join
from taplake.plans.daily import RunOptions, run_day, run_feeds
from taplake.plans.lake import Lake
from taplake.session import build_session
from taplake.sources.paged import PullPolicy, pull_feeds, read_paged
from taplake.sources.snapshot_files import read_snapshot_files, write_snapshot_files

__all__ = [
    "Lake",
    "PullPolicy",
    "QualityError",
    "RunOptions",
    "build_session",
    "change_summary",
    "changed_cells",
    "column_profile",
    "count_by",
    "decode",
    "encode",
    "enforce",
    "filter_project",
    "histogram",
    "latest_rows",
    "merge_snapshot",
    "pull_feeds",
    "read_paged",
    "read_snapshot_files",
    "run_day",
    "run_feeds",
    "snapshot_diff",
    "sort_by_column",
    "split_star",
    "star_join",
    "validate",
    "value_counts",
    "write_snapshot_files",
]
