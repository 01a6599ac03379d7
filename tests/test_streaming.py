"""Tests for streaming jobs, restarted from their checkpoints for each input batch. The malformed page is synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from taplake.schema import INPUT_TABLES
from taplake.streaming.job import read_file_stream
from taplake.streaming.pages import ExtractCompletion, FetchAlerts, PageLanding
from taplake.streaming.records import BronzeUpsert, GoldCounts, LandingChecks
from tests.support import (
    arrow_table,
    assert_rows,
    bag,
    data_files,
    day,
    make_df,
    make_timestamp,
    make_valid_records,
    pull,
    record,
)


class StreamingJobHarness:
    """Writes files to a job's input directories and runs the job until all available data is processed."""

    def __init__(self, job, tables, *static_tables):
        self.job, self.static_tables = job, static_tables
        self.folders = {table: Path(job.folder, "inbox", table) for table in tables}
        for folder in self.folders.values():
            folder.mkdir(parents=True)

    def deliver(self, *rows_per_table):
        for (table, folder), rows in zip(self.folders.items(), rows_per_table):
            pq.write_table(
                arrow_table(rows, INPUT_TABLES[table]),
                folder / f"{len(list(folder.iterdir()))}.parquet",
            )
        streams = [
            read_file_stream(self.job.spark, str(folder), table)
            for table, folder in self.folders.items()
        ]
        self.job.start(*streams, *self.static_tables).awaitTermination()
        return self.job.read()

    def assert_last_batch_can_be_repeated(self):
        """Assert that replay is idempotent by deleting the last commit to simulate a crash between write and commit."""
        rows_before = bag(self.job.read())
        commits_dir = Path(self.job.folder, "checkpoint", "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()
        assert bag(self.deliver()) == rows_before
        assert (commits_dir / str(last_batch_id)).exists()


@pytest.fixture
def make_job(spark, tmp_path):
    return lambda job_class: job_class(spark, str(tmp_path), compact_every=2)


def row(row_id, day_num, key, feed_id=1, **overrides):
    metadata = {
        "row_id": row_id,
        "feed_id": feed_id,
        "snapshot_date": day(day_num),
        "landed_at": make_timestamp(day_num),
    }
    return metadata | record(key, **overrides)


def test_page_landing_deduplicates_pages_and_quarantines_invalid_data(spark, make_job):
    extract, (page,) = pull(1, ["withheld", {"name": " A", "id": 7, "extra": None}])
    job = make_job(PageLanding)
    harness = StreamingJobHarness(
        job, ["api_pages"], make_df(spark, [extract], "api_extracts")
    )
    harness.deliver([page, page, page | {"page": 2, "body": "[{"}])
    landing_df = harness.deliver(
        [page, page | {"extract_id": 9, "body": json.dumps([{"id": "b"}])}]
    )
    assert_rows(
        landing_df,
        [
            (
                1,
                1,
                2,
                1,
                day(1),
                None,
                " A",
                None,
                None,
                '{"name":" A","id":7,"extra":null}',
            ),
            (9, 1, 1, None, None, "b", None, None, None, '{"id":"b"}'),
        ],
    )
    assert_rows(
        job.read_quarantine().select("page", "ordinal", "json", "outcome"),
        [
            (1, 1, '"withheld"', "not_object"),
            (2, None, "[{", "bad_page"),
        ],
    )
    harness.assert_last_batch_can_be_repeated()


def test_extract_completion_is_emitted_once_after_all_inputs_arrive(make_job):
    (extract, (first_page, second_page)), (empty_extract, _) = pull(
        1, make_valid_records(60)
    ), pull(2, [])
    harness = StreamingJobHarness(
        make_job(ExtractCompletion), ["api_extracts", "api_pages"]
    )
    empty = (2, 1, day(1), 0, 0, 0, make_timestamp(1))
    full = (1, 1, day(1), 60, 2, 60, second_page["fetched_at"])
    assert_rows(harness.deliver([], [second_page, second_page | {"page": 3}]), [])
    assert_rows(harness.deliver([extract, empty_extract], [second_page]), [empty])
    assert_rows(harness.deliver([], [first_page]), [empty, full])
    harness.assert_last_batch_can_be_repeated()
    state_files = data_files(f"{harness.job.folder}/waiting/changes")
    assert_rows(harness.deliver([], [first_page, second_page]), [empty, full])
    assert data_files(f"{harness.job.folder}/waiting/changes") == state_files


def test_late_requests_are_counted_in_their_event_time_windows(make_job):
    def make_request(page, minutes, status=200):
        return {
            "extract_id": 1,
            "page": page,
            "fetched_at": make_timestamp(1, minutes / 60),
            "http_status": status,
        }

    harness = StreamingJobHarness(make_job(FetchAlerts), ["api_pages"])
    alerts_df = (
        harness.deliver([make_request(0, 5, None), make_request(99, 600)])
        .filter("alert")
        .select("window_start")
    )
    assert_rows(alerts_df, [(make_timestamp(1, 0),), (make_timestamp(1, 5 / 60),)])
    windows_df = harness.deliver(
        [
            make_request(0, 5, None),
            *(make_request(n, 4) | {"elapsed_ms": n} for n in range(1, 20)),
        ]
    )
    assert_rows(
        windows_df.filter("failures > 0"),
        [
            (make_timestamp(1, 0), 20, 1, 19, False),
            (make_timestamp(1, 5 / 60), 1, 1, None, True),
        ],
    )
    harness.assert_last_batch_can_be_repeated()


def test_bronze_upsert_handles_late_snapshots_corrections_and_deletes(make_job):
    harness = StreamingJobHarness(make_job(BronzeUpsert), ["landing_records"])

    def run_batch(*rows):
        return {
            result.id: (result.name, result.status)
            for result in harness.deliver(rows).collect()
        }

    other_feed = {"z": ("Z", "ok")}
    run_batch(
        row(1, 1, "a", name="Old"),
        row(2, 1, "b", name="B"),
        row(3, 1, "z", feed_id=2, name="Z"),
        row(4, 9, None),
    )
    assert run_batch(row(7, 3, "a", name="New")) == {
        "a": ("New", "updated"),
        "b": ("B", "deleted"),
        **other_feed,
    }
    harness.assert_last_batch_can_be_repeated()
    late_rows = [row(8, 2, "a", name="New"), row(6, 3, "a", name="Superseded")]
    assert run_batch(*late_rows) == {
        "a": ("New", "ok"),
        "b": ("B", "deleted"),
        **other_feed,
    }
    corrections = [
        row(9, 2, "a", name="New", country=" Aland"),
        row(10, 3, "b", name="Back"),
    ]
    assert run_batch(*corrections) == {
        "a": ("New", "updated"),
        "b": ("Back", "ok"),
        **other_feed,
    }


def test_late_rows_that_do_not_affect_state_are_not_stored(make_job):
    job = make_job(BronzeUpsert)
    harness = StreamingJobHarness(job, ["landing_records"])
    harness.deliver(
        [row(1, 4, "a", name="Old"), row(2, 5, "a"), row(3, 5, "b"), row(4, 5, "c")]
    )
    late_rows = [
        row(5, 1, "a"),
        row(6, 3, "b"),
        row(7, 4, "c", name="Old"),
        row(8, 1, "gone"),
        row(9, 2, "gone"),
    ]
    assert_rows(
        harness.deliver(late_rows).select("id", "last_seen", "status"),
        [
            ("a", day(5), "updated"),
            ("b", day(5), "ok"),
            ("c", day(5), "updated"),
            ("gone", day(2), "deleted"),
        ],
    )
    assert_rows(
        job.spark.read.parquet(f"{job.folder}/bronze/changes/batch=1").select("id"),
        [("c",), ("gone",)],
    )


def test_single_feed_batch_reads_and_compacts_only_its_bucket(make_job):
    job = make_job(BronzeUpsert)
    harness = StreamingJobHarness(job, ["landing_records"])
    harness.deliver([row(feed, 1, "a", feed_id=feed) for feed in range(40)])
    harness.deliver([row(50, 2, "a")])
    (feed_bucket,) = {
        path.parent.name for path in data_files(f"{job.folder}/bronze/changes/batch=1")
    }
    backups = {
        path: path.read_bytes()
        for path in data_files(f"{job.folder}/bronze")
        if "bucket=" in path.parent.name
    }
    backups = {
        path: content
        for path, content in backups.items()
        if path.parent.name != feed_bucket
    }
    for path in backups:
        path.write_text("made-up damage that fails any read of this file")
    harness.deliver([row(51, 3, "b")])
    harness.deliver([row(52, 4, "b", name="New")])
    for path, content in backups.items():
        path.write_bytes(content)
    assert_rows(
        job.read().groupBy("status").count(),
        [("ok", 39), ("deleted", 1), ("updated", 1)],
    )


def test_gold_counts_regroup_updated_brewery_and_drop_empty_group(make_job):
    harness = StreamingJobHarness(make_job(GoldCounts), ["landing_records"])
    counts_df = harness.deliver(
        [
            row(1, 2, "a", brewery_type="planning"),
            row(2, 2, "b", country=None),
            row(3, 2, None),
        ]
    )
    assert_rows(counts_df, [("Aland", "planning", 1), (None, "micro", 1)])
    harness.deliver([row(4, 3, "a", country=" Aland")])
    harness.assert_last_batch_can_be_repeated()
    assert_rows(
        harness.deliver([row(5, 1, "a", brewery_type="bar")]),
        [("Aland", "micro", 1), (None, "micro", 1)],
    )


def test_landing_checks_detect_duplicates_regardless_of_lateness(make_job):
    valid_rows = [
        row(n, 1, rec["id"], brewery_type=rec["brewery_type"])
        for n, rec in enumerate(make_valid_records())
    ]
    harness = StreamingJobHarness(make_job(LandingChecks), ["landing_records"])
    valid_rows[0]["row_id"] = None
    assert_rows(
        harness.deliver(valid_rows[:10]), [(1, day(1), 10, 0, 0, 0, 0, 3, False)]
    )
    expected_day_99 = (1, day(99), 1, 1, 1, 0, 1, 13, False)
    report_df = harness.deliver(
        [*valid_rows[10:], row(20, 99, None, name=None, brewery_type="Micro")]
    )
    assert_rows(report_df, [(1, day(1), 13, 0, 0, 0, 0, 0, True), expected_day_99])
    assert_rows(
        harness.deliver([row(21, 1, "b0")]),
        [(1, day(1), 14, 0, 0, 1, 0, 0, False), expected_day_99],
    )
    harness.assert_last_batch_can_be_repeated()
