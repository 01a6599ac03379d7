"""Tests for the CLI. The service URL is a placeholder and is never contacted."""

import json

import pytest

from taplake import cli
from taplake.plans import daily
from tests.support import (
    assert_rows,
    make_df,
    landed,
    make_valid_records,
    pull,
    record,
    make_request_logs,
    write_tables,
)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    rows = [(1, "b", 2.0), (2, None, 4.0), (3, "a", None), (4, "b", None), (5, "", 3.0)]
    path = str(tmp_path_factory.mktemp("browse") / "table")
    make_df(spark, rows, "key int, text string, number double").write.parquet(path)
    return path


def parse_printed_rows(capsys):
    lines = capsys.readouterr().out.splitlines()
    return [
        [cell.strip() for cell in line.strip("|").split("|")]
        for line in lines
        if line and line[0] != "+"
    ]


def test_show_prints_first_sorted_rows_and_match_count(table, capsys):
    assert (
        cli.main(
            [
                "show",
                table,
                "--where",
                "key < 5",
                "--sort",
                "text",
                "--columns",
                "key",
                "--rows",
                "2",
            ]
        )
        == 0
    )
    assert parse_printed_rows(capsys) == [["key"], ["3"], ["1"], ["4 rows match"]]


def test_chart_counts_text_and_bins_numbers(table, capsys):
    cli.main(["chart", table, "text", "--where", "key < 5"])
    assert parse_printed_rows(capsys)[1:] == [["a", "1", "1"], ["b", "2", "2"]]
    cli.main(["chart", table, "number"])
    assert parse_printed_rows(capsys)[-1] == ["99", "3.98", "4.0", "1"]


def test_job_can_be_run_by_name(spark, odd_dir, lake, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "job",
                "gold.silver_to_gold",
                "--data",
                odd_dir,
                "--lake",
                lake.root,
                "--out",
                output_dir,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output_dir).count() == lake["gold"].read_latest().count() > 0
    )
    with pytest.raises(SystemExit):
        cli.main(["job", "gold.write_gold", "--data", odd_dir])


def test_run_merges_with_baseline_file_and_fails_on_validation_error(
    spark, lake, tmp_path, monkeypatch, capsys
):
    daily_logs = [
        make_request_logs(pull(1, make_valid_records())),
        make_request_logs(pull(2, make_valid_records(3), on=2)),
    ]
    daily_dfs = [
        [make_df(spark, rows, name) for name, rows in logs.items()]
        for logs in daily_logs
    ]
    monkeypatch.setattr(daily, "pull_feeds", lambda *_: daily_dfs.pop(0))
    (tmp_path / "19000101_data.json").write_text(
        json.dumps([record("b3", name="Old"), record("b3"), record("gone")])
    )
    arguments = [
        "run",
        "--lake",
        lake.root,
        "--url",
        "test://made-up",
        "--baseline-files",
        str(tmp_path),
        "--date",
    ]

    assert cli.main([*arguments, "2025-01-01"]) == 0
    assert parse_printed_rows(capsys)[1:] == [["loaded", "NULL", "1", "12", "0", "1"]]
    assert cli.main([*arguments, "2025-01-02"]) == 1
    assert "type_mismatch" in capsys.readouterr().err


def test_rebuild_diffs_against_baseline_or_previous_snapshot(lake, tmp_path, capsys):
    for file_date, ids in {
        "19000101": "ab",
        "20250101": "bc",
        "20250103": "bcd",
        "20250104": "z",
    }.items():
        (tmp_path / f"{file_date}_data.json").write_text(
            json.dumps([record(key) for key in ids] + [record(None)])
        )
    arguments = [
        "rebuild",
        "--lake",
        lake.root,
        "--files",
        str(tmp_path),
        "--date",
        "2025-01-03",
    ]

    assert cli.main(arguments) == 0
    assert parse_printed_rows(capsys) == [
        ["inserted", "updated", "deleted"],
        ["2", "0", "1"],
    ]
    assert cli.main([*arguments, "--previous"]) == 0
    assert parse_printed_rows(capsys)[1] == ["1", "0", "0"]
    assert_rows(lake["gold"].read_latest(), [("Aland", "micro", 3)])
    assert_rows(
        lake["dropped_rows"].read_latest(),
        [("baseline", 2, None, "null_id"), ("landing", 3, None, "null_id")],
    )


def test_restate_prints_changed_row_count_per_date(lake, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in", landing_records=landed([record("a")], [record("b")])
    )
    landing_path = f"{data_dir}/landing_records.parquet"
    assert (
        cli.main(
            [
                "restate",
                "--lake",
                lake.root,
                "--landing",
                landing_path,
                "--date",
                "2025-01-01",
            ]
        )
        == 0
    )
    assert parse_printed_rows(capsys)[1:] == [["2025-01-01", "1"], ["2025-01-02", "2"]]


def test_error_message_identifies_unknown_column_or_missing_file(
    table, lake, tmp_path, capsys
):
    assert cli.main(["chart", table, "numbr"]) == 2
    assert "numbr" in capsys.readouterr().err
    assert (
        cli.main(
            [
                "rebuild",
                "--lake",
                lake.root,
                "--files",
                str(tmp_path),
                "--date",
                "2025-01-03",
            ]
        )
        == 2
    )
    assert "no snapshot file dated 2025-01-03" in capsys.readouterr().err
