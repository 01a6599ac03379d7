"""Tests for table storage and snapshot files. The malformed files are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from taplake.operators.snapshots import filter_by_date
from taplake.schema import RECORD_FIELDS
from taplake.session import session_settings
from taplake.sources.filesystem import FileSystem
from taplake.sources.refreshable import RefreshableTable
from taplake.sources.scratch import scratch_dir
from taplake.sources.snapshot_files import read_snapshot_files, write_snapshot_files
from taplake.sources.storage import VersionedTable, replace_partitions, replace_table
from tests.support import (
    assert_rows,
    bag,
    data_files,
    day,
    make_df,
    landed,
    make_valid_records,
    record,
)

SCHEMA = "place string, n int"


def test_partition_values_round_trip_through_directory_names(spark, tmp_path):
    places = [
        "007",
        "1.50",
        "2025-01-01",
        "a/b",
        "a=b",
        "%2F",
        " x ",
        "Ünï",
        "line\nbreak",
        None,
    ]
    rows = list(zip(places, range(len(places))))
    assert_rows(
        replace_table(
            make_df(spark, [*rows, ("", 99)], SCHEMA), str(tmp_path), "place"
        ),
        [*rows, (None, 99)],
    )


def test_replace_table_removes_stale_data_in_dynamic_overwrite_mode(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        replace_table(
            make_df(spark, [("a", 1), ("b", 2)], SCHEMA), str(tmp_path), "place"
        )
        assert_rows(
            replace_table(make_df(spark, [("a", 3)], SCHEMA), str(tmp_path), "place"),
            [("a", 3)],
        )


def test_replace_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    replace_table(make_df(spark, [("a", 1), ("b", 2)], SCHEMA), str(tmp_path), "place")
    files_before = data_files(tmp_path / "place=b")
    replace_partitions(make_df(spark, [("a", 3)], SCHEMA), str(tmp_path), "place")
    assert data_files(tmp_path / "place=b") == files_before
    assert_rows(spark.read.parquet(str(tmp_path)), [(3, "a"), (2, "b")])


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read_latest(), [])
    for day_number in (1, 2, 3):
        table.write(make_df(spark, [("a", day_number)], SCHEMA), day(day_number))
    Path(table.folder(day(3)), "_SUCCESS").unlink()
    assert_rows(table.read_latest(), [("a", 2)])
    assert_rows(table.read_latest(before=day(2)), [("a", 1)])
    assert_rows(table.read_all(), [("a", 1, day(1)), ("a", 2, day(2))])


def test_write_many_writes_empty_versions_for_dates_without_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    dated_schema = f"{SCHEMA}, run_date date"
    table.write_many(
        make_df(spark, [("a", n, day(n)) for n in (1, 2, 3)], dated_schema),
        [day(1), day(2), day(3)],
    )
    Path(table.folder(day(2)), "_SUCCESS").unlink()
    table.write_many(
        make_df(spark, [("b", 3, day(3))], dated_schema), [day(2), day(3), day(4)]
    )
    assert table.versions() == [day(1), day(2), day(3), day(4)]
    assert_rows(table.read_all(), [("a", 1, day(1)), ("b", 3, day(3))])


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    table = RefreshableTable(spark, str(tmp_path), SCHEMA, "place")
    table.replace(
        make_df(
            spark,
            [("same", 1), ("same", None), ("twice", 2), ("twice", 2), (None, 3)],
            SCHEMA,
        )
    )
    unchanged_files = data_files(tmp_path / "place=same")
    new_rows = [("same", None), ("same", 1), ("twice", 2), ("new", 4)]

    report_df = table.refresh(make_df(spark, new_rows, SCHEMA))
    assert_rows(
        report_df,
        [
            ("same", 2, 2, "kept"),
            ("twice", 2, 1, "replaced"),
            ("new", 0, 1, "added"),
            (None, 1, 0, "removed"),
        ],
    )
    assert_rows(spark.read.parquet(table.path).select("place", "n"), new_rows)
    assert data_files(tmp_path / "place=same") == unchanged_files

    report_df = table.refresh(make_df(spark, [*new_rows, ("", 5)], SCHEMA))
    assert_rows(report_df.filter("action != 'kept'"), [(None, 0, 1, "added")])
    assert_rows(table.read(), [*new_rows, (None, 5)])


def test_refresh_deletes_removed_partitions_with_special_names(spark, tmp_path):
    table = RefreshableTable(spark, str(tmp_path / "table"), SCHEMA, "place")
    places = [
        None,
        "A/B",
        "..",
        "../kept",
        "it's {odd} \\ ${x}",
        "*",
        "\U0001f37a",
        "null",
    ]
    table.replace(
        make_df(spark, [("kept", 0), *((place, 1) for place in places)], SCHEMA)
    )
    unchanged_files = data_files(tmp_path / "table/place=kept")
    report_df = table.refresh(make_df(spark, [("kept", 0)], SCHEMA))
    assert_rows(
        report_df.filter("action = 'removed'"),
        [(place, 1, 0, "removed") for place in places],
    )
    assert_rows(spark.read.parquet(table.path), [(0, "kept")])
    assert data_files(tmp_path) == unchanged_files


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "plain")
    table = VersionedTable(spark, str(tmp_path / "dated"), SCHEMA)
    valid_df = make_df(spark, [("a", 1)], SCHEMA)
    replace_table(valid_df, path, "place")
    table.write(valid_df, day(1))
    files_before = data_files(tmp_path)
    failing_df = valid_df.withColumn("n", F.raise_error("made-up failure").cast("int"))
    for overwrite in (
        lambda: replace_table(failing_df, path, "place"),
        lambda: table.write(failing_df, day(1)),
        lambda: table.write_many(
            failing_df.withColumn("run_date", F.lit(day(1))), [day(1)]
        ),
    ):
        with pytest.raises(PySparkException, match="made-up failure"):
            overwrite()
        assert data_files(tmp_path) == files_before and table.versions() == [day(1)]


@pytest.mark.parametrize("place", ["x" * 300, "/" * 90])
def test_overlong_partition_value_is_reported_in_error(spark, tmp_path, place):
    with pytest.raises(
        PySparkException, match=f"place is too long to name a folder: {place}"
    ):
        replace_table(
            make_df(spark, [(place, 1)], SCHEMA), str(tmp_path / "table"), "place"
        )


def make_mock_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_dir_requires_shared_checkpoint_dir_on_cluster():
    assert scratch_dir(
        make_mock_cluster_session("hdfs:///shared/"), "sorted"
    ).startswith("hdfs:///shared/sorted-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(make_mock_cluster_session(None), "sorted")


def test_snapshot_files_round_trip_as_json_arrays(spark, tmp_path):
    edge_case = record(
        None, name='"Odd"\n\\ \U0001f37a', phone="0012", address_2="", latitude=1e-7
    )
    df = make_df(
        spark, landed(make_valid_records(40), [edge_case, edge_case]), "landing_records"
    )
    write_snapshot_files(df, str(tmp_path), records_per_file=10)

    assert len(list(tmp_path.glob("20250101/20250101*_data.json"))) == 4
    assert [json.loads(path.read_text()) for path in tmp_path.glob("20250102/*")] == [
        [edge_case, edge_case]
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["20250101", "20250102"]
    actual_df = read_snapshot_files(spark, str(tmp_path)).drop("row_id")
    assert bag(actual_df) == bag(df.select("snapshot_date", *RECORD_FIELDS))


def test_rewriting_date_overwrites_generated_files_but_not_manual_files(
    spark, tmp_path
):
    def write(*snapshots):
        write_snapshot_files(
            make_df(spark, landed(*snapshots), "landing_records"),
            str(tmp_path),
            records_per_file=5,
        )

    write(make_valid_records(30), [record("other day")])
    write([record("new")])
    expected = [(day(1), "new"), (day(2), "other day")]
    assert_rows(
        read_snapshot_files(spark, str(tmp_path)).select("snapshot_date", "id"),
        expected,
    )
    (tmp_path / "20250103_data.json").write_text("[]")
    with pytest.raises(FileExistsError, match="20250103_data.json"):
        write([], [], [record("a")])


def test_rename_call_count_is_independent_of_file_count(spark, tmp_path, monkeypatch):
    rename_calls = []
    original_rename = FileSystem.rename
    monkeypatch.setattr(
        FileSystem, "rename", lambda *args: rename_calls.append(original_rename(*args))
    )
    df = make_df(spark, landed(make_valid_records(200)), "landing_records")
    write_snapshot_files(df, str(tmp_path), records_per_file=2)
    assert len(list(tmp_path.rglob("*_data.json"))) > 50 and len(rename_calls) == 1


@pytest.mark.parametrize(
    "content",
    ['{"id": "a"}', '[{"id": "a"}', '[{"id": "a"}] [{"id": "b"}]', "null", " ", ""],
)
def test_invalid_json_array_raises_error_with_file_name(spark, tmp_path, content):
    (tmp_path / "20250101_data.json").write_text(
        json.dumps([record("a", longitude="-1.50", phone=12)], indent=2)
    )
    (tmp_path / "20250102_data.json").write_text(content)
    (tmp_path / "notes.txt").write_text("not a snapshot")
    with pytest.raises(
        (PySparkException, ValueError), match="20250102_data.json is not a JSON array"
    ):
        read_snapshot_files(spark, str(tmp_path)).agg(F.count("*")).collect()


def test_reads_manually_edited_files_and_prunes_other_dates(spark, tmp_path):
    (tmp_path / "20250101_data.json").write_text(
        json.dumps([{"id": "a", "longitude": "-1.50", "phone": 12}], indent=2)
    )
    (tmp_path / "20250102_data.json").write_text("broken")
    first_day_df = filter_by_date(read_snapshot_files(spark, str(tmp_path)), day(1))
    assert_rows(
        first_day_df.select("id", "name", "longitude", "phone"),
        [("a", None, -1.5, "12")],
    )
