"""Read and write ``YYYYMMDD*_data.json`` snapshot files, each containing one JSON array of records.

This format is used to exchange and manually edit snapshots. A JSON array is not splittable across
tasks, so large snapshots span multiple files. The lake's own landing layer uses JSON Lines instead.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.raw_json import allow_duplicate_keys, evaluate_once
from taplake.functions.records import RAW_RECORD_TYPE, record_json, typed_fields
from taplake.sources.filesystem import FileSystem
from taplake.sources.task_files import SharedFolder
from taplake.workers import ship_package

FILE_SUFFIX = "_data.json"
RECORDS_PER_FILE = 25_000

_DATE_FORMAT = "yyyyMMdd"
_FILE_PATTERN = f"{'[0-9]' * len(_DATE_FORMAT)}*{FILE_SUFFIX}"
_NOT_AN_ARRAY_MESSAGE = "%s is not a JSON array of records"
_DATED_FILE_OPTIONS = {"pathGlobFilter": _FILE_PATTERN, "recursiveFileLookup": "true"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def list_snapshot_dates(spark: SparkSession, folder: str) -> tuple[date, ...]:
    """Recursively list the snapshot dates under ``folder`` in ascending order, using only file names."""
    return tuple(
        sorted(
            day
            for (day,) in _list_snapshot_files(spark, folder)
            .select(_file_date())
            .distinct()
            .collect()
        )
    )


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the snapshot files under ``folder``, adding each file's date as ``snapshot_date``.

    ``row_id`` orders records within a date by the number in the file name, then by array position. Filtering
    on the date prunes the other files. A file that is not a single JSON array of records fails the read with
    an error that includes its path.
    """
    allow_duplicate_keys(spark)
    _list_snapshot_files(spark, folder)
    files = spark.read.text(folder, wholetext=True, **_DATED_FILE_OPTIONS)
    invalid_array_error = F.raise_error(
        F.format_string(_NOT_AN_ARRAY_MESSAGE, "_metadata.file_path")
    )
    records = F.posexplode(
        F.coalesce(_parse_records("value"), invalid_array_error)
    ).alias("position", "record")
    file_number = F.zeroifnull(
        F.regexp_extract("_metadata.file_name", "_([0-9]{1,9})_", 1).try_cast("bigint")
    )
    return files.select(
        _file_date().alias("snapshot_date"), file_number.alias("number"), records
    ).select(
        "snapshot_date",
        (F.shiftleft("number", 32) + F.col("position")).alias("row_id"),
        *typed_fields("record"),
    )


def write_snapshot_files(
    df: DataFrame,
    folder: str,
    key: str = "row_id",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write ``df`` as JSON files named by ``snapshot_date``, with one subdirectory per date.

    Rows are hash-partitioned on ``key``, which must be unique within a date, into files of roughly
    ``records_per_file`` records. Tasks stream records to staged files with their final names, then each date's
    directory replaces the previous one. Raises FileExistsError if a date has manually added files directly
    in ``folder``.
    """
    file_counts = df.groupBy("snapshot_date").agg(
        F.ceil(F.count("*") / records_per_file).alias("_files")
    )
    day, file_number = F.date_format("snapshot_date", _DATE_FORMAT), F.pmod(
        F.xxhash64(key), "_files"
    )
    records = (
        df.join(F.broadcast(file_counts), "snapshot_date")
        .withColumns({"_day": day, "_number": file_number})
        .repartition("_day", "_number")
        .sortWithinPartitions("_day", "_number", key)
        .select("_day", "_number", record_json().cast("binary").alias("record"))
    )
    ship_package(df.sparkSession)
    fs = FileSystem(df.sparkSession, folder)
    with fs.staging_folder(folder) as staging_dir:
        written_days = records.mapInArrow(
            partial(_write_json_arrays, staging_dir), "day string"
        )
        days = [day for (day,) in written_days.distinct().collect()]
        if days and (
            conflicting_files := fs.matching(
                f"{folder}/{{{','.join(days)}}}*{FILE_SUFFIX}"
            )
        ):
            raise FileExistsError(
                f"{conflicting_files[0]} is a snapshot of a date that was to be written"
            )
        for day in days:
            fs.swap_in(f"{staging_dir}/{day}", f"{folder}/{day}")


def _write_json_arrays(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (day, file_number), records in groupby(rows, itemgetter(0, 1)):
        with SharedFolder(folder).create(
            f"{day}/{day}_{file_number:05d}{FILE_SUFFIX}"
        ) as stream:
            for index, (*_, record) in enumerate(records):
                stream.write((b",\n" if index else b"[") + record)
            stream.write(b"]\n")
        yield pa.record_batch({"day": [day]})


def _file_date() -> Column:
    return F.to_date(
        F.substring("_metadata.file_name", 1, len(_DATE_FORMAT)), _DATE_FORMAT
    )


def _list_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """List snapshot files without reading them. Raise on empty files, which Spark lists but silently skips."""
    files = spark.read.load(folder, "binaryFile", **_DATED_FILE_OPTIONS)
    if len(files._jdf.inputFiles()) > files.count():
        input_paths = spark.createDataFrame(pa.table({"path": files.inputFiles()}))
        input_paths = input_paths.select(
            F.regexp_replace("path", "^file:///", "file:/")
        )
        raise ValueError(
            _NOT_AN_ARRAY_MESSAGE
            % input_paths.exceptAll(files.select("_metadata.file_path")).first()[0]
        )
    return files


def _parse_records(json_col: str) -> Column:
    """Parse like ``raw_json.parse_document``, but into typed records to avoid variant overhead on large files."""
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(',[{"id":"'), sentinel, F.lit('"}]]')
    )
    return evaluate_once(
        F.from_json(
            wrapped_json, f"array<array<{RAW_RECORD_TYPE}>>", _STRICT_JSON_OPTIONS
        ),
        lambda parsed: F.when(F.get(F.get(parsed, 1), 0)["id"] == sentinel, parsed[0]),
    )
