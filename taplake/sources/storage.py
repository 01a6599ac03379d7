"""Idempotent table writes: a rerun overwrites its previous output instead of appending to it.

An existing table is replaced only after its replacement is fully staged, so a failed rerun loses no data.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from taplake.session import session_defaults, session_settings, with_isolated_defaults
from taplake.sources.filesystem import FileSystem

Version = date | int

MAX_FOLDER_NAME_BYTES = 255

# Characters that Spark percent-encodes (three bytes each) in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Compress JSON because it repeats every key in every row. Gzip is not splittable, so cap the records per file.
_JSON_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}
# Concurrent writers let a task skip sorting by partition. Each open file buffers one row group.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(16 << 20),
}


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a stored table with its columns in schema order.

    The schema also applies to partition columns, so a value such as ``007`` remains a string.
    """
    table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.read.schema(table_schema)
        .format(file_format)
        .load(path)
        .to(table_schema.toNullable())
    )


def constant_table(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a DataFrame from constant expressions in the JVM, without needing a Python worker."""
    return spark.range(1, numPartitions=1).select(*columns)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        constant_table(spark, F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .filter("false")
    )


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite an entire table, dropping partitions absent from ``df``, and read it back.

    Rebalancing spreads large partitions across tasks and writes small ones as a single file. Disable it to
    avoid the shuffle when partitions are few and similar in size, such as dates. Partition paths do not
    distinguish empty strings from nulls, so both read back as null in ``partition_by``.
    """
    _replace_folder(df, path, partition_by, file_format, rebalance)
    return read_stored(df.sparkSession, path, df.schema, file_format)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: str,
    file_format: str = "parquet",
    rebalance: bool = True,
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _write(df, path, partition_by, file_format, rebalance, "overwrite")


def truncate_partitions(
    table_df: DataFrame, partition_by: str, values: Sequence[str | None]
) -> None:
    """Delete all rows from the given partitions. ``table_df`` must be an untransformed read of the table.

    Spark builds the partition paths, which prevents path traversal outside the table.
    """
    spark = table_df.sparkSession
    view = f"emptied_{uuid.uuid4().hex}"
    empty_df = empty_table(spark, table_df.drop(partition_by).schema.toDDL())
    table_df.createTempView(view)
    try:
        with session_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            for value in values:
                statement = f"insert overwrite {view} partition (`{partition_by}` = {_escape_sql_literal(value)}) table {{rows}}"
                spark.sql(statement, rows=empty_df)
    finally:
        spark.catalog.dropTempView(view)


def _escape_sql_literal(value: str | None) -> str:
    """Return a SQL literal with every character Unicode-escaped, so none is interpreted as SQL syntax."""
    return (
        "null"
        if value is None
        else "'" + "".join(f"\\U{ord(character):08x}" for character in value) + "'"
    )


def _replace_folder(
    df: DataFrame,
    path: str,
    partition_by: str | None,
    file_format: str,
    rebalance: bool,
) -> None:
    fs = FileSystem(df.sparkSession, path)
    if not fs.exists(path):
        _write(df, path, partition_by, file_format, rebalance)
        return
    with fs.staging_folder(fs.parent(path)) as staging_dir:
        _write(df, f"{staging_dir}/table", partition_by, file_format, rebalance)
        fs.swap_in(f"{staging_dir}/table", path)


def _write(
    df: DataFrame,
    path: str,
    partition_by: str | None,
    file_format: str,
    rebalance: bool,
    mode: str = "error",
) -> None:
    options = {**_WRITE_OPTIONS, "partitionOverwriteMode": "dynamic"}
    if file_format == "parquet":
        options["compression"] = df.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", "zstd"
        )
    elif file_format == "json":
        options |= _JSON_WRITE_OPTIONS
    if partition_by and df.schema[partition_by].dataType == StringType():
        df = df.withColumn(partition_by, _validate_partition_value(partition_by))
    if partition_by and not rebalance:
        df = with_isolated_defaults(df, _CONCURRENT_WRITER_SETTINGS)
    if partition_by is None or not rebalance:
        df.write.save(path, file_format, mode, partition_by, **options)
        return
    # Each file has a fixed overhead, so prevent AQE from coalescing all small partitions into one task.
    with session_defaults(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        df.hint("rebalance", partition_by).write.save(
            path, file_format, mode, partition_by, **options
        )


def _validate_partition_value(column: str) -> Column:
    """Return the column, raising an error that includes the value if it is too long for a directory name."""
    name_bytes = (
        len(column)
        + 1
        + F.octet_length(F.regexp_replace(column, _ESCAPED_CHARS_PATTERN, "%xx"))
    )
    is_too_long = (F.octet_length(column) > MAX_FOLDER_NAME_BYTES // 4) & (
        name_bytes > MAX_FOLDER_NAME_BYTES
    )
    length_error = F.raise_error(
        F.concat(F.lit(f"this {column} is too long to name a folder: "), column)
    )
    return F.when(is_too_long, length_error).otherwise(F.col(column))


@dataclass(frozen=True)
class VersionedTable:
    """A table with one directory per run date or micro-batch.

    Plain files do not support atomic merges, so a job reads an earlier version and writes the next one.
    A version is committed once its directory contains a ``_SUCCESS`` marker. Partial writes are
    invisible, and readers continue to see the previous version.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    label: str = "run_date"
    parse_version: Callable[[str], Version] = date.fromisoformat

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def folder(self, version: Version) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/{self.label}={version}"

    def finished_at(self, version: Version) -> int | None:
        """Return a version's commit time in epoch milliseconds, or None if it is not committed."""
        return self._files.modified_at(self._marker(version))

    def versions(
        self, before: Version | None = None, after: Version | None = None
    ) -> list[Version]:
        """List committed versions in ascending order, within the optional exclusive bounds."""
        if after is not None:
            return sorted(self._newest_first(before, after))
        names = (
            marker.split("/")[-2]
            for marker in self._files.matching(f"{self.path}/{self.label}=*/_SUCCESS")
        )
        return sorted(
            version
            for version in map(self._version, names)
            if before is None or version < before
        )

    def latest(self, before: Version | None = None) -> Version | None:
        """Return the latest of ``versions(before)``, or None if there are none."""
        return next(self._newest_first(before, None), None)

    def read(self, *versions: Version) -> DataFrame:
        """Read the given versions."""
        if not versions:
            return empty_table(self.spark, self.schema)
        paths = [self.folder(version) for version in versions]
        return self.spark.read.load(paths, self.file_format, self.schema)

    def read_latest(self, before: Version | None = None) -> DataFrame:
        """Read ``latest(before)``, or return an empty DataFrame if there is no such version."""
        latest = self.latest(before)
        return self.read() if latest is None else self.read(latest)

    def read_all(self) -> DataFrame:
        """Read all committed versions, with the version in the column named by ``label``."""
        return self.read_labelled(*self.versions())

    def read_labelled(self, *versions: Version) -> DataFrame:
        """Read the given versions, with the version in the column named by ``label``."""
        schema = f"{self.schema}, {self.label} {'bigint' if self.parse_version is int else 'date'}"
        if not versions:
            return empty_table(self.spark, schema)
        paths = [self.folder(version) for version in versions]
        return self.spark.read.load(paths, self.file_format, schema, basePath=self.path)

    def write(
        self,
        df: DataFrame,
        version: Version,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Write ``df`` as one version, overwriting any existing data for that version."""
        _replace_folder(
            df, self.folder(version), partition_by, self.file_format, rebalance
        )

    def write_many(self, df: DataFrame, versions: Iterable[Version]) -> None:
        """Write multiple versions in one pass, partitioning ``df`` by the column named by ``label``."""
        with self._files.staging_folder(self.path) as staging_dir:
            _write(
                df,
                f"{staging_dir}/table",
                self.label,
                self.file_format,
                rebalance=False,
            )
            for version in versions:
                staged_path = f"{staging_dir}/table/{self.label}={version}"
                self._files.touch(f"{staged_path}/_SUCCESS")
                self._files.swap_in(staged_path, self.folder(version))

    def _version(self, folder_name: str) -> Version:
        return self.parse_version(folder_name.removeprefix(f"{self.label}="))

    def _newest_first(
        self, before: Version | None, after: Version | None
    ) -> Iterator[Version]:
        names = (
            name
            for name in self._files.names_in(self.path)
            if name.startswith(f"{self.label}=")
        )
        for version in sorted(map(self._version, names), reverse=True):
            in_bounds = (before is None or version < before) and (
                after is None or version > after
            )
            if in_bounds and self._files.exists(self._marker(version)):
                yield version

    def _marker(self, version: Version) -> str:
        return f"{self.folder(version)}/_SUCCESS"
