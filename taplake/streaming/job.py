"""Shared streaming components: the file source, trigger configuration and tables written per micro-batch."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taplake.operators.skew import lookup_join
from taplake.operators.snapshots import latest_rows
from taplake.schema import INPUT_TABLES
from taplake.session import session_defaults, session_settings
from taplake.sources.storage import VersionedTable

# State is never evicted, so store it in RocksDB rather than on the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the named input table's schema."""
    return (
        spark.readStream.schema(INPUT_TABLES[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Stateful operators have no map-side combine, so deduplicate by key and ``salt`` first to reduce skew from hot keys.
    """
    return (
        stream.withColumn("_salt", salt)
        .dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache like ``held``, but eagerly, so a join has size statistics before it shuffles the other side."""
    with held(rows):
        rows.count()
        yield rows


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table, hash-bucketed by ``bucket_by`` so batches read and write only affected buckets.

    Reads return the latest row per key. Every ``compact_every`` batches, changed buckets are compacted to limit
    read amplification; ``bases`` tracks each bucket's latest compaction. A replayed batch overwrites its own
    files.
    """

    changes: VersionedTable
    compacted: VersionedTable
    bases: VersionedTable
    keys: Sequence[str]
    bucket_by: str
    buckets: int
    compact_every: int

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the state prior to batch ``before``, optionally filtered to the ``bucket_by`` values in ``matching``."""
        rows, num_layers = self._stored(before)
        if matching is not None and num_layers:
            lookup_keys = matching.select(self.bucket_by).distinct()
            rows = self._in_buckets_of(rows, matching.select(self._bucket))
            rows = lookup_join(rows, lookup_keys, [self.bucket_by], "left_semi")
        return (self._newest(rows) if num_layers > 1 else rows).drop("bucket", "batch")

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return self.changes.read(batch_id).drop("bucket")

    def upsert(
        self, rows: DataFrame, batch_id: int, obsolete: DataFrame | None = None
    ) -> None:
        """Upsert a batch's new and changed rows, one per key. Compaction drops rows that match ``obsolete``."""
        self.changes.write(rows.withColumn("bucket", self._bucket), batch_id, "bucket")
        if (batch_id + 1) % self.compact_every == 0 and self.bases.finished_at(
            batch_id
        ) is None:
            self._compact(batch_id, obsolete)

    def _compact(self, batch_id: int, obsolete: DataFrame | None) -> None:
        uncompacted_batches = self.changes.versions(
            batch_id + 1, after=self.bases.latest(batch_id)
        )
        changed_buckets = self.changes.read_labelled(*uncompacted_batches).select(
            "bucket"
        )
        compacted_df = self._newest(
            self._in_buckets_of(self._stored(batch_id + 1)[0], changed_buckets)
        ).drop("batch")
        if obsolete is not None:
            compacted_df = lookup_join(
                compacted_df, obsolete, obsolete.columns, "left_anti"
            )
        self.compacted.write(compacted_df, batch_id, "bucket")
        bases = self.bases.read_latest(batch_id).union(
            changed_buckets.withColumn("base", F.lit(batch_id))
        )
        self.bases.write(
            bases.groupBy("bucket").agg(F.max("base").alias("base")), batch_id
        )

    def _stored(self, before: int | None) -> tuple[DataFrame, int]:
        """Return unmerged base and change rows, with ``bucket`` and ``batch``, and the maximum row count per key."""
        last_compaction = self.bases.latest(before)
        uncompacted_batches = self.changes.versions(before, after=last_compaction)
        rows = self.changes.read_labelled(*uncompacted_batches)
        if last_compaction is None:
            return rows, len(uncompacted_batches)
        bases = dict(self.bases.read(last_compaction).collect())
        is_base = F.concat_ws(":", "bucket", "batch").isin(
            [f"{bucket}:{base}" for bucket, base in bases.items()]
        )
        return (
            rows.unionByName(
                self.compacted.read_labelled(*set(bases.values())).filter(is_base)
            ),
            len(uncompacted_batches) + 1,
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_rows(rows, self.keys, "batch").select(*rows.columns)

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")

    @staticmethod
    def _in_buckets_of(rows: DataFrame, buckets: DataFrame) -> DataFrame:
        return rows.filter(
            F.col("bucket").isin([bucket for (bucket,) in buckets.distinct().collect()])
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and tables under ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it processes all
    available data and exits, resuming from the checkpoint on the next start. Spark fixes the number of shuffle
    ``partitions`` when a stream first starts; it defaults to the session setting. The number of table ``buckets``
    must not change either; choose it so that a bucket is roughly the size of a micro-batch.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    partitions: int | None = None
    compact_every: int = 16
    buckets: int = 16

    def _batch_table(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            label="batch",
            parse_version=int,
        )

    def _upsert_table(
        self, name: str, schema: str, keys: Sequence[str], bucket_by: str
    ) -> UpsertTable:
        data_tables = (
            self._batch_table(f"{name}/{subdir}", f"{schema}, bucket int")
            for subdir in ("changes", "compacted")
        )
        bases = self._batch_table(f"{name}/bases", "bucket int, base bigint")
        return UpsertTable(
            *data_tables, bases, keys, bucket_by, self.buckets, self.compact_every
        )

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with session_defaults(self.spark, _STATE_STORE_SETTINGS), session_settings(
            self.spark, shuffle_settings
        ):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
