"""Streaming jobs over landed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taplake.functions.codes import encode_label
from taplake.functions.records import clean_country
from taplake.operators.sieve import split_by_bloom_filter
from taplake.operators.skew import lookup_join
from taplake.operators.snapshots import latest_rows
from taplake.operators.star import apply_count_deltas, count_transitions
from taplake.plans.gold import COUNT_COLUMN, gold_group
from taplake.schema import (
    BREWERY_TYPES,
    FEED_KEY,
    GOLD_SCHEMA,
    VALUE_FIELDS,
    record_ddl,
)
from taplake.sources.storage import VersionedTable
from taplake.streaming.job import (
    StreamJob,
    UpsertTable,
    deduplicate_stream,
    held,
    measured,
)

VIOLATION_COLUMNS = (
    "null_ids",
    "null_names",
    "repeated_ids",
    "unknown_types",
    "missing_types",
)
SALTS_PER_ID = 1_024


class BronzeUpsert(StreamJob):
    """Maintains one bronze row per feed and id, handling late snapshots, corrections and soft deletes.

    A status depends only on the feed's two latest dates, so each row stores the id's latest observation and the one
    from the earlier of those dates. Each batch selects the relevant rows by key before shuffling full records,
    reprocesses only the feeds that it contains, and writes only changed rows.
    """

    def start(self, landing: DataFrame) -> StreamingQuery:
        """Upsert a stream of landed rows."""
        return self._launch(
            landing.filter(F.col("id").isNotNull()).writeStream.foreachBatch(
                self._upsert
            )
        )

    def read(self) -> DataFrame:
        """Return the bronze rows, each with its record as of its ``last_seen`` date."""
        last_seen = F.col("latest.snapshot_date").alias("last_seen")
        rows = self._bronze.read().select(
            "feed_id", "id", "latest.record.*", last_seen, "status"
        )
        return rows.withColumn("country", clean_country())

    @property
    def _bronze(self) -> UpsertTable:
        observation_ddl = f"struct<snapshot_date date, row_id bigint, record struct<{record_ddl(VALUE_FIELDS)}>>"
        schema = f"feed_id bigint, id string, latest {observation_ddl}, previous {observation_ddl}, status string"
        return self._upsert_table("bronze", schema, FEED_KEY, bucket_by="feed_id")

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        with measured(
            _get_latest_two_dates(batch, ["feed_id"], "feed_dates")
        ) as batch_feed_dates:
            existing = self._bronze.read(before=batch_id, matching=batch_feed_dates)
            merged = _merge_observations(
                existing, _get_batch_observations(batch, batch_feed_dates)
            )
            observed_dates = merged.select(
                "feed_id", F.explode(_row_snapshot_dates()).alias("snapshot_date")
            )
            with held(merged), measured(
                _get_latest_two_dates(observed_dates, ["feed_id"], "feed_dates")
            ) as feed_dates:
                self._bronze.upsert(
                    _get_changed_rows(merged, feed_dates).select(*existing.columns),
                    batch_id,
                )


def _get_latest_two_dates(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Return each key's two latest snapshot dates, in descending order, as an array column named ``alias``."""
    return df.groupBy(*keys).agg(
        F.slice(F.sort_array(F.collect_set("snapshot_date"), asc=False), 1, 2).alias(
            alias
        )
    )


def _row_snapshot_dates() -> Column:
    return F.array("latest.snapshot_date", "previous.snapshot_date")


def _get_batch_observations(batch: DataFrame, feed_dates: DataFrame) -> DataFrame:
    """Return, per feed and id, the latest observation and the one on the feed's second-latest date in the batch.

    A feed's two latest dates never decrease, so no other row in the batch can ever affect a record or a status.
    """
    snapshot_date = F.col("snapshot_date")
    previous_date = F.get("feed_dates", 1)
    relevant_dates = F.filter(
        "id_dates", lambda date, index: (index == 0) | (date == previous_date)
    )
    id_dates = lookup_join(
        _get_latest_two_dates(batch, FEED_KEY, "id_dates"), feed_dates, ["feed_id"]
    )
    candidates, _ = split_by_bloom_filter(
        batch,
        id_dates.withColumn("snapshot_date", F.explode(relevant_dates)),
        [*FEED_KEY, "snapshot_date"],
    )
    observation = F.struct(
        snapshot_date, "row_id", F.struct(*VALUE_FIELDS).alias("record")
    )
    observations = F.array(
        F.max(observation), F.max(F.when(snapshot_date == previous_date, observation))
    )
    return (
        lookup_join(candidates, feed_dates, ["feed_id"])
        .groupBy(*FEED_KEY)
        .agg(observations.alias("arrivals"))
    )


def _merge_observations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each id's observations from its two latest dates, with change flags and its existing status."""
    observations = F.array_compact(
        F.concat(F.array("latest", "previous"), F.coalesce("arrivals", F.array()))
    )
    latest = F.col("sightings")[0]
    previous = F.get(
        F.filter(
            "sightings", lambda obs: obs["snapshot_date"] < latest["snapshot_date"]
        ),
        0,
    )
    return (
        incoming.join(existing, list(FEED_KEY), "full_outer")
        .withColumn("sightings", F.sort_array(observations, asc=False))
        .select(
            "feed_id",
            "id",
            latest.alias("latest"),
            previous.alias("previous"),
            (~latest.eqNullSafe(F.col("latest"))).alias("latest_is_new"),
            (~previous.eqNullSafe(F.col("previous"))).alias("previous_is_new"),
            F.col("status").alias("standing_status"),
        )
    )


def _get_changed_rows(merged: DataFrame, feed_dates: DataFrame) -> DataFrame:
    """Recompute statuses for entire feeds from their two latest dates, and return the rows that need an upsert."""
    on_both_dates = (_row_snapshot_dates() == F.col("feed_dates")).eqNullSafe(True)
    status = (
        F.when(F.col("latest.snapshot_date") < F.get("feed_dates", 0), "deleted")
        .when(
            on_both_dates & (F.col("latest.record") != F.col("previous.record")),
            "updated",
        )
        .otherwise("ok")
    )
    has_new_observation = F.col("latest_is_new") | (
        F.col("previous_is_new") & on_both_dates
    )
    return (
        lookup_join(merged, feed_dates, ["feed_id"])
        .filter(has_new_observation | ~status.eqNullSafe(F.col("standing_status")))
        .withColumns(
            {"status": status, "previous": F.when(on_both_dates, F.col("previous"))}
        )
    )


class GoldCounts(StreamJob):
    """Incrementally maintains the counts per country and type, including when a brewery changes group.

    Each id's current group is stored, so a batch is applied as count deltas without a full recount.
    """

    def start(self, landing: DataFrame) -> StreamingQuery:
        """Update the counts from a stream of landed rows."""
        observations = landing.filter(F.col("id").isNotNull()).select(
            "id",
            F.struct("snapshot_date", "row_id").alias("seen"),
            gold_group().alias("group"),
        )
        return self._launch(observations.writeStream.foreachBatch(self._move))

    def read(self) -> DataFrame:
        """Return the counts for groups with at least one brewery."""
        return self._gold.read_latest()

    @property
    def _gold(self) -> VersionedTable:
        return self._batch_table("gold", GOLD_SCHEMA)

    @property
    def _members(self) -> UpsertTable:
        group_ddl = "struct<country string, brewery_type string>"
        schema = f"id string, seen struct<snapshot_date date, row_id bigint>, old {group_ddl}, new {group_ddl}"
        return self._upsert_table("members", schema, ["id"], bucket_by="id")

    def _move(self, batch: DataFrame, batch_id: int) -> None:
        existing = self._members.read(before=batch_id, matching=batch)
        updates = (
            latest_rows(batch, ["id"], "seen")
            .join(
                existing.selectExpr("id", "seen as seen_before", "new as old"),
                "id",
                "left",
            )
            .filter("seen_before is null or seen > seen_before")
        )
        self._members.upsert(
            updates.selectExpr("id", "seen", "old", "`group` as new"), batch_id
        )
        deltas = count_transitions(self._members.changed_in(batch_id))
        self._gold.write(
            apply_count_deltas(
                self._gold.read_latest(before=batch_id), deltas, COUNT_COLUMN
            ),
            batch_id,
        )


class LandingChecks(StreamJob):
    """Incrementally evaluates snapshot-level data quality rules for each feed and date as rows arrive.

    The state holds two small entries per id seen and a few counters per snapshot, never a set of ids.
    """

    def start(self, landing: DataFrame) -> StreamingQuery:
        """Run the quality checks on a stream of landed rows."""
        keys = ["feed_id", "snapshot_date"]
        salt = F.pmod(F.xxhash64("row_id"), F.lit(SALTS_PER_ID))
        row_checks = landing.select(
            *keys,
            F.col("id").isNull().alias("no_id"),
            F.col("name").isNull().alias("no_name"),
            encode_label("brewery_type", BREWERY_TYPES).alias("code"),
        )
        new_ids = deduplicate_stream(
            landing.select(*keys, "id", "row_id").dropna(subset="id"),
            [*keys, "id"],
            salt,
        )
        record_count = F.count("no_id")
        report = (
            row_checks.unionByName(
                new_ids.select(*keys, F.lit(1).alias("new_id")),
                allowMissingColumns=True,
            )
            .groupBy(*keys)
            .agg(
                record_count.alias("records"),
                F.count_if("no_id").alias("null_ids"),
                F.count_if("no_name").alias("null_names"),
                (F.count_if(~F.col("no_id")) - F.count("new_id")).alias("repeated_ids"),
                (record_count - F.count("code")).alias("unknown_types"),
                (len(BREWERY_TYPES) - _count_distinct_codes()).alias("missing_types"),
            )
            .withColumn("passed", F.greatest(*VIOLATION_COLUMNS) == 0)
        )
        return self._launch(
            report.writeStream.outputMode("update").foreachBatch(self._report.upsert)
        )

    def read(self) -> DataFrame:
        """Return the quality report, with one row per feed and snapshot date."""
        return self._report.read()

    @property
    def _report(self) -> UpsertTable:
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("records", *VIOLATION_COLUMNS)
        )
        schema = f"feed_id bigint, snapshot_date date, {counts_ddl}, passed boolean"
        return self._upsert_table(
            "report", schema, ["feed_id", "snapshot_date"], bucket_by="snapshot_date"
        )


def _count_distinct_codes() -> Column:
    """Count distinct codes with a bitmask: streaming has no exact distinct count, and the few codes fit in a long."""
    return F.zeroifnull(F.bit_count(F.bit_or(F.expr("shiftleft(1L, code)")))).cast(
        "bigint"
    )
