"""Streaming jobs over the request logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taplake.functions.raw_json import (
    allow_duplicate_keys,
    is_object,
    member,
    raw_array_elements,
    string_value,
)
from taplake.operators.skew import lookup_join
from taplake.schema import record_ddl
from taplake.sources.api_logs import (
    EXTRACT_COLUMNS,
    compute_extract_progress,
    page_fetch_summary,
    plan_extracts,
)
from taplake.sources.storage import VersionedTable
from taplake.streaming.job import StreamJob, UpsertTable, deduplicate_stream, held

INDEXED_FIELDS = ("id", "name", "brewery_type", "country")
PAGE_KEY = ["extract_id", "page"]

# A window is flagged when its failure rate exceeds one in this many requests.
REQUESTS_PER_TOLERATED_FAILURE = 20


class PageLanding(StreamJob):
    """Ingests each JSON object exactly once, and quarantines invalid pages and non-object elements.

    Valid and quarantined rows share one table, partitioned by ``outcome``, so a batch commits them atomically. Seen
    pages are tracked in a table rather than keyed state, so that duplicates are dropped before the shuffle and a
    large extract is split across tasks.
    """

    def start(self, pages: DataFrame, extracts: DataFrame) -> StreamingQuery:
        """Ingest a stream of pages, looking up their feed and run date in the static ``extracts`` table."""
        allow_duplicate_keys(self.spark)
        process_batch = partial(
            self._land, extracts.select("extract_id", "feed_id", "run_date")
        )
        return self._launch(
            pages.select(*PAGE_KEY, "http_status", "body").writeStream.foreachBatch(
                process_batch
            )
        )

    def read(self) -> DataFrame:
        """Return the landed objects with their source metadata, indexed fields and raw ``json``."""
        return (
            self._landing.read_all()
            .filter("outcome = 'landed'")
            .drop("outcome", "batch")
        )

    def read_quarantine(self) -> DataFrame:
        """Return the invalid pages and non-object elements with their raw content."""
        return (
            self._landing.read_all()
            .filter("outcome != 'landed'")
            .drop(*INDEXED_FIELDS, "batch")
        )

    @property
    def _landing(self) -> VersionedTable:
        source_ddl = (
            "extract_id bigint, page int, ordinal int, feed_id bigint, run_date date"
        )
        return self._batch_table(
            "landing",
            f"{source_ddl}, {record_ddl(INDEXED_FIELDS)}, json string, outcome string",
        )

    @property
    def _seen(self) -> UpsertTable:
        schema = "extract_id bigint, page int, feed_id bigint, run_date date"
        return self._upsert_table("seen", schema, PAGE_KEY, bucket_by="extract_id")

    def _land(self, extracts: DataFrame, batch: DataFrame, batch_id: int) -> None:
        value = F.col("col.value")
        bad_page_fallback = F.array(
            F.struct(
                F.lit(None).cast("variant").alias("value"), F.col("body").alias("json")
            )
        )
        elements = F.coalesce(
            F.when(F.col("http_status") == 200, raw_array_elements("body")),
            bad_page_fallback,
        )
        outcome = (
            F.when(value.isNull(), "bad_page")
            .when(is_object(value), "landed")
            .otherwise("not_object")
        )
        with held(batch.dropDuplicates(PAGE_KEY)) as pages:
            new_keys = pages.select(*PAGE_KEY).join(
                self._seen.read(batch_id, matching=pages), PAGE_KEY, "left_anti"
            )
            self._seen.upsert(
                lookup_join(new_keys, extracts, ["extract_id"], "left"), batch_id
            )
            new_pages = self._seen.changed_in(batch_id)
            rows = (
                pages.join(new_pages, PAGE_KEY)
                .select(*new_pages.columns, F.posexplode(elements))
                .select(
                    *new_pages.columns,
                    F.when(value.isNotNull(), F.col("pos") + 1).alias("ordinal"),
                    *(
                        string_value(member(value, field)).alias(field)
                        for field in INDEXED_FIELDS
                    ),
                    "col.json",
                    outcome.alias("outcome"),
                )
            )
            self._landing.write(rows, batch_id, "outcome", rebalance=False)


class ExtractCompletion(StreamJob):
    """Emits one completion record per extract, as soon as its metadata and all of its pages have arrived.

    Events for incomplete extracts are buffered in a table, at a few bytes per page, and each batch evaluates
    only the extracts that it updates. Unlike keyed state, the table distributes an extract of a million pages across
    many tasks.
    """

    def start(self, extracts: DataFrame, pages: DataFrame) -> StreamingQuery:
        """Track completion across the two streams. Pages may arrive before their extract's metadata."""
        totals = plan_extracts(extracts).filter(F.col("declared_total").isNotNull())
        page_summaries = pages.select(
            "extract_id", "page", page_fetch_summary().alias("receipt")
        )
        events = totals.unionByName(page_summaries, allowMissingColumns=True)
        return self._launch(events.writeStream.foreachBatch(self._announce))

    def read(self) -> DataFrame:
        """Return the completed extracts."""
        return self._announced.read()

    @property
    def _announced(self) -> UpsertTable:
        extract_ddl = "extract_id bigint, feed_id bigint, run_date date, declared_total bigint, page_count int"
        schema = f"{extract_ddl}, records bigint, completed_at timestamp"
        return self._upsert_table(
            "announced", schema, ["extract_id"], bucket_by="extract_id"
        )

    @property
    def _waiting(self) -> UpsertTable:
        schema = (
            "extract_id bigint, feed_id bigint, run_date date, requested_at timestamp, declared_total bigint, "
            "page_count int, page int, receipt struct<elements: int, fetched_at: timestamp>"
        )
        return self._upsert_table("waiting", schema, PAGE_KEY, bucket_by="extract_id")

    def _announce(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch.dropDuplicates(PAGE_KEY)) as events:
            already_completed = self._announced.read(batch_id, matching=events)
            new_events = lookup_join(
                events, already_completed, ["extract_id"], "left_anti"
            )
            self._waiting.upsert(
                new_events,
                batch_id,
                obsolete=self._announced.read(batch_id).select("extract_id"),
            )

        pending = self._waiting.read(
            batch_id + 1, matching=self._waiting.changed_in(batch_id)
        )
        extract_metadata = pending.filter(F.col("page").isNull()).select(
            *EXTRACT_COLUMNS
        )
        newly_completed = compute_extract_progress(
            extract_metadata, pending, F.col("receipt")
        ).filter("complete")
        self._announced.upsert(
            newly_completed.select(*already_completed.columns), batch_id
        )


class FetchAlerts(StreamJob):
    """Counts requests in ten-minute windows that slide every five minutes, and flags high failure rates."""

    def start(self, pages: DataFrame) -> StreamingQuery:
        """Monitor a stream of page responses."""
        windows = (
            deduplicate_stream(
                pages.drop("body"), PAGE_KEY, salt=F.spark_partition_id()
            )
            .groupBy(F.window("fetched_at", "10 minutes", "5 minutes"))
            .agg(
                F.count("*").alias("requests"),
                F.count_if(~F.col("http_status").eqNullSafe(200)).alias("failures"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
            .withColumn("window_start", F.col("window.start"))
            .withColumn(
                "alert",
                F.col("failures") * REQUESTS_PER_TOLERATED_FAILURE > F.col("requests"),
            )
            .drop("window")
        )
        return self._launch(
            windows.writeStream.outputMode("update").foreachBatch(self._windows.upsert)
        )

    def read(self) -> DataFrame:
        """Return the windows that contain at least one request."""
        return self._windows.read()

    @property
    def _windows(self) -> UpsertTable:
        schema = "window_start timestamp, requests bigint, failures bigint, max_elapsed_ms int, alert boolean"
        return self._upsert_table(
            "windows", schema, ["window_start"], bucket_by="window_start"
        )
