"""Parallel ingestion from paginated JSON APIs.

An API at ``URL`` reports its record count at ``URL/meta`` and returns 50 records at ``URL?page=N``. Requests
are DataFrame rows and run on the executors. The source data can change between requests, so responses
are persisted on arrival and all downstream processing reads the persisted copy.

Each task uses one connection. Large extracts run in batches of one task per connection. Each batch is persisted
before the next starts, so a failed task repeats only its own requests from that batch.
"""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.dates import date_literal
from taplake.functions.raw_json import allow_duplicate_keys, raw_array_elements
from taplake.functions.records import RAW_RECORD_TYPE, typed_fields
from taplake.operators.ordering import with_row_index
from taplake.operators.skew import replicate_rows
from taplake.schema import PAGE_SIZE
from taplake.sources.api_logs import METADATA_PAGE, declared_total, page_length
from taplake.sources.scratch import materialize, temporary_path
from taplake.sources.storage import constant_table
from taplake.sources.transport import (
    RESPONSE_SCHEMA,
    RetryingClient,
    HttpTransport,
    RequestFailed,
    Transport,
)

# An extract ID packs, from high to low bits, the run date, the attempt number and the feed's index for that day.
_ATTEMPT_BITS, _FEED_BITS = 6, 34

REQUESTS_PER_TASK = 5_000


@dataclass(frozen=True)
class PullPolicy:
    """Retry and concurrency settings for feed extraction.

    Attributes:
        connect: Factory that returns the transport for a 1-based attempt number.
        attempts: Maximum attempts per feed. The source can change, so each attempt restarts from the metadata request.
        delay_seconds: Delay before each retry.
        connections: Maximum concurrent requests. Defaults to one per core.
        requests_per_task: Approximate number of requests per task, all of which are repeated if the task fails.
    """

    connect: Callable[[int], Transport] = lambda attempt: HttpTransport()
    attempts: int = 3
    delay_seconds: float = 5
    connections: int | None = None
    requests_per_task: int = REQUESTS_PER_TASK

    def __post_init__(self) -> None:
        if not 0 < self.attempts < 1 << _ATTEMPT_BITS:
            raise ValueError(f"attempts must be from 1 to {(1 << _ATTEMPT_BITS) - 1}")


def read_paged(
    spark: SparkSession,
    url: str,
    client: RetryingClient = RetryingClient(),
    connections: int | None = None,
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """Read all records from one API, each with its ``page`` and its ``ordinal`` within that page.

    ``connections`` limits concurrent requests and defaults to one per core. If a request exhausts
    its retries, the read fails with an error that includes the URL.
    """
    allow_duplicate_keys(spark)
    page_count = math.ceil(_fetch_total(spark, url, client) / PAGE_SIZE)
    num_tasks = max(
        1, min(page_count, connections or spark.sparkContext.defaultParallelism)
    )
    invalid_array_error = F.raise_error(
        F.format_string("%s answered status 200 without a JSON array", "url")
    )
    exploded_records = F.posexplode(
        F.coalesce(raw_array_elements("body")["json"], invalid_array_error)
    )
    json_line = F.format_string(
        '{"page":%d,"place":%d,"record":%s}', "page", "pos", "col"
    )
    temp_path = temporary_path(spark, "records")
    pages_per_batch = num_tasks * requests_per_task
    for offset in range(0, max(1, page_count), pages_per_batch):
        pages = spark.range(
            offset, min(offset + pages_per_batch, page_count), 1, num_tasks
        ).selectExpr("int(id + 1) as page")
        responses = _fetch(
            pages.withColumn("url", _page_url(F.lit(url))), client, must_succeed=True
        )
        responses.select("page", exploded_records).select(json_line).write.mode(
            "append"
        ).text(temp_path)
    # Only Spark's file reader preserves a JSON number's original digits when reading it into a string field.
    records = spark.read.json(
        temp_path, f"page int, place int, record {RAW_RECORD_TYPE}"
    )
    return records.select(
        "page", (F.col("place") + 1).alias("ordinal"), *typed_fields("record")
    )


def pull_feeds(
    feeds: DataFrame, run_date: date, policy: PullPolicy = PullPolicy()
) -> tuple[DataFrame, DataFrame]:
    """Extract multiple feeds, retry those with a failed request, and return the day's extract log and page log.

    ``feeds`` must have a unique ``feed_id`` and a ``url``. Failures are logged rather than raised, so one failing feed
    does not block the others. Extract IDs are unique across dates and increase with the date and attempt number.
    """
    allow_duplicate_keys(feeds.sparkSession)
    pending = with_row_index(
        feeds.select(F.col("feed_id").cast("bigint"), "url"), ["feed_id"], "place"
    )
    logs = []
    for attempt in range(1, policy.attempts + 1):
        base_extract_id = (
            (run_date.toordinal() << _ATTEMPT_BITS) + attempt
        ) << _FEED_BITS
        attempt_feeds = pending.withColumn(
            "extract_id", base_extract_id + F.col("place")
        )
        logs.append(
            _run_extract_attempt(
                attempt_feeds,
                run_date,
                partial(
                    _fetch_and_store_responses,
                    RetryingClient(policy.connect(attempt), retries=0),
                    policy,
                ),
            )
        )
        if attempt == policy.attempts:
            break
        pending = materialize(
            attempt_feeds.join(
                _get_failed_extract_ids(*logs[-1]), "extract_id", "left_semi"
            ),
            "failed-feeds",
        )
        if pending.isEmpty():
            break
        time.sleep(policy.delay_seconds)
    extracts, pages = (reduce(DataFrame.union, log) for log in zip(*logs))
    return extracts, pages


def _run_extract_attempt(
    feeds: DataFrame, run_date: date, fetch_responses: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    request_columns = {
        "service": F.col("url"),
        "page": F.lit(METADATA_PAGE),
        "url": F.concat("url", F.lit("/meta")),
    }
    metadata = fetch_responses(feeds.withColumns(request_columns))
    extracts = metadata.select(
        "extract_id",
        "feed_id",
        date_literal(run_date).alias("run_date"),
        F.col("fetched_at").alias("requested_at"),
        "http_status",
        "body",
    )
    page_counts = metadata.select(
        "extract_id",
        "service",
        F.ceil(declared_total() / PAGE_SIZE).alias("page_count"),
    )
    requests = replicate_rows(page_counts, "page_count", "page").select(
        "extract_id",
        F.col("page").cast("int"),
        _page_url(F.col("service")).alias("url"),
    )
    return extracts, fetch_responses(requests).drop("url")


def _fetch_and_store_responses(
    client: RetryingClient, policy: PullPolicy, requests: DataFrame
) -> DataFrame:
    """Return requests with their persisted responses. Adjacent pages share a batch to be fetched close in time."""
    spark = requests.sparkSession
    num_tasks = policy.connections or spark.sparkContext.defaultParallelism
    requests_per_batch = num_tasks * policy.requests_per_task
    num_batches = max(1, math.ceil(requests.count() / requests_per_batch))
    batch_expr = F.pmod(
        F.hash("extract_id") + F.floor(F.col("page") / requests_per_batch),
        F.lit(num_batches),
    )
    temp_path = temporary_path(spark, "log")
    for batch_id in range(num_batches):
        # Range partitioning by URL gives a small feed one connection and a large feed several.
        batch_df = (
            requests.filter(batch_expr == batch_id)
            .repartitionByRange(num_tasks, "url")
            .sortWithinPartitions("url")
        )
        _fetch(batch_df, client).write.mode("append").parquet(temp_path)
    return spark.read.schema(_response_ddl(requests)).parquet(temp_path)


def _get_failed_extract_ids(extracts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``extract_id`` of each failed request."""
    failed_dfs = extracts.filter(declared_total().isNull()), pages.filter(
        page_length().isNull()
    )
    return DataFrame.union(*(requests.select("extract_id") for requests in failed_dfs))


def _fetch_total(spark: SparkSession, url: str, client: RetryingClient) -> int:
    response = client.request(f"{url}/meta", must_succeed=True)
    response_df = constant_table(
        spark, *(F.lit(response[name]).alias(name) for name in ("http_status", "body"))
    )
    total = response_df.select(declared_total()).first()[0]
    if total is None:
        raise RequestFailed(f"{url}/meta answered status 200 without a total")
    return total


def _page_url(base_url: Column) -> Column:
    return F.format_string(f"%s?page=%d&per_page={PAGE_SIZE}", base_url, "page")


def _fetch(
    requests: DataFrame, client: RetryingClient, must_succeed: bool = False
) -> DataFrame:
    fetch_batches = partial(client.answer_batches, must_succeed=must_succeed)
    return requests.mapInArrow(fetch_batches, _response_ddl(requests))


def _response_ddl(requests: DataFrame) -> str:
    return f"{requests.schema.toDDL()}, {RESPONSE_SCHEMA}"
