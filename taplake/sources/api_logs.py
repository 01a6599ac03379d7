"""Parse the request logs of a paginated API.

An *extract* is one attempt to fetch one feed: a metadata request that declares the total record count,
followed by the page requests. A page is *valid* if it has HTTP status 200 and its body is a single JSON array.

Response bodies are large, so they are parsed map-side and only the data a job needs is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.raw_json import (
    allow_duplicate_keys,
    array_elements,
    array_length,
    count_value,
    evaluate_once,
    member,
    parse_document,
)
from taplake.operators.skew import lookup_join
from taplake.schema import PAGE_SIZE

EXTRACT_COLUMNS = (
    "extract_id",
    "feed_id",
    "run_date",
    "requested_at",
    "declared_total",
    "page_count",
)

# Sentinel page number for an extract's metadata request.
METADATA_PAGE = 0

MAX_BROADCAST_EXTRACT_IDS = 2_000_000


def declared_total() -> Column:
    """Return the record count declared by a metadata response, or null if the response is invalid."""
    return F.when(
        F.col("http_status") == 200,
        evaluate_once(member(parse_document("body"), "total"), count_value),
    )


def page_elements(element_type: str) -> Column:
    """Return a page's elements as parsed by ``array_elements``, or null if the page is invalid."""
    return F.when(F.col("http_status") == 200, array_elements("body", element_type))


def page_length() -> Column:
    """Return a page's element count, or null if the page is invalid."""
    return F.when(F.col("http_status") == 200, array_length("body"))


def plan_extracts(extracts_df: DataFrame) -> DataFrame:
    """Return the extracts with their ``declared_total`` and required ``page_count``, both null if there is no total."""
    allow_duplicate_keys(extracts_df.sparkSession)
    return (
        extracts_df.withColumn("declared_total", declared_total())
        .withColumn(
            "page_count", F.ceil(F.col("declared_total") / PAGE_SIZE).cast("int")
        )
        .select(*EXTRACT_COLUMNS)
    )


def prefilter_pages(extracts_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Filter pages to the given extracts without shuffling response bodies. Pages of other extracts may remain.

    The id range is pushed down to the scan, which is sufficient when ids increase with the date. A broadcast
    semi join is also applied if there are at most ``MAX_BROADCAST_EXTRACT_IDS`` ids.
    """
    ids_df = extracts_df.select("extract_id")
    min_id, max_id, count = ids_df.agg(
        F.min("extract_id"), F.max("extract_id"), F.count("*")
    ).first()
    in_range_df = pages_df.filter(F.col("extract_id").between(min_id, max_id))
    return (
        in_range_df.join(F.broadcast(ids_df), "extract_id", "left_semi")
        if count <= MAX_BROADCAST_EXTRACT_IDS
        else in_range_df
    )


def join_required_pages(
    planned_df: DataFrame, pages_df: DataFrame, content: Column
) -> DataFrame:
    """Join planned extracts to the ``page`` and ``content`` of their required logged pages, deduplicated by page.

    ``content`` must be null for an invalid page. The first page of every gap in the log is also emitted with null
    content, so the first invalid or missing page can be found without enumerating millions of page numbers. An
    extract that requires no pages yields one row with a null ``page``.
    """
    page = F.col("page")
    logged_df = pages_df.filter(page >= 1)
    next_pages_df = logged_df.select(
        "extract_id", F.try_add(page, F.lit(1)).alias("page")
    ).union(planned_df.select("extract_id", F.lit(1)))
    deduplicated_df = (
        logged_df.select("extract_id", "page", content.alias("content"))
        .unionByName(next_pages_df, allowMissingColumns=True)
        .groupBy("extract_id", "page")
        .agg(F.first("content", ignorenulls=True).alias("content"))
    )
    is_required = page <= F.col("page_count")
    return (
        lookup_join(deduplicated_df, planned_df, ["extract_id"])
        .filter(is_required | (page == 1))
        .withColumns(
            {
                "page": F.when(is_required, page),
                "content": F.when(is_required, F.col("content")),
            }
        )
    )


def page_fetch_summary() -> Column:
    """Return a struct of a page's ``elements`` count and ``fetched_at`` timestamp, or null if the page is invalid."""
    return evaluate_once(
        page_length(),
        lambda length: F.when(
            length.isNotNull(), F.struct(length.alias("elements"), "fetched_at")
        ),
    )


def compute_extract_progress(
    planned_df: DataFrame, pages_df: DataFrame, fetch_summary: Column
) -> DataFrame:
    """Return one row per planned extract, marked ``complete`` if it has a total and all required pages are valid.

    Also includes ``first_bad_page``, the number of ``records`` on valid pages and their latest fetch time
    as ``completed_at``. ``fetch_summary`` is ``page_fetch_summary()`` or a column containing its result.
    """
    return (
        join_required_pages(planned_df, pages_df, fetch_summary)
        .groupBy(*EXTRACT_COLUMNS)
        .agg(
            F.min(F.when(F.col("content").isNull(), F.col("page"))).alias(
                "first_bad_page"
            ),
            F.zeroifnull(F.sum("content.elements")).alias("records"),
            F.coalesce(F.max("content.fetched_at"), F.col("requested_at")).alias(
                "completed_at"
            ),
        )
        .withColumn(
            "complete",
            F.col("declared_total").isNotNull() & F.col("first_bad_page").isNull(),
        )
    )


def classify_request_outcomes(extracts_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return each extract's logged requests through its first failure, with the ``attempt`` number and ``outcome``.

    The outcome is timeout, http_error, no_total, not_array or ok. The metadata request is reported as page 0.
    """
    allow_duplicate_keys(extracts_df.sparkSession)

    def add_outcome(
        responses_df: DataFrame, content: Column, error_label: str
    ) -> DataFrame:
        status = F.col("http_status")
        outcome = (
            F.when(status.isNull(), "timeout")
            .when(status != 200, "http_error")
            .when(content.isNull(), error_label)
        )
        return responses_df.select(
            "page",
            "extract_id",
            "http_status",
            outcome.otherwise("ok").alias("outcome"),
            "body",
        )

    metadata_df = add_outcome(
        extracts_df.withColumn("page", F.lit(METADATA_PAGE)),
        declared_total(),
        "no_total",
    )
    requests_df = metadata_df.union(add_outcome(pages_df, page_length(), "not_array"))
    first_failures_df = (
        requests_df.filter("outcome != 'ok'")
        .groupBy("extract_id")
        .agg(F.min("page").alias("failed_page"))
    )
    attempt_number = F.row_number().over(
        Window.partitionBy("feed_id", "run_date").orderBy("extract_id")
    )
    attempts_df = extracts_df.select(
        "feed_id", "run_date", attempt_number.alias("attempt"), "extract_id"
    )
    return (
        lookup_join(
            requests_df,
            attempts_df.join(first_failures_df, "extract_id", "left"),
            ["extract_id"],
        )
        .filter("failed_page is null or page <= failed_page")
        .select("feed_id", "run_date", "attempt", *requests_df.columns)
    )
