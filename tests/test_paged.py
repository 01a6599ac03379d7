"""Tests for reading paginated APIs. All services and URLs are fake, so no network requests are made."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from taplake.plans.daily import log_pulls, run_feeds
from taplake.sources.api_logs import classify_request_outcomes
from taplake.sources.paged import PullPolicy, pull_feeds, read_paged
from taplake.sources.transport import RetryingClient, HttpTransport, RequestFailed
from tests.support import (
    assert_rows,
    data_files,
    day,
    make_df,
    make_valid_records,
    record,
)


def make_client(services, failures=None):
    """Build a client for in-memory services. ``failures`` maps URL prefixes to initial responses (None times out)."""
    request_counts = Counter()

    def transport(url):
        request_counts[url] += 1
        for prefix, responses in (failures or {}).items():
            if url.startswith(prefix) and request_counts[url] <= len(responses):
                if responses[request_counts[url] - 1] is None:
                    raise TimeoutError("timed out")
                return responses[request_counts[url] - 1]
        if url.endswith("/meta"):
            return 200, json.dumps(
                {"total": str(len(services[url.removesuffix("/meta")]))}
            )
        service, query = url.split("?page=")
        offset = (int(query.split("&")[0]) - 1) * 50
        assert offset < len(services[service]), "asked for a page past the total"
        return 200, json.dumps(services[service][offset : offset + 50])

    return RetryingClient(transport, retry_delay_seconds=0)


@pytest.mark.parametrize("total", [0, 49, 50, 51])
def test_reads_each_record_once_without_fetching_extra_pages(spark, total):
    df = read_paged(
        spark, "test://a", make_client({"test://a": make_valid_records(total)})
    )
    assert_rows(
        df,
        [
            (n // 50 + 1, n % 50 + 1, *row.values())
            for n, row in enumerate(make_valid_records(total))
        ],
    )


def test_request_succeeds_after_two_transient_failures(spark):
    client = make_client(
        {"test://a": make_valid_records(120)}, {"test://a": [(503, "busy"), None]}
    )
    assert read_paged(spark, "test://a", client, connections=2).count() == 120


@pytest.mark.parametrize(
    ("failures", "message"),
    [
        (
            {"test://a/meta": [(500, "")] * 3},
            "test://a/meta failed 3 times, lastly with status 500",
        ),
        (
            {"test://a/meta": [None] * 3},
            "test://a/meta failed 3 times, lastly with no answer",
        ),
        (
            {"test://a/meta": [(200, "{}")]},
            "test://a/meta answered status 200 without a total",
        ),
        (
            {"test://a?page=2": [(503, "[]")] * 3},
            r"page=2\S* failed 3 times, lastly with status 503",
        ),
        (
            {"test://a?page=2": [(200, "<html>")]},
            r"page=2\S* answered status 200 without a JSON array",
        ),
    ],
)
def test_permanent_failure_reports_request_url(spark, failures, message):
    with pytest.raises((RequestFailed, PySparkException, Py4JJavaError), match=message):
        read_paged(
            spark,
            "test://a",
            make_client({"test://a": make_valid_records(60)}, failures),
        ).collect()


def test_client_waits_between_attempts(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    assert (
        RetryingClient(lambda url: (429, "slow down")).request("test://a")[
            "http_status"
        ]
        == 429
    )
    assert delays == [5, 5]


def test_transport_returns_http_errors_as_responses(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 503, "Unavailable", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert HttpTransport()("https://directory.invalid/meta") == (503, "later")


def test_numbers_in_text_fields_are_read_verbatim(spark):
    client = make_client(
        {"test://a": [record("a")]},
        {"test://a?": [(200, '[{"phone": 12345678.90}, 7]')]},
    )
    assert_rows(
        read_paged(spark, "test://a", client).select("ordinal", "phone"),
        [(1, "12345678.90"), (2, None)],
    )


def test_requests_per_task_are_capped_to_limit_retry_cost(spark):
    def echo_task_id(url):
        if url.endswith("/meta"):
            return 200, json.dumps({"total": 50 * 14})
        return 200, json.dumps([{"name": str(TaskContext.get().taskAttemptId())}])

    records_df = read_paged(
        spark,
        "test://a",
        RetryingClient(echo_task_id),
        connections=2,
        requests_per_task=3,
    )
    policy = PullPolicy(
        lambda attempt: echo_task_id, connections=2, requests_per_task=3
    )
    _, pages_df = pull_feeds(
        make_df(spark, [(1, "test://a")], "feed_id bigint, url string"), day(1), policy
    )
    for requests_df in (
        records_df.select("page", "name"),
        pages_df.select("page", "body"),
    ):
        pages, task_ids = zip(*requests_df.collect())
        assert (
            sorted(pages) == list(range(1, 15)) and max(Counter(task_ids).values()) <= 3
        )


def make_pull_policy(services, *failures_per_attempt):
    transports = [
        make_client(services, failures).transport for failures in failures_per_attempt
    ]
    return PullPolicy(
        lambda attempt: transports[attempt - 1], delay_seconds=0, connections=2
    )


def test_failed_pull_restarts_and_logs_are_partitioned_by_date(spark, lake):
    services = {"test://a": make_valid_records(60), "test://b": []}
    feeds_df = make_df(
        spark, [(-5, "test://a"), (2**62, "test://b")], "feed_id bigint, url string"
    )
    failures = {"test://a?page=1": [(200, "<html>")]}, {"test://a/meta": [None]}, {}
    log_pulls(lake, feeds_df, day(1), make_pull_policy(services, *failures))
    day1_files = data_files(lake.root)
    log_pulls(
        lake, feeds_df.filter("feed_id > 0"), day(2), make_pull_policy(services, {})
    )

    assert data_files(lake.root).items() > day1_files.items()
    requests_df = classify_request_outcomes(
        lake["extract_log"].read_all(), lake["page_log"].read_all()
    )
    assert_rows(
        requests_df.drop("extract_id", "body"),
        [
            (-5, day(1), 1, 0, 200, "ok"),
            (-5, day(1), 1, 1, 200, "not_array"),
            (-5, day(1), 2, 0, None, "timeout"),
            *((-5, day(1), 3, page, 200, "ok") for page in (0, 1, 2)),
            *((2**62, day(n), 1, 0, 200, "ok") for n in (1, 2)),
        ],
    )
    assert requests_df.select("extract_id").distinct().count() == 5


def test_run_feeds_loads_gold_and_isolates_feed_failures(spark, lake):
    services = {f"test://{name}": make_valid_records(60) for name in "abcd"}
    failures = {
        "test://b?page=2": [None],
        "test://c/meta": [(500, "")],
        "test://d?": [(503, "[]")],
    }
    feeds_df = make_df(spark, list(enumerate(services, 1)), "feed_id int, url string")
    run_log_df = run_feeds(
        feeds_df, make_pull_policy(services, *[failures] * 3), day(1), lake.root
    )
    assert_rows(
        run_log_df.select(
            "feed_id", "outcome", "cause", "inserted", "failed_page", "http_status"
        ),
        [
            (1, "loaded", None, 60, None, None),
            (2, "not_landed", "bad_page", 0, 2, None),
            (3, "not_landed", "no_metadata", 0, 0, 500),
            (4, "not_landed", "bad_page", 0, 1, 503),
        ],
    )
    assert_rows(lake["gold"].read_latest().groupBy().sum(), [(60,)])
    files = data_files(lake.root)
    run_feeds(feeds_df, make_pull_policy(services), day(1), lake.root)
    assert data_files(lake.root) == files
