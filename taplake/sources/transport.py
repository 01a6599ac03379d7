"""HTTP transport and retry logic that runs in Python workers on the executors."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A transport takes a URL and returns the status code and body. It raises OSError if there is no response.
Transport = Callable[[str], tuple[int, str]]

RESPONSE_SCHEMA = "fetched_at timestamp, elapsed_ms int, http_status int, body string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("elapsed_ms", pa.int32()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)
_RESPONSES_PER_BATCH = 64


class RequestFailed(RuntimeError):
    """Raised when a request has no usable response after any retries."""


@dataclass(frozen=True)
class HttpTransport:
    """A transport that sends HTTP GET requests to a live API."""

    timeout_seconds: float = 30

    def __call__(self, url: str) -> tuple[int, str]:
        request = urllib.request.Request(
            url, headers={"Accept": "application/json", "User-Agent": "taplake"}
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as http_error:
            return http_error.code, http_error.read().decode(errors="replace")


@dataclass(frozen=True)
class RetryingClient:
    """A client that wraps a transport with a fixed-delay retry policy."""

    transport: Transport = HttpTransport()
    retries: int = 2
    retry_delay_seconds: float = 5

    def request(self, url: str, must_succeed: bool = False) -> dict:
        """Return the first HTTP 200 response, or else the last response, with the fields of ``RESPONSE_SCHEMA``."""
        response = self._attempt(url)
        for _ in range(self.retries):
            if response["http_status"] == 200:
                break
            time.sleep(self.retry_delay_seconds)
            response = self._attempt(url)
        if must_succeed and response["http_status"] != 200:
            reason = (
                f"status {response['http_status']}"
                if response["http_status"]
                else f"no answer: {response['error']}"
            )
            raise RequestFailed(
                f"{url} failed {self.retries + 1} times, lastly with {reason}"
            )
        return response

    def answer_batches(
        self, batches: Iterable[pa.RecordBatch], must_succeed: bool
    ) -> Iterator[pa.RecordBatch]:
        """Fetch each row's ``url`` and append the response columns, yielding small batches to limit memory use."""
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                responses = [
                    self.request(url, must_succeed) for url in chunk["url"].to_pylist()
                ]
                columns = pa.RecordBatch.from_pylist(
                    responses, _RESPONSE_ARROW_SCHEMA
                ).columns
                yield pa.record_batch(
                    chunk.columns + columns,
                    names=chunk.schema.names + _RESPONSE_ARROW_SCHEMA.names,
                )

    def _attempt(self, url: str) -> dict:
        response = dict.fromkeys([*_RESPONSE_ARROW_SCHEMA.names, "error"]) | {
            "fetched_at": datetime.now(timezone.utc)
        }
        start_time = time.monotonic()
        try:
            status, body = self.transport(url)
        except (OSError, HTTPException) as error:
            return response | {"error": repr(error)}
        return response | {
            "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            "http_status": status,
            "body": body,
        }
