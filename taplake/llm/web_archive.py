"""WARC storage for web pages, with payload deduplication and URL lookup through a capture index."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.llm.batches import (
    Batches,
    map_batches,
    rebatch_by_text_size,
    to_batches,
    iter_rows,
)
from taplake.llm.capture_index import (
    lookup_prefixes,
    reversed_host,
    url_key,
    write_index,
)
from taplake.llm.corpus import materialize_and_clean_shuffles
from taplake.llm.warc_records import (
    REVISIT,
    Page,
    build_warcinfo_record,
    build_page_record,
    parse_record,
    payload_digest,
)
from taplake.operators.skew import lookup_join, spread_before_growth
from taplake.sources.filesystem import FileSystem
from taplake.sources.task_files import SharedFolder, unique_file_name, write_gzip_member

# Fields of an index line, with "-" for null. The last three give the payload's location.
CAPTURE_FIELDS = {
    "url_key": "string",
    "page_id": "bigint",
    "digest": "string",
    "file": "string",
    "offset": "bigint",
    "length": "bigint",
    "payload_file": "string",
    "payload_offset": "bigint",
    "payload_length": "bigint",
}
# Records in the same file region of this size are read by the same task.
NEARBY_BYTES = 1 << 16

_LOCATION_COLUMNS = ("file", "offset", "length")
_PAYLOAD_LOCATION_COLUMNS = ("payload_file", "payload_offset", "payload_length")
_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "content": pa.binary(),
        "is_revisit": pa.bool_(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_READ_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WebArchive:
    """WARC files in ``folder/warc`` and their index in ``folder/index``, on storage shared by all executors.

    The index is the source of truth for the archive's contents. A failed task attempt may leave an orphan file.
    """

    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1_000,
        file_bytes: int = 1 << 30,
        block_lines: int = 3_000,
    ) -> None:
        """Write and index the archive, with one gzipped record per row of ``page_id``, ``url`` and ``html``.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
        response and the others as revisits. Files roll over once they reach ``file_bytes``. A completed archive is
        never overwritten.

        Null html becomes an empty payload, and a null URL is recorded as ``about:blank``. Duplicate rows each get a
        record. Rows with a null id, and all rows tied for the largest id, are responses. Payloads are never truncated,
        other columns are ignored, and an empty input produces an empty archive.
        """
        if FileSystem(pages.sparkSession, self.folder).exists(f"{self._index}/shards"):
            raise FileExistsError(f"there is an archive in {self.folder} already")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write = partial(_write_records, self._records, date, file_bytes)
        written = materialize_and_clean_shuffles(
            map_batches(
                _with_revisit_targets(pages, min_revisit_bytes),
                write,
                _WRITE_RESULT_SCHEMA,
            ),
            "captures",
        )
        captures = _with_payload_locations(written).withColumn(
            "url_key", url_key(F.col("url"))
        )
        write_index(
            captures.select(_format_index_fields(*map(F.col, CAPTURE_FIELDS))),
            self._index,
            block_lines,
        )

    def find_pages(self, pages: DataFrame) -> DataFrame:
        """Return the captures, as ``CAPTURE_FIELDS``, that match an input row on both ``url`` and ``page_id``."""
        return self._captures(
            pages,
            _format_index_fields(url_key(F.col("url")), F.col("page_id"), F.lit("")),
        )

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return the captures of each ``url``, matched on its canonical URL key."""
        return self._captures(
            urls, _format_index_fields(url_key(F.col("url")), F.lit(""))
        )

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures from each ``domain`` and its subdomains, on any port."""
        host = reversed_host(F.lower("domain"))
        return self._captures(
            domains, F.explode(F.array(*(F.concat(host, F.lit(sep)) for sep in "),:")))
        ).distinct()

    def read(self, captures: DataFrame) -> DataFrame:
        """Read each capture's record as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

        A revisit includes the payload and page id of the response it refers to. The read fails if a payload does not
        match the digest in its record.
        """
        with_region = captures.withColumn(
            "region", F.floor(F.col("offset") / NEARBY_BYTES)
        )
        locations = spread_before_growth(with_region, "file", "region").select(
            *_LOCATION_COLUMNS, *_PAYLOAD_LOCATION_COLUMNS
        )
        return map_batches(
            locations.sortWithinPartitions(*_LOCATION_COLUMNS),
            partial(_read_records, self._records),
            _READ_RESULT_SCHEMA,
        )

    @property
    def _records(self) -> str:
        return f"{self.folder}/warc"

    @property
    def _index(self) -> str:
        return f"{self.folder}/index"

    def _captures(self, queries: DataFrame, prefix: Column) -> DataFrame:
        lines = lookup_prefixes(queries.select(prefix), self._index).select(
            F.split("line", " ").alias("fields")
        )
        columns = (
            F.col("fields")[i].try_cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(CAPTURE_FIELDS.items())
        )
        return lines.select(*columns)


def _format_index_fields(*fields: Column) -> Column:
    return F.concat_ws(
        " ", *(F.coalesce(field.cast("string"), F.lit("-")) for field in fields)
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Join each page to its revisit target, if any. The lookup table contains only duplicated payloads."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = materialize_and_clean_shuffles(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "content", "original.page_id as original_id", "original.url as original_url"
        ),
        "originals",
    )
    return lookup_join(hashed_pages, originals, ["content"], "left")


def _with_payload_locations(written: DataFrame) -> DataFrame:
    """Resolve payload locations at write time, so that reading a revisit takes a single lookup."""
    responses = written.filter("not is_revisit").withColumn(
        "payload", F.struct(*_LOCATION_COLUMNS)
    )
    originals = (
        responses.filter("content is not null")
        .groupBy("content")
        .agg(F.min("payload").alias("payload"))
    )
    captures = responses.unionByName(
        lookup_join(written.filter("is_revisit"), originals, ["content"])
    )
    return captures.withColumns(
        {
            target: F.col("payload")[name]
            for target, name in zip(_PAYLOAD_LOCATION_COLUMNS, _LOCATION_COLUMNS)
        }
    )


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Batches
) -> Batches:
    storage = SharedFolder(folder)
    rows = iter_rows(rebatch_by_text_size(batches, "payload"))

    def write_warc_file(first_row: tuple) -> Iterator[tuple]:
        file_name = unique_file_name(".warc.gz")
        with storage.create(file_name) as stream:
            write_gzip_member(stream, build_warcinfo_record(file_name, date))
            for page_id, url, payload, sha256, original_id, original_url in chain(
                [first_row], rows
            ):
                is_revisit = (
                    None not in (page_id, original_id) and page_id < original_id
                )
                digest, original = payload_digest(payload), (
                    Page(original_id, original_url) if is_revisit else None
                )
                location = write_gzip_member(
                    stream,
                    build_page_record(
                        Page(page_id, url), date, payload, digest, original
                    ),
                )
                yield page_id, url, (
                    None if original_id is None else sha256
                ), is_revisit, digest, file_name, *location
                if stream.tell() >= file_bytes:
                    break

    return to_batches(
        (capture for row in rows for capture in write_warc_file(row)),
        _WRITE_RESULT_SCHEMA,
    )


def _read_records(folder: str, batches: Batches) -> Batches:
    storage = SharedFolder(folder)

    @lru_cache(2)
    def read_record(
        file_name: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        return parse_record(storage.read_member(file_name, offset, length))

    def read_page(locations: tuple) -> tuple:
        (headers, _), (_, payload) = read_record(*locations[:3]), read_record(
            *locations[3:]
        )
        if headers["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
            raise ValueError(
                f"the payload of the record at {locations[:2]} does not match its digest"
            )
        refers_to = (
            int(headers["WARC-Refers-To-Page-ID"])
            if headers["WARC-Type"] == REVISIT
            else None
        )
        page_id = int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
        return (
            page_id,
            headers["WARC-Target-URI"],
            headers["WARC-Type"],
            refers_to,
            payload,
        )

    return to_batches(map(read_page, iter_rows(batches)), _READ_RESULT_SCHEMA)
