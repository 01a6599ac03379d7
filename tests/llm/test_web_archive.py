"""Tests for WARC archives and their index. All pages, URLs and corrupted data are synthetic."""

import gzip
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from taplake.llm.capture_index import find_candidate_blocks, url_key
from taplake.llm.warc_records import Page, build_page_record, parse_record
from taplake.llm.web_archive import WebArchive
from tests.llm.support import generate_text, table
from tests.support import assert_rows

SHARED, SMALL = "é" * 500, "é" * 499 + "x"
PAGES = [
    *(
        (n, f"https://s{n % 7}.shop.example/item/{n}", generate_text(n))
        for n in range(100, 300)
    ),
    *((n, "http://www.hot.example/", SHARED) for n in range(300, 400)),
    (None, "http://hot.example", SHARED),
    (399, "http://www.hot.example/", SHARED),
    (1, "http://hot.example:81/a", SMALL),
    (2, "http://hotter.example/", SMALL),
    (3, None, None),
    (4, "", ""),
    (5, "http://odd.example/a b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n\x00\r\n\r\n"),
    (6, "long", generate_text(6, 100_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    web_archive = WebArchive(str(tmp_path_factory.mktemp("archive")))
    web_archive.write(
        table(spark, PAGES, "pages"),
        datetime(2025, 1, 2, tzinfo=UTC),
        file_bytes=20_000,
        block_lines=8,
    )
    return web_archive


def test_pages_round_trip_with_full_payload(spark, archive):
    result_df = archive.read(archive.find_pages(table(spark, PAGES, "pages"))).drop(
        "url"
    )
    assert_rows(
        result_df,
        [
            (
                page_id,
                *(
                    ("revisit", 399)
                    if page_id in range(300, 399)
                    else ("response", None)
                ),
                (html or "").encode(),
            )
            for page_id, _, html in PAGES
        ],
    )


def test_files_are_valid_gzip_warc_and_revisits_reference_responses(archive):
    files = list(Path(archive.folder, "warc").iterdir())
    records = []
    for path in files:
        with gzip.open(path) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                records.append(headers | {"block": block})
    warcinfo_records, responses, revisits = (
        [record for record in records if record["WARC-Type"] == kind]
        for kind in ("warcinfo", "response", "revisit")
    )
    assert len(warcinfo_records) == len(files) > 3 and len(records) == len(files) + len(
        PAGES
    )
    assert {record["WARC-Refers-To"] for record in revisits} < {
        record["WARC-Record-ID"] for record in responses
    }
    assert all(
        record["block"].endswith(b"Content-Length: 1000\r\n\r\n") for record in revisits
    )
    assert {record["WARC-Date"] for record in records} == {"2025-01-02T00:00:00Z"}


def test_index_is_sorted_and_lookup_reads_at_most_two_blocks(spark, archive):
    index_dir = Path(archive.folder, "index")
    shards = sorted(
        gzip.decompress(path.read_bytes()).splitlines()
        for path in index_dir.glob("*.cdx.gz")
    )
    lines = [line for shard in shards for line in shard]
    assert lines == sorted(lines) and len(lines) == len(PAGES)
    assert (
        sum(path.read_bytes().count(b"\n") for path in index_dir.glob("*.idx"))
        >= len(PAGES) / 8
    )
    prefixes = table(spark, [("example,shop,s3)/item/150 ",)], "prefix string").select(
        "prefix"
    )
    assert find_candidate_blocks(prefixes, str(index_dir)).count() in (1, 2)


def test_urls_and_domains_are_found_across_blocks(spark, archive):
    urls = table(
        spark,
        zip(["HTTPS://hot.example:443#top", "http://absent.example/", "!"]),
        "url string",
    )
    hot_page_ids = [*range(300, 400), None, 399]
    assert_rows(archive.find_urls(urls).select("page_id"), zip(hot_page_ids))
    domains = table(
        spark,
        zip(["hot.example", "shop.example", "s1.shop.example", None]),
        "domain string",
    )
    assert_rows(
        archive.find_domains(domains).select("page_id"),
        zip([*hot_page_ids, 1, *range(100, 300)]),
    )


def test_url_keys_reverse_the_host(spark):
    cases = {
        "https://me@www.Example.com/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://a.b.c:8080": "c,b,a:8080)/",
        "example.org./a b?": "org,example)/a%20b",
        "http://[::1]:80/x": "[::1])/x",
        None: ")/",
    }
    assert_rows(
        table(spark, zip(cases), "url string").select("url", url_key(F.col("url"))),
        cases.items(),
    )


def test_read_rejects_payload_with_digest_mismatch(spark, archive):
    captures = archive.find_pages(
        table(spark, [(300, "http://hot.example/", None)], "pages")
    )
    self_reference_cols = {
        f"payload_{name}": F.col(name) for name in ("file", "offset", "length")
    }
    with pytest.raises(Exception, match="does not match its digest"):
        archive.read(captures.withColumns(self_reference_cols)).collect()


def test_parse_rejects_truncated_record():
    with pytest.raises(ValueError, match="not one whole WARC record"):
        parse_record(
            build_page_record(
                Page(1, "u"), "2025-01-02T00:00:00Z", b"payload", "DIGEST", None
            )[:-6]
        )


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError, match=re.escape(archive.folder)):
        archive.write(table(spark, [], "pages"))
