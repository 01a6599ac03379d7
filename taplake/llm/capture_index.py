"""A two-level capture index: sorted lines in compressed blocks, with a sparse block index on top.

Lines start with a URL key whose host is reversed, so a page, a path prefix or a domain is one contiguous range.
Each sort task writes a *shard*: a file of gzip blocks, plus a sidecar index with the first line, offset and length of
each block. A lookup binary-searches the block indexes and reads only the byte ranges of the blocks it needs.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.llm.batches import Batches, map_batches, to_batches, iter_rows
from taplake.operators.skew import spread_before_growth
from taplake.sources.task_files import SharedFolder, unique_file_name, write_gzip_member

# Lookups that hit the same block are salted across this many tasks.
READERS_PER_BLOCK = 16

_SHARD_SCHEMA = pa.schema({"first_line": pa.binary(), "shard": pa.string()})
_BLOCK_SCHEMA = pa.schema(
    {
        "prefix": pa.binary(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_LINE_SCHEMA = pa.schema({"prefix": pa.binary(), "line": pa.binary()})

# Capture groups: host, port, path and query.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?(\[[^/?#\]]*\]|[^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """A URL in sort-friendly form: ``https://www.Example.com/a?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``.

    Scheme, user, ``www``, default ports and fragment go, and blanks become ``%20``. Null is the empty URL.
    """
    normalized = F.regexp_replace(
        F.lower(F.coalesce(F.trim(url), F.lit(""))), r"[\x00-\x20\x7f]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return F.concat(
        reversed_host(host),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.regexp_replace(path, "^/?", ")/"),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "^(?=.)", "?"
        ),
    )


def reversed_host(host: Column) -> Column:
    """Reverse the labels of a host name and join them with commas."""
    return F.array_join(F.reverse(F.split(F.btrim(host, F.lit(".")), r"\.")), ",")


def write_index(lines: DataFrame, folder: str, block_lines: int = 3_000) -> None:
    """Sort a single-column DataFrame of distinct lines and write it as a new index.

    Spark commits the shard manifest last, so the write is atomic and files from failed task attempts are never read.
    """
    partitioned = (
        lines.toDF("line")
        .select(F.col("line").cast("binary"))
        .repartitionByRange("line")
    )
    shards = map_batches(
        partitioned.sortWithinPartitions("line"),
        partial(_write_shard, folder, block_lines),
        _SHARD_SCHEMA,
    )
    shards.write.parquet(f"{folder}/shards")


def lookup_prefixes(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return each distinct, non-null ``prefix`` in a single-column DataFrame with every ``line`` that starts with it.

    Candidate blocks are repartitioned before the scan, so a prefix covering much of the index is read by many tasks.
    """
    blocks = find_candidate_blocks(prefixes, folder).withColumn(
        "reader", F.pmod(F.xxhash64("prefix"), F.lit(READERS_PER_BLOCK))
    )
    blocks = spread_before_growth(blocks, "shard", "offset", "reader").drop("reader")
    matches = map_batches(
        blocks.sortWithinPartitions("shard", "offset"),
        partial(_scan_blocks, folder),
        _LINE_SCHEMA,
    )
    return matches.select(F.col("prefix").cast("string"), F.col("line").cast("string"))


def find_candidate_blocks(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return the ``shard``, ``offset`` and ``length`` of every block that may contain lines matching each ``prefix``.

    Only the shard manifest, one row per sort task, is broadcast. Prefixes are sorted, so each task loads the
    block indexes of only a few adjacent shards.
    """
    spark = prefixes.sparkSession
    manifest = (
        spark.read.schema("first_line binary, shard string")
        .parquet(f"{folder}/shards")
        .toArrow()
    )
    shards = spark.sparkContext.broadcast(sorted(iter_rows(manifest.to_batches())))
    lookup_keys = (
        prefixes.toDF("prefix")
        .select(F.col("prefix").cast("binary"))
        .distinct()
        .filter("prefix is not null")
    )
    lookup_keys = lookup_keys.repartitionByRange("prefix").sortWithinPartitions(
        "prefix"
    )
    return map_batches(
        lookup_keys, partial(_search_directories, folder, shards), _BLOCK_SCHEMA
    )


def _write_shard(folder: str, block_lines: int, batches: Batches) -> Batches:
    blocks = batched((line for (line,) in iter_rows(batches)), block_lines)
    if (first_block := next(blocks, None)) is None:
        return
    files = SharedFolder(folder)
    shard = unique_file_name(".cdx.gz")
    with files.create(f"{shard}.idx") as index_file, files.create(shard) as data_file:
        for block in chain([first_block], blocks):
            index_file.write(
                b"%b\t%d\t%d\n"
                % (block[0], *write_gzip_member(data_file, b"\n".join(block) + b"\n"))
            )
    yield from to_batches([(first_block[0], shard)], _SHARD_SCHEMA)


def _search_directories(folder: str, shards: Broadcast, batches: Batches) -> Batches:
    files = SharedFolder(folder)
    shard_starts = [first_line for first_line, _ in shards.value]

    @lru_cache(2)
    def read_block_index(shard: str) -> list[tuple[bytes, ...]]:
        return list(
            zip(
                *(
                    entry.rsplit(b"\t", 2)
                    for entry in files.read(f"{shard}.idx").split(b"\n")[:-1]
                )
            )
        )

    def find_blocks(prefix: bytes) -> Iterator[tuple]:
        for _, shard in shards.value[_candidate_range_slice(shard_starts, prefix)]:
            first_lines, offsets, lengths = read_block_index(shard)
            block_slice = _candidate_range_slice(first_lines, prefix)
            for offset, length in zip(offsets[block_slice], lengths[block_slice]):
                yield prefix, shard, int(offset), int(length)

    return to_batches(
        (block for (prefix,) in iter_rows(batches) for block in find_blocks(prefix)),
        _BLOCK_SCHEMA,
    )


def _scan_blocks(folder: str, batches: Batches) -> Batches:
    files = SharedFolder(folder)

    @lru_cache(1)
    def read_block(shard: str, offset: int, length: int) -> list[bytes]:
        return files.read_member(shard, offset, length).split(b"\n")[:-1]

    def find_matches(prefix: bytes, *block_location: str | int) -> Iterator[tuple]:
        lines = read_block(*block_location)
        return ((prefix, line) for line in lines[_prefix_slice(lines, prefix)])

    return to_batches(
        (match for request in iter_rows(batches) for match in find_matches(*request)),
        _LINE_SCHEMA,
    )


def _prefix_slice(lines: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of sorted lines with the prefix. 0xFF never occurs in UTF-8, so it is a safe upper bound."""
    return slice(bisect_left(lines, prefix), bisect_left(lines, prefix + b"\xff"))


def _candidate_range_slice(first_lines: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of ranges that start with the prefix, plus the preceding range, which may end with matches."""
    match_slice = _prefix_slice(first_lines, prefix)
    return slice(max(match_slice.start - 1, 0), match_slice.stop)
