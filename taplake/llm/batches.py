"""Working on Arrow batches inside tasks, a bounded amount at a time."""

from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from taplake.operators.skew import spread_before_growth
from taplake.workers import ship_package

# Arrays with one number per byte of text stay in the processor's cache at about this size.
SLICE_BYTES = 1 << 17

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame,
    function: Callable[[Batches], Batches],
    schema: pa.Schema | StructType | str,
) -> DataFrame:
    """``mapInArrow`` for a function that needs this package on the executors."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(
        function, from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )


def filter_texts(
    docs: DataFrame,
    text_column: str,
    keeps: Callable[[list[str]], np.ndarray],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """The rows, with all their columns whatever those are called, for whose texts ``keeps`` gives true."""
    numbered = docs.toDF(*map(str, range(len(docs.columns))))
    text = str(docs.columns.index(text_column))

    def kept_rows(batches: Batches) -> Batches:
        return (
            batch.filter(keeps(to_strings(batch[text])))
            for batch in rebatch_by_text_size(batches, text, limit)
        )

    return map_batches(numbered, kept_rows, numbered.schema).toDF(*docs.columns)


def map_tiles(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """``applyInArrow`` for groups of bounded size that are much more work than their bytes suggest."""
    ship_package(rows.sparkSession)
    return (
        spread_before_growth(rows, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda tile: function(tile), schema)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of some batches, for work that is done record by record, such as reading and writing files."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_batches(
    rows: Iterable[tuple], schema: pa.Schema, limit: int = 16 * SLICE_BYTES
) -> Batches:
    """Rows as batches of about ``limit`` bytes."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(map(getsizeof, row))
        if size >= limit:
            yield pa.record_batch(list(zip(*pending)), schema)
            pending, size = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema)


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column end to end, and the n + 1 offsets of its values. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(column: pa.Array) -> list[bytes]:
    """The values of a text column in UTF-8. Null is empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(column: pa.Array) -> list[str]:
    """The values of a text column. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return [value.decode(errors="replace") for value in to_byte_strings(column)]


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """A binary column of ranges of ``data``."""
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to at most ``limit``. A larger item is a run of its own."""
    totals = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(totals):
        end = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, end)
        start = end


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """The same rows in batches of at most ``limit`` bytes of text, or of one longer text."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.diff(byte_view(batch[column])[1])
            yield from (batch[run] for run in chunk_by_size(sizes, limit))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Batches:
    """Rows that are sorted by ``key`` in batches of about ``min_rows`` that never part the rows of one key."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        done = 0
        while (following := np.searchsorted(starts, done + min_rows)) < len(starts):
            yield pending[done : starts[following]]
            done = starts[following]
        pending = pending[done:]
    if pending is not None and pending.num_rows:
        yield pending


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` numbers each, end to end."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.repeat(starts - (ends - counts), counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """For each value, whether it differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some runs with these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
