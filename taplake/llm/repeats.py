"""Exact substring deduplication across a corpus, using a suffix array built per bucket.

A *window* is the first ``min_bytes`` bytes of a suffix. Identical windows have the same minimizer (the q-gram with
the smallest hash), so it serves as the bucket key. Adjacent windows usually share a minimizer and are shuffled
together as one *segment* of text, also called a stretch.

1. Count the segments per bucket using only hashes. Most buckets hold one and are pruned without shuffling their text.
2. Shuffle the remaining buckets to tasks, where ``build_suffix_array`` refines them on the actual bytes. A window
   that still shares a bucket at full depth is a duplicate. Hashes only control partitioning, so collisions cannot
   affect the result.
3. Divide buckets that are too large for one task into *splits* (the ``piece`` column) and sort each separately. The
   distinct segments of each split are rebucketed by longer q-grams to find duplicates across splits. Repeat until
   no bucket is oversized.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm.batches import (
    SLICE_BYTES,
    Batches,
    byte_view,
    extract_byte_ranges,
    map_batches,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    rebatch_by_text_size,
    iter_rows,
    rebatch_by_key,
)
from taplake.llm.corpus import (
    ROW_KEY,
    field_ddl,
    select_id_and_text,
    row_key,
    materialize_and_clean_shuffles,
)
from taplake.llm.suffix_sort import WORD_BYTES, suffix_prefix_keys, build_suffix_array
from taplake.operators.skew import lookup_join

SEGMENTS_PER_SORT = 128

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_SEGMENT_DDL = (
    "text_hash bigint, start bigint, end bigint, bucket bigint, periodic boolean"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_stretches: int = 2_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte offsets with
    exclusive ends, and the ``kept`` bytes, which are binary because a span boundary may split a character. All
    occurrences are removed. They may overlap or be in the same document, but never cross document boundaries.

    Null text is treated as empty, and duplicate rows count as separate occurrences. Ids may be null or duplicated,
    other columns are ignored, and empty input produces empty output. ``bucket_stretches`` limits how many segments a
    task sorts at once, regardless of text length or substring frequency; it does not affect the result.
    """
    if min_bytes < 1 or bucket_stretches < 2:
        raise ValueError("min_bytes must be at least 1 and bucket_stretches at least 2")
    texts = select_id_and_text(docs, id_column, text_column).select(*row_key(), "text")
    spans = _find_duplicate_spans(
        texts.filter(F.octet_length("text") >= min_bytes), min_bytes, bucket_stretches
    )
    spans_by_text = spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    schema = f"{field_ddl(texts)}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(
        lookup_join(texts, spans_by_text, ROW_KEY, "left"), _remove_spans, schema
    )


@dataclass(frozen=True)
class MinimizerBucketing:
    """Assigns windows of ``window`` bytes to buckets by their minimizer. Higher levels use longer q-grams."""

    window: int
    level: int = 0

    @property
    def grams_per_window(self) -> int:
        """The number of q-grams per window, which is also the maximum number of windows per segment."""
        return max(1, 3 * self.window // 4 ** (self.level + 1))

    def stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split texts into segments so that each window belongs to exactly one.

        Yields arrays of the text index, the start and end offsets in ``data``, the bucket, and whether the segment
        may be periodic. Only a periodic segment can contain two identical windows.
        """
        max_windows = self.grams_per_window
        boundaries = np.concatenate(
            [offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - self.window + 1)]
        )
        for base in range(0, len(data) - self.window + 1, SLICE_BYTES):
            hashes = self._gram_hashes(
                data[base : base + SLICE_BYTES + self.window - 1]
            )
            minimizers = _sliding_minimum(hashes, max_windows)
            is_run_start = run_start_mask(minimizers)
            # A minimizer recurs if it slides out of the window but the next window still has the same one.
            recurs = (hashes[: len(minimizers)] == minimizers) & ~np.roll(
                is_run_start, -1
            )
            is_run_start[
                boundaries[(boundaries >= base) & (boundaries < base + len(minimizers))]
                - base
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            segments_per_run = -(
                -np.diff(run_starts, append=len(minimizers)) // max_windows
            )
            starts = np.repeat(
                run_starts, segments_per_run
            ) + max_windows * concat_ranges(0, segments_per_run)
            ends = base + np.append(starts[1:], len(minimizers)) + self.window - 1
            rows = np.searchsorted(offsets, base + starts, "right") - 1
            columns = (
                rows,
                base + starts,
                ends,
                minimizers[starts].view(np.int64),
                np.logical_or.reduceat(recurs, starts),
            )
            within_text = ends <= offsets[rows + 1]
            yield tuple(values[within_text] for values in columns)

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        gram_size = self.window - self.grams_per_window + 1
        multiplier = np.uint64(_ODD_MULTIPLIER + 2 * self.level)
        width = min(gram_size, WORD_BYTES)
        hashes = suffix_prefix_keys(data, width)[: len(data) - width + 1] * multiplier
        while width < gram_size:
            step = min(width, gram_size - width)
            combined = hashes[:-step] >> np.uint64(29)
            combined ^= hashes[:-step]
            combined += hashes[step:]
            combined *= multiplier
            hashes, width = combined, width + step
        return hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _find_duplicate_spans(
    texts: DataFrame, window: int, bucket_stretches: int
) -> DataFrame:
    """Return possibly overlapping spans that cover the duplicate windows of each text."""
    bucketing = MinimizerBucketing(window)
    schema = f"{field_ddl(texts)}, {_SEGMENT_DDL}"
    locations = materialize_and_clean_shuffles(
        map_batches(texts, partial(_locate_segments, bucketing), schema), "stretches"
    )
    candidate_spans = (
        _select_candidate_segments(locations, bucket_stretches)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end", "piece", "crowded")).alias("spans"))
    )
    segments = map_batches(
        lookup_join(texts, candidate_spans, ROW_KEY),
        _fetch_segments,
        f"{field_ddl(texts)}, text_hash bigint, start bigint, piece bigint, crowded boolean, bytes binary",
    )
    spans = []
    while True:
        splits = segments.repartition("piece").sortWithinPartitions("piece")
        result = materialize_and_clean_shuffles(
            map_batches(
                splits,
                partial(_sort_bucket_splits, bucketing),
                f"{schema}, bytes binary",
            ),
            "repeats",
        )
        spans.append(result.filter("bucket is null").select(*ROW_KEY, "start", "end"))
        rebucketed = result.filter("bucket is not null")
        if rebucketed.isEmpty():
            return reduce(DataFrame.union, spans)
        segments = _select_candidate_segments(rebucketed, bucket_stretches)
        bucketing = MinimizerBucketing(window, bucketing.level + 1)


def _select_candidate_segments(segments: DataFrame, bucket_stretches: int) -> DataFrame:
    """Select the segments that may contain a duplicate.

    Adds ``piece``, the salted bucket key, and ``crowded``, which is true if the bucket has multiple splits.
    """
    candidate_buckets = (
        segments.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bool_or("periodic").alias("periodic"))
        .filter("size > 1 or periodic")
        .select("bucket", F.ceil(F.col("size") / bucket_stretches).alias("pieces"))
    )
    salted_key = F.col("bucket").bitwiseXOR(
        F.pmod(F.xxhash64(*ROW_KEY, "start"), F.col("pieces"))
    )
    return (
        lookup_join(segments.drop("periodic"), candidate_buckets, ["bucket"])
        .withColumns({"piece": salted_key, "crowded": F.col("pieces") > 1})
        .drop("bucket", "pieces")
    )


def _locate_segments(bucketing: MinimizerBucketing, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        data, offsets = byte_view(batch["text"])
        for rows, starts, ends, buckets, periodic in bucketing.stretches(data, offsets):
            text_starts = offsets[rows]
            yield _build_keyed_batch(
                batch,
                rows,
                start=starts - text_starts,
                end=ends - text_starts,
                bucket=buckets,
                periodic=periodic,
            )


def _cap_duplicate_rows(batches: Batches) -> Batches:
    """Keep at most two copies of each row. All copies hash to the same splits, and two suffice to detect duplicates."""
    counters = defaultdict(count)
    for batch in batches:
        yield batch.filter(
            pa.array(
                [next(counters[key]) < 2 for key in iter_rows([batch.select(ROW_KEY)])],
                pa.bool_(),
            )
        )


def _fetch_segments(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(_cap_duplicate_rows(batches)):
        data, offsets = byte_view(batch["text"])
        rows, starts, ends = _flatten_spans(batch["spans"], offsets)
        start, _, salted_key, is_oversized = batch["spans"].flatten().flatten()
        yield _build_keyed_batch(
            batch,
            rows,
            start=start,
            piece=salted_key,
            crowded=is_oversized,
            bytes=extract_byte_ranges(data, starts, ends),
        )


def _sort_bucket_splits(bucketing: MinimizerBucketing, batches: Batches) -> Batches:
    """Suffix-sort the splits, yielding duplicate spans (null ``bucket``) and segments rebucketed for the next level."""
    for batch in rebatch_by_key(batches, "piece", SEGMENTS_PER_SORT):
        encoded = batch["bytes"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        segment_starts = batch["start"].to_numpy()
        starts, ends = _find_duplicate_ranges(
            *byte_view(encoded.dictionary), np.bincount(codes), bucketing.window
        )
        rows = np.flatnonzero((starts < ends)[codes])
        yield _build_keyed_batch(
            batch,
            rows,
            start=(segment_starts + starts[codes])[rows],
            end=(segment_starts + ends[codes])[rows],
            bucket=pa.nulls(len(rows), pa.int64()),
            periodic=pa.nulls(len(rows), pa.bool_()),
            bytes=pa.nulls(len(rows), pa.binary()),
        )
        if batch["crowded"].true_count:
            distinct = batch.take(np.unique(codes, return_index=True)[1])
            yield from _rebucket_segments(
                distinct.filter(distinct["crowded"]),
                MinimizerBucketing(bucketing.window, bucketing.level + 1),
            )


def _find_duplicate_ranges(
    data: np.ndarray, offsets: np.ndarray, frequencies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range covered by each segment's duplicate windows. They all overlap, so there is at most one."""
    window_counts = np.diff(offsets) - window + 1
    _, ranks = build_suffix_array(data, window)
    ranks = ranks[concat_ranges(offsets[:-1], window_counts)]
    is_duplicate = np.bincount(ranks, np.repeat(frequencies, window_counts))[ranks] > 1
    positions = concat_ranges(0, window_counts)
    first_windows = counts_to_offsets(window_counts)[:-1]
    starts = np.minimum.reduceat(
        np.where(is_duplicate, positions, window), first_windows
    )
    return starts, np.maximum.reduceat(
        np.where(is_duplicate, positions + window, 0), first_windows
    )


def _rebucket_segments(batch: pa.RecordBatch, bucketing: MinimizerBucketing) -> Batches:
    data, offsets = byte_view(batch["bytes"])
    shifts = batch["start"].to_numpy() - offsets[:-1]
    for rows, starts, ends, buckets, periodic in bucketing.stretches(data, offsets):
        bounds = {"start": starts + shifts[rows], "end": ends + shifts[rows]}
        yield _build_keyed_batch(
            batch,
            rows,
            **bounds,
            bucket=buckets,
            periodic=periodic,
            bytes=extract_byte_ranges(data, starts, ends),
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, limit=8 * SLICE_BYTES):
        data, offsets = byte_view(batch["text"])
        rows, starts, ends = _flatten_spans(batch["spans"], offsets)
        ends = np.maximum.accumulate(ends)
        is_new_span = run_start_mask(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_new_span]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]

        sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        kept_offsets = offsets - counts_to_offsets(ends - starts)[span_offsets]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": extract_byte_ranges(
                    kept_bytes, kept_offsets[:-1], kept_offsets[1:]
                ),
            }
        )


def _flatten_spans(
    span_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of spans into row indices and start and end offsets in the batch's byte buffer."""
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    spans = span_lists.flatten()
    return (
        rows,
        offsets[rows] + spans.field("start").to_numpy(),
        offsets[rows] + spans.field("end").to_numpy(),
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({name: batch[name].take(rows) for name in ROW_KEY} | columns)
