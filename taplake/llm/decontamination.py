"""Detect and drop documents that contain benchmark text, including partial and approximate matches."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm.batches import (
    SLICE_BYTES,
    Batches,
    filter_texts,
    map_batches,
    run_start_mask,
    to_strings,
    rebatch_by_text_size,
)
from taplake.llm.corpus import (
    field_ddl,
    select_id_and_text,
    materialize_and_clean_shuffles,
)
from taplake.llm.folding import Folded, normalize_words
from taplake.llm.gram_filter import PassageIndex
from taplake.sources.storage import empty_table

SEARCH_BATCH_BYTES = 4 * SLICE_BYTES


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching documents against benchmark items. Case, punctuation and whitespace are ignored.

    Each item is split into passages of ``passage_chars`` (about 13 words) with 50% overlap. A shorter item is a
    single passage, and items under ``min_chars`` are skipped because they could match by chance. A document matches
    an item if any substring is within ``error_rate`` edits per character of one of its passages.

    Each pass over the corpus searches for about ``passages_per_pass`` passages, which bounds the size of the
    broadcast index. A larger benchmark needs more passes, which does not affect the result.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24
    passages_per_pass: int = 50_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate * max(self.q, 4) < 1
        ):
            raise ValueError(
                "needs q <= min_chars <= passage_chars, and an error_rate below 1/q and 1/4"
            )

    def passages(self, item_text: str) -> list[str]:
        """Normalize a benchmark item and split it into overlapping passages."""
        normalized = normalize_words(item_text)
        if len(normalized) < self.min_chars:
            return []
        last_start = max(0, len(normalized) - self.passage_chars)
        starts = [*range(0, last_start, ceil(self.passage_chars / 2)), last_start]
        return [normalized[start : start + self.passage_chars] for start in starts]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    quotation: ContaminationConfig = ContaminationConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``. ``benchmark`` must have ``item_id`` and ``text``.

    ``passages`` is the number of distinct passages matched and ``edits`` is their minimum edit distance.
    ``start`` and ``end`` (exclusive) are code point offsets into the text that span the best match of each passage.
    Ties go to the earliest match.

    Null and empty texts never match, and long texts are not truncated. Rows with the same id, including a null id,
    are aggregated together. Other columns are ignored. The result is empty if either input is empty.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    schema = f"{field_ddl(texts)}, {field_ddl(benchmark, 'item_id')}, passage string, edits int, start long, end long"
    matches_per_pass = [
        materialize_and_clean_shuffles(
            map_batches(texts, partial(_match_passages, shared), schema), "quotations"
        )
        for shared in _broadcast_indexes(benchmark, quotation)
    ]
    return (
        reduce(
            DataFrame.union, matches_per_pass, empty_table(docs.sparkSession, schema)
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.count_distinct("passage").alias("passages"),
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    quotation: ContaminationConfig = ContaminationConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns.

    Each row is filtered on its own text, so the documents are not shuffled. Null and empty texts are kept.
    """
    for pass_id, shared in enumerate(_broadcast_indexes(benchmark, quotation)):
        docs = (
            materialize_and_clean_shuffles(docs, "decontaminated") if pass_id else docs
        )
        docs = filter_texts(
            docs, text_column, partial(_uncontaminated_mask, shared), SEARCH_BATCH_BYTES
        )
    return docs


def _broadcast_indexes(
    benchmark: DataFrame, quotation: ContaminationConfig
) -> Iterator[Broadcast]:
    """Yield one broadcast per pass, holding a batch of ``item_id`` and ``passage`` rows and their index."""
    items = benchmark.select("item_id", "text")
    schema = f"{field_ddl(benchmark, 'item_id')}, passage string"
    passages = materialize_and_clean_shuffles(
        map_batches(items, partial(_split_passages, quotation), schema).distinct(),
        "passages",
    )
    num_passes = ceil(passages.count() / quotation.passages_per_pass)
    for pass_id in range(num_passes):
        bucket = passages.filter(
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_passes)) == pass_id
        ).toArrow()
        if bucket.num_rows:
            index = PassageIndex(
                bucket["passage"].to_pylist(), quotation.error_rate, quotation.q
            )
            yield benchmark.sparkSession.sparkContext.broadcast(
                (bucket.combine_chunks().to_batches()[0], index)
            )


def _split_passages(quotation: ContaminationConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        passages = pa.array(
            [quotation.passages(text) for text in to_strings(batch["text"])],
            pa.list_(pa.string()),
        )
        item_ids = batch["item_id"].take(passages.value_parent_indices())
        yield pa.record_batch({"item_id": item_ids, "passage": passages.flatten()})


def _match_passages(shared: Broadcast, batches: Batches) -> Batches:
    passages, index = shared.value
    for batch in rebatch_by_text_size(batches, limit=SEARCH_BATCH_BYTES):
        rows, passage_ids, edits, starts, ends = _find_best_matches(
            index, to_strings(batch["text"])
        )
        passage_columns = {
            name: passages[name].take(passage_ids) for name in ("item_id", "passage")
        }
        match_columns = {"edits": edits.astype(np.int32), "start": starts, "end": ends}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(rows)} | passage_columns | match_columns
        )


def _uncontaminated_mask(shared: Broadcast, texts: list[str]) -> np.ndarray:
    matched_rows, *_ = _find_best_matches(shared.value[1], texts)
    return np.bincount(matched_rows, minlength=len(texts)) == 0


def _find_best_matches(index: PassageIndex, texts: list[str]) -> tuple[np.ndarray, ...]:
    """Return the best match per text and passage as arrays of text index, passage id, edits, start and end."""
    # Crossing a gap this wide exceeds the edit budget, so no alignment can span two texts.
    normalized = Folded.of(texts, gap=index.strip + 1)
    best = np.empty((5, 0), np.int64)
    for passage_ids, edits, starts, ends in index.occurrences(normalized.points):
        best = np.hstack(
            [
                best,
                [
                    normalized.text_at((starts + ends) // 2),
                    passage_ids,
                    edits,
                    starts,
                    ends,
                ],
            ]
        )
        best = best[:, np.lexsort(best[::-1])]
        best = best[:, run_start_mask(best[0]) | run_start_mask(best[1])]
    rows, passage_ids, edits, starts, ends = np.ascontiguousarray(best)
    text_lengths = np.array([len(texts[row]) for row in rows], np.int64)
    starts = normalized.original_offsets(rows, starts)
    ends = normalized.original_offsets(rows, ends - 1) + 1
    return (
        rows,
        passage_ids,
        edits,
        np.maximum(starts, 0),
        np.minimum(ends, text_lengths),
    )
