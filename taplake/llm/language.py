"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Mapping
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    to_strings,
    rebatch_by_text_size,
)
from taplake.llm.corpus import field_ddl, select_id_and_text
from taplake.operators.ordering import top_n_per_group

UNDETERMINED = "und"

OVERSAMPLING_FACTOR = 3
COMPRESSION_LEVEL = 5
# Compress long texts in chunks; otherwise matches within the text would outweigh matches against the dictionary.
PART_BYTES = 2_048
# Number of bytes saved that makes a language e times as likely (the softmax temperature).
BYTES_PER_LOG_ODDS = 1.5


def fit_dictionaries(
    docs: DataFrame,
    excerpts_per_language: int = 500,
    excerpt_chars: int = 250,
    max_excerpts: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language from lowercased excerpts, most frequent language first.

    Samples up to ``excerpts_per_language`` documents per language, capped at an equal share of ``max_excerpts``, and
    takes up to ``excerpt_chars`` from each. Documents and excerpt offsets are selected by hash, so the result is
    deterministic. Rows with a null language and excerpts with no letters are skipped.
    """
    text = F.col(text_column)
    sample_hash = F.xxhash64(id_column, text_column)
    start = 1 + F.pmod(
        sample_hash, F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))
    ).cast("int")
    excerpts = docs.select(
        F.col(language_column).cast("string").alias("language"),
        sample_hash.alias("turn"),
        F.make_valid_utf8(F.substring(text, start, excerpt_chars)).alias("excerpt"),
    ).filter("language is not null")
    doc_counts = dict(excerpts.groupBy("language").count().collect())
    quota = max(1, min(excerpts_per_language, max_excerpts // max(1, len(doc_counts))))
    # Downsample each language to a small multiple of its quota so the ranking input does not grow with the corpus.
    strides = F.create_map(
        *(
            F.lit(item)
            for name in doc_counts
            for item in (name, ceil(doc_counts[name] / quota / OVERSAMPLING_FACTOR))
        )
    )
    is_sampled = (
        F.pmod("turn", strides.cast("map<string, bigint>")[F.col("language")]) == 0
    )
    candidates = excerpts.filter(is_sampled & F.col("excerpt").rlike(r"\p{L}"))
    sample = top_n_per_group(candidates, ["language"], ["turn"], quota, "place")
    excerpts_by_language: dict[str, list[str]] = {}
    for language, _, excerpt, _ in sorted(
        sample.collect(), key=lambda row: (-doc_counts[row.language], row)
    ):
        excerpts_by_language.setdefault(language, []).append(excerpt.lower())
    return {
        language: " ".join(dict.fromkeys(parts)).encode()
        for language, parts in excerpts_by_language.items()
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.03,
    min_margin_bytes: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Predict the language of each document.

    Returns one row per input row: ``doc_id``, ``language``, ``best_language``, ``score``, ``margin`` and ``rejected``.

    ``best_language`` gives the smallest compressed size for the full text, with ties broken by dictionary order.
    ``margin`` is its relative saving over the runner-up, and ``score`` is its probability. If the saving is below
    ``min_margin`` or ``min_margin_bytes``, as with very short, mixed-language or unknown-language text, the prediction
    is ``rejected`` and ``language`` is ``und``.

    Both language columns are ``und`` and the score is 0 if the text is null or has no letters, or if ``dictionaries``
    is empty. Ids may be null or duplicated, other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    prediction_ddl = "language string, best_language string, score double, margin double, rejected boolean"
    identify = partial(_identify_batches, shared, min_margin, min_margin_bytes)
    return map_batches(texts, identify, f"{field_ddl(texts)}, {prediction_ddl}")


def _identify_batches(
    shared: Broadcast, min_margin: float, min_margin_bytes: int, batches: Batches
) -> Batches:
    dictionaries = shared.value or {UNDETERMINED: b""}
    languages = np.array(list(dictionaries), object)
    # The margin needs two candidates, so a single language is compared against an empty-dictionary baseline.
    compressors = [
        _build_compressor(content)
        for content in [*dictionaries.values(), b""][: max(2, len(languages))]
    ]
    for batch in rebatch_by_text_size(batches, limit=8 * SLICE_BYTES):
        texts = to_strings(batch["text"])
        is_scorable = np.array([any(map(str.isalpha, text)) for text in texts]) & bool(
            shared.value
        )
        sizes = np.array([_compressed_sizes(text, compressors) for text in texts])
        best_index = sizes[:, : len(languages)].argmin(axis=1)
        best_size = sizes[np.arange(len(texts)), best_index]
        runner_up_size = np.sort(sizes, axis=1)[:, 1]
        margin = (runner_up_size - best_size) / np.maximum(runner_up_size, 1)
        odds = np.exp((sizes.min(axis=1, keepdims=True) - sizes) / BYTES_PER_LOG_ODDS)
        is_accepted = (
            is_scorable
            & (margin >= min_margin)
            & (runner_up_size - best_size >= min_margin_bytes)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "language": pa.array(
                    np.where(is_accepted, languages[best_index], UNDETERMINED),
                    pa.string(),
                ),
                "best_language": pa.array(
                    np.where(is_scorable, languages[best_index], UNDETERMINED),
                    pa.string(),
                ),
                "score": is_scorable
                * odds[np.arange(len(texts)), best_index]
                / odds.sum(axis=1),
                "margin": is_scorable * margin,
                "rejected": ~is_accepted,
            }
        )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=zstd_dict, write_content_size=False
    )


def _compressed_sizes(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    content = text.lower().encode()
    chunks = [
        content[start : start + PART_BYTES]
        for start in range(0, len(content), PART_BYTES)
    ]
    return [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]
