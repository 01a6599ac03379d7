"""Best-fit decreasing packing of documents into training sequences. Only documents longer than the window are split."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_byte_strings,
    map_batches,
    rebatch_by_text_size,
    iter_rows,
)
from taplake.llm.best_fit import BestFitPacker
from taplake.llm.corpus import field_ddl, select_id_and_text
from taplake.llm.tokens import TOKEN_BYTES, pack_ids, shared_encoder


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 4_096,
    group_documents: int = 4_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk to a training sequence.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and
    ``offset``.

    Each document is encoded with the ``tokenizer`` definition and terminated with ``end_id``, then split into full
    windows followed by any remainder. ``start`` is the chunk's token offset in the document, and ``offset`` is its
    token offset in the sequence.

    Chunks are hash-partitioned into groups of about ``group_documents``. Each group is packed independently, longest
    first, which wastes less than one extra sequence per group. Ties are broken by id and start, so the result is
    deterministic across partitionings and retries. Sequence ids are unique but may have gaps.

    Null or empty text encodes to just ``end_id``. Duplicate rows are packed separately, ids may be null, other
    columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_id_and_text(docs, id_column, text_column)
    groups = max(1, ceil(texts.count() / group_documents))
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"{field_ddl(texts)}, start bigint, length bigint, doc_tokens bigint, ids binary"
    tokenize = partial(
        _tokenize_and_chunk,
        docs.sparkSession.sparkContext.broadcast(tokenizer),
        end_id,
        window,
    )
    sorted_chunks = (
        map_batches(texts, tokenize, schema)
        .withColumn(
            "group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups))
        )
        .repartitionById(min(groups, shuffle_partitions), F.col("group").cast("int"))
        .sortWithinPartitions(
            "group", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )
    return map_batches(
        sorted_chunks,
        partial(_assign_to_sequences, window, groups),
        f"{schema}, sequence_id bigint, offset bigint",
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, window: int = 4_096
) -> DataFrame:
    """Concatenate packed chunks into training sequences.

    Returns one row per sequence: ``sequence_id``, ``length`` in tokens, chunk ``offsets`` and token ``ids``.
    Sequences are padded to ``window`` unless their length is a power of two, as those can be batched without padding.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        window - F.col("length")
    )
    padding = F.rpad(
        F.lit(b""), (TOKEN_BYTES * pad_length).cast("int"), F.lit(pack_ids([pad_id]))
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)),
        padding,
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _tokenize_and_chunk(
    tokenizer: Broadcast, end_id: int, window: int, batches: Batches
) -> Batches:
    encoder = shared_encoder(tokenizer.value)
    end_token = pack_ids([end_id])

    def iter_chunks(texts: list[bytes]) -> Iterator[tuple]:
        for row, text in enumerate(texts):
            ids = encoder.encode(text) + end_token
            num_tokens = len(ids) // TOKEN_BYTES
            for start in range(0, num_tokens, window):
                length = min(window, num_tokens - start)
                yield row, start, length, num_tokens, ids[
                    TOKEN_BYTES * start : TOKEN_BYTES * (start + length)
                ]

    for batch in rebatch_by_text_size(batches, limit=8 * SLICE_BYTES):
        rows, *columns = map(
            pa.array, zip(*iter_chunks(to_byte_strings(batch["text"])))
        )
        chunk_columns = dict(zip(("start", "length", "doc_tokens", "ids"), columns))
        yield pa.record_batch({"doc_id": batch["doc_id"].take(rows)} | chunk_columns)


def _assign_to_sequences(window: int, groups: int, batches: Batches) -> Batches:
    """Assign sequence ids and offsets to a sorted stream of chunks, holding only one group's open bins in memory."""
    current_group, packer = None, None
    for batch in rebatch_by_text_size(batches, "ids", 16 * SLICE_BYTES):
        assignments = np.empty((2, batch.num_rows), np.int64)
        for row, (group, length) in enumerate(
            iter_rows([batch.select(["group", "length"])])
        ):
            if group != current_group:
                current_group = group
                packer = BestFitPacker(window)
            bin_index, offset = packer.place(length)
            assignments[:, row] = bin_index * groups + group, offset
        sequence_ids, offsets = map(pa.array, assignments)
        yield batch.drop_columns("group").append_column(
            "sequence_id", sequence_ids
        ).append_column("offset", offsets)
