"""Near-duplicate detection with SimHash: group documents by the Hamming distance between their 64-bit fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from taplake.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_byte_strings,
    map_batches,
    rebatch_by_text_size,
)
from taplake.llm.corpus import (
    ROW_KEY,
    field_ddl,
    select_id_and_text,
    row_key,
    materialize_and_clean_shuffles,
)
from taplake.llm.hamming import BITS, find_spanning_edges
from taplake.operators.graph import connected_components
from taplake.operators.skew import lookup_join

HASH_SEED = 42
MAX_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the unsigned SimHash of UTF-8 text by bitwise strict majority vote over its shingles' XXH64 hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. Shingles are weighted by frequency. Text with fewer
    than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, MAX_SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > len(words) - width + 1))


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 4,
    shingle_words: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id``, ``fingerprint`` as a signed integer, and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest document id in the component. Identical fingerprints share a node, so this scales to any number of copies.

    Null and blank texts have fingerprint 0 and are grouped like any other; long texts are not truncated. Duplicate
    rows count as copies, and sharing an id does not connect documents. ``component_id`` is null only if all ids in
    the component are null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(
        select_id_and_text(docs, id_column, text_column), shingle_words
    )
    component_ids = _leaders(fingerprints, max_distance).select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return lookup_join(
        fingerprints.select("doc_id", "fingerprint"), component_ids, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 4,
    shingle_words: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    fingerprints = _compute_fingerprints(
        select_id_and_text(docs, id_column, text_column), shingle_words
    )
    leaders = (
        _leaders(fingerprints, max_distance).filter("leader = first").select("leader.*")
    )
    # A single non-null join key lets the join reuse the shuffle from dropDuplicates.
    keyed_docs = docs.select(
        F.concat_ws(":", *row_key(id_column, text_column)).alias("key"),
        F.struct("*").alias("row"),
    )
    leader_keys = leaders.select(F.concat_ws(":", *ROW_KEY).alias("key"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(leader_keys, "key", "left_semi")
        .select("row.*")
    )


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    schema = f"{field_ddl(texts)}, text_hash bigint, fingerprint bigint"
    keyed_texts = texts.select(*row_key(), "text")
    return materialize_and_clean_shuffles(
        map_batches(keyed_texts, partial(_fingerprint_batches, shingle_words), schema),
        "fingerprints",
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, limit=8 * SLICE_BYTES):
        fingerprints = np.array(
            [
                fingerprint(text, shingle_words)
                for text in to_byte_strings(batch["text"])
            ],
            np.uint64,
        )
        yield batch.select(ROW_KEY).append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )


def _leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum row key (``first``) and its component's (``leader``)."""
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), *ROW_KEY)
    nodes = materialize_and_clean_shuffles(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "different-fingerprints",
    )
    components = connected_components(find_spanning_edges(nodes, max_distance)).toDF(
        "fingerprint", "component"
    )
    members = nodes.join(components, "fingerprint", "left")
    members = materialize_and_clean_shuffles(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    return lookup_join(
        members,
        members.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
