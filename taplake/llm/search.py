"""Exact top-k inner product search over sparse integer vectors, using term-at-a-time scoring."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm.batches import map_tiles, concat_ranges
from taplake.llm.corpus import materialize_and_clean_shuffles
from taplake.operators.ordering import top_n_per_group

MAX_SCORES_PER_BATCH = 1 << 17
# Posting lists covering at least this fraction of a shard are stored as dense arrays, which are faster to add.
DENSITY_THRESHOLD = 1 / 8

_LONG = np.iinfo(np.int64)

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantize(
    embeddings: DataFrame,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize dense embeddings to sparse integer vectors.

    Returns ``vec_id`` and ``vector``, a map from index to floor(scale * x) with zeros omitted. Vectors that are null
    or contain a null or non-finite component are dropped.
    """
    dense = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(dense, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    entries = F.transform(
        dense,
        lambda x, index: F.struct(
            index.cast("bigint"), F.floor(scale * x).alias("weight")
        ),
    )
    sparse = F.map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0))
    return embeddings.filter(is_finite).select(
        F.col(id_column).alias("vec_id"), sparse.alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_own_id: bool = True,
    block_postings: int = 500_000,
    shard_postings: int = 1_000_000,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` that maps integer terms to integer weights. Queries are
    hash-partitioned into blocks of about ``block_postings`` postings, and candidates into shards of about
    ``shard_postings``. Each task scores a block against a shard and keeps a local top k per query, and these results
    are merged; neither input is broadcast.

    Every candidate is scored, so one with no terms in common scores 0. Ties are broken by ascending id, and scores
    are clamped to the int64 range. Rows with a null id or vector are dropped, null weights are treated as 0, and
    rows are deduplicated by id, keeping the maximum vector. Other columns are ignored. The result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, query_postings), (candidates, candidate_postings) = _deduplicate_vectors(
        queries
    ), _deduplicate_vectors(candidates)
    num_blocks = max(1, ceil(query_postings / block_postings))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    partition_counts = {
        "block": num_blocks,
        "shard": max(
            ceil(parallelism / num_blocks), ceil(candidate_postings / shard_postings)
        ),
    }

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        bucketed = df.withColumns(
            {
                hash_axis: F.pmod(
                    F.xxhash64("vec_id"), F.lit(partition_counts[hash_axis])
                ),
                "side": F.lit(hash_axis),
            }
        )
        return bucketed.withColumn(
            replica_axis,
            F.explode(
                F.sequence(
                    F.lit(0).cast("bigint"), F.lit(partition_counts[replica_axis] - 1)
                )
            ),
        )

    tiles = assign_tiles(queries, "block", "shard").unionByName(
        assign_tiles(candidates, "shard", "block")
    )
    search = partial(_search_tile, k, exclude_own_id)
    local_top_k = map_tiles(
        tiles,
        list(partition_counts),
        search,
        "query_id bigint, vec_id bigint, score bigint",
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return global_top_k.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and materialize them as ``vec_id``, ``terms`` and ``weights``.

    Returns the DataFrame and its size in postings, counting one extra per row.
    """
    vector = F.map_filter(
        F.col("vector").cast("map<bigint, bigint>"), lambda _, weight: weight != 0
    )
    vector_struct = F.struct(
        F.map_keys("vector").alias("terms"), F.map_values("vector").alias("weights")
    )
    df = vectors.select(F.col("vec_id").cast("bigint"), vector.alias("vector")).dropna()
    df = materialize_and_clean_shuffles(
        df.groupBy("vec_id")
        .agg(F.max(vector_struct).alias("lists"))
        .select("vec_id", "lists.*"),
        "vectors",
    )
    return df, df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0


def _search_tile(k: int, exclude_own_id: bool, tile: pa.Table) -> pa.Table:
    queries = tile.filter(pc.equal(tile["side"], "block"))
    shard = tile.filter(pc.equal(tile["side"], "shard")).sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for offset, scores in (
        _score_query_batches(queries, shard) if len(candidate_ids) else ()
    ):
        rows, columns = _select_top_k(scores, k + exclude_own_id)
        results.append(
            np.array(
                [
                    query_ids[offset + rows],
                    candidate_ids[columns],
                    scores[rows, columns],
                ],
                np.int64,
            )
        )
    results = np.hstack(results)
    if exclude_own_id:
        results = results[:, results[0] != results[1]]
    return pa.table(
        list(np.ascontiguousarray(results)), ["query_id", "vec_id", "score"]
    )


def _score_query_batches(
    queries: pa.Table, shard: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Score queries against the whole shard in batches, yielding each batch's row offset and score matrix."""
    dtype = _smallest_safe_dtype(queries, shard)
    shard_size = shard.num_rows
    postings = _build_inverted_index(shard, dtype)
    dense_postings = {}
    for term, (candidate_rows, weights) in postings.items():
        if len(candidate_rows) >= DENSITY_THRESHOLD * shard_size:
            dense_postings[term] = np.zeros(shard_size, dtype)
            dense_postings[term][candidate_rows] = weights

    batch_size = max(1, MAX_SCORES_PER_BATCH // shard_size)
    for offset in range(0, queries.num_rows, batch_size):
        batch = queries.slice(offset, batch_size)
        scores = np.zeros((batch.num_rows, shard_size), dtype)
        for term, (query_rows, query_weights) in _build_inverted_index(
            batch, dtype
        ).items():
            if term in dense_postings:
                scores[query_rows] += query_weights[:, None] * dense_postings[term]
            elif term in postings:
                candidate_rows, weights = postings[term]
                scores[query_rows[:, None], candidate_rows] += (
                    query_weights[:, None] * weights
                )
        yield offset, scores.clip(_LONG.min, _LONG.max) if dtype is object else scores


def _build_inverted_index(vectors: pa.Table, dtype: type) -> Postings:
    """Map each term to its posting list of row indices and weights."""
    rows = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    terms, weights = (
        pc.list_flatten(vectors[column]).to_numpy() for column in ("terms", "weights")
    )
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    posting_lists = zip(
        np.split(rows[order], starts[1:]),
        np.split(weights[order].astype(dtype), starts[1:]),
    )
    return dict(zip(unique_terms.tolist(), posting_lists))


def _smallest_safe_dtype(queries: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest integer dtype in which no score can overflow."""
    bound = pc.max(pc.list_value_length(queries["terms"])).as_py() or 1
    for vectors in (queries, shard):
        extremes = pc.min_max(pc.list_flatten(vectors["weights"])).as_py().values()
        bound *= max(abs(extreme or 1) for extreme in extremes)
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top k scores per row, breaking ties by lowest column index."""
    kth = max(0, scores.shape[1] - k)
    rows, columns = np.nonzero(
        scores >= np.partition(scores, kth, axis=1)[:, kth, None]
    )
    order = np.lexsort((-scores[rows, columns], rows))
    top_indices = order[concat_ranges(0, np.bincount(rows)) < k]
    return rows[top_indices], columns[top_indices]
