"""Joins and row expansions that keep partitions balanced under key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.sources.scratch import materialize

HOT_KEY_ROWS = 20_000
TILE_ROWS = 2_000
MAX_TILES_PER_SIDE = 1_024
NUMBERS_PER_BLOCK = 10_000


def find_hot_keys(
    rows: DataFrame, column: str, min_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the non-null values that occur in about ``min_rows`` rows or more, estimated from a sample.

    Use this only to choose an execution plan; correctness must not depend on it.
    """
    fraction = min(1.0, 20 / min_rows)
    counts = (
        rows.select(column)
        .sample(fraction, seed=0)
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
    )
    return counts.filter(F.col("count") >= fraction * min_rows).select(column)


def spread_before_growth(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out. The explicit partition count stops adaptive query execution (AQE) from coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with one row per key, using null-safe equality.

    The lookup is usually an aggregate over the same keys. A plain equi-join would reuse that
    aggregate's partitioning, and AQE cannot split a skewed partition of such a join.
    Null-safe join keys force a separate shuffle, so a hot key is spread over many tasks; a lookup that
    turns out to be small is broadcast instead.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def replicate_rows(rows: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Replicate each row by the count in ``count_column``, numbering the copies from 1 in ``index_column``.

    Index ranges are distributed across tasks in blocks, so one row can expand to millions.
    """
    num_copies = F.col(count_column).cast("bigint")
    block_starts = F.sequence(
        F.lit(1).cast("bigint"), num_copies, F.lit(NUMBERS_PER_BLOCK).cast("bigint")
    )
    blocks = rows.filter(num_copies > 0).withColumn("_start", F.explode(block_starts))
    indexes = F.sequence(
        "_start", F.least(num_copies, F.col("_start") + (NUMBERS_PER_BLOCK - 1))
    )
    return (
        spread_before_growth(blocks, *blocks.columns)
        .withColumn(index_column, F.explode(indexes))
        .drop("_start")
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` equi-join on keys that may be heavily skewed on either side.

    AQE splits partitions by input size, and only on the preserved side of an outer join, so it misses
    keys with a small input but a large fan-out. Here the keys are counted first. If none has more than
    ``tile_rows`` rows on a side this is a plain join; otherwise each hot key is salted on both sides,
    splitting its output into a grid of salt buckets (tiles) that different tasks produce.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    keys = list(keys)
    hot_keys = _find_skewed_keys(left, right, keys, tile_rows)
    if hot_keys.isEmpty():
        return left.join(right, keys, how)
    hot_keys = materialize(hot_keys, "heavy-keys")
    non_skewed = lookup_join(left, hot_keys, keys, "left_anti").join(
        lookup_join(right, hot_keys, keys, "left_anti"), keys, how
    )
    joined = non_skewed.unionByName(_salted_join(left, right, hot_keys, keys))
    if how == "inner":
        return joined
    unmatched = lookup_join(
        left, hot_keys.filter("_right_tiles = 0"), keys, "left_semi"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count for each side."""

    def count_salt_buckets(side: Column) -> Column:
        return F.least(F.ceil(F.count_if(side) / tile_rows), F.lit(MAX_TILES_PER_SIDE))

    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    return (
        tagged_keys.filter(reduce(and_, (F.col(key).isNotNull() for key in keys)))
        .groupBy(*keys)
        .agg(
            count_salt_buckets(F.col("_is_left")).alias("_left_tiles"),
            count_salt_buckets(~F.col("_is_left")).alias("_right_tiles"),
        )
        .filter("_left_tiles > 1 or _right_tiles > 1")
    )


def _salted_join(
    left: DataFrame, right: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner-join the rows of the hot keys, salting both sides.

    A row's salt is a hash of its values, so it is deterministic across task retries. Exact duplicates
    would all get the same salt, so they are collapsed to one row with a count and replicated after the join.
    """
    matched_keys = hot_keys.filter("_left_tiles > 0 and _right_tiles > 0")

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(rows, matched_keys, keys)
            .groupBy(*rows.columns, "_left_tiles", "_right_tiles")
            .agg(F.count("*").alias(f"{side}_copies"))
            .withColumn(
                f"{side}_tile",
                F.pmod(F.xxhash64(*rows.columns), F.col(f"{side}_tiles")),
            )
            .withColumn(
                f"{other_side}_tile",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)),
            )
            .drop("_left_tiles", "_right_tiles")
            .transform(spread_before_growth, *keys, "_left_tile", "_right_tile")
        )

    pairs = (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), [*keys, "_left_tile", "_right_tile"])
        .withColumn("_copies", F.col("_left_copies") * F.col("_right_copies"))
        .drop("_left_tile", "_right_tile", "_left_copies", "_right_copies")
    )
    replicated = replicate_rows(pairs.filter("_copies > 1"), "_copies", "_copy").drop(
        "_copy"
    )
    return pairs.filter("_copies = 1").unionByName(replicated).drop("_copies")
