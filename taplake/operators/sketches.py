"""Approximate aggregations using mergeable sketches: one scan, with a shuffle size independent of the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.geo import finite_or_null
from taplake.operators.profile import unpivot_columns, summarize_columns

# 2**14 registers: at most 16 kB per sketch, with a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch with this many counters has a maximum error of 3.5 / 8,192 of the row count, under 0.05%.
FREQUENT_ITEMS_TRACKED = 6_000


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch aggregate over a column's non-null values.

    The values are hashed first, because the sketch would ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def approx_distinct(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact ``non_null_count`` and a ``distinct_estimate`` per group and ``field``."""
    return summarize_columns(
        df,
        keys,
        columns,
        lambda column: [
            F.count(column).alias("non_null_count"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
        ],
    )


def approx_frequent(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return the values of each ``field`` whose ``count_estimate`` is at least ``min_support * non_null_count``."""
    k = math.ceil(2 / min_support)
    top_k = F.expr(
        f"approx_top_k(field_value, {k}, {max(FREQUENT_ITEMS_TRACKED, 10 * k)})"
    )
    return (
        unpivot_columns(df, columns)
        .filter(F.col("field_value").isNotNull())
        .groupBy("field")
        .agg(top_k.alias("_top"), F.count("*").alias("non_null_count"))
        .select(
            "field",
            F.inline("_top").alias("field_value", "count_estimate"),
            "non_null_count",
        )
        .filter(F.col("count_estimate") >= F.col("non_null_count") * min_support)
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate percentiles of finite values per group, ``field`` and ``pct``, with rank error at most n / ``accuracy``."""
    quantiles = [percent / 100 for percent in percents]
    summaries = summarize_columns(
        df,
        keys,
        columns,
        lambda column: [
            F.count(finite_or_null(column)).alias("value_count"),
            F.percentile_approx(finite_or_null(column), quantiles, accuracy).alias(
                "_estimates"
            ),
        ],
    )
    return (
        summaries.filter("value_count > 0")
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percents)), "_estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select(*keys, "field", "pct", "value_count", "estimate")
    )
