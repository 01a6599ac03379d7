"""Row indexes and exact percentiles, without sorting a whole table or a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.operators.skew import lookup_join
from taplake.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row number within a partition in its low bits, below the partition ID.
_ROW_BITS = 33

SKETCH_ACCURACY = 10_000


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Add a global 0-based row index following ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. They are then materialized so
    that partition boundaries cannot change when an executor is lost. Finally, each partition is offset
    by the total row count of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn(index_column, F.monotonically_increasing_id()), "sorted"
    )
    partition_id = F.shiftright(index_column, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{count}L' for count in offsets)})"), partition_id
    )
    return indexed.withColumn(
        index_column, offset + F.col(index_column).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute each group's ``value_count`` and a column ``pP`` for each percent P: the value at rank ceil(Pn/100).

    Spark's exact percentile holds all values of a group in one task. Here a sketch with a guaranteed
    rank error first bounds each percentile. A second pass counts the values below the lower bound and
    ranks only those within the bounds, about 4 / ``accuracy`` of the group. Nulls are ignored.
    """
    values = df.select(*keys, F.col(column).alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    margin = 2 / accuracy
    quantiles = [
        min(1.0, max(0.0, percent / 100 + sign * margin))
        for percent in percents
        for sign in (-1, 1)
    ]
    # Sketch merge order is nondeterministic. Materialize the bounds so a retried task sees the same values.
    bounds = materialize(
        values.groupBy(*keys).agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("_value", quantiles, accuracy).alias("_edges"),
        ),
        "brackets",
    )
    value, index = F.col("_value"), F.col("_index")
    candidates = (
        lookup_join(values, bounds, keys)
        .select("*", F.posexplode(F.lit(list(percents))).alias("_index", "_percent"))
        .filter(value <= F.get("_edges", 2 * index + 1))
        .groupBy(
            *keys,
            "value_count",
            "_percent",
            F.when(value >= F.get("_edges", 2 * index), value).alias("_value"),
        )
        .count()
    )
    rank = F.sum("count").over(
        Window.partitionBy(*keys, "_percent").orderBy(value.asc_nulls_first())
    )
    return (
        candidates.withColumn("_rank", rank)
        .filter("100 * _rank >= _percent * value_count")
        .groupBy(*keys, "value_count")
        .agg(
            *(
                F.min(F.when(F.col("_percent") == percent, value)).alias(f"p{percent}")
                for percent in percents
            )
        )
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_column``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default, Spark limits
    each group in every input partition, so a skewed group is small by the time it is shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)
