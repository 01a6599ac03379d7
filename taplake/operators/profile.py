"""Data exploration for tables of any size: filtering, pagination, value counts, histograms and column profiles."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.geo import finite_or_null
from taplake.operators.ordering import top_n_per_group, with_row_index
from taplake.operators.skew import lookup_join
from taplake.sources.storage import constant_table

MAX_TOP_ROWS = 10_000


def filter_project(
    df: DataFrame, conditions: Iterable[Column | str | None], columns: Sequence[str]
) -> DataFrame:
    """Filter by all conditions, select ``columns`` and add the number of matching rows as ``match_count``.

    A condition is a column or a Spark SQL expression. None and blank strings are skipped.
    """
    for condition in conditions:
        if isinstance(condition, Column) or (condition and condition.strip()):
            df = df.filter(condition)
    return df.select(*columns, df.agg(F.count("*")).scalar().alias("match_count"))


def sort_order(column: str, key: str, ascending: bool = True) -> list[Column]:
    """Build the sort order for a column, with nulls always last and a unique ``key`` as the tiebreaker."""
    return [
        F.asc_nulls_last(column) if ascending else F.desc_nulls_last(column),
        F.asc(key),
    ]


def sort_by_column(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add each row's 0-based index in both directions of ``sort_order``, as ``position_asc`` and ``position_desc``.

    Only one sort is needed: descending order reverses the runs of equal values but keeps the order within each run.
    """
    indexed = with_row_index(df, sort_order(column, key), "position_asc")
    position = F.col("position_asc")
    runs = indexed.groupBy(column).agg(
        (F.min(position) + F.max(position)).alias("_ends")
    )
    last_non_null_index = indexed.filter(F.col(column).isNotNull()).count() - 1
    position_desc = F.when(F.col(column).isNull(), position).otherwise(
        last_non_null_index - F.col("_ends") + position
    )
    return lookup_join(indexed, runs, [column]).select(
        *indexed.columns, position_desc.alias("position_desc")
    )


def sorted_page(
    df: DataFrame, order_by: Sequence[Column | str], offset: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows starting at ``offset`` in the given sort order.

    For early pages each task keeps only its top N rows. For deep pagination that would collect too many rows
    in one place, so the table is filtered on a distributed row index instead.
    """
    if offset + limit <= MAX_TOP_ROWS:
        return df.orderBy(*order_by).offset(offset).limit(limit)
    indexed = with_row_index(df, order_by, "_position")
    return (
        indexed.filter(F.col("_position").between(offset, offset + limit - 1))
        .orderBy("_position")
        .drop("_position")
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``field`` and ``field_value`` rows so they can all be processed in one scan."""
    return df.unpivot(list(id_columns), list(columns), "field", "field_value")


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    """Compute ``aggregates`` for every column in a single aggregation, returning one row per group and ``field``."""
    summaries = F.array(
        *(
            F.struct(F.lit(column).alias("field"), *aggregates(column))
            for column in columns
        )
    )
    return (
        df.groupBy(*keys)
        .agg(summaries.alias("_summaries"))
        .select(*keys, F.inline("_summaries"))
    )


def most_frequent(value_column: str, count_column: str) -> Column:
    """Build an aggregate for the mode: the non-null value with the highest count, or the smallest such value on a tie."""
    return F.min(
        F.when(
            F.col(value_column).isNotNull(),
            F.struct(-F.col(count_column), value_column),
        )
    )[value_column]


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values with their ``row_count`` and 1-based ``value_order``."""
    values = unpivot_columns(df, columns).filter(F.col("field_value").isNotNull())
    counts = values.groupBy("field", "field_value").agg(F.count("*").alias("row_count"))
    indexed = with_row_index(counts, ["field", "field_value"], "_position")
    field_offsets = indexed.groupBy("field").agg(F.min("_position").alias("_first"))
    value_order = (F.col("_position") - F.col("_first") + 1).alias("value_order")
    return indexed.join(F.broadcast(field_offsets), "field").select(
        *counts.columns, value_order
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 100) -> DataFrame:
    """Count each column's finite values in equal-width bins between its minimum and maximum.

    Empty bins are included, the last bin includes its upper edge, and the range of a constant column is
    widened by 0.5 at both ends. A column without values has no bins.
    """
    numeric_df = df.select(
        *(finite_or_null(column).cast("double").alias(column) for column in columns)
    )
    values = unpivot_columns(numeric_df, columns).filter(
        F.col("field_value").isNotNull()
    )
    min_value = F.min("field_value")
    max_value = F.max("field_value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    field_bounds = F.broadcast(
        values.groupBy("field").agg(
            (min_value - padding).alias("_low"), (max_value + padding).alias("_high")
        )
    )
    low = F.col("_low")
    width = F.col("_high") - F.col("_low")
    bin_index = F.least(
        F.floor(F.try_divide(F.col("field_value") - low, width) * bins), F.lit(bins - 1)
    )
    return (
        values.join(field_bounds, "field")
        .groupBy("field", "_low", "_high", bin_index.cast("int").alias("bin"))
        .count()
        .groupBy("field", "_low", "_high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "_counts"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            "field",
            "bin",
            (low + F.col("bin") * width / bins).alias("lower_edge"),
            (low + (F.col("bin") + 1) * width / bins).alias("upper_edge"),
            F.zeroifnull(F.try_element_at("_counts", "bin")).alias("row_count"),
        )
    )


def column_profile(
    df: DataFrame, text_columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Profile each column: null count, exact distinct count, string lengths, most frequent string and numeric range.

    Values are pre-aggregated into counts, so a heavily skewed value is a single row in the shuffle.
    """
    stack_args = [f"'{name}', `{name}`, double(null)" for name in text_columns]
    stack_args += [
        f"'{name}', string(null), double(`{name}`)" for name in numeric_columns
    ]
    counts = (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (field, text, number)"
        )
        .groupBy("field", "text", "number")
        .count()
    )
    all_fields = constant_table(
        df.sparkSession,
        F.explode(F.lit([*text_columns, *numeric_columns])).alias("field"),
        F.lit(0).alias("count"),
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    return (
        counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(F.length("text")).alias("min_length"),
            F.max(F.length("text")).alias("max_length"),
            most_frequent("text", "count").alias("top_value"),
            F.max(F.when(F.col("text").isNotNull(), F.col("count"))).alias("top_count"),
            F.min(finite_or_null("number")).alias("min_number"),
            F.max(finite_or_null("number")).alias("max_number"),
        )
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum, with the number of input rows each represents as ``weight``.

    The rows with the smallest hashes of their unique ``key`` are selected, so the sample is uniform and does
    not depend on the order or partitioning of the input.
    """
    sampled = top_n_per_group(
        df, strata, [F.xxhash64(F.lit(seed), key), key], sample_size, "_draw"
    ).drop("_draw")
    weights = df.groupBy(*strata).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias("weight")
    )
    return lookup_join(sampled, weights, strata)
