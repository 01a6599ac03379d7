"""Star schema operators: split a table into facts and dimensions, join them, and aggregate counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.codes import encode_label, decode_label
from taplake.operators.skew import many_to_many_join
from taplake.sources.storage import constant_table


def encode(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Replace a column's labels with their codes; unknown labels become null."""
    return df.withColumn(column, encode_label(column, labels))


def decode(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Replace a column's codes with their labels; unknown codes become null."""
    return df.withColumn(column, decode_label(column, labels))


def build_label_dimension(
    spark: SparkSession, labels: Sequence[str], code_col: str, label_col: str
) -> DataFrame:
    """Build a code-to-label dimension table with one row per label, including unused labels."""
    return constant_table(
        spark, F.posexplode(F.lit(list(labels))).alias(code_col, label_col)
    )


def split_star(
    df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Return one projection of ``df`` per table name, without filtering or deduplicating rows."""
    return {name: df.select(*columns) for name, columns in columns_by_table.items()}


def star_join(
    fact: DataFrame, dimensions: Sequence[DataFrame], join_key: str
) -> DataFrame:
    """Left-join dimensions to a fact table. On a column name conflict, the dimension takes precedence.

    Only the given dimensions are read. Join keys need not be unique; duplicate keys cause fan-out.
    """
    for dimension in dimensions:
        dimension_cols = [column for column in dimension.columns if column != join_key]
        fact = many_to_many_join(
            fact.drop(*dimension_cols), dimension, [join_key], "left"
        )
    return fact


def count_by(
    df: DataFrame, group_cols: Sequence[str], key_col: str, count_col: str
) -> DataFrame:
    """Count non-null keys per group into ``count_col``. Null grouping values form their own groups."""
    return df.groupBy(*group_cols).agg(F.count(key_col).alias(count_col))


def count_star_join(
    fact: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    fact_col: str,
    dimension_col: str,
    count_col: str,
) -> DataFrame:
    """Compute ``count_by`` on the first join key over a left join, without materializing the full join.

    Each side is pre-aggregated by the join keys and its grouping column, and the counts are multiplied.
    A key that occurs a million times on both sides produces a few rows instead of a trillion.
    """
    fact_counts = count_by(fact, [*join_keys, fact_col], join_keys[0], "_facts")
    dimension_counts = count_by(
        dimension, [*join_keys, dimension_col], join_keys[0], "_members"
    )
    return (
        fact_counts.join(dimension_counts, list(join_keys), "left")
        .groupBy(dimension_col, fact_col)
        .agg(F.sum(F.col("_facts") * F.coalesce("_members", F.lit(1))).alias(count_col))
    )


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Count the rows that ``entered`` and ``departed`` each group.

    The struct columns ``old`` and ``new`` hold each row's previous and current group; ``old`` is null
    for a row with no previous group.
    """
    exploded = transitions.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.posexplode(F.array("old", "new")).alias("_is_new", "_group")
    )
    return (
        exploded.filter(F.col("_group").isNotNull())
        .groupBy("_group")
        .agg(
            F.count_if(F.col("_is_new") == 1).alias("entered"),
            F.count_if(F.col("_is_new") == 0).alias("departed"),
        )
        .select("_group.*", "entered", "departed")
    )


def apply_count_deltas(
    counts: DataFrame, transition_counts: DataFrame, count_col: str
) -> DataFrame:
    """Incrementally update ``count_col`` with the output of ``count_transitions``, dropping empty groups."""
    group_cols = [column for column in counts.columns if column != count_col]
    deltas = transition_counts.select(
        *group_cols, (F.col("entered") - F.col("departed")).alias(count_col)
    )
    return (
        counts.unionByName(deltas)
        .groupBy(*group_cols)
        .agg(F.sum(count_col).alias(count_col))
        .filter(F.col(count_col) > 0)
    )
