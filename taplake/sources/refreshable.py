"""A partitioned table that is refreshed incrementally by overwriting only changed partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.text import empty_to_null
from taplake.operators.skew import lookup_join
from taplake.sources.filesystem import FileSystem
from taplake.sources.scratch import materialize
from taplake.sources.storage import (
    truncate_partitions,
    read_stored,
    replace_partitions,
    replace_table,
)


@dataclass(frozen=True)
class RefreshableTable:
    """A plain Parquet table partitioned by the string column ``partition_by``."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str

    def exists(self) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return FileSystem(self.spark, self.path).exists(f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return read_stored(self.spark, self.path, self.schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        replace_table(df, self.path, self.partition_by)

    def refresh(self, source_df: DataFrame) -> DataFrame:
        """Update the table to match ``source_df`` exactly. Rerunning completes an interrupted refresh.

        Returns one row per partition with ``rows_before``, ``rows_after`` (counted from the written table) and
        the ``action`` taken: added, removed, replaced or kept.
        """
        partition_cols = [self.partition_by]
        source_df = source_df.withColumn(
            self.partition_by, empty_to_null(self.partition_by)
        )
        actions = materialize(self._compare(self.read(), source_df), "refresh")
        partitions_to_write = actions.filter(
            F.col("action").isin("added", "replaced")
        ).select(*partition_cols)
        replace_partitions(
            lookup_join(source_df, partitions_to_write, partition_cols, "left_semi"),
            self.path,
            self.partition_by,
        )

        if removed := [
            value
            for (value,) in actions.filter("action = 'removed'")
            .select(*partition_cols)
            .collect()
        ]:
            truncate_partitions(
                self.spark.read.schema(self.schema).parquet(self.path),
                self.partition_by,
                removed,
            )

        return lookup_join(
            actions,
            self.read().groupBy(*partition_cols).count(),
            partition_cols,
            "left",
        ).select(
            *partition_cols,
            "rows_before",
            F.zeroifnull("count").alias("rows_after"),
            "action",
        )

    def _compare(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Determine each partition's action by comparing the count of each distinct row in target and source."""
        combined_df = target_df.withColumn("_stored", F.lit(True)).unionByName(
            source_df.withColumn("_stored", F.lit(False))
        )
        action = (
            F.when(F.sum("_before") == 0, "added")
            .when(F.sum("_after") == 0, "removed")
            .when(F.every(F.col("_before") == F.col("_after")), "kept")
            .otherwise("replaced")
        )
        return (
            combined_df.groupBy(*source_df.columns)
            .agg(
                F.count_if("_stored").alias("_before"),
                F.count_if(~F.col("_stored")).alias("_after"),
            )
            .groupBy(self.partition_by)
            .agg(F.sum("_before").alias("rows_before"), action.alias("action"))
        )
