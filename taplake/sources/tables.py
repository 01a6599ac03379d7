"""Read input tables stored as ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from taplake.schema import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
