"""Corpus table schemas and helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.session import session_defaults
from taplake.sources.scratch import materialize

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Key for joining results back to input rows. The text hash allows ids to be null or shared by different texts.
ROW_KEY = ["doc_id", "text_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, which is expected to have at least the columns listed in ``CORPUS_TABLES``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions downstream. Null text becomes empty."""
    return docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [
        F.col(id_column).alias("doc_id"),
        F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("text_hash"),
    ]


def field_ddl(df: DataFrame, column: str = "doc_id") -> str:
    """Return a column's name and type as DDL, for the output schema of a function that passes it through."""
    return f"{column} {df.schema[column].dataType.simpleString()}"


def materialize_and_clean_shuffles(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files immediately instead of waiting for garbage collection."""
    with session_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, purpose)
