"""Turn raw documents into packed training sequences in five stages, persisting the output of each.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Every stage except the
last preserves its input columns. Null and empty texts pass the filters, count as duplicates of each other, and are
packed as a single end-of-document token. Repeated rows are also deduplicated, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.llm.boilerplate import remove_boilerplate
from taplake.llm.corpus import read_corpus_table
from taplake.llm.decontamination import drop_contaminated
from taplake.llm.jobs import END_OF_DOCUMENT, TOKENIZER_FILE
from taplake.llm.packing import pack_documents
from taplake.llm.simhash import drop_near_duplicates
from taplake.llm.tokens import load_tokenizer_definition
from taplake.llm.toxicity import drop_toxic, fit_toxicity
from taplake.sources.filesystem import FileSystem
from taplake.sources.scratch import scratch_dir


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a classifier on the labelled documents in ``data_dir`` and drop documents it predicts are toxic."""
    training_docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def without_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines shared by ten or more sources. All rows are kept, and modified rows get an updated ``n_chars``.

    Syndicated articles keep their content so that the next stage can retain one copy.
    """
    row_without_text = F.struct("*").withField("text", F.lit(""))
    rows = docs.select("doc_id", "text", "source", row_without_text.alias("row"))
    cleaned = remove_boilerplate(rows, min_sites=10, spare_copies=True)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated_row.alias("row")).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance at most 4)."""
    return drop_near_duplicates(docs, max_distance=4, shingle_words=4)


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 4,096-token sequence."""
    return pack_documents(
        docs, load_tokenizer_definition(TOKENIZER_FILE), END_OF_DOCUMENT, window=4_096
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_quotes),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output from ``work_dir``.

    Pass the ``work_dir`` of an interrupted run to resume after its last completed stage.
    """
    work_dir = work_dir or scratch_dir(spark, "corpus")
    fs = FileSystem(spark, work_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if not fs.exists(f"{work_dir}/{name}"):
            with fs.staging_folder(work_dir) as staging_dir:
                stage(spark, docs, data_dir).write.parquet(f"{staging_dir}/{name}")
                fs.rename(f"{staging_dir}/{name}", f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
