"""Corpus jobs that run each operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.llm.boilerplate import remove_boilerplate
from taplake.llm.corpus import read_corpus_table
from taplake.llm.decontamination import find_contamination
from taplake.llm.language import fit_dictionaries, identify_languages
from taplake.llm.packing import pack_documents
from taplake.llm.repeats import remove_duplicate_substrings
from taplake.llm.search import quantize, top_inner_products
from taplake.llm.secret_scan import FORMS, RANDOM, find_secrets
from taplake.llm.simhash import near_duplicate_groups
from taplake.llm.tokens import load_tokenizer_definition
from taplake.llm.toxicity import fit_toxicity, score_toxicity
from taplake.llm.web_archive import WebArchive
from taplake.sources.scratch import scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by known format, a digest of their spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, FORMS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "n_tested",
        "n_random",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matching document and benchmark item with its span and edit distance. Clean documents are omitted."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are excluded from training and marked ``held_out``.

    ``lang_accepted`` is the predicted language, or ``und`` when the margin is too small.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    return identify_languages(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
        F.col("language").alias("lang_accepted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the minimum id in its near-duplicate group.

    Groups are the connected components of fingerprint pairs within Hamming distance 4.
    """
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), max_distance=4, shingle_words=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, and report each document's original and removed line counts."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return remove_boilerplate(docs, min_sites=10).drop("source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, return the top 20 others by inner product after quantizing to steps of 1/64."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages, read each back through the index, and return its record and payload metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = WebArchive(folder or scratch_dir(spark, "archive"))
    archive.write(pages, min_revisit_bytes=1_000)
    return archive.read(archive.find_pages(pages)).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the documents are excluded from training and marked ``held_out``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of 400+ bytes, and a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs, load_tokenizer_definition(TOKENIZER_FILE), END_OF_DOCUMENT, window=4_096
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _assign_fold(count: int) -> Column:
    """Assign each document to one of ``count`` folds by the CRC32 of its id, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count
