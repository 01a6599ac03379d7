"""Remove boilerplate lines shared by many sites, such as cookie notices and footers, using only Spark SQL."""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.llm.corpus import ROW_KEY, row_key, materialize_and_clean_shuffles
from taplake.operators.skew import lookup_join

# An estimate is trusted when it is more than this many standard errors away from the threshold.
SKETCH_MARGIN_STD_ERRORS = 6

_WHITESPACE_CHARS = " \t\r\x0b\x0c\xa0"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    sketch_bits: int = 10,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from all documents.

    Returns every input row with cleaned text and added ``n_lines`` and ``n_removed`` columns, overwriting any with
    those names. Lines are split on line feeds, trimmed, and compared by a 64-bit hash. Duplicate lines or rows
    within a site do not affect the site count.

    A syndicated article appears on as many sites as a footer and would be removed from the corpus entirely. With
    ``spare_copies``, documents with over half of their bytes in shared lines are treated as copies, and sites are
    recounted without them. Copies then lose only the lines that still meet the threshold in the other documents.

    Blank lines are always kept. Null text stays null and has zero lines, and text with all lines removed becomes
    empty. Null sites count as one additional site. Ids may be null or duplicated, processing time is linear in
    text length, and empty input gives empty output.
    """
    lines = materialize_and_clean_shuffles(
        explode_lines(docs, id_column, text_column, site_column), "lines"
    )

    def select_boilerplate(
        occurrences: DataFrame, lines_to_count: DataFrame
    ) -> DataFrame:
        hashes = materialize_and_clean_shuffles(
            find_boilerplate_lines(lines_to_count, min_sites, sketch_bits).select(
                "line_hash"
            ),
            "boilerplate",
        )
        return lookup_join(occurrences, hashes, ["line_hash"], "left_semi")

    boilerplate = select_boilerplate(lines, lines_to_count=lines)
    if spare_copies:
        boilerplate = materialize_and_clean_shuffles(boilerplate, "shared-lines")
        copies = materialize_and_clean_shuffles(
            _find_mostly_boilerplate_docs(lines, boilerplate), "copies"
        )
        boilerplate = select_boilerplate(
            boilerplate,
            lines_to_count=lookup_join(boilerplate, copies, ROW_KEY, "left_anti"),
        )
    removals = boilerplate.groupBy(*ROW_KEY).agg(
        F.collect_set("line_number").alias("cut")
    )

    keyed_docs = docs.select(
        *row_key(id_column, text_column), F.struct("*").alias("row")
    )
    text = F.col("row")[text_column]
    removed_indices = F.col("cut")
    doc_lines = F.col("lines")
    clean_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(doc_lines) - 1), removed_indices),
        lambda i: doc_lines[i],
    )
    updated_row = (
        F.col("row")
        .withField(
            text_column,
            F.when(removed_indices.isNull(), text).otherwise(
                F.array_join(clean_lines, "\n")
            ),
        )
        .withField("n_lines", F.zeroifnull(F.array_size(doc_lines)).cast("bigint"))
        .withField(
            "n_removed", F.zeroifnull(F.array_size(removed_indices)).cast("bigint")
        )
    )
    joined = lookup_join(keyed_docs, removals, ROW_KEY, "left").withColumn(
        "lines", _split_lines(text)
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def explode_lines(
    docs: DataFrame, id_column: str, text_column: str, site_column: str
) -> DataFrame:
    """Return one row per non-blank line: document key, ``site``, ``line_number``, ``line_hash`` and ``bytes``."""

    def summarize_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("line_hash"),
            F.octet_length(line).cast("bigint").alias("bytes"),
        )

    keyed_docs = docs.select(
        *row_key(id_column, text_column),
        F.col(site_column).alias("site"),
        F.col(text_column)
    )
    trimmed = F.transform(
        _split_lines(F.col("text")),
        lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS)),
    )
    return (
        keyed_docs.toDF(*ROW_KEY, "site", "text")
        .select(
            *ROW_KEY,
            "site",
            F.posexplode(F.transform(trimmed, summarize_line)).alias(
                "line_number", "line"
            )
        )
        .select(*ROW_KEY, "site", "line_number", "line.*")
        .filter("bytes > 0")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites, with a ``sites`` count and an ``exact`` flag.

    Distinct sites are estimated by merging per-task HyperLogLog sketches, so even a line on a billion pages costs
    about ``2 ** sketch_bits`` bytes per task. Only lines whose estimate is within the error margin of the threshold
    are counted exactly, and those have few sites by definition.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = ceil(SKETCH_MARGIN_STD_ERRORS * 1.04 / sqrt(2**sketch_bits) * min_sites)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), sketch_bits))
    approx_counts = materialize_and_clean_shuffles(
        lines.groupBy("line_hash")
        .agg(estimate.alias("sites"))
        .filter(F.col("sites") >= min_sites - margin),
        "spread",
    )
    is_near_threshold = F.col("sites") < min_sites + margin
    exact_counts = (
        lookup_join(
            lines, approx_counts.filter(is_near_threshold), ["line_hash"], "left_semi"
        )
        .select("line_hash", "site")
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("*").alias("sites"), F.lit(True).alias("exact"))
        .filter(F.col("sites") >= min_sites)
    )
    return exact_counts.unionByName(
        approx_counts.filter(~is_near_threshold).withColumn("exact", F.lit(False))
    )


def _find_mostly_boilerplate_docs(
    lines: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Return the keys of documents where ``boilerplate`` accounts for over half of the bytes in ``lines``."""
    signed_bytes = lines.select(*ROW_KEY, "bytes").union(
        boilerplate.select(*ROW_KEY, -2 * F.col("bytes"))
    )
    return (
        signed_bytes.groupBy(*ROW_KEY)
        .agg(F.sum("bytes").alias("balance"))
        .filter("balance < 0")
        .select(*ROW_KEY)
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
