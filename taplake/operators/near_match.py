"""Fuzzy text matching by edit distance, without an all-pairs comparison."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.operators.skew import lookup_join, many_to_many_join, spread_before_growth
from taplake.sources.scratch import materialize

MIN_CROWD = 32
# Up to this length a text has few enough deletion variants to enumerate them all.
SHORT_TEXT = 12

_ENTRY = ("key", "parities", "is_probe")


def find_fuzzy_row_pairs(rows: DataFrame, max_edits: int) -> DataFrame:
    """Return same-block pairs ``id_a`` < ``id_b`` whose texts have an edit ``distance`` of at most ``max_edits``.

    ``rows`` has a unique ``id``, a blocking key ``block`` and a ``text``. Most blocks have a single row and are
    filtered out first. Texts are deduplicated before matching, and only the matches are expanded to row pairs.
    """
    multi_row_blocks = rows.groupBy("block").count().filter("count > 1")
    rows = materialize(
        lookup_join(
            rows.select("id", "block", "text"), multi_row_blocks, ["block"], "left_semi"
        ),
        "blocks",
    )
    text_counts = rows.groupBy("block", "text").count()
    exact_matches = text_counts.filter("count > 1").select(
        "block", "text", "text", F.lit(0)
    )
    matches = find_fuzzy_text_pairs(text_counts.drop("count"), max_edits).union(
        exact_matches
    )

    left_matches = materialize(
        matches.join(rows.toDF("a", "block", "text_a"), ["block", "text_a"]).drop(
            "text_a"
        ),
        "matches",
    )
    pairs = many_to_many_join(
        left_matches, rows.toDF("b", "block", "text_b"), ["block", "text_b"]
    )
    return pairs.filter("distance > 0 or a < b").selectExpr(
        "least(a, b) as id_a", "greatest(a, b) as id_b", "distance"
    )


def find_fuzzy_text_pairs(
    texts: DataFrame, max_edits: int, hot_threshold: int = MIN_CROWD
) -> DataFrame:
    """Return all pairs of texts in the same block that are 1 to ``max_edits`` edits apart.

    ``texts`` has the columns ``block`` and ``text`` and no duplicates. The result has ``block``,
    ``text_a`` < ``text_b`` and ``distance``.

    When a text is split into ``max_edits + 1`` segments, at least one appears unchanged in any match
    (Li, Deng, Wang and Feng, "Pass-Join", 2011), so candidates come from an equi-join on segments.
    That join would be quadratic for hot segments shared by over ``hot_threshold`` texts, such as a chain's name.
    Removing the shared segment preserves the match, so the remainders are segmented again until no segment is hot.
    Short remainders are matched on variants with up to ``max_edits`` deletions (Bocek, Hunt and Stiller, "FastSS",
    2007), which only near-duplicates share. Every step is exact, and the joins carry a key instead of the text.
    """
    keyed = texts.withColumns(
        {"key": F.monotonically_increasing_id(), "parities": _letter_parities()}
    )
    texts = materialize(keyed, "texts")
    candidates = []
    # Index each text by its own length, and emit a probe for each ``size`` that it could match.
    roles = F.array(
        *(
            F.struct(F.lit(n >= 0), F.length("text") - max(n, 0))
            for n in range(-1, max_edits + 1)
        )
    )
    remainders = spread_before_growth(texts, "key").select(
        "key",
        "parities",
        F.xxhash64("block").alias("signature"),
        "text",
        F.inline(roles).alias("is_probe", "size"),
    )
    short_remainders = []
    while True:
        segments = _segment_signatures(remainders, max_edits)
        hot_signatures = materialize(
            _find_hot_signatures(segments, hot_threshold), "crowded-segments"
        )
        candidates.append(
            _candidates(
                lookup_join(segments, hot_signatures, ["signature"], "left_anti"),
                max_edits,
            )
        )
        if hot_signatures.isEmpty():
            break
        remainders = materialize(
            _strip_common_affixes(
                lookup_join(segments, hot_signatures, ["signature"], "left_semi"),
                hot_threshold,
            ),
            "remains",
        )
        short_remainders.append(
            remainders.filter(F.col("size") <= SHORT_TEXT + max_edits)
        )
        remainders = spread_before_growth(
            remainders.filter(F.col("size") > SHORT_TEXT + max_edits), "key"
        )
    if short_remainders:
        # Force a sort-merge join: the optimizer greatly underestimates the exploded size and must not broadcast it.
        variants = _deletion_variants(
            reduce(DataFrame.union, short_remainders), max_edits
        ).hint("merge")
        candidates.append(_candidates(variants, max_edits))
    return _verify_candidates(
        reduce(DataFrame.union, candidates).distinct(), texts, max_edits
    )


def _letter_parities() -> Column:
    """Build a bitmask with one bit per character bucket, set if the text's count for that bucket is odd.

    An edit flips at most two bits, so most false positives are pruned without computing the edit distance.
    """
    letters = "array_remove(split(text, ''), '')"
    return F.expr(
        f"aggregate({letters}, 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter) % 64))"
    )


def _segment_signatures(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one row per segment, hashing the segment into ``signature`` and removing it from the text.

    A probe extracts each segment at every possible offset. The shift is bounded because some unchanged segment
    has no more edits before it than segments before it, and likewise after it.
    """
    num_segments = max_edits + 1
    text = F.col("text")
    segment_index = F.col("number")
    shift = F.col("shift")
    shifts = ", ".join(
        f"({n}, {offset})" for n in range(num_segments) for offset in range(-n, n + 1)
    )
    start, end = (
        (F.col("size") * (segment_index + edge) / num_segments).cast("int") + shift
        for edge in (0, 1)
    )
    is_valid_shift = F.when(
        F.col("is_probe"),
        F.abs(F.length(text) - F.col("size") - shift) <= max_edits - segment_index,
    )
    return (
        remainders.select(
            "*", F.inline(F.expr(f"array({shifts})")).alias("number", "shift")
        )
        .filter(
            is_valid_shift.otherwise(shift == 0)
            & (F.col("size") >= 0)
            & (start >= 0)
            & (end <= F.length(text))
        )
        .select(
            *_ENTRY,
            F.xxhash64(
                "signature",
                "size",
                segment_index,
                F.substring(text, start + 1, end - start),
            ).alias("signature"),
            F.concat(F.left(text, start), F.substr(text, end + 1)).alias("text"),
            (F.col("size") - (end - start)).alias("size"),
        )
    )


def _find_hot_signatures(segments: DataFrame, hot_threshold: int) -> DataFrame:
    return (
        segments.filter("not is_probe")
        .groupBy("signature")
        .count()
        .filter(F.col("count") > hot_threshold)
    )


def _strip_common_affixes(crowded: DataFrame, hot_threshold: int) -> DataFrame:
    """Strip the prefix and suffix that most texts of a hot signature share with a reference text.

    Trimming the same lengths from two texts never increases their edit distance, even if the trimmed parts differ.
    If that would leave over ``hot_threshold`` identical texts, only the affixes common to all texts are stripped.
    """

    def common_prefix_length(text: Column, reference: Column) -> Column:
        def extend_prefix(length: Column, step: Column) -> Column:
            prefix_matches = (length + step <= F.col("size")) & text.startswith(
                F.left(reference, length + step)
            )
            return F.when(prefix_matches, length + step).otherwise(length)

        return F.aggregate(
            F.lit([1 << bit for bit in reversed(range(30))]), F.lit(0), extend_prefix
        )

    def trim_affixes(prefix_length: Column, suffix_length: Column) -> list[Column]:
        removed_length = F.least(prefix_length + suffix_length, "size")
        remainder = F.substring(
            "text", prefix_length + 1, F.length("text") - removed_length
        )
        return [remainder.alias("text"), (F.col("size") - removed_length).alias("size")]

    keys = ["signature"]
    text = F.col("text")
    reference = F.col("example")
    references = crowded.groupBy(keys).agg(
        F.min_by(text, F.xxhash64("key", "signature", text)).alias("example")
    )
    affixes = {
        "head": common_prefix_length(text, reference),
        "tail": common_prefix_length(F.reverse(text), F.reverse(reference)),
    }
    entries = materialize(
        lookup_join(crowded, references, keys).withColumns(affixes).drop("example"),
        "crowds",
    )
    affix_lengths = entries.groupBy(keys).agg(
        F.array(*(F.percentile_approx(affix, 0.5, 100) for affix in affixes)).alias(
            "most"
        ),
        F.array(*(F.min(affix) for affix in affixes)).alias("all"),
    )
    # Sketch merge order is nondeterministic. Materialize the lengths so all texts of a signature are trimmed equally.
    entries = lookup_join(entries, materialize(affix_lengths, "shared-ends"), keys)
    median_lengths = F.col("most")
    trimmed = entries.filter("not is_probe").select(
        *keys, *trim_affixes(median_lengths[0], median_lengths[1])
    )
    over_trimmed = (
        trimmed.groupBy(*keys, "text")
        .count()
        .filter(F.col("count") > hot_threshold)
        .groupBy(keys)
        .count()
    )
    trim_lengths = F.when(F.col("count").isNull(), median_lengths).otherwise(
        F.col("all")
    )
    return (
        lookup_join(entries, over_trimmed, keys, "left")
        .select(*_ENTRY, *keys, *trim_affixes(trim_lengths[0], trim_lengths[1]))
        .distinct()
    )


def _deletion_variants(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Generate a signature for each way of deleting up to ``max_edits`` characters, from left to right.

    Deleting at the position after the last character is a no-op. In a run of identical characters only the first
    is deleted, since the others produce the same variant.
    """
    variants = spread_before_growth(remainders, "key").withColumn("_from", F.lit(1))
    for _ in range(max_edits):
        variants = (
            variants.withColumn(
                "_at", F.explode(F.sequence("_from", F.length("text") + 1))
            )
            .filter(
                "_at = _from or substring(text, _at, 1) != substring(text, _at - 1, 1)"
            )
            .withColumns(
                {"text": F.overlay("text", F.lit(""), "_at", 1), "_from": F.col("_at")}
            )
        )
    return variants.select(*_ENTRY, F.xxhash64("signature", "text").alias("signature"))


def _candidates(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return key pairs ``a`` < ``b`` of indexed texts and probes that share a signature and pass the parity filter."""
    indexed = entries.filter("not is_probe").select("signature", "key", "parities")
    probes = entries.filter("is_probe").selectExpr(
        "signature", "key as _key", "parities as _parities"
    )
    return (
        indexed.join(probes, "signature")
        .filter(f"key != _key and bit_count(parities ^ _parities) <= {2 * max_edits}")
        .selectExpr("least(key, _key) as a", "greatest(key, _key) as b")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Join candidates to their texts and keep same-block pairs with a Levenshtein distance of 1 to ``max_edits``."""
    texts = texts.select("key", "block", "text")
    pairs = lookup_join(candidates, texts.toDF("a", "block", "text"), ["a"])
    pairs = lookup_join(pairs, texts.toDF("b", "_block", "_text"), ["b"])
    # As a separate predicate, the block comparison would become an expensive sort key in the join.
    distance = F.when(
        F.col("block") == F.col("_block"), F.levenshtein("text", "_text", max_edits)
    )
    return pairs.filter(distance > 0).select(
        "block",
        F.least("text", "_text").alias("text_a"),
        F.greatest("text", "_text").alias("text_b"),
        distance.alias("distance"),
    )
