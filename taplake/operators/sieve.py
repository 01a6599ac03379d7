"""Bloom filters that pre-filter a large table before a join, so only potential matches are shuffled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.sources.scratch import materialize

# An 8 MB filter. The false positive rate is about 1 in 1,000 with a million keys, and 1 in 16 with ten million.
BLOOM_FILTER_WORDS = 1 << 20

_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose keys may be in ``lookup`` and those whose keys definitely are not.

    Rows with equal keys stay together, and matching is null-safe. The Bloom filter has at most ``num_words``
    rows regardless of the data size, so it is broadcast. The first DataFrame can contain false positives,
    so it must be followed by an exact match.
    """
    word_index, bits = _word_and_bits(
        [F.col(key).cast(df.schema[key].dataType) for key in keys], num_words
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bits).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(bits) == bits
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def with_labels(
    tables: Sequence[DataFrame],
    key_labels: DataFrame,
    key: str,
    labels: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS // 2,
) -> list[DataFrame]:
    """Add each key's ``label`` to the tables without shuffling them. The label is null where it is ambiguous.

    ``key_labels`` must contain every non-null key of the tables, with the same type and with one of ``labels``. One
    Bloom filter is built per label, so a key that matches exactly one filter is guaranteed to have that label.
    A given key is ambiguous either in all the tables or in none.
    """
    word_index, bits = _word_and_bits([key], num_words)
    masks = {label: f"_mask_{i}" for i, label in enumerate(labels)}
    mask_aggregates = (
        F.bit_or(F.when(F.col("label") == label, bits)).alias(mask)
        for label, mask in masks.items()
    )
    bloom_filters = materialize(
        key_labels.groupBy(word_index.alias("_word")).agg(*mask_aggregates), "sieves"
    )
    matches = {
        label: F.expr(f"({mask} & _bits) <=> _bits") for label, mask in masks.items()
    }
    is_unambiguous = F.col(key).isNotNull() & (
        sum(is_match.cast("int") for is_match in matches.values()) == 1
    )
    resolved_label = F.when(
        is_unambiguous,
        F.coalesce(*(F.when(is_match, label) for label, is_match in matches.items())),
    )
    return [
        df.withColumns({"_word": word_index, "_bits": bits})
        .join(F.broadcast(bloom_filters), "_word", "left")
        .select(*df.columns, resolved_label.alias("label"))
        for df in tables
    ]


def _word_and_bits(
    keys: Sequence[Column | str], num_words: int
) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*keys)
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    return F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words)), reduce(
        _set_bit, positions, F.expr("0L")
    )


def _set_bit(bits: Column, place: Column) -> Column:
    return bits.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), place))
