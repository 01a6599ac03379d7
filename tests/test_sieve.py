"""Tests for Bloom filters: few false positives, and no false negatives even when the filter is undersized."""

import pytest

from taplake.operators import sieve
from tests.support import bag


@pytest.mark.parametrize(
    ("words", "most"), [(sieve.BLOOM_FILTER_WORDS, 110), (4, 1_000)]
)
def test_bloom_filter_split_has_no_false_negatives_and_outputs_each_row_once(
    spark, words, most
):
    df = spark.range(2_000).selectExpr("nullif(id, 0) as key", "id as payload")
    keys_df = spark.range(100).selectExpr("int(nullif(id, 0)) as key")
    candidates, unmatched = map(
        bag, sieve.split_by_bloom_filter(df, keys_df, ["key"], words)
    )
    assert bag(df.filter("payload < 100")) <= candidates and len(candidates) <= most
    assert candidates + unmatched == bag(df)


@pytest.mark.parametrize(
    ("words", "most_in_doubt"), [(sieve.BLOOM_FILTER_WORDS, 5), (32, 1_500)]
)
def test_labels_are_correct_or_null(spark, words, most_in_doubt):
    df = spark.range(2_000).selectExpr(
        "nullif(id, 0) as key", "string(nullif(id, 0) % 3) as expected"
    )
    (labelled_df,) = sieve.with_labels(
        [df], df.dropna().toDF("key", "label"), "key", ["0", "1", "2"], words
    )
    rows = labelled_df.collect()
    assert len(rows) == 2_000 and all(row.label in (None, row.expected) for row in rows)
    assert sum(row.label is None for row in rows) <= most_in_doubt
