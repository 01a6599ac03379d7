"""Tests for filtering, sorted pagination and histograms."""

import pytest
from pyspark.sql import functions as F

from taplake.operators import profile
from tests.support import assert_rows, make_df

ROWS = [
    (1, "b", 2.0),
    (2, None, 4.0),
    (3, "a", None),
    (4, "b", float("nan")),
    (5, "", 3.0),
]


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(spark, ROWS, "key int, text string, number double")


def test_blank_conditions_are_skipped(rows):
    conditions = [F.col("key") > 1, " ", None, "text != 'a'"]
    assert_rows(
        profile.filter_project(rows, conditions, ["text", "key"]),
        [("b", 4, 2), ("", 5, 2)],
    )


@pytest.mark.parametrize("size", [4, profile.MAX_TOP_ROWS])
@pytest.mark.parametrize(
    ("ascending", "keys"), [(True, [3, 1, 4, 2]), (False, [4, 3, 5, 2])]
)
def test_pagination_sorts_nulls_last_in_both_directions(rows, size, ascending, keys):
    page_df = profile.sorted_page(
        rows, profile.sort_order("text", "key", ascending), 1, size
    )
    assert [row.key for row in page_df.collect()] == keys


def test_histogram_includes_upper_bound_and_empty_bins(rows):
    assert_rows(
        profile.histogram(rows, ["number"], bins=4).drop("field"),
        [
            (0, 2.0, 2.5, 1),
            (1, 2.5, 3.0, 0),
            (2, 3.0, 3.5, 1),
            (3, 3.5, 4.0, 1),
        ],
    )


def test_histogram_pads_constant_column_range_and_skips_all_null_column(spark):
    df = spark.range(3).selectExpr("7 as constant", "double(null) as unset")
    assert_rows(
        profile.histogram(df, df.columns, bins=2),
        [
            ("constant", 0, 6.5, 7.0, 0),
            ("constant", 1, 7.0, 7.5, 3),
        ],
    )
