"""Tests for snapshot diff and merge, using a generic schema unrelated to breweries."""

import pytest

from taplake.operators import diff
from taplake.operators.snapshots import (
    Calendar,
    date_before,
    first_date,
    last_date,
    latest_rows,
    latest_rows_partitioned_by_key,
)
from tests.support import assert_rows, bag, day, make_df

SCHEMA = "shop int, sku string, name string, price double"
KEYS = ["shop", "sku"]
NAN = float("nan")


@pytest.fixture(scope="module")
def old(spark):
    return make_df(
        spark,
        [
            (1, "gone", "First", 1.0),
            (1, "same", None, NAN),
            (1, "zero", "Z", -0.0),
            (1, "nulled", "N", 2.0),
            (1, "named", None, None),
            (2, "same", "", 3.0),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def new(spark):
    return make_df(
        spark,
        [
            (2, "same", None, 3.0),
            (1, "named", "Now", None),
            (1, "nulled", "N", None),
            (1, "zero", "Z", 0.0),
            (1, "same", None, NAN),
            (2, "fresh", None, None),
        ],
        SCHEMA,
    )


UPDATED = [(1, "nulled", "N", None), (1, "named", "Now", None), (2, "same", None, 3.0)]
UNCHANGED = [(1, "same", None, "NaN"), (1, "zero", "Z", 0.0)]
INSERTED = (2, "fresh", None, None)
DELETED = (1, "gone", "First", 1.0)


def test_rows_match_by_key_and_not_by_position_or_name(old, new):
    assert_rows(diff.inserted_rows(old, new, KEYS), [INSERTED])
    assert_rows(diff.deleted_rows(old, new, KEYS), [DELETED])
    assert_rows(diff.updated_rows(old, new, KEYS), UPDATED)
    assert_rows(diff.surviving_rows(old, new, KEYS), UPDATED + UNCHANGED)


def test_diff_lists_each_change_once(old, new):
    changes = diff.snapshot_diff(old, new, KEYS)
    assert_rows(
        changes,
        [
            ("inserted", *INSERTED),
            ("deleted", *DELETED),
            *(("updated", *row) for row in UPDATED),
        ],
    )
    assert_rows(diff.change_summary(changes), [(1, 3, 1)])


def test_diff_of_identical_snapshots_is_empty(old):
    assert_rows(
        diff.change_summary(diff.snapshot_diff(old, old.repartition(3), KEYS)),
        [(0, 0, 0)],
    )


def test_changed_cells_separates_numeric_and_string_values(old, new):
    assert_rows(
        diff.changed_cells(old, new, KEYS),
        [
            (1, "nulled", "price", None, None, 2.0, None),
            (1, "named", "name", None, "Now", None, None),
            (2, "same", "name", "", None, None, None),
        ],
    )


def test_merge_soft_deletes_missing_rows_and_applies_null_updates(old, new):
    assert_rows(
        diff.merge_snapshot(old, new, KEYS),
        [
            (*INSERTED, "ok", "inserted"),
            (*DELETED, "deleted", "deleted"),
            *((*row, "updated", "updated") for row in UPDATED),
            *((*row, "ok", "unchanged") for row in UNCHANGED),
        ],
    )


def test_tombstones_are_carried_forward_until_key_is_reinserted(old, new):
    merged_df = diff.merge_snapshot(old, new, KEYS)
    assert_rows(
        diff.merge_snapshot(merged_df, new, KEYS).filter("sku = 'gone'"),
        [(*DELETED, "deleted", "unchanged")],
    )
    assert_rows(
        diff.merge_snapshot(merged_df, old, KEYS).filter("sku = 'gone'"),
        [(*DELETED, "ok", "inserted")],
    )


def test_latest_rows_returns_full_row_including_nulls(spark):
    df = make_df(
        spark,
        [("a", 1, "old"), ("a", 2, None), (None, 3, "x"), (None, 0, "y")],
        "k string, n int, v string",
    )
    assert_rows(latest_rows(df, ["k"], "n"), [("a", 2, None), (None, 3, "x")])


@pytest.mark.parametrize("hot_rows", [1, 50, 10_000])
def test_partitioned_latest_rows_is_independent_of_hot_key_threshold(spark, hot_rows):
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, -1, id % 40) as k", "id % 7 as step", "id as n"
    )
    assert bag(latest_rows_partitioned_by_key(df, "k", ["step"], "n", hot_rows)) == bag(
        latest_rows(df, ["k", "step"], "n")
    )


def test_previous_date_is_strictly_earlier(spark):
    df = make_df(spark, [(day(n),) for n in (5, 1, 3, 3)], "snapshot_date date")
    assert [date_before(df, day(n)) for n in (1, 2, 3, 4)] == [
        None,
        day(1),
        day(1),
        day(3),
    ]
    assert (first_date(df), last_date(df)) == (day(1), day(5))


def test_calendar_fill_handles_large_date_ranges(spark):
    calendar = Calendar.of(
        make_df(spark, [(day(2 * n),) for n in range(60_000)], "snapshot_date date")
    )
    values = {("a", day(4)): 1, ("a", day(90_000)): 2, (None, day(0)): 3}
    df = make_df(
        spark,
        [(*key_date, n) for key_date, n in values.items()],
        "k string, snapshot_date date, n int",
    )
    all_key_dates = [(key, day(2 * n)) for key in ("a", None) for n in range(60_000)]
    assert_rows(
        calendar.fill(df, ["k"]),
        [(*key_date, values.get(key_date)) for key_date in all_key_dates],
    )
