"""Tests for merging a daily snapshot with the baseline without shuffling full records."""

from taplake.functions.records import clean_country
from taplake.operators.diff import merge_snapshot
from taplake.plans import bronze
from taplake.plans.listings import build_snapshot
from tests.support import bag, baseline, day, make_df, landed, record


def test_only_duplicate_ids_are_merged_as_full_records(spark, lake, monkeypatch):
    old_records = [record(f"b{n}") for n in range(60)] + [
        record("b0", name="Twice"),
        record("b21"),
        record(None),
    ]
    new_records = [
        record(f"b{n}", country=" Aland" if n % 2 else "Aland") for n in range(20, 80)
    ]
    old_df = make_df(spark, baseline(old_records), "baseline_records")
    new_df = make_df(
        spark, landed([*new_records, record("b23"), record(None)]), "landing_records"
    )
    full_merge_ids = set()

    def merge_spy(target_df, source_df, keys, **options):
        if "name" in source_df.columns:
            full_merge_ids.update(
                key for (key,) in target_df.union(source_df).select("id").collect()
            )
        return merge_snapshot(target_df, source_df, keys, **options)

    monkeypatch.setattr(bronze, "merge_snapshot", merge_spy)
    bronze.merge_with_baseline(lake, old_df, new_df, day(1))
    expected = merge_snapshot(
        build_snapshot(old_df), build_snapshot(new_df), ["id"]
    ).withColumn("country", clean_country())
    assert bag(lake["bronze"].read(day(1)).select(expected.columns)) == bag(expected)
    assert full_merge_ids == {"b0", "b21", "b23"}
