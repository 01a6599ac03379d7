"""Tests for jobs that write to the lake: stored output, idempotent reruns and failure recovery."""

import gzip
import json
from functools import partial
from pathlib import Path

import pytest

from taplake.plans import bronze as bronze_jobs
from taplake.plans import (
    daily,
    estimates,
    gold,
    incidents,
    landing,
    quality,
    restatement,
    silver,
)
from taplake.plans.bronze_sql import BRONZE_BACKFILL
from taplake.plans.daily import RunOptions
from taplake.plans.drills import INJECTED_FAILURE_MESSAGE, FaultInjectingLake
from taplake.plans.stages import Stage, StageFailed, run_stages
from taplake.schema import BREWERY_TYPES
from tests.support import (
    assert_rows,
    assert_same_table,
    bag,
    baseline,
    bronze,
    data_files,
    day,
    make_df,
    landed,
    make_timestamp,
    make_valid_records,
    pull,
    record,
    make_request_logs,
    run_sql,
    write_tables,
)


def run(lake, day_num, pulls, baseline_rows=(), **options):
    logs = [
        make_df(lake.spark, rows, table)
        for table, rows in make_request_logs(*pulls).items()
    ]
    baseline_df = make_df(lake.spark, baseline_rows, "baseline_records")
    return daily.run_day(
        lake, day(day_num), lambda: logs, baseline_df, RunOptions(**options)
    )


def test_daily_run_populates_all_layers_and_is_idempotent(lake):
    records = make_valid_records()
    baseline_rows = baseline(
        [records[0], records[1] | {"country": " Aland"}, record("closed down")]
    ) + baseline([record("x")], 3)
    pulls = [
        pull(1, records),
        pull(2, records, feed_id=2),
        pull(3, records[:5], feed_id=3),
    ]

    assert_rows(
        run(lake, 1, pulls, baseline_rows).drop("failed_page", "http_status"),
        [
            (1, "loaded", None, 11, 1, 1, 13, 14),
            (2, "loaded", None, 13, 0, 0, 13, 13),
            (3, "blocked", "type_mismatch", 0, 0, 0, 0, 0),
        ],
    )
    changed_df = (
        lake["bronze"]
        .read_latest()
        .filter("status != 'ok'")
        .select("id", "country", "status")
    )
    assert_rows(
        changed_df, [("b1", "Aland", "updated"), ("closed down", "Aland", "deleted")]
    )
    assert lake["verdicts"].read_latest().filter(
        "feed_id = 3"
    ).first().failed_rules == {"type_domain": 8}
    assert_rows(
        lake["gold"].read_latest(),
        [("Aland", label, 3 if label == "micro" else 2) for label in BREWERY_TYPES],
    )

    files = data_files(lake.root)
    run(lake, 1, pulls, baseline_rows)
    assert data_files(lake.root) == files

    run(
        lake,
        1,
        pulls,
        baseline_rows,
        redo=True,
        include_deleted=False,
        every_type_required=False,
    )
    assert_rows(lake["gold"].read_latest().groupBy().sum(), [(13 + 13 + 5,)])


def test_blocked_feed_retains_last_valid_bronze(lake):
    records = [row | {"country": " Aland"} for row in make_valid_records(15)]
    snapshots = [records, records[:14], [*records, records[0]], records]
    for day_num, elements in enumerate(snapshots, 1):
        run(
            lake,
            day_num,
            [pull(day_num, elements, on=day_num)],
            rolling=True,
            publish=False,
        )
    assert_rows(
        lake["run_log"]
        .read_all()
        .drop("feed_id", "cause", "failed_page", "http_status"),
        [
            ("loaded", 15, 0, 0, 15, 15, day(1)),
            ("loaded", 0, 0, 1, 14, 15, day(2)),
            ("blocked", 0, 0, 0, 14, 15, day(3)),
            ("loaded", 1, 0, 0, 15, 15, day(4)),
        ],
    )


def test_reprocessing_rolling_day_invalidates_next_day(lake):
    def load_day(day_num, count, **options):
        pulls = [pull(day_num, make_valid_records(count), on=day_num)]
        return run(lake, day_num, pulls, rolling=True, publish=False, **options).select(
            "deleted", "bronze_rows"
        )

    load_day(1, 13)
    assert_rows(load_day(2, 13), [(0, 13)])
    load_day(1, 15, redo=True)
    assert_rows(load_day(2, 13), [(2, 15)])


def test_rolling_bronze_counts_raw_value_updates_and_is_idempotent(
    spark, tmp_path, lake
):
    daily_extras = [
        [record("edited", name="One"), record("spaced", country=" Aland")],
        [
            record("edited", name="Two"),
            record("spaced"),
            record("back", name="Changed"),
        ],
        [record("edited", name=None)],
    ]
    pulls = [
        pull(day_num, make_valid_records() + extras, on=day_num)
        for day_num, extras in enumerate(daily_extras, 1)
    ]
    baseline_rows = baseline(
        [record("edited"), record("back"), record("gone", name="Last")]
    ) + baseline([record("idle")], 2)
    data_dir = write_tables(
        tmp_path / "in", baseline_records=baseline_rows, **make_request_logs(*pulls)
    )
    bronze_df = daily.rolling_bronze(spark, data_dir, lake.root).filter(
        "length(id) > 3"
    )
    assert_rows(
        bronze_df.select("id", "name", "country", "status", "updated_count"),
        [
            ("edited", "Two", "Aland", "updated", 2),
            ("spaced", "Brewery spaced", "Aland", "updated", 1),
            ("back", "Changed", "Aland", "ok", 0),
            ("gone", "Last", "Aland", "deleted", 0),
            ("idle", "Brewery idle", "Aland", "ok", 0),
        ],
    )
    files = data_files(lake.root)
    daily.rolling_bronze(spark, data_dir, lake.root)
    assert data_files(lake.root) == files


def test_numeric_literals_land_verbatim_and_fail_string_validation(
    spark, tmp_path, lake
):
    numbers = [
        "12345678.9",
        "0.0001",
        "12345678901234567890.5",
        "1e400",
        "-0",
        "1.50E+2",
    ]
    records = [
        row | {"name": f"@{number}@"}
        for row, number in zip(make_valid_records(), numbers)
    ]
    extract, (page,) = pull(1, records + make_valid_records()[len(numbers) :])
    page |= {"body": page["body"].replace('"@', "").replace('@"', "")}
    data_dir = write_tables(tmp_path / "in", api_extracts=[extract], api_pages=[page])

    names_df = (
        landing.api_to_landing(spark, data_dir, lake.root)
        .filter(f"ordinal <= {len(numbers)}")
        .select("name")
    )
    assert_rows(names_df, zip(numbers))
    stored_json = "".join(path.read_text() for path in data_files(lake["landing"].path))
    assert all(f'"name":{number},' in stored_json for number in numbers)
    assert_rows(
        daily.daily_run_series(spark, data_dir, lake.root).select("outcome"),
        [("blocked",)],
    )
    assert lake["verdicts"].read_latest().first().failed_rules == {
        "string_fields": len(numbers)
    }


def test_each_layer_serves_last_complete_snapshot_after_failure(spark, tmp_path, lake):
    snapshots = [[record(f"b{n}") for n in range(count)] for count in (1, 2, 3)]
    data_dir = write_tables(tmp_path / "in", landing_records=landed(*snapshots))
    assert_rows(
        incidents.stage_failure_notices(
            spark, data_dir, lake.root, ["gold", "silver", "bronze"]
        ),
        [
            (day(1), "bronze", "done", day(1), 1, None),
            (day(1), "silver", "done", day(1), 1, None),
            (day(1), "gold", "failed", None, 0, "Error: Failed to create gold table"),
            (day(2), "bronze", "done", day(2), 2, None),
            (
                day(2),
                "silver",
                "failed",
                day(1),
                1,
                "Error: Failed to create silver tables",
            ),
            (day(2), "gold", "skipped", None, 0, None),
            (
                day(3),
                "bronze",
                "failed",
                day(2),
                2,
                "Error: Failed to create bronze tables",
            ),
            (day(3), "silver", "skipped", day(1), 1, None),
            (day(3), "gold", "skipped", None, 0, None),
        ],
    )
    assert lake["change_notices"].versions() == [day(1), day(2)]
    assert [
        INJECTED_FAILURE_MESSAGE in row.message
        for row in lake["stopped_runs"].read_all().collect()
    ] == [True] * 3


def test_restatement_propagates_late_rows_and_preserves_earlier_partitions(
    spark, tmp_path, lake
):
    late_records = [record("a", name="Late"), record("new", name="Late")]
    rows = landed(
        [record("a"), record("b")],
        [record("b"), *late_records],
        [record("a"), record("b")],
        [record("b")],
    )
    rows = [
        row | {"landed_at": make_timestamp(9)} if row["name"] == "Late" else row
        for row in rows
    ]
    on_time_df = make_df(
        spark, [row for row in rows if row["name"] != "Late"], "landing_records"
    )
    restatement.store_daily_bronze(
        lake, on_time_df, [day(day_num) for day_num in (1, 2, 3, 4)]
    )
    day1_files = data_files(lake["bronze"].folder(day(1)))
    data_dir = write_tables(tmp_path / "in", landing_records=rows)

    assert_rows(
        restatement.bronze_restatement(spark, data_dir, lake.root),
        [
            (day(2), "a", "deleted", "updated", True),
            (day(2), "new", None, "ok", True),
            (day(3), "a", "ok", "updated", False),
            (day(3), "new", None, "deleted", True),
            (day(4), "new", None, "deleted", True),
        ],
    )
    assert_rows(
        lake["change_notices"].read_all(),
        [
            (2, 0, 0, day(1)),
            (1, 1, 0, day(2)),
            (0, 1, 1, day(3)),
            (0, 0, 1, day(4)),
        ],
    )
    assert data_files(lake["bronze"].folder(day(1))) == day1_files
    files = data_files(lake.root)
    assert (
        restatement.bronze_restatement(spark, data_dir, lake.root).isEmpty()
        and data_files(lake.root) == files
    )


def test_run_without_valid_feeds_stops_before_bronze_and_refetches_on_retry(lake):
    with pytest.raises(StageFailed, match="stage validation.*type_mismatch"):
        run(lake, 1, [pull(1, make_valid_records(5))], stop_if_nothing_passed=True)
    assert (
        lake["landing"].versions(),
        lake["bronze"].versions(),
        lake["gold"].versions(),
    ) == ([day(1)], [], [])
    retry_df = run(
        lake,
        1,
        [pull(2, make_valid_records())],
        stop_if_nothing_passed=True,
        publish=False,
    )
    assert_rows(retry_df.select("outcome", "inserted"), [("loaded", 13)])


def test_landing_preserves_raw_elements_and_overwrites_only_target_partition(
    spark, lake
):
    elements = [
        {"name": None, "extra": {"b": 1, "a": [True]}, "id": 7},
        "withheld",
        None,
    ]

    def land_pulls(day_nums, *pulls):
        logs = [
            make_df(spark, rows, table)
            for table, rows in make_request_logs(*pulls).items()
        ]
        landing.land_extracts(lake, *logs, [day(day_num) for day_num in day_nums])

    land_pulls(
        [1, 2],
        pull(1, [record("old")]),
        pull(2, elements),
        pull(3, elements, total=60),
        pull(4, elements, on=2),
    )
    day1_files = data_files(lake["landing"].folder(day(1)))
    stored_rows = [
        json.loads(line)
        for path in day1_files
        for line in path.read_text().splitlines()
    ]
    assert json.dumps([row["record"] for row in stored_rows]) == json.dumps(elements)
    assert_rows(
        lake["pulls"].read(day(1)),
        [
            (1, 1, 1, None, False, None),
            (1, 2, 3, None, True, None),
            (1, 3, 60, 2, False, None),
        ],
    )

    land_pulls([2], pull(5, elements, on=2, total=60))
    assert data_files(lake["landing"].folder(day(1))) == day1_files
    assert lake["landing"].read(day(2)).isEmpty()


def test_failed_run_preserves_previous_gold_and_resumes_from_silver(spark, lake):
    landing_df = make_df(
        spark, landed([record("a")], [record("a"), record("b")]), "landing_records"
    )
    baseline_df = make_df(spark, [], "baseline_records")
    daily.run_landed_day(lake, day(1), landing_df, baseline_df)

    with pytest.raises(StageFailed) as exc_info:
        daily.run_landed_day(
            FaultInjectingLake(spark, lake.root, ["address_dim"]),
            day(2),
            landing_df,
            baseline_df,
        )
    assert (
        exc_info.value.stage
        == lake["stopped_runs"].read(day(2)).first().stage
        == "silver"
    )
    assert (lake["fact"].latest(), lake["address_dim"].latest()) == (day(2), day(1))
    assert_rows(lake["gold"].read_latest(), [("Aland", "micro", 1)])

    assert daily.run_landed_day(lake, day(2), landing_df, baseline_df) == [
        "silver",
        "gold",
    ]
    assert_rows(lake["gold"].read_latest(), [("Aland", "micro", 2)])


def test_rerunning_upstream_stage_invalidates_downstream_stage(spark, lake):
    stages = [
        Stage(name, [name], partial(lake[name].write, spark.range(1), day(1)))
        for name in ("bronze", "gold")
    ]
    assert run_stages(lake, day(1), stages) == ["bronze", "gold"]
    run_stages(lake, day(1), stages[:1], redo=True)
    assert run_stages(lake, day(1), stages) == ["gold"]
    assert run_stages(lake, day(1), stages) == []


def test_merge_reports_change_counts_and_dropped_rows(spark, lake):
    baseline_df = make_df(
        spark,
        baseline([record("a"), record("a", name=None), record("z")]),
        "baseline_records",
    )
    landing_df = make_df(
        spark,
        landed([record("a"), record(None), record("b")], [record("later")]),
        "landing_records",
    )
    bronze_jobs.merge_with_baseline(lake, baseline_df, landing_df, day(1))
    assert_rows(lake["change_notices"].read(day(1)), [(1, 1, 1)])
    assert_rows(
        lake["dropped_rows"].read(day(1)),
        [
            ("baseline", 10_000, "a", "repeated_id"),
            ("landing", 10_001, None, "null_id"),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        bronze_jobs.bronze_upsert,
        bronze_jobs.bronze_backfill,
        gold.gold_incremental_refresh,
    ],
)
def test_incremental_jobs_are_idempotent(spark, odd_dir, lake, job):
    first_result = bag(job(spark, odd_dir, lake.root))
    files = data_files(lake.root)
    assert bag(job(spark, odd_dir, lake.root)) == first_result
    assert data_files(lake.root) == files


@pytest.mark.parametrize("days_per_run", [1, 3, 100])
def test_backfill_is_independent_of_batch_size(spark, odd_dir, days_per_run):
    result_df = bronze_jobs.bronze_backfill(spark, odd_dir, days_per_run=days_per_run)
    assert_same_table(result_df.toArrow(), run_sql(BRONZE_BACKFILL, odd_dir))


def test_backfill_rejects_range_that_skips_landed_date(spark, lake):
    landing_df = make_df(spark, landed([record("a")], [record("b")]), "landing_records")
    with pytest.raises(ValueError, match=str(day(1))):
        bronze_jobs.backfill(
            lake, make_df(spark, [], "baseline_records"), landing_df, day(2), day(2)
        )


def test_silver_is_fully_overwritten_and_includes_unused_types(spark, lake):
    for country in ("Aland", "Borland"):
        silver.write_silver(
            lake,
            make_df(
                spark, bronze([record(country, country=country)]), "bronze_breweries"
            ),
            day(1),
        )
    assert [
        path.name for path in Path(lake["fact"].folder(day(1))).glob("country=*")
    ] == ["country=Borland"]
    assert_rows(lake["type_dim"].read(day(1)), enumerate(BREWERY_TYPES))
    assert_rows(
        silver.read_silver(lake, day(1)).select("id", "type_id", "brewery_type"),
        [("Borland", 3, "micro")],
    )


def test_region_scan_prunes_other_country_partitions(spark, tmp_path, lake):
    fact_rows = [("a", "A", "Aland", 3, "ok"), ("b", "B", "Borland", 3, "ok")]
    regions = [("Aland", "Middle"), ("Borland", "East")]
    data_dir = write_tables(
        tmp_path / "in", silver_fact=fact_rows, country_regions=regions
    )
    region_df = silver.fact_country_scan(spark, data_dir, lake.root)
    for path in data_files(lake.path("silver/fact_by_country/country=Borland")):
        path.write_text("made-up damage that fails any read of this file")
    assert_rows(region_df, fact_rows[:1])


def test_reload_day_adds_late_rows_and_writes_explicit_nulls(spark, tmp_path, lake):
    rows = landed([record("a"), record("late")], [record("a"), record("late")])
    rows = [
        row | {"landed_at": make_timestamp(9)} if row["id"] == "late" else row
        for row in rows
    ]
    data_dir = write_tables(tmp_path / "in", landing_records=rows)
    table_path = lake.path("landing/typed_records")
    landing.landing_day_replace(spark, data_dir, lake.root, reruns=0)
    day1_files = data_files(f"{table_path}/snapshot_date={day(1)}")

    landing.reload_day(make_df(spark, rows, "landing_records"), table_path, day(2))
    assert data_files(f"{table_path}/snapshot_date={day(1)}") == day1_files
    texts = [gzip.decompress(path.read_bytes()) for path in data_files(table_path)]
    stored_rows = [json.loads(line) for text in texts for line in text.splitlines()]
    assert sorted((row["id"], row["phone"]) for row in stored_rows) == [
        ("a", None),
        ("a", None),
        ("late", None),
    ]


def test_loaded_and_reloaded_partitions_are_compressed(spark, tmp_path, lake):
    records = make_valid_records(500)
    data_dir = write_tables(tmp_path / "in", landing_records=landed(records, records))
    assert_rows(
        landing.landing_day_replace(spark, data_dir, lake.root).select("records"),
        [(500,), (500,)],
    )
    assert (
        sum(path.stat().st_size for path in data_files(lake.root))
        < len(json.dumps(2 * records)) / 4
    )


def test_every_row_is_either_accepted_or_quarantined_unchanged(spark, odd_dir, lake):
    for _ in range(2):
        quality.record_quarantine(spark, odd_dir, lake.root)
    landing_df = spark.read.parquet(f"{odd_dir}/landing_records.parquet")
    accepted_df, quarantined_df = (
        spark.read.parquet(lake.path(f"landing/{name}"))
        for name in ("accepted", "quarantined")
    )
    assert bag(accepted_df.select(landing_df.columns)) + bag(
        quarantined_df.select(landing_df.columns)
    ) == bag(landing_df)
    assert set(bag(accepted_df.select("snapshot_date", "id")).values()) == {1}


def test_gold_refresh_removes_empty_groups(spark, lake):
    bronze_df = make_df(
        spark,
        bronze([record("a", brewery_type="planning"), record("b")]),
        "bronze_breweries",
    )
    gold.refresh_gold(
        lake,
        bronze_df,
        make_df(spark, landed([record("a")]), "landing_records"),
        day(1),
    )
    assert_rows(lake["gold"].read_latest(), [("Aland", "micro", 2)])


def test_gold_refresh_does_not_double_count_across_days(spark, lake):
    bronze_df = make_df(spark, bronze([record("a")]), "bronze_breweries")
    snapshots = [[record("a", brewery_type="bar"), record("new")]] * 2 + [
        [record("a"), record("new", country="Borland")]
    ]
    landing_df = make_df(spark, landed(*snapshots), "landing_records")
    for day_num in (1, 2, 3):
        gold.refresh_gold(lake, bronze_df, landing_df, day(day_num))
    assert_rows(lake["gold"].read(day(2)), [("Aland", "bar", 1), ("Aland", "micro", 1)])
    assert_rows(
        lake["gold"].read(day(3)), [("Aland", "micro", 1), ("Borland", "micro", 1)]
    )


def test_rerun_after_midnight_overwrites_silver_and_gold(
    spark, tmp_path, lake, monkeypatch
):
    tables = {
        "bronze_breweries": bronze([record("a")]),
        "silver_fact": [("a", "A", "Aland", 3, "ok")],
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    for now in (make_timestamp(1), make_timestamp(2)):
        monkeypatch.setattr("time.time", now.timestamp)
        silver.bronze_to_silver(spark, data_dir, lake.root)
        gold.silver_to_gold(spark, data_dir, lake.root)
    assert [
        spark.read.parquet(lake[name].path).count()
        for name in ("fact", "address_dim", "gold")
    ] == [1, 1, 1]


def test_sketches_update_incrementally_without_historical_rows(spark, lake):
    rows = landed([record("a"), record("")], [record("a"), record("b"), record("b")])
    for day_num in (1, 2):
        day_rows = [row for row in rows if row["snapshot_date"] == day(day_num)]
        estimates.store_id_sketches(lake, make_df(spark, day_rows, "landing_records"))
    assert_rows(
        estimates.ids_to_date(lake),
        [("Aland", day(1), 2, 2, 2), ("Aland", day(2), 3, 2, 3)],
    )
