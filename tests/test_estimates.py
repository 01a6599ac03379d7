"""Check sketches and samples against exact results, within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from taplake.operators.profile import stratified_sample
from taplake.plans import estimates, explore
from taplake.plans.sql_parts import CLEAN_COUNTRY, HAS_VALID_COORDINATES
from taplake.schema import TEXT_FIELDS
from tests.support import bag, run_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, num_key_columns):
    rows = list(bag(table).elements())
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_counts_close(estimated, exact):
    """Assert that each key's first count matches exactly and its distinct counts are within tolerance."""
    assert estimated.keys() == exact.keys()
    for key, (count, *distinct_counts) in exact.items():
        assert estimated[key] == (
            count,
            *(
                pytest.approx(n, rel=0.05, abs=2 if count else 0)
                for n in distinct_counts
            ),
        )


def unpivot_fields_sql(fields):
    return f"landing_records unpivot include nulls (cell for field in ({', '.join(fields)}))"


def test_distinct_profile(spark, data_dir):
    sql = f"select snapshot_date, field, count(cell), count(distinct cell) from {unpivot_fields_sql(TEXT_FIELDS)} group by all"
    assert_counts_close(
        index_by_key(estimates.approx_distinct_profile(spark, data_dir), 2),
        index_by_key(run_sql(sql, data_dir), 2),
    )


def test_ids_to_date(spark, data_dir):
    sql = f"""
        select country, snapshot_date, count(*), count(distinct id),
               sum(count(distinct id) filter (is_new)) over (partition by country order by snapshot_date)::bigint
        from (select *, snapshot_date = min(snapshot_date) over (partition by country, id) as is_new
              from (select {CLEAN_COUNTRY} as country, snapshot_date, id from landing_records where id is not null))
        group by country, snapshot_date"""
    assert_counts_close(
        index_by_key(estimates.approx_ids_to_date(spark, data_dir), 2),
        index_by_key(run_sql(sql, data_dir), 2),
    )


def test_frequent_values(spark, data_dir):
    sql = f"""select field, cell, count(*), sum(count(*)) over (partition by field)::bigint
              from {unpivot_fields_sql(estimates.HIGH_CARDINALITY_FIELDS)} where cell is not null group by field, cell"""
    exact = index_by_key(run_sql(sql, data_dir), 2)
    estimated = index_by_key(estimates.approx_frequent_values(spark, data_dir), 2)
    assert {
        key for key, (count, total) in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for key, (estimate, non_null_count) in estimated.items():
        count, total = exact[key]
        assert (
            non_null_count == total
            and count >= 0.004 * total
            and abs(estimate - count) <= 0.001 * total
        )


def test_position_quantiles(spark, data_dir):
    sql = f"""select {CLEAN_COUNTRY}, field, list(cell order by cell) from {unpivot_fields_sql(["longitude", "latitude"])}
              where isfinite(cell) group by 1, 2"""
    exact = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    estimated = index_by_key(estimates.approx_position_quantiles(spark, data_dir), 3)
    assert len(estimated) == len(exact) * len(estimates.COORDINATE_PERCENTILES)
    for country, field, values in exact:
        quantiles = [
            estimated[country, field, percentile]
            for percentile in estimates.COORDINATE_PERCENTILES
        ]
        assert quantiles == sorted(quantiles)
        for percentile, (count, estimate) in zip(
            estimates.COORDINATE_PERCENTILES, quantiles
        ):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tol = count / 200 + 1
            assert (
                count == len(values)
                and min_rank <= max_rank
                and min_rank - tol <= count * percentile / 100 <= max_rank + tol
            )


def test_sample_is_uniform_and_weights_sum_to_stratum_size(spark, data_dir):
    sql = f"""select id, country, longitude, latitude, count(*) over w as size,
                     row_number() over (w order by latitude, id) as by_latitude,
                     row_number() over (w order by id) as by_id
              from bronze_breweries where status <> 'deleted' and {HAS_VALID_COORDINATES} window w as (partition by country)"""
    eligible = {row["id"]: row for row in run_sql(sql, data_dir).to_pylist()}
    sampled = index_by_key(explore.scatter_sample(spark, data_dir), 1)
    rows = [eligible[key] for (key,) in sampled]
    expected_sizes = {row["country"]: min(row["size"], 25) for row in eligible.values()}
    assert Counter(row["country"] for row in rows) == expected_sizes
    for row in rows:
        assert sampled[row["id"],] == (
            row["country"],
            row["longitude"],
            row["latitude"],
            max(1, row["size"] / 25),
        )
    for rank_column in ("by_latitude", "by_id"):
        centred_ranks = [
            (row[rank_column] - 0.5) / row["size"] - 0.5
            for row in rows
            if row["size"] > 25
        ]
        assert abs(sum(centred_ranks)) <= 1.5 * math.sqrt(len(centred_ranks))


def test_sample_is_independent_of_row_order(spark):
    df = spark.range(500).selectExpr("id", "nullif(id % 3, 0) as stratum")
    first, second = (
        stratified_sample(input_df, ["stratum"], "id", 5)
        for input_df in (df, df.repartition(7))
    )
    assert bag(first) == bag(second)
