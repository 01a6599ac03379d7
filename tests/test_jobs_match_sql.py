"""Check each deterministic job against its DuckDB reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, discover_jobs, run_sql

JOBS = discover_jobs()


def test_only_estimates_samples_and_models_lack_reference_sql():
    assert sorted(job.__name__ for job, sql in JOBS.items() if sql is None) == [
        "approx_distinct_profile",
        "approx_frequent_values",
        "approx_ids_to_date",
        "approx_position_quantiles",
        "country_from_position",
        "delisting_risk",
        "scatter_sample",
        "type_suggestions",
        "virtual_regions",
    ]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs, run concurrently because each is mostly idle on tables this small."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            lambda job, data_dir: job(spark, data_dir).toArrow(),
            case["job"],
            request.getfixturevalue(case["tables"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("job", "sql"),
    [pytest.param(job, sql, id=job.__name__) for job, sql in JOBS.items() if sql],
)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_sql(request, results, tables, job, sql):
    assert_same_table(
        results[job, tables].result(), run_sql(sql, request.getfixturevalue(tables))
    )
