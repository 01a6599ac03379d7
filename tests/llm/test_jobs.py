"""End-to-end tests for the LLM jobs, against reference SQL where available and on empty tables."""

import inspect

import pytest

from taplake.llm import jobs, jobs_sql
from tests.llm.support import run_corpus_sql, write_corpus
from tests.support import assert_same_table

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(jobs_sql, name.upper())]
)
def test_job_matches_sql(spark, sample_dir, name):
    expected = run_corpus_sql(getattr(jobs_sql, name.upper()), sample_dir)
    assert_same_table(JOBS[name](spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert JOBS[name](spark, write_corpus(tmp_path)).collect() == []
