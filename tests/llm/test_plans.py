"""Tests for the physical plans with automatic broadcast joins disabled."""

import re

import pytest

import corpus_pipeline
from taplake.llm import jobs
from taplake.llm.corpus import read_corpus_table
from taplake.session import session_settings
from tests.llm.support import edge_case_texts, generate_text, write_corpus
from tests.support import executed_plan, capture_executed_plans


@pytest.fixture
def data_dir(spark, tmp_path):
    documents = [
        (n, f"{generate_text(n)}\nFooter", None, str(n)) for n in range(12)
    ] + edge_case_texts(100)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield write_corpus(
            tmp_path, documents=documents, benchmark=[(1, generate_text(1))]
        )


@pytest.mark.parametrize("job", [jobs.secret_report, jobs.boilerplate_removal])
def test_secret_and_boilerplate_jobs_run_entirely_in_jvm(spark, data_dir, job):
    plans = capture_executed_plans(spark, lambda: job(spark, data_dir).collect())
    assert plans and not re.findall(
        r"Python|Pandas|Arrow|RDD\b|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.without_toxic_documents, corpus_pipeline.without_benchmark_quotes],
)
def test_per_document_filters_do_not_shuffle(spark, data_dir, stage):
    assert "Exchange" not in executed_plan(
        stage(spark, read_corpus_table(spark, data_dir, "documents"), data_dir)
    )


def test_near_deduplication_shuffles_texts_and_retained_keys_once_each(spark, data_dir):
    deduplicated = corpus_pipeline.without_near_duplicates(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?key#", executed_plan(deduplicated)
            )
        )
        == 2
    )
