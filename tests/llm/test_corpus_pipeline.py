"""End-to-end pipeline tests on a corpus with one synthetic defect per stage."""

import pytest

import corpus_pipeline
from taplake.llm.corpus import CORPUS_TABLES
from tests.llm.support import edge_case_texts, generate_text, table, write_corpus
from tests.support import assert_rows, data_files

FOOTER = "All rights are made up."
ITEM = generate_text(77, 40)
ARTICLE = f"{generate_text(78)}\n{generate_text(79)}"


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    texts = {
        n: f"{generate_text(n)} {'blorgwit' * (n % 4 == 0)}\n{FOOTER}"
        for n in range(40)
    }
    texts |= {
        50: texts[1].removesuffix(FOOTER),
        51: generate_text(51, 2_000),
        52: f"{generate_text(51, 2_000)} ka",
    }
    texts |= {
        60: f"{generate_text(60)} {ITEM}",
        61: f"{generate_text(61, 20)} Blorgwits",
    }
    texts |= dict.fromkeys(range(70, 85), f"{ARTICLE}\n{FOOTER}")
    rows = [
        (n, text, "north", f"site {n % 20}", len(text)) for n, text in texts.items()
    ] + edge_case_texts(9_000)
    labels = [(n, 1, int(n % 4 == 0)) for n in range(40)]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), labels=labels, benchmark=[(1, ITEM)]
    )
    table(spark, rows, CORPUS_TABLES["documents"]).write.parquet(
        f"{data_dir}/documents.parquet", "overwrite"
    )
    work_dir = str(tmp_path_factory.mktemp("stages"))
    corpus_pipeline.run(spark, data_dir, work_dir)
    return data_dir, work_dir


def test_each_stage_drops_expected_documents(spark, folders):
    data_dir, work_dir = folders
    before = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_per_stage = [
        [*range(0, 40, 4), 61],
        [],
        [50, 52, *range(71, 85), 901, 902, 904, None],
        [60],
    ]
    for (name, _), expected in zip(corpus_pipeline.STAGES, dropped_ids_per_stage):
        after = spark.read.parquet(f"{work_dir}/{name}")
        assert after.dtypes == before.dtypes
        assert_rows(
            before.select("doc_id").exceptAll(after.select("doc_id")), zip(expected)
        )
        before = after
    assert (
        before.filter(before.text.contains(FOOTER)).isEmpty()
        and before.filter("n_chars != length(text)").isEmpty()
    )
    first_chunks = spark.read.parquet(f"{work_dir}/packing").filter("start = 0")
    assert_rows(
        first_chunks.select("doc_id"), map(tuple, before.select("doc_id").collect())
    )


def test_keeps_one_copy_of_syndicated_article(spark, folders):
    decontaminated = spark.read.parquet(f"{folders[1]}/benchmark_decontamination")
    assert_rows(
        decontaminated.filter("doc_id between 70 and 84").select("doc_id", "text"),
        [(70, ARTICLE)],
    )


def test_rerun_skips_completed_stages(spark, folders):
    files = data_files(folders[1])
    assert not corpus_pipeline.run(spark, *folders).isEmpty()
    assert data_files(folders[1]) == files


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, benchmark=[(1, ITEM)])
    ).isEmpty()
