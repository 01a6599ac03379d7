"""Tests for language identification, evaluated on held-out texts."""

import zlib

import pytest

from taplake.llm.jobs import language_predictions
from taplake.llm.language import fit_dictionaries, identify_languages
from tests.llm.support import (
    SYLLABLES,
    edge_case_texts,
    generate_text,
    read_stored_rows,
    table,
    write_corpus,
)
from tests.support import assert_rows

TRAINING_ROWS = [
    (n, generate_text(n, 80, language), language)
    for n, language in enumerate(["north", *SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (None, None, "void"),
        (500, "12 34", "void"),
        (501, generate_text(501), None),
    ]
    return fit_dictionaries(table(spark, TRAINING_ROWS + invalid_rows, "documents"))


def test_fit_skips_languages_without_letters_and_lists_most_frequent_first(
    dictionaries,
):
    assert list(dictionaries) == ["north", "east", "south"]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    first, second = (
        fit_dictionaries(
            table(spark, rows, "documents"), excerpt_chars=20, max_excerpts=12
        )
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1])
    )
    assert first == second and {
        len(content.decode()) for content in first.values()
    } == {4 * 21 - 1}


def test_returns_prediction_for_every_edge_case_row(spark, dictionaries):
    rows = [row for row in edge_case_texts() if row[0] != -1] + [(1, "12 + ½ = ?")]
    actual = identify_languages(table(spark, rows), dictionaries).selectExpr(
        "doc_id", "language", "round(score)"
    )
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_rows(
        actual,
        [
            (doc_id, "north", 1.0) if has_letters else (doc_id, "und", 0.0)
            for doc_id, has_letters in letter_flags
        ],
    )


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    texts = [
        f"{generate_text(700, 2_000)} {generate_text(701, 9_000, 'east')}",
        generate_text(702, 15, "south").upper(),
        "ka",
        "中文的句子" * 9,
    ]
    actual = identify_languages(table(spark, enumerate(texts)), dictionaries)
    assert_rows(
        actual.select("doc_id", "language", "best_language", "rejected"),
        [
            (0, "east", "east", False),
            (1, "south", "south", False),
            (2, "und", "north", True),
            (3, "und", "north", True),
        ],
    )


@pytest.mark.parametrize(("names", "expected"), [([], "und"), (["north"], "north")])
def test_handles_zero_or_one_language(spark, dictionaries, names, expected):
    actual = identify_languages(
        table(spark, [(1, generate_text(800))]),
        {name: dictionaries[name] for name in names},
    )
    assert_rows(actual.select("language", "best_language"), [(expected, expected)])


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, generate_text(n), "hidden" if zlib.crc32(b"%d" % n) % 4 == 2 else "north")
        for n in range(40)
    ]
    actual = language_predictions(spark, write_corpus(tmp_path, documents=rows))
    expected = [(n, lang == "hidden", "north") for n, _, lang in rows]
    assert_rows(actual.select("doc_id", "held_out", "lang_pred"), expected)


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, sample_dir).where("held_out").toPandas()
    correct = predictions.lang_pred == predictions.doc_id.map(labels)
    assert (
        correct.mean() > 0.97
        and correct[~predictions.rejected].mean() >= correct.mean()
        and predictions.score.between(0, 1).all()
    )
