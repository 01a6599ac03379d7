"""Tests for the toxicity classifier, evaluated on held-out texts. The insults are invented words."""

import random
import zlib

import numpy as np
import pytest

from taplake.llm import toxicity
from taplake.llm.jobs import toxicity_scores
from taplake.llm.subword_model import hash_subwords, train
from taplake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    edge_case_texts,
    generate_text,
    read_stored_rows,
    table,
    write_corpus,
)
from tests.support import assert_rows, bag

INSULTS = ["blorgwit", "snarfhead", "quagbrain"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_docs(count):
    rng = random.Random(0)
    return [
        (n, f"{generate_text(n)} {rng.choice(INSULTS) * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_docs(200)
    labels = [(key, label) for key, _, label in rows] * 2 + [
        (None, 1),
        (900, None),
        (901, 7),
        (555, 1),
        (0, 0),
    ]
    return fit_toxicity(
        table(spark, [*rows, *edge_case_texts()]), table(spark, labels, LABEL_SCHEMA)
    )


def test_detects_unseen_misspellings_from_shared_ngrams(model):
    suffixes = ["BLORGWITS!", "snarfhed", "qu4gbrain", "gardening", ""]
    scores = model.probabilities(
        [f"{generate_text(999, 30)} {suffix}" for suffix in suffixes]
    )
    assert list(scores >= 0.5) == [True, True, True, False, False]


def test_each_ngram_in_long_text_is_counted_once():
    texts = ["a", "", generate_text(1, 60_000), "ab, c"]
    counts = np.bincount(
        np.concatenate([text_indices for text_indices, _ in hash_subwords(texts)])
    )
    tokenized = [text.replace(",", "").split() for text in texts]
    assert list(counts) == [
        sum(max(0, len(word) + 3 - n) for word in words for n in (3, 4, 5))
        for words in tokenized
    ]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    toxic_rows = [
        (None, "blorgwit"),
        (904, f"{generate_text(5, 30_000)} {'snarfhead ' * 1_000}"),
    ]
    docs = table(spark, [*edge_case_texts(), *toxic_rows])
    predictions = (
        score_toxicity(docs, model)
        .where("score between 0 and 1")
        .selectExpr("doc_id", "score >= 0.5")
    )
    assert_rows(
        predictions,
        [(key, False) for key, _ in edge_case_texts()]
        + [(key, True) for key, _ in toxic_rows],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), edge_case_texts())


@pytest.mark.parametrize("texts", [[], [""], [generate_text(n) for n in range(9)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(texts):
    assert (
        train(texts, [0] * len(texts))
        .probabilities(["", "blorgwit", generate_text(1)])
        .max()
        < 0.5
    )


def test_training_sample_respects_per_class_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, labels, _: list(zip(map(len, texts), labels))
    )
    rows = [(n, "x" * (99 if n % 2 else 9), n % 2) for n in range(200)]
    labels = table(spark, [(key, label) for key, _, label in rows], LABEL_SCHEMA)
    sample = fit_toxicity(
        table(spark, rows), labels, examples_per_class=30, bytes_per_class=1_000
    )
    assert sorted(sample) == [(9, 0)] * 30 + [(99, 1)] * 10


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(flip):
        rows = generate_labelled_docs(60)
        labels = [
            (n, 1, label ^ (flip and zlib.crc32(b"%d" % n) % 5 == 0))
            for n, _, label in rows
        ]
        data_dir = write_corpus(
            tmp_path / str(flip), documents=[row[:2] for row in rows], labels=labels
        )
        return bag(toxicity_scores(spark, data_dir))

    assert compute_scores(flip=False) == compute_scores(flip=True)


def test_held_out_accuracy(spark, large_sample_dir):
    results = toxicity_scores(spark, large_sample_dir).where("held_out").toPandas()
    labels = results.doc_id.map(
        dict(read_stored_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    )
    assert (
        results.predicted[labels == 1].mean() > 0.88
        and results.predicted[labels == 0].mean() < 0.01
    )
