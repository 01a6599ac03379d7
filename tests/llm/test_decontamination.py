"""Tests for benchmark decontamination against a brute-force edit distance reference."""

import random

import pytest

from taplake.llm import gram_filter
from taplake.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from taplake.llm.folding import Folded, normalize_words
from taplake.llm.gram_filter import PassageIndex
from taplake.llm.jobs import benchmark_contamination
from tests.llm.support import edge_case_texts, generate_text, read_stored_rows, table
from tests.support import assert_rows

BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 8)),
    (3, "ka lo"),
    (4, None),
    (5, ""),
    (None, generate_text(6, 30, "east")),
]


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def edited(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["a", "b", "é", ""])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    ("error_rate", "q", "hits_at_once"), [(0.1, 8, 10**6), (0.2, 3, 200), (0, 5, 10**6)]
)
def test_qgram_filter_and_alignment_have_no_false_negatives_or_positives(
    monkeypatch, error_rate, q, hits_at_once
):
    monkeypatch.setattr(gram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    passages = [
        "".join(rng.choices("abé", k=length)) for length in (12, 25, 40, 50)
    ] + ["ab" * 15]
    texts = [
        edited("b" * rng.randrange(9) + rng.choice(passages), rng.randrange(10), rng)
        for _ in range(120)
    ]
    texts += [passages[3][:25], passages[3][25:], ""]
    index = PassageIndex(passages, error_rate, q)
    normalized = Folded.of(texts, index.strip + 1)
    actual = {}
    for passage_ids, edits, starts, ends in index.occurrences(normalized.points):
        for pair, distance in zip(
            zip(normalized.text_at((starts + ends) // 2), passage_ids), edits
        ):
            actual[pair] = min(distance, actual.get(pair, distance))
    distances = {
        (row, n): min_edit_distance(passage, text)
        for row, text in enumerate(texts)
        for n, passage in enumerate(passages)
    }
    assert (
        actual
        == {
            pair: edits
            for pair, edits in distances.items()
            if edits <= index.budgets[pair[1]]
        }
        != {}
    )


def test_qgram_filter_yields_few_candidates_for_unrelated_text():
    index = PassageIndex(
        [
            passage
            for n in range(50)
            for passage in ContaminationConfig().passages(generate_text(n))
        ],
        0.1,
        8,
    )
    code_points = Folded.of([generate_text(1_000, 20_000)]).points
    assert (
        sum(len(bands) for bands, _ in index.candidate_bands(code_points))
        < len(code_points) / 1_000
    )


def test_normalizes_case_punctuation_and_character_width():
    assert normalize_words("  ÉCOLE,\n\tＡb-1!\x00\U0001f37a") == "école ab 1"


@pytest.mark.parametrize("passages_per_pass", [6, 1_000])
def test_drops_exact_partial_and_fuzzy_matches_and_keeps_clean_rows(
    spark, passages_per_pass
):
    item = BENCHMARK_ITEMS[0][1]
    config = ContaminationConfig(passages_per_pass=passages_per_pass)
    contaminated = [
        (1, f"\U0001f37a  Q: {item}!"),
        (2, item.upper().replace(" ", ",\n")),
        (3, f"{generate_text(30)} {item[50:175]}"),
        (4, "".join("#" if n % 30 == 9 else char for n, char in enumerate(item))),
        (5, f"{generate_text(50, 60_000)} {BENCHMARK_ITEMS[1][1]}"),
        (None, BENCHMARK_ITEMS[5][1]),
    ]
    clean = [*edge_case_texts(), (7, item[:50]), (8, "ka lo")]
    docs = table(spark, [*contaminated, contaminated[0], *clean])
    benchmark = table(spark, BENCHMARK_ITEMS * 2, "benchmark")

    matches = {
        row.doc_id: row for row in find_contamination(docs, benchmark, config).collect()
    }
    assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 2,
        None: None,
    }
    assert (
        matches[1][2:] == (len(config.passages(item)), 0, 6, 6 + len(item))
        and matches[4].edits > 0
    )
    decontaminated = drop_contaminated(docs, benchmark, config)
    assert decontaminated.columns == docs.columns
    assert_rows(decontaminated.select("doc_id", "text"), clean)


def test_empty_benchmark_yields_no_contamination(spark):
    docs = table(spark, [(1, generate_text(1))])
    benchmark = table(spark, [], "benchmark")
    assert (
        find_contamination(docs, benchmark).isEmpty()
        and drop_contaminated(docs, benchmark).count() == 1
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    docs = [
        (doc_id, normalize_words(text))
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    items = [
        (item_id, normalize_words(text))
        for item_id, text in read_stored_rows(
            sample_dir, "benchmark", "item_id", "text"
        )
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_rows(
        benchmark_contamination(spark, sample_dir).select("doc_id", "item_id"), expected
    )
