"""Tests for duplicate substring removal against a brute-force count of every window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from taplake.llm.jobs import repeated_passages
from taplake.llm.repeats import MinimizerBucketing, remove_duplicate_substrings
from taplake.llm.suffix_sort import build_suffix_array
from tests.llm.support import edge_case_texts, generate_text, read_stored_rows, table
from tests.support import assert_rows


def reference_remove_repeats(rows, window_size):
    """Yield each row's id, size in bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + window_size] = b"x" * window_size
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), tuple(
            run.span() for run in re.finditer(b"x+", removal_mask)
        ), remaining


def assert_matches_reference(spark, rows, window_size, **kwargs):
    actual = remove_duplicate_substrings(
        table(spark, rows), window_size, **kwargs
    ).collect()
    actual = Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in actual
    )
    assert actual == Counter(reference_remove_repeats(rows, window_size))


@pytest.mark.parametrize("depth", [1, 8, 9, 37, 1_000])
def test_suffixes_are_sorted_to_depth_and_equal_prefixes_share_a_rank(depth):
    text = bytes(random.Random(depth).choices(b"ab", [9, 1], k=300)) * 2 + b"\xff"
    suffixes, ranks = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))
    assert list(ranks[suffixes]) == [prefixes.index(prefix) for prefix in prefixes]


def test_duplicates_must_span_a_full_window_within_one_document(spark):
    passage = generate_text(1, 200)[:400]
    other = generate_text(2, 200)[:400]
    assert_matches_reference(
        spark,
        [
            *edge_case_texts(),
            (1, f"A{passage}B"),
            (2, f"C{passage}D"),
            (3, f"E{other[:399]}F"),
            (4, f"G{other[:399]}H"),
            (5, other[:200]),
            (6, other[200:]),
            (7, other),
            (8, "q" * 400),
            (9, "z" * 401),
            (10, "é" * 90_000),
            (11, f"{generate_text(3)}{generate_text(4, 9) * 12}{generate_text(5)}"),
            (12, generate_text(903, 60_000)[130_000:132_000]),
        ],
        400,
    )


@pytest.mark.parametrize("window", [1, 5, 12, 40])
def test_handles_short_periods_and_overlapping_duplicates(spark, window):
    rng = random.Random(window)

    def generate_periodic_text():
        return "".join(rng.choices("abcdé", k=rng.randint(1, 9))) * rng.randint(1, 9)

    assert_matches_reference(
        spark,
        [
            (n, "".join(generate_periodic_text() for _ in range(rng.randrange(5))))
            for n in range(150)
        ],
        window,
    )


def test_skewed_buckets_are_split_without_missing_duplicates(spark):
    rng = random.Random(7)
    shared_substring = generate_text(7)[:38]

    def generate_context():
        return "".join(rng.choices("abcdefgh", k=12))

    rows = [
        (n, f"{generate_context()}{shared_substring}{generate_context()}")
        for n in range(150)
    ] + [(n, generate_text(8)) for n in range(200, 260)]
    assert_matches_reference(
        spark, rows + [(300, generate_text(9))] * 50, 40, bucket_stretches=10
    )


def test_minimizer_segments_are_few_and_cover_each_window_once():
    data = np.frombuffer(generate_text(9, 50_000).encode(), np.uint8)
    _, starts, ends, *_ = map(
        np.concatenate,
        zip(*MinimizerBucketing(400).stretches(data, np.array([0, len(data)]))),
    )
    assert (
        list(starts) == [0, *(ends[:-1] - 399)]
        and ends[-1] == len(data)
        and len(starts) < len(data) / 120
    )


def test_sample_corpus_deduplication_matches_reference(spark, sample_dir):
    expected = reference_remove_repeats(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 400
    )
    assert_rows(
        repeated_passages(spark, sample_dir),
        [
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
            for doc_id, size, spans, remaining in expected
        ],
    )
