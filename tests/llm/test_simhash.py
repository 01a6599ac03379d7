"""Tests for SimHash grouping and Hamming distance search, compared with a brute-force reference."""

import itertools
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from taplake.llm import hamming
from taplake.llm.jobs import simhash_groups
from taplake.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from tests.llm.support import edge_case_texts, generate_text, read_stored_rows, table
from tests.support import assert_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def pairs_within_hamming_distance(values, distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def expected_groups(rows):
    fingerprints = [(key, reference_simhash(text)) for key, text in rows]
    values = [value for _, value in fingerprints]
    groups = components(values, pairs_within_hamming_distance(values, 4))
    return [
        (
            key,
            simhash,
            min(
                (
                    other_key
                    for other_key, value in fingerprints
                    if value in groups[simhash] and other_key is not None
                ),
                default=None,
            ),
        )
        for key, simhash in fingerprints
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b\r",
        "One",
        "É a\xa0b\x1cc D",
        "a b c d e",
        "A  b\tc\nd " * 9,
        generate_text(1),
    ],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"),
    [
        (4, None, 10_000),
        (4, 3, 150),
        (3, 2, 400),
        (0, 1, 99),
    ],
)
def test_connected_components_match_brute_force(spark, distance, partitions, tile_rows):
    rng = random.Random(distance)

    def flip_bits(value, num_flips, num_bits=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(num_bits), num_flips))

    centres = [rng.getrandbits(64) for _ in range(200)]
    values = {
        flip_bits(centre, rng.randrange(6)) for centre in centres for _ in range(3)
    }
    values = [
        value - 2**63
        for value in values
        | {flip_bits(centres[0], rng.randrange(7), 24) for _ in range(400)}
    ]
    fingerprints = table(spark, zip(values), "fingerprint bigint")
    edges = hamming.find_spanning_edges(
        fingerprints, distance, partitions, tile_rows
    ).collect()
    assert components(values, edges) == components(
        values, pairs_within_hamming_distance(values, distance)
    )


def test_dense_cluster_is_connected_with_linear_edge_count(spark):
    values = [
        sum(1 << bit for bit in bits) for bits in itertools.combinations(range(60), 2)
    ]
    edges = hamming.find_spanning_edges(
        table(spark, zip(values), "fingerprint bigint"), 4
    ).collect()
    assert len(components(values, edges)[values[0]]) == len(values) and len(
        edges
    ) < 5 * len(values)


def test_thresholds_minimize_cost_subject_to_pigeonhole_bound():
    costs = [
        np.pad(
            np.random.default_rng(seed).random((50, 5)).cumsum(axis=1), ((0, 0), (1, 0))
        )
        for seed in range(3)
    ]
    feasible = [
        choice
        for choice in itertools.product(range(-1, 5), repeat=3)
        if sum(choice) == 4 - 3 + 1
    ]
    for row, actual in enumerate(hamming.allocate_thresholds(costs)):
        assert tuple(actual) == min(
            feasible,
            key=lambda choice: sum(cost[row, t + 1] for cost, t in zip(costs, choice)),
        )


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = random.Random(3)
    correlated_bits = range(0, 48, 3)
    mask = sum(1 << bit for bit in correlated_bits)
    values = [rng.getrandbits(63) & ~mask | rng.choice([0, mask]) for _ in range(3_000)]
    partitions = hamming.fit_partitions(
        table(spark, zip(values), "fingerprint bigint").select("fingerprint"), 4, 4, 500
    )
    assert set(partitions[0].bits) == set(correlated_bits)
    thresholds = hamming.allocate_thresholds(
        [partition.costs(np.array(values, np.uint64)) for partition in partitions]
    )
    assert set(thresholds[:, 0]) == {-1} and set(thresholds.sum(axis=1)) == {1}


def test_partition_count_decreases_with_table_size():
    assert [
        hamming.optimal_partition_count(10**power, 4) for power in (3, 7, 10)
    ] == [5, 3, 2]


@pytest.fixture(scope="module")
def corpus():
    text = generate_text(1, 1_500)
    return [
        *edge_case_texts(),
        (12, text),
        (11, text.upper()),
        (None, text),
        (13, f"{text} ka"),
        (14, generate_text(2)),
    ]


def test_edge_case_groups_match_brute_force(spark, corpus):
    result_df = near_duplicate_groups(table(spark, corpus))
    expected_signed = [
        (key, value - (value >> 63 << 64), group)
        for key, value, group in expected_groups(corpus)
    ]
    assert_rows(result_df, expected_signed)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs = table(spark, corpus)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        zip([900, 903, 904, None, 906, 906, -1, 11, 14]),
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    expected = expected_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        simhash_groups(spark, sample_dir),
        [(key, f"{value:016x}", group) for key, value, group in expected],
    )
