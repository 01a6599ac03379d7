"""Tests that compare scalable operators against naive reference implementations in plain Python."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taplake.operators import near_match
from taplake.operators.graph import (
    chain_origins,
    connected_components,
    group_by_shared_keys,
)
from taplake.operators.near_match import find_fuzzy_text_pairs
from taplake.operators.ordering import exact_percentiles, with_row_index
from taplake.operators.skew import many_to_many_join, replicate_rows
from taplake.operators.star import count_star_join
from taplake.session import session_settings
from tests.support import assert_rows, bag, make_df

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_index_is_contiguous_across_partitions_with_skewed_sort_key(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"{n * 7919 % 1000}") for n in range(3_000)]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        indexed_df = with_row_index(
            make_df(spark, rows, "n int, text string"), ["text", "n"], "position"
        )
    assert len(indexed_df.inputFiles()) == 8
    assert_rows(
        indexed_df,
        [
            (*row, index)
            for index, row in enumerate(sorted(rows, key=lambda row: row[::-1]))
        ],
    )


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    percentiles = [1, 50, 95, 100]
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(60_001)],
        "tied": [float(rng.choice([1, 1, 1, 2, 3])) for _ in range(5_000)],
        None: [4.0, 1.0],
        **{
            f"small{size}": [rng.random() for _ in range(size)] for size in range(1, 42)
        },
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    df = make_df(spark, rows, "key string, value double").repartition(7)
    assert_rows(
        exact_percentiles(df, ["key"], "value", percentiles, accuracy), expected
    )


def test_replicate_rows_numbers_copies_contiguously_across_blocks(spark):
    df = make_df(
        spark,
        [("many", 25_001), ("one", 1), ("none", 0), ("null", None)],
        "name string, times int",
    )
    replicated_df = replicate_rows(df, "times", "n").drop("times")
    assert_rows(replicated_df, [("one", 1), *(("many", n) for n in range(1, 25_002))])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_standard_join(spark, how):
    def make_input(key_counts, column):
        rows = [
            (key, n % 11 or None)
            for key, count in key_counts.items()
            for n in range(count)
        ]
        return make_df(spark, rows, f"key string, {column} int")

    left_df = make_input(
        {
            "both": 30,
            "left": 40,
            "right": 2,
            "only left": 25,
            "light": 3,
            "alone": 1,
            None: 20,
        },
        "a",
    )
    right_df = make_input(
        {"both": 25, "left": 1, "right": 35, "only right": 20, "light": 2, None: 20},
        "b",
    )
    assert bag(many_to_many_join(left_df, right_df, ["key"], how, tile_rows=5)) == bag(
        left_df.join(right_df, "key", how)
    )


def test_count_star_join_does_not_materialize_joined_rows(spark):
    fact_df = spark.range(300_000).selectExpr("'hot' as key", "id % 2 as kind")
    dimension_df = spark.range(200_000).selectExpr("'hot' as key", "'Aland' as place")
    counts_df = count_star_join(fact_df, dimension_df, ["key"], "kind", "place", "n")
    assert_rows(counts_df, [("Aland", kind, 150_000 * 200_000) for kind in (0, 1)])


def compute_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_of_path_star_cycle_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1_000, n) for n in range(900, 1_100)]
        + [(-1, -2), (-2, -3), (-3, -1)]
    )
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(200)
    ]
    expected = compute_connected_components([(a, b) for a, b in edges if a != b])
    assert_rows(
        connected_components(make_df(spark, edges, "a int, b int")), expected.items()
    )


def test_rows_sharing_any_key_are_grouped_transitively(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            0 if n % 3 == 0 else rng.randrange(900),
            *rng.choices([None, rng.randrange(900)], k=2),
        )
        for n in range(240)
    ]
    edges = [
        (a[0], b[0])
        for a in rows
        for b in rows
        if any(x is not None and x == y for x, y in zip(a[1:], b[1:]))
    ]
    labels = compute_connected_components(edges)
    group_sizes = Counter(labels.values())
    groups_df = group_by_shared_keys(
        make_df(spark, rows, "id int, p int, q int, r int"),
        "id",
        list(map(F.col, "pqr")),
    )
    assert_rows(
        groups_df, [(n, group, group_sizes[group]) for n, group in labels.items()]
    )


def test_chain_origins_returns_root_and_depth(spark):
    edges_df = make_df(
        spark,
        [(n, n - 1) for n in range(1, 12)] + [(101, 100)],
        "node int, predecessor int",
    )
    assert_rows(
        chain_origins(edges_df), [(n, 0, n) for n in range(1, 12)] + [(101, 100, 1)]
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "min_crowd"), [(1, 1), (2, 1), (2, 10_000), (3, 1)]
)
def test_fuzzy_matching_finds_all_pairs_in_sparse_and_dense_blocks(
    spark, max_edits, min_crowd
):
    rng, alphabet = random.Random(5), "abé\U0001f37a"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*alphabet, ""])
                + text[pos + rng.randrange(2) :]
            )
        return text

    blocks = {
        "short": {
            "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(150)
        },
        "chain": {add_typos(f"hop co {n}") for n in range(160)},
        "runs": {add_typos(f"aaa{n:05}") for n in range(120)},
        "long": {add_typos("the old mill brewing company") for _ in range(30)},
    }
    expected = [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in itertools.combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= max_edits
    ]
    df = make_df(
        spark,
        [(block, text) for block in blocks for text in blocks[block]],
        "block string, text string",
    )
    assert_rows(find_fuzzy_text_pairs(df, max_edits, min_crowd), expected)


def test_candidate_count_is_bounded_for_long_names_with_common_prefix(
    spark, monkeypatch
):
    rng, expected = random.Random(8), []
    prefix = "".join(rng.choices("abcdefgh ", k=980))
    for _ in range(1_500):
        name = prefix[: rng.choice([180, 580, 980])] + "".join(
            rng.choices("abcdefgh", k=20)
        )
        pos = rng.choice([rng.randrange(len(name)), *range(len(name) - 20, len(name))])
        expected.append(
            ("one address", name, f"{name[:pos]}z{name[pos + rng.randrange(2) :]}", 1)
        )
    df = make_df(
        spark,
        [(block, text) for block, *pair, _ in expected for text in pair],
        "block string, text string",
    )

    candidate_counts = []
    original_candidates = near_match._candidates

    def candidates_spy(entries, max_edits):
        candidate_counts.append(original_candidates(entries, max_edits=64).count())
        return original_candidates(entries, max_edits)

    monkeypatch.setattr(near_match, "_candidates", candidates_spy)
    assert_rows(find_fuzzy_text_pairs(df, 2), expected)
    assert sum(candidate_counts) < 30 * len(expected)
