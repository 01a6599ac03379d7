"""Tests for boilerplate removal based on the number of distinct sites that share a line."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taplake.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.support import edge_case_texts, generate_text, table
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, source string"


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    cases = [
        (1, "Cookies\nOwn footer\n\nStory", "a", "Own footer\n\nStory", 4, 1),
        (
            2,
            "Own footer\nOwn footer\nTwo sites\n",
            "a",
            "Own footer\nOwn footer\nTwo sites\n",
            4,
            0,
        ),
        (2, "Two sites\r\n Cookies\r\n\nCookies", "", "Two sites\r\n", 4, 2),
        (None, "Cookies", None, "", 1, 1),
        (None, "Cookies", None, "", 1, 1),
        (3, "\ncookies", None, "\ncookies", 2, 0),
        (4, "Cookies\nStory\n" * 40_000, "a", "Story\n" * 40_000, 80_001, 40_000),
        *(
            (doc_id, text, "a", text, 0 if text is None else text.count("\n") + 1, 0)
            for doc_id, text in edge_case_texts()
        ),
    ]
    docs = table(spark, [case[:3] for case in cases], SCHEMA)
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == [*docs.columns, "n_lines"]
    actual = cleaned.select("doc_id", "source", "text", "n_lines", "n_removed", "cut")
    assert_rows(actual, [(case[0], *case[2:], "extra") for case in cases])


def test_spare_copies_preserves_syndicated_article_but_removes_footer(spark):
    article = f"{generate_text(1)}\n\n{generate_text(2)}"
    bodies = {
        site: [generate_text(site), article, f"{article}\nNote by {site}", ""]
        for site in "abc"
    }
    cases = [
        (n, f"{body}\nFooter", site, body)
        for site in bodies
        for n, body in enumerate(bodies[site])
    ]
    cases += [
        *cases[:2] * 3,
        *((doc_id, text, "a", text) for doc_id, text in edge_case_texts()),
    ]
    cleaned = remove_boilerplate(
        table(spark, [case[:3] for case in cases], SCHEMA),
        min_sites=3,
        spare_copies=True,
    )
    assert_rows(
        cleaned.select("doc_id", "source", "text"),
        [(case[0], *case[2:]) for case in cases],
    )


@pytest.mark.parametrize("spare_copies", [False, True])
def test_removal_matches_brute_force(spark, spare_copies):
    def find_shared_lines(pages):
        site_counts = Counter(
            line
            for line, _ in {(line, site) for lines, site in pages for line in lines}
        )
        return {line for line, num_sites in site_counts.items() if num_sites >= 4}

    def is_copy(lines):
        return 2 * sum(len(line) for line in lines if line in shared_lines) > sum(
            map(len, lines)
        )

    rng = random.Random(2)
    pool = [generate_text(n, 2 + n % 9) for n in range(600)]
    weights = [1 / (rank + 5) for rank in range(len(pool))]
    pages = [
        (rng.choices(pool, weights, k=rng.randint(1, 6)), rng.choice("abcdefgh"))
        for _ in range(300)
    ]
    shared_lines = find_shared_lines(pages)
    shared_lines_excluding_copies = find_shared_lines(
        [page for page in pages if not is_copy(page[0])]
    )
    assert set() < shared_lines_excluding_copies < shared_lines

    boilerplate = shared_lines_excluding_copies if spare_copies else shared_lines
    docs = table(
        spark,
        [(n, "\n".join(lines), site) for n, (lines, site) in enumerate(pages)],
        SCHEMA,
    )
    expected = [
        (n, "\n".join(line for line in lines if line not in boilerplate))
        for n, (lines, _) in enumerate(pages)
    ]
    assert_rows(
        remove_boilerplate(docs, min_sites=4, spare_copies=spare_copies).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_counts_near_threshold_are_exact_with_low_precision_sketch(spark):
    rng = random.Random(1)
    site_counts = [5, *range(190, 211), 900]
    rows = [
        (num_sites, str(site))
        for num_sites in site_counts
        for site in rng.sample(range(10**6), num_sites) * 2
    ]
    actual = find_boilerplate_lines(
        table(spark, rows, "line_hash bigint, site string"),
        min_sites=200,
        sketch_bits=6,
    )
    expected = [(num_sites, num_sites) for num_sites in range(200, 211)] + [(900, None)]
    assert_rows(
        actual.select("line_hash", F.when(F.col("exact"), F.col("sites"))), expected
    )
