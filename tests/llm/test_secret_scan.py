"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from taplake.llm import randomness
from taplake.llm.jobs import secret_report
from taplake.llm.randomness import ENCODINGS
from tests.llm.support import read_stored_rows, table
from tests.support import assert_rows

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_secret_spans(text):
    rules = [
        ("assign", f"(?ai){SECRET_ASSIGNMENT_PATTERN}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def random_tokens(encoding, length, count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def test_randomness_tests_detect_patterns_with_expected_false_positive_rate(spark):
    patterns = {
        "symbols": "00ff33cc" * 6,
        "runs": "08192a3b4c5d6e7f" * 2,
        "serial": "0123456789abcdef" * 3,
    }
    tokens = [
        *patterns.values(),
        *random_tokens("hex", 40, 1_000),
        *random_tokens("base62", 20, 1_000),
    ]
    results_col = randomness.run_randomness_tests(
        F.col("token"), randomness.infer_encoding(F.col("token"))
    )
    p_values = (
        table(spark, zip(tokens), "token string")
        .select("token", F.inline(F.array(results_col)))
        .toPandas()
    )
    p_values = p_values.set_index("token")
    assert all(p_values.loc[token, test] < 1e-3 for test, token in patterns.items())
    assert (p_values < 0.05).mean().between(0.01, 0.075).all()


def test_infers_encoding_with_smallest_alphabet(spark):
    cases = {
        "09af": "hex",
        "09AF": "upper_hex",
        "AZ27": "base32",
        "aZ9": "base62",
        "a+/": "base64",
        "a+_": None,
    }
    tokens = table(spark, zip(cases), "token string")
    assert_rows(
        tokens.select("token", randomness.infer_encoding(F.col("token"))), cases.items()
    )


def test_computes_benjamini_hochberg_threshold_per_stratum(spark):
    rng = random.Random(2)
    steps = randomness.P_VALUE_STEPS
    strata = {
        str(power): [
            min(steps + 1, int(5_000 * rng.random() ** power)) for _ in range(300)
        ]
        for power in (2, 9)
    }
    expected = [
        (
            name,
            max(
                step
                for rank, step in enumerate(sorted(stratum), 1)
                if step / steps <= rank / len(stratum)
            ),
        )
        for name, stratum in strata.items()
    ]
    rows = [(name, step) for name, stratum in strata.items() for step in stratum] + [
        ("all random", steps + 1)
    ]
    assert_rows(
        randomness.benjamini_hochberg_thresholds(
            table(spark, rows, "stratum string, step int")
        ),
        expected,
    )


def test_report_counts_and_digests_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = expected_secret_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(
        secret_report(spark, sample_dir).drop("spans", "n_tested", "n_random"), expected
    )


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    (api_key,) = random_tokens("base62", 32, 1)
    cases = {
        f'\U0001f37a Token = "{"ab12" * 6}"': "assign:2:35,hex:11:35",
        "password=short passwd:madeup": "assign:15:28",
        f"api_key={api_key}": "assign:0:40",
    }
    table(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        secret_report(spark, str(tmp_path)).select(
            "doc_id", "n_assign", "spans", "base_sha256"
        ),
        [
            (n, 1, spans, hashlib.sha256(spans.encode()).hexdigest())
            for n, spans in enumerate(cases.values())
        ],
    )
