"""Fuzz raw JSON handling against Python's parser using randomly corrupted synthetic pages."""

import json
import random
from collections import Counter

import pytest

from taplake.plans.landing import api_to_landing
from taplake.plans.source_health import page_fetch_audit, schema_drift
from tests.support import assert_rows, data_files, pull, write_tables

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}
VALID_BODY = json.dumps(
    [
        {
            "id": 'a"b\\',
            "name": "Ünï \U0001f37a",
            "phone": 10**25,
            "latitude": -12.5,
            "tags": [1, {"k": None}],
            "": True,
        },
        "{}",
        7,
        None,
        [],
        {f"key {n}": n for n in range(3)},
    ]
)


def reject(constant):
    raise ValueError(constant)


def parse_strict_json_array(body):
    """Return the elements of ``body`` if it is a strictly valid JSON array, otherwise None."""
    try:
        value = json.loads(body, parse_constant=reject)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(6)
    tokens = [
        *'[]{},:"\\ \n\t0-.',
        "",
        "",
        "null",
        "NaN",
        "'",
        "/**/",
        '"id":1,',
        "],[",
    ]
    seed_body = json.dumps(json.loads(VALID_BODY), ensure_ascii=False)
    corrupted = []
    for _ in range(3_000):
        body = seed_body
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice([0, len(body), *rng.choices(range(len(body)), k=6)])
            body = (
                body[:offset] + rng.choice(tokens) + body[offset + rng.randrange(2) :]
            )
        corrupted.append(body)
    return [VALID_BODY, *corrupted]


@pytest.fixture(scope="module")
def data_dir(bodies, tmp_path_factory):
    pulls = [
        pull(extract_id, [None], feed_id=extract_id)
        for extract_id in range(len(bodies))
    ]
    pages = [page | {"body": body} for (_, (page,)), body in zip(pulls, bodies)]
    return write_tables(
        tmp_path_factory.mktemp("fuzz"),
        api_extracts=[extract for extract, _ in pulls],
        api_pages=pages,
    )


def test_array_validation_matches_python_parser(spark, bodies, data_dir):
    lengths = [
        None if (elements := parse_strict_json_array(body)) is None else len(elements)
        for body in bodies
    ]
    assert 300 < lengths.count(None) < len(bodies) - 300
    assert_rows(
        page_fetch_audit(spark, data_dir).select("extract_id", "elements"),
        enumerate(lengths),
    )


def test_keys_and_types_match_python_parser(spark, bodies, data_dir):
    objects = [
        element
        for body in bodies
        for element in parse_strict_json_array(body) or []
        if isinstance(element, dict)
    ]
    expected = Counter(
        (key, JSON_TYPES.get(type(value), "null"))
        for obj in objects
        for key, value in obj.items()
    )
    drift_df = schema_drift(spark, data_dir).select(
        "json_key", "json_type", "occurrences"
    )
    assert_rows(
        drift_df, [(*key_and_type, count) for key_and_type, count in expected.items()]
    )


def test_landing_preserves_every_element_value(spark, bodies, data_dir, lake):
    api_to_landing(spark, data_dir, lake.root)
    rows = [
        json.loads(line)
        for path in data_files(lake["landing"].path)
        for line in path.read_bytes().splitlines()
    ]
    assert {(row["extract_id"], row["ordinal"]): row["record"] for row in rows} == {
        (extract_id, ordinal): element
        for extract_id, body in enumerate(bodies)
        for ordinal, element in enumerate(parse_strict_json_array(body) or [], 1)
    }
