"""Tests for column expressions. The malformed JSON inputs are synthetic."""

import sys
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from taplake.functions import codes, raw_json, text
from taplake.functions.dates import utc_timestamp
from taplake.functions.records import record_digest
from taplake.schema import BREWERY_TYPES, RECORD_SCHEMA
from taplake.sources.api_logs import declared_total
from tests.support import day, make_df, record


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``body`` maps each input to its expected value."""
    raw_json.allow_duplicate_keys(spark)

    def check_cases(expression, cases, data_type="string"):
        input_df = make_df(
            spark,
            [(value, 200) for value in cases],
            f"body {data_type}, http_status int",
        )
        assert (
            dict(
                zip(
                    *input_df.select("body", expression.alias("out"))
                    .toArrow()
                    .to_pydict()
                    .values()
                )
            )
            == cases
        )

    return check_cases


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_strip_leading_preserves_trailing_whitespace(check):
    zero_width = chr(0x200B)
    cases = {
        text.WHITE_SPACE + "A b ": "A b ",
        f"{zero_width}A": f"{zero_width}A",
        "à": "à",
        " ": "",
        None: None,
    }
    check(text.strip_leading("body"), cases)


def test_normalize_text_lowercases_only_ascii(check):
    check(text.normalize_text("body"), {"\tÉIRE  I\xa0": "Éire  i", None: None})


def test_phone_digits_returns_null_for_placeholders(check):
    check(
        text.phone_digits("body"),
        {"+00 (555) 01": "0055501", "555-010": None, "000-000-0000": None, None: None},
    )


def test_label_encoding_follows_label_order(check):
    check(
        codes.encode_label("body", BREWERY_TYPES),
        {"beergarden": 0, "micro": 3, "closed": 12, "Micro": None, None: None},
    )
    check(
        codes.decode_label("body", BREWERY_TYPES),
        {0: "beergarden", 12: "closed", 13: None, -1: None, None: None},
        "int",
    )


def test_utc_timestamp_ignores_session_time_zone(check):
    check(
        utc_timestamp("body", days=1, hours=6),
        {day(1): datetime(2025, 1, 2, 6, tzinfo=timezone.utc)},
        "date",
    )


def test_array_length_requires_single_valid_json_array(check):
    valid = {"[]": 0, ' [1, "a", null, [], {}]\n': 5, '[{"a": 1, "a": 2}]': 1}
    invalid = [
        "",
        None,
        "{}",
        '"[]"',
        "null",
        "[1",
        "[1]]",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1],2",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        '["a\tb"]',
        "<html>",
    ]
    check(raw_json.array_length("body"), valid | dict.fromkeys(invalid))


def test_element_texts_preserves_key_order_nulls_and_quotes(check):
    check(
        raw_json.element_texts("body"),
        {
            '[{"z": null, "a": 1.0}]': ['{"z":null,"a":1.0}'],
            '[{"z": 1, "a": 2}, "text", null, 7, [ ]]': [
                '{"z":1,"a":2}',
                '"text"',
                "null",
                "7",
                "[]",
            ],
            '["{}"]': ['"{}"'],
            r'[1.10, {"1.0": "a\\\"2.0", "b": [ -1E400 ]}, true]': [
                "1.10",
                r'{"1.0":"a\\\"2.0","b":[-1E400]}',
                "true",
            ],
            '["\\' + 'u007b}"]': ['"{}"'],
        },
    )


def test_json_type_distinguishes_missing_from_null(check):
    values = {
        '"7"': "string",
        "7": "number",
        "1e3": "number",
        "0.5": "number",
        "true": "boolean",
        "null": "null",
        '[1, "a"]': "array",
        '{"k": 1, "K": 2}': "object",
        '1, "k": "last"': "string",
    }
    cases = {
        f'{{"k": {value}}}': json_type for value, json_type in values.items()
    } | dict.fromkeys(['{"K": 1}', "[1]"])
    check(
        raw_json.json_type(raw_json.member(raw_json.parse_document("body"), "k")), cases
    )


def test_number_value_accepts_only_numbers_and_plain_decimal_strings(check):
    valid = {"-12.5": -12.5, "3": 3.0, "1e-7": 1e-7, '"-012.50"': -12.5, '"7"': 7.0}
    invalid = [
        '"1e3"',
        '" 1"',
        '"1\\n"',
        '"1."',
        '".5"',
        '"+1"',
        '"NaN"',
        '""',
        "true",
        "null",
        "[1]",
    ]
    check(
        raw_json.number_value(raw_json.parse_document("body")),
        valid | dict.fromkeys(invalid),
    )


def test_declared_total_accepts_up_to_nine_digits(check):
    valid = {
        "0": 0,
        "109": 109,
        '"0051"': 51,
        "999999999": 999_999_999,
        '1, "total": 2': 2,
    }
    invalid = [
        "1000000000",
        "-1",
        "5.0",
        "1e2",
        '"5 "',
        '"5\\n"',
        '""',
        '"many"',
        "null",
        "true",
        "[5]",
        "5} x {",
    ]
    cases = valid | dict.fromkeys(invalid)
    check(
        declared_total(),
        {f'{{"total": {value}}}': total for value, total in cases.items()},
    )


def test_digests_differ_iff_record_contents_differ(spark):
    texts = [None, "", "|", "|,", "|null", "a", "a|,a", "||"]
    distinct_records = [
        record("x", address_2=first, address_3=second)
        for first in texts
        for second in texts
    ]
    distinct_records += [
        record("x", longitude=value) for value in (0.0, 0.3, 0.1 + 0.2, float("nan"))
    ]
    duplicates = [
        record("x") | {"id": "y"},
        record("x", longitude=-0.0),
        record("x", longitude=-float("nan")),
    ]
    digest_count = (
        make_df(spark, distinct_records + duplicates, RECORD_SCHEMA)
        .agg(F.count_distinct(record_digest()))
        .first()[0]
    )
    assert digest_count == len(distinct_records)
