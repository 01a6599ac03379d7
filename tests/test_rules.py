"""Tests for data quality rules on typed rows and raw API pages. The corrupted pages are synthetic."""

import pytest

from taplake.operators import rules
from taplake.plans.gate import failure_notice, landing_quality_gate
from taplake.plans.landing import api_to_landing
from taplake.plans.source_health import schema_drift
from tests.support import (
    assert_rows,
    make_df,
    make_valid_records,
    pull,
    make_request_logs,
    write_tables,
)

SIZES = ("small", "medium", "large")


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, "a", "small"),
        (1, "a", "huge"),
        (1, None, "huge"),
        (2, "a", "small"),
        (2, "b", None),
    ]
    return make_df(spark, rows, "shop int, code string, size string")


def test_report_counts_violations_per_rule_and_flags_first_failure(orders):
    checks = [
        rules.row_count(5),
        rules.unique("code"),
        rules.not_null("code"),
        rules.in_domain("sizes", "size", SIZES),
    ]
    assert_rows(
        rules.validate(orders, checks),
        [
            (1, "row_count", 0, True, False),
            (2, "unique_code", 2, False, True),
            (3, "code_not_null", 1, False, False),
            (4, "sizes", 3, False, False),
        ],
    )


def test_non_exact_domain_rule_allows_unused_values(orders):
    report_df = rules.validate(
        orders, [rules.in_domain("sizes", "size", SIZES, exact=False)], by=["shop"]
    )
    assert_rows(report_df.select("shop", "violations"), [(1, 1), (2, 0)])


def test_empty_table_is_validated(orders):
    report_df = rules.validate(
        orders.limit(0), [rules.not_null("code"), rules.row_count(2)]
    )
    assert_rows(
        report_df.select("rule_name", "violations"),
        [("code_not_null", 0), ("row_count", 2)],
    )


def test_enforce_error_lists_every_failed_rule(orders):
    rules.enforce(rules.validate(orders, [rules.not_null("shop")]))
    with pytest.raises(
        rules.QualityError, match=r"unique_code \(2\), size_not_null \(1\)"
    ):
        rules.enforce(
            rules.validate(
                orders,
                [rules.unique("code"), rules.not_null("shop"), rules.not_null("size")],
            )
        )


def records_with_last_updated(**overrides):
    *others, last = make_valid_records(60)
    return [*others, last | overrides]


def truncate_second_page(attempt):
    extract, (first_page, second_page) = attempt
    return extract, [first_page, second_page | {"body": second_page["body"][:-5]}]


# Cases are (attempt, expected violations per rule, expected failure cause). The fault is never in the first record.
ATTEMPTS = [
    (pull(0, records_with_last_updated(phone=None, extra={"id": 1}), 0), {}, None),
    (
        truncate_second_page(pull(1, make_valid_records(60), 1)),
        {"json_array": 1, "row_count": 10},
        "bad_page",
    ),
    (
        pull(2, [*make_valid_records(), {"id": "x", "name": "X"}], 2),
        {"required_keys": 1, "string_fields": 1},
        "missing_key",
    ),
    (pull(3, records_with_last_updated(id=7), 3), {"string_fields": 1}, "not_string"),
    (
        pull(4, records_with_last_updated(name=None), 4),
        {"string_fields": 1, "name_not_null": 1},
        "not_string",
    ),
    (pull(5, records_with_last_updated(id="b0"), 5), {"unique_id": 1}, "duplicate_id"),
    (
        pull(6, records_with_last_updated(brewery_type="cidery"), 6),
        {"type_domain": 1},
        "type_mismatch",
    ),
    (pull(7, make_valid_records(11), 7), {"type_domain": 2}, "type_mismatch"),
    (pull(8, make_valid_records(20), 8, total=21), {"row_count": 1}, "wrong_count"),
    (pull(9, [], 9), {"type_domain": 13}, "type_mismatch"),
    (
        pull(10, make_valid_records(50), 10, total=999_999_999),
        {"json_array": 19_999_999, "row_count": 999_999_949},
        "bad_page",
    ),
    (pull(11, make_valid_records(), 11, total="many"), {}, "no_metadata"),
]


@pytest.fixture(scope="module")
def attempts_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("attempts"),
        **make_request_logs(*(attempt for attempt, _, _ in ATTEMPTS)),
    )


def test_quality_gate_reports_violations_and_releases_only_valid_extracts(
    spark, attempts_dir, lake
):
    failed_df = landing_quality_gate(spark, attempts_dir, lake.root).filter(
        "not passed"
    )
    expected = [
        (n, *rule)
        for n, (_, violations, _) in enumerate(ATTEMPTS)
        for rule in violations.items()
    ]
    assert_rows(failed_df.select("extract_id", "rule_name", "violations"), expected)
    assert_rows(spark.read.parquet(lake.path("reports/released_extracts")), [(0,)])


def test_failure_notice_reports_first_cause_and_lowest_invalid_page(
    spark, attempts_dir
):
    expected = [
        (n, cause, 2 if cause == "bad_page" else None)
        for n, (_, _, cause) in enumerate(ATTEMPTS)
        if cause
    ]
    assert_rows(
        failure_notice(spark, attempts_dir).select("extract_id", "cause", "page"),
        expected,
    )


def test_landing_and_schema_drift_use_last_value_of_duplicate_json_key(spark, tmp_path):
    extract, (page,) = pull(1, [{}])
    body = '[{"id": 7, "name": "First", "latitude": 1, "id": "a", "name": null, "latitude": "2.5"}]'
    data_dir = write_tables(
        tmp_path, api_extracts=[extract], api_pages=[page | {"body": body}]
    )
    assert_rows(
        api_to_landing(spark, data_dir).select("id", "name", "latitude"),
        [("a", None, 2.5)],
    )
    assert_rows(
        schema_drift(spark, data_dir).select("json_key", "json_type", "occurrences"),
        [
            ("id", "string", 1),
            ("name", "null", 1),
            ("latitude", "string", 1),
        ],
    )
