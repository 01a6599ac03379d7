"""Data quality gate between landing and bronze, with failure notices for rejected feeds.

Records are validated as raw JSON to distinguish missing keys from nulls and numbers from strings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.raw_json import (
    JSON_OBJECT_TYPE,
    allow_duplicate_keys,
    is_string,
    string_value,
)
from taplake.operators.rules import (
    Rule,
    to_violation_report,
    count_violations,
    forbid,
    in_domain,
    row_count,
    unique,
)
from taplake.plans.lake import Lake
from taplake.schema import BREWERY_TYPES, MANDATORY_FIELDS, RECORD_FIELDS
from taplake.sources.api_logs import join_required_pages, page_elements, plan_extracts
from taplake.sources.storage import replace_table
from taplake.sources.tables import read_table

# Maps each rule, in reporting order, to the cause shown in its failure notice.
RULE_FAILURE_CAUSES = {
    "json_array": "bad_page",
    "required_keys": "missing_key",
    "string_fields": "not_string",
    "unique_id": "duplicate_id",
    "type_domain": "type_mismatch",
    "row_count": "wrong_count",
    "name_not_null": "null_name",
}


def _record_validation_fields(members: Column) -> Column:
    """Build a struct of the fields needed to validate one JSON element; ``members`` is null for a non-object."""
    missing_keys = F.array_except(F.lit(list(RECORD_FIELDS)), F.map_keys(members))
    return F.struct(
        string_value(members["id"]).alias("id"),
        string_value(members["brewery_type"]).alias("brewery_type"),
        (~F.array_size(missing_keys).eqNullSafe(0)).alias("lacks_key"),
        F.exists(
            F.lit(list(MANDATORY_FIELDS)), lambda key: ~is_string(members[key])
        ).alias("lacks_string"),
        (members["name"].isNull() | F.is_variant_null(members["name"])).alias(
            "lacks_name"
        ),
    )


def _build_rules(bad_page_count: Column, every_type_required: bool) -> list[Rule]:
    """Build the validation rules applied to the output of ``_record_validation_fields``.

    Rows with null validation fields are placeholders for an extract or a page, so records are counted by
    ``lacks_key``, which is never null for an actual record.
    """
    return [
        Rule("json_array", bad_page_count),
        forbid("required_keys", F.col("lacks_key")),
        forbid("string_fields", F.col("lacks_string")),
        unique("id"),
        in_domain(
            "type_domain", "brewery_type", BREWERY_TYPES, exact=every_type_required
        ),
        row_count(F.max("declared_total"), counted="lacks_key"),
        forbid("name_not_null", F.col("lacks_name")),
    ]


def _first_failure_cause() -> Column:
    """Return the failure cause of the first violated rule, or null if all rules pass."""
    return F.coalesce(
        *(F.when(F.col(rule) > 0, cause) for rule, cause in RULE_FAILURE_CAUSES.items())
    )


def check_extracts(planned_extracts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return per-rule violation counts, ``declared_total`` and ``first_bad_page``, one row per planned extract."""
    exploded_content = F.posexplode_outer("content").alias("index", "facts")
    records = (
        join_required_pages(
            planned_extracts,
            pages,
            F.transform(page_elements(JSON_OBJECT_TYPE), _record_validation_fields),
        )
        .withColumn("good", F.col("content").isNotNull())
        .select(
            "extract_id",
            "declared_total",
            "page_count",
            "page",
            "good",
            exploded_content,
        )
        .select("*", "facts.*")
    )
    valid_page_count = F.count_if(F.col("good") & (F.zeroifnull("index") == 0))
    extra_aggs = [
        F.max("declared_total").alias("declared_total"),
        F.min(F.when(~F.col("good"), F.col("page"))).alias("first_bad_page"),
    ]
    rules = _build_rules(
        F.max("page_count") - valid_page_count, every_type_required=True
    )
    return count_violations(records, rules, ["extract_id"], extra_aggs)


def check_landed_extracts(
    lake: Lake, run_date: date, every_type_required: bool = True
) -> None:
    """Validate the extracts landed on ``run_date`` and write one result per feed; ``cause`` is null if it passed."""
    allow_duplicate_keys(lake.spark)
    keys = ["feed_id", "extract_id"]
    landed_extracts = lake["pulls"].read(run_date).filter("landed")
    validation_fields = F.transform(
        F.array(F.col("record").try_cast(JSON_OBJECT_TYPE)), _record_validation_fields
    )
    records = (
        lake["landing_raw"].read(run_date).select(*keys, F.inline(validation_fields))
    )
    rules = _build_rules(F.count("first_bad_page"), every_type_required)
    violations = count_violations(
        records.unionByName(landed_extracts, allowMissingColumns=True), rules, keys
    )
    failed_rules = F.map_filter(
        F.map_from_arrays(
            F.lit(list(RULE_FAILURE_CAUSES)), F.array(*RULE_FAILURE_CAUSES)
        ),
        lambda _, count: count > 0,
    )
    validation_results = violations.select(
        *keys, _first_failure_cause().alias("cause"), failed_rules.alias("failed_rules")
    )
    lake["verdicts"].write(validation_results, run_date)


def landing_quality_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run all seven rules on every extract with a declared total, then write and return the report.

    Only extracts that pass every rule are listed in ``reports/released_extracts``.
    """
    lake = Lake.at(spark, lake_dir)
    planned_extracts = plan_extracts(
        read_table(spark, data_dir, "api_extracts")
    ).filter(F.col("declared_total").isNotNull())
    violations = check_extracts(
        planned_extracts, read_table(spark, data_dir, "api_pages")
    )
    report = replace_table(
        to_violation_report(violations, list(RULE_FAILURE_CAUSES), ["extract_id"]),
        lake.path("reports/quality_gate"),
    )
    passed_extracts = (
        report.groupBy("extract_id")
        .agg(F.every("passed").alias("passed"))
        .filter("passed")
    )
    replace_table(
        passed_extracts.select("extract_id"), lake.path("reports/released_extracts")
    )
    return report


def failure_notice(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return a notice with the stage and cause for each feed whose last attempt of a day failed."""
    extracts = read_table(spark, data_dir, "api_extracts")
    last_attempts = extracts.groupBy("feed_id", "run_date").agg(
        F.max("extract_id").alias("extract_id"), F.count("*").alias("attempts")
    )
    planned_extracts = plan_extracts(
        extracts.join(last_attempts, "extract_id", "left_semi")
    )
    notices = (
        last_attempts.join(
            check_extracts(planned_extracts, read_table(spark, data_dir, "api_pages")),
            "extract_id",
        )
        .withColumn(
            "cause",
            F.when(F.col("declared_total").isNull(), "no_metadata").otherwise(
                _first_failure_cause()
            ),
        )
        .filter(F.col("cause").isNotNull())
        .withColumn(
            "stage",
            F.when(F.col("cause").isin("no_metadata", "bad_page"), "extract").otherwise(
                "validation"
            ),
        )
        .select(
            "feed_id",
            "run_date",
            "extract_id",
            "stage",
            "cause",
            F.col("first_bad_page").alias("page"),
            "attempts",
            F.format_string(
                "The run of feed %d for %s failed at the %s stage: %s.",
                "feed_id",
                F.col("run_date").cast("string"),
                "stage",
                "cause",
            ).alias("message"),
        )
    )
    return replace_table(
        notices, Lake.at(spark, lake_dir).path("reports/failure_notices"), "run_date"
    )
