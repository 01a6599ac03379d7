"""Data quality rules that are evaluated together in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named aggregate that counts violations. The rule passes when the count is zero."""

    name: str
    violations: Column


class QualityError(ValueError):
    """Raised when rules fail. ``failures`` maps each failed rule's name to its violation count, in rule order."""

    def __init__(self, failures: dict[str, int]):
        super().__init__(
            "failed rules: "
            + ", ".join(f"{name} ({count})" for name, count in failures.items())
        )
        self.failures = failures


def forbid(name: str, condition: Column) -> Rule:
    """Build a rule that counts each row matching ``condition`` as a violation."""
    return Rule(name, F.count_if(condition))


def not_null(column: str) -> Rule:
    """Build a rule that counts each null in ``column`` as a violation."""
    return forbid(f"{column}_not_null", F.col(column).isNull())


def unique(column: str) -> Rule:
    """Build a uniqueness rule. Each occurrence of a value after the first is a violation; nulls are left to ``not_null``."""
    return Rule(f"unique_{column}", F.count(column) - F.count_distinct(column))


def in_domain(
    name: str, column: str, allowed: Sequence[str], exact: bool = True
) -> Rule:
    """Build a rule requiring every non-null value to be in ``allowed`` and, if ``exact``, every allowed value to occur.

    Each distinct unexpected or missing value counts as one violation.
    """
    value = F.col(column)
    is_allowed = value.isin(*allowed)
    unexpected_count = F.count_distinct(F.when(~is_allowed, value))
    missing_count = sum(
        (F.count_if(value == label) == 0).cast("bigint")
        for label in dict.fromkeys(allowed)
    )
    return Rule(name, unexpected_count + missing_count if exact else unexpected_count)


def row_count(expected: Column | int, counted: Column | str = "*") -> Rule:
    """Build a rule requiring ``expected`` rows (a number or an aggregate). Each extra or missing row is a violation."""
    return Rule("row_count", F.abs(F.count(counted) - expected))


def count_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group, with a violation count column named after each rule, plus ``extra_aggregates``."""
    return df.groupBy(*by).agg(
        *(rule.violations.cast("bigint").alias(rule.name) for rule in rules),
        *extra_aggregates,
    )


def to_violation_report(
    violations: DataFrame, rule_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the output of ``count_violations`` into one row per group and rule."""
    first_failed = F.array_position(
        F.transform("_counts", lambda count: count > 0), True
    )
    return (
        violations.select(*by, F.array(*rule_names).alias("_counts"))
        .select(
            *by,
            first_failed.alias("_first_failed"),
            F.posexplode("_counts").alias("_index", "violations"),
        )
        .select(
            *by,
            (F.col("_index") + 1).alias("rule_order"),
            F.get(F.lit(list(rule_names)), "_index").alias("rule_name"),
            "violations",
            (F.col("violations") == 0).alias("passed"),
            (F.col("_index") + 1 == F.col("_first_failed")).alias("first_failure"),
        )
    )


def validate(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Check every rule on every row, per group if ``by`` is given.

    The report has the columns ``rule_order``, ``rule_name``, ``violations``, ``passed`` and
    ``first_failure``.
    """
    return to_violation_report(
        count_violations(df, rules, by), [rule.name for rule in rules], by
    )


def enforce(report: DataFrame) -> None:
    """Raise ``QualityError`` listing the failed rules, if the report contains any."""
    failed = (
        report.filter(~F.col("passed"))
        .groupBy("rule_order", "rule_name")
        .sum("violations")
    )
    failures = {name: violations for _, name, violations in sorted(failed.collect())}
    if failures:
        raise QualityError(failures)
