"""Statistical tests of whether tokens are uniformly random over their encoding's alphabet, in pure Spark SQL."""

from functools import reduce
from math import pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.llm.expressions import let, total

# Alphabets used to encode keys, ordered from smallest to largest. All have an even size.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
}
TESTS = ("symbols", "classes", "runs", "serial")

# Number of quantization steps below the false discovery rate. P-values are rounded up so they can be counted per step.
P_VALUE_STEPS = 1_000

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z+/_-]")
# Normal CDF approximation from Abramowitz and Stegun, formula 26.2.17.
_NORMAL_SCALE = 0.2316419
_NORMAL_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet in ``ENCODINGS`` that covers the token, or null if none does."""
    return F.coalesce(
        *(
            F.when(token.rlike(rf"\A[{symbols}]+\z"), name)
            for name, symbols in ENCODINGS.items()
        )
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct with one p-value per test in ``TESTS``. The token must have at least two characters.

    ``symbols`` and ``classes`` are chi-squared uniformity tests over the alphabet and over its character classes
    (digits, uppercase and other); the latter retains power for tokens shorter than the alphabet. ``runs`` is a runs
    test on the lower and upper halves of the alphabet, and ``serial`` tests the lag-1 correlation of symbol values.
    """
    alphabets = F.create_map(
        *(F.lit(item) for pair in ENCODINGS.items() for item in pair)
    )

    def compute_p_values(alphabet: Column) -> Column:
        size = F.length(alphabet).cast("double")
        mean = (size + 1) / 2
        stddev = F.sqrt((size**2 - 1) / 12)
        z_scores = F.transform(
            F.split(token, ""),
            lambda symbol: (F.instr(alphabet, symbol) - mean) / stddev,
        )
        return let(
            let(z_scores, _neighbour_products),
            lambda products: F.struct(
                _symbol_uniformity_p_value(token, alphabet).alias("symbols"),
                _class_uniformity_p_value(token, alphabet).alias("classes"),
                _runs_test_p_value(products).alias("runs"),
                _two_sided_p_value(total(products) / F.sqrt(F.size(products))).alias(
                    "serial"
                ),
            ),
        )

    return let(alphabets[encoding], compute_p_values)


def combined_p_value(p_values: Column) -> Column:
    """Combine the ``run_randomness_tests`` p-values with a Bonferroni correction, which holds for dependent tests."""
    return let(
        p_values,
        lambda results: F.least(
            F.lit(1.0), *(len(TESTS) * results[test] for test in TESTS)
        ),
    )


def quantize_p_value(p_value: Column, fdr: float) -> Column:
    """Return the p-value in steps of ``fdr / P_VALUE_STEPS``, rounded up. Values above ``fdr`` share one last step."""
    return F.least(
        F.ceil(p_value * (P_VALUE_STEPS / fdr)), F.lit(P_VALUE_STEPS + 1)
    ).cast("int")


def benjamini_hochberg_thresholds(hypotheses: DataFrame) -> DataFrame:
    """Apply the Benjamini-Hochberg procedure per ``stratum`` and return the largest rejected ``step``, if any.

    ``hypotheses`` has one row per hypothesis, with its ``stratum`` and its ``step`` from ``quantize_p_value``. Ranks
    come from per-step counts rather than a full sort, so this scales to strata of any size.
    """
    stratum_window = Window.partitionBy("stratum")
    ranked = (
        hypotheses.groupBy("stratum", "step")
        .count()
        .withColumns(
            {
                "rank": F.sum("count").over(stratum_window.orderBy("step")),
                "size": F.sum("count").over(stratum_window),
            }
        )
    )
    rejected = ranked.filter(
        F.col("step") * F.col("size") <= F.col("rank") * P_VALUE_STEPS
    )
    return rejected.groupBy("stratum").agg(F.max("step").alias("step"))


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for the token's symbol counts.

    Most expected counts are below one, so the distribution is fitted to the statistic's exact first three moments.
    """
    n = F.octet_length(token).cast("double")
    k = F.length(alphabet).cast("double")
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (n - F.octet_length(F.replace(token, symbol))) ** 2,
    )
    centered_statistic = total(squared_counts) * k / n - n - (k - 1)
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (2 * n + k - 6) / n**2
    return let(
        8 * variance**3 / third_moment**2,
        lambda dof: _chi_squared_tail(
            dof + centered_statistic * F.sqrt(2 * dof / variance), dof
        ),
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: str) -> Column:
        expected = (
            F.regexp_count(alphabet, F.lit(pattern))
            / F.length(alphabet)
            * F.length(token)
        )
        return F.try_divide(
            (F.regexp_count(token, F.lit(pattern)) - expected) ** 2, expected
        )

    class_terms = F.array_compact(F.array(*map(chi_squared_term, _CHARACTER_CLASSES)))
    return let(
        class_terms, lambda terms: _chi_squared_tail(total(terms), F.size(terms) - 1)
    )


def _neighbour_products(values: Column) -> Column:
    num_pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, num_pairs),
        F.slice(values, 2, num_pairs),
        lambda left, right: left * right,
    )


def _runs_test_p_value(products: Column) -> Column:
    """Return the runs test p-value. A run ends at a sign change, which has probability 1/2 for a random token."""
    sign_changes = F.size(F.filter(products, lambda product: product < 0))
    return _two_sided_p_value(
        F.greatest(F.abs(2 * sign_changes - F.size(products)) - 1, F.lit(0))
        / F.sqrt(F.size(products))
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    )


def _two_sided_p_value(z: Column) -> Column:
    return 2 * _normal_upper_tail(F.abs(z))


def _normal_upper_tail(z: Column) -> Column:
    def upper_tail(value: Column) -> Column:
        t = 1 / (1 + _NORMAL_SCALE * F.abs(value))
        polynomial = reduce(
            lambda acc, coeff: (acc + coeff) * t,
            reversed(_NORMAL_COEFFICIENTS),
            F.lit(0.0),
        )
        tail_probability = polynomial * F.exp(-(value**2) / 2) / sqrt(2 * pi)
        return F.abs((value < 0).cast("double") - tail_probability)

    return let(z, upper_tail)
