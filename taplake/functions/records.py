"""Record-level expressions for brewery data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from taplake.functions.codes import known_or_null
from taplake.functions.dates import utc_timestamp
from taplake.functions.geo import finite_or_null
from taplake.functions.raw_json import number_value
from taplake.functions.text import digest, strip_leading
from taplake.schema import (
    BREWERY_TYPES,
    COORDINATES,
    RECORD_FIELDS,
    VALUE_FIELDS,
    record_ddl,
)

# Schema for parsing raw JSON records. Coordinates may be numbers or strings.
RAW_RECORD_TYPE = f"struct<{record_ddl(coordinate_type='variant')}>"

# Truncated SHA-256 length, long enough to make accidental id or record collisions negligible in any lake.
SHORT_DIGEST_BYTES = 16


def typed_fields(raw_column: str) -> list[Column | str]:
    """Extract the record fields from a ``RAW_RECORD_TYPE`` column, casting the coordinates to double."""
    return [
        (
            number_value(F.col(f"{raw_column}.{field}")).alias(field)
            if field in COORDINATES
            else f"{raw_column}.{field}"
        )
        for field in RECORD_FIELDS
    ]


def record_json() -> Column:
    """Serialize the record to JSON, including null fields. JSON has no NaN or infinity, so those become null."""
    fields = [
        finite_or_null(name).alias(name) if name in COORDINATES else name
        for name in RECORD_FIELDS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def record_digest() -> Column:
    """Hash the record's values for equality comparisons. -0.0 is treated as 0.0."""
    return digest(
        [
            (
                F.expr(f"if({name} = 0, '0', string({name}))")
                if name in COORDINATES
                else name
            )
            for name in VALUE_FIELDS
        ]
    )


def short_record_digest() -> Column:
    """Return a truncated ``record_digest``, for jobs where the digest dominates the shuffle size."""
    return F.substring(record_digest(), 1, SHORT_DIGEST_BYTES)


def id_digest() -> Column:
    """Hash the id to a fixed-width shuffle key. Null ids stay null."""
    return F.substring(F.unhex(F.sha2("id", 256)), 1, SHORT_DIGEST_BYTES)


def clean_country() -> Column:
    """Strip leading whitespace from ``country`` to match bronze and downstream layers."""
    return strip_leading("country").alias("country")


def known_type() -> Column:
    """Replace unknown brewery types with null to match the gold layer."""
    return known_or_null("brewery_type", BREWERY_TYPES).alias("brewery_type")


def is_active() -> Column:
    """Check that a bronze row is not soft-deleted."""
    return F.col("status") != "deleted"


def is_late_arrival() -> Column:
    """Check whether a row missed the load cutoff of 06:00 UTC on the day after its snapshot date."""
    return F.col("landed_at") >= utc_timestamp("snapshot_date", days=1, hours=6)


def assign_train_test_split(is_labelled: Column) -> Column:
    """Assign each row's ``split``. Ids are random hex, so the first digit gives a deterministic 25% test set."""
    is_test = F.col("id").rlike(r"\A[0-3]")
    return (
        F.when(is_labelled, F.when(is_test, "test").otherwise("train"))
        .otherwise("unlabelled")
        .alias("split")
    )
