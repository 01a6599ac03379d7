"""Expressions for cleaning and comparing text."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = "".join(
    map(
        chr,
        (
            *range(0x09, 0x0E),
            *range(0x1C, 0x21),
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

MIN_PHONE_DIGITS = 7


def strip_leading(column: str) -> Column:
    """Strip all leading whitespace, unlike a plain ``ltrim``, which removes only spaces."""
    return F.expr(f"trim(leading '{WHITE_SPACE}' from `{column}`)")


def is_blank(column: str) -> Column:
    """Check whether a string is empty or all whitespace. Return null for null input."""
    return strip_leading(column) == ""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim whitespace and lowercase ASCII letters only, regardless of locale."""
    is_ascii = F.length(text) == F.octet_length(text)
    ascii_lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.btrim(
        F.when(is_ascii, F.lower(text)).otherwise(ascii_lowercased), F.lit(WHITE_SPACE)
    )


def digest(columns: Sequence[Column | str]) -> Column:
    """Hash string columns into a 32-byte SHA-256 digest, to reduce shuffle size when only equality matters.

    Escaping with ``|`` distinguishes nulls from empty strings and keeps column boundaries unambiguous.
    """
    pipe = F.lit("|")
    escaped_pipe = F.lit("||")
    null_marker = F.lit("|null")
    escaped = (
        F.ifnull(F.replace(column, pipe, escaped_pipe), null_marker)
        for column in columns
    )
    return F.unhex(F.sha2(F.concat_ws("|,", *escaped), 256))


def phone_digits(phone: Column | str) -> Column:
    """Extract the digits of a phone number. Placeholders (too short or all zeros) become null."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & F.rlike(phone, F.lit("[1-9]")), digits
    )
