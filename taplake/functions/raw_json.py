"""Expressions for parsing and inspecting raw JSON.

Parsing with a fixed schema cannot distinguish a missing key from a null, or ``7`` from ``"7"``. Spark's
``variant`` type can, so the data quality rules and the landing step use variants.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Map of an object's top-level fields. A variant that is not an object casts to null.
JSON_OBJECT_TYPE = "map<string, variant>"
_ANY_OBJECT = "struct<>"

# JSON type name for each non-numeric variant type.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}

# Captures the text from the previous match to the next number outside a string (group 1), and that number (group 2).
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def parse_document(text: Column | str, data_type: str = "variant") -> Column:
    """Parse text as ``data_type``. Return null unless the entire text is one valid JSON value of that type.

    Spark's parser stops after the first value and would accept ``[1] junk``. To reject trailing content,
    the text is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as
    the second element only if the text contains exactly one value.
    """
    sentinel = F.xxhash64(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return evaluate_once(
        pair,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel,
            F.try_variant_get(parsed, "$[0]", data_type),
        ),
    )


def array_elements(text: Column | str, element_type: str = "variant") -> Column:
    """Parse a JSON array, or return null for other input. Elements not matching ``element_type`` become null."""
    return parse_document(text, f"array<{element_type}>")


def array_length(text: Column | str) -> Column:
    """Return the length of a JSON array without copying its elements, or null for other input."""
    return F.array_size(array_elements(text, _ANY_OBJECT))


def raw_array_elements(text: Column | str) -> Column:
    """Parse a JSON array into structs of variant ``value`` and compact ``json``, or return null for other input.

    Variants sort keys and round numbers, so ``json`` comes from a separate parse that does neither.
    """

    def build_element(value: Column, raw: Column) -> Column:
        json = F.when(
            raw.isNull() | ~is_object(value) & is_string(value), F.to_json(value)
        ).otherwise(raw)
        return F.struct(value.alias("value"), json.alias("json"))

    return F.zip_with(array_elements(text), _split_array(text), build_element)


def element_texts(json_column: str) -> Column:
    """Return the ``json`` field of ``raw_array_elements`` for a column known to contain valid arrays.

    Parsing elements as strings strips the quotes from string elements. If every result starts with ``{`` and no
    string in the input could start that way, all elements are objects and the variant parse is skipped.
    """
    text = F.col(json_column)
    is_ambiguous = text.contains('"{') | text.contains('"\\u007')
    return evaluate_once(
        _split_array(text),
        lambda elements: F.when(
            F.forall(elements, lambda x: x.startswith("{")) & ~is_ambiguous, elements
        ).otherwise(raw_array_elements(text)["json"]),
    )


def _split_array(text: Column | str) -> Column:
    """Split a JSON array into compact element strings, preserving number literals. String elements are unquoted.

    Spark would re-serialize fractional numbers from doubles. To avoid that, numbers are parsed as strings wrapped
    in a marker. The marker is derived from the text's own hash so that it does not collide with the content.
    """
    marker = F.concat(F.lit("<"), F.hex(F.xxhash64(text)), F.lit(">"))
    quote = F.lit('"')

    def split_elements(marker: Column) -> Column:
        def strip_markers(element: Column) -> Column:
            return F.replace(
                F.replace(
                    F.replace(element, F.concat(quote, marker)), F.concat(marker, quote)
                ),
                marker,
            )

        marked = F.regexp_replace(
            text,
            F.lit(_NEXT_NUMBER),
            F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, quote),
        )
        return F.transform(F.from_json(marked, "array<string>"), strip_markers)

    return evaluate_once(marker, split_elements)


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return value.try_cast(_ANY_OBJECT).isNotNull()


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string. False for a missing value."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type (string, number, boolean, null, array or object), or SQL null if missing."""
    type_names = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    type_name = F.try_element_at(
        type_names, F.substring_index(F.schema_of_variant(value), "<", 1)
    )
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def member(value: Column, key: str) -> Column:
    """Extract a top-level field as a variant. The result is SQL null only when the key is missing."""
    return F.try_variant_get(value, f"$['{key}']", "variant")


def string_value(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other value."""
    return F.when(is_string(value), value.cast("string"))


def number_value(value: Column) -> Column:
    """Cast a JSON number or plain decimal string to double. Other values become null."""
    text = value.cast("string")
    return F.when(
        ~is_string(value) | text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
        text.try_cast("double"),
    )


def count_value(value: Column) -> Column:
    """Cast a JSON integer or string consisting of one to nine digits to bigint. Other values become null."""
    text = value.cast("string")
    is_count = F.schema_of_variant(value).isin("BIGINT", "STRING") & text.rlike(
        r"\A[0-9]{1,9}\z"
    )
    return F.when(is_count, text.try_cast("bigint"))
