"""Strict JSON parsing that accepts only complete objects and does not coerce types.

Spark's JSON reader coerces any value to a string if the schema asks for one. Fields whose JSON type
matters are therefore declared as ``variant`` and read with :func:`as_string`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    when,
    zip_with,
)

CORRUPT_RECORD_COLUMN = "unread_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse JSON text with the given schema. Fields with a type mismatch become null."""
    return from_json(
        text, f"{schema}, {CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def matches_schema(parsed: Column) -> Column:
    """Return whether a :func:`parse_object` result has no syntax errors or type mismatches."""
    return parsed[CORRUPT_RECORD_COLUMN].isNull()


def is_complete_object(text: Column, parsed: Column) -> Column:
    """Return whether ``text``, parsed by :func:`parse_object`, is a single complete JSON object.

    The parser does not distinguish syntax errors from type mismatches, and ignores content after
    the closing brace. The text is reparsed only when one of these makes the result ambiguous.
    """
    # Any value coerces to a string, so this parse fails only on syntax. Duplicate keys are allowed.
    valid_syntax = matches_schema(parsed) | matches_schema(
        parse_object(text, "any_value string")
    )
    ends_at_first_brace = octet_length(
        substring_index(text, "}", 1)
    ) + 1 == octet_length(text)
    no_trailing_data = ends_at_first_brace | (
        text.rlike(r"\}\s*\z")
        & (json_array_length(concat(lit("["), text, lit("]"))) == 1)
    )
    return coalesce(parsed.isNotNull() & valid_syntax & no_trailing_data, lit(False))


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def array_items(text: Column, field: str) -> Column:
    """Return a ``(text, has_fields)`` struct for each item in a JSON object's array ``field``.

    String items are unquoted when parsed, so they can look like objects. Once escaped quotes are
    masked, only a real, non-empty object still starts with a brace and a quote.
    """

    def parse_items(json_text: Column) -> Column:
        return parse_object(json_text, f"{field} array<string>")[field]

    def to_item_struct(item: Column, masked_item: Column) -> Column:
        return struct(
            item.alias("text"), masked_item.rlike(r'^\{\s*"').alias("has_fields")
        )

    masked_text = regexp_replace(text, r'\\(\\|"|u0022)', "_")
    return zip_with(parse_items(text), parse_items(masked_text), to_item_struct)
