"""Parse ticker lists, dates and numbers from untrusted text. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    upper,
    when,
)

_TRIM_PATTERN = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_SHORT_INTEGER_PATTERN = r"^[+-]?\d{1,18}(?:\.0*)?\z"


def ticker_list(text: Column | str) -> Column:
    """Split on commas into trimmed, uppercase, non-empty tickers, keeping duplicates."""
    tickers = transform(
        split(text, ","), lambda x: upper(regexp_replace(x, _TRIM_PATTERN, ""))
    )
    return array_remove(tickers, "")


def parse_date(text: Column | str) -> Column:
    """Parse a valid leading ``yyyy-MM-dd`` date, ignoring any time or time zone."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_DATE_PATTERN), substring(trimmed, 1, 10).try_cast("date")
    )


def parse_double(text: Column | str) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    trimmed = trim(text)
    return when(trimmed.rlike(_NUMBER_PATTERN), finite_or_null(trimmed.cast("double")))


def parse_long(text: Column | str) -> Column:
    """Parse a number that is exactly a 64-bit integer, such as ``300.0`` or ``41e2``.

    The digits are checked directly, because a double cannot represent every 64-bit integer.
    """
    trimmed = trim(text)
    last_nonzero_pos = length(
        regexp_extract(translate(trimmed, ".", ""), r"^[+-]?(\d*[1-9])", 1)
    )
    integer_digits = length(regexp_extract(trimmed, r"^[+-]?(\d*)", 1))
    exponent = coalesce(
        regexp_extract(trimmed, "[eE](.*)", 1).try_cast("double"), lit(0)
    )
    fallback = (
        when(last_nonzero_pos == 0, lit(0))
        .when(
            last_nonzero_pos <= integer_digits + exponent,
            trimmed.try_cast("decimal(38, 0)"),
        )
        .try_cast("bigint")
    )
    fast_path = substring_index(trimmed, ".", 1).cast("bigint")
    return when(trimmed.rlike(_SHORT_INTEGER_PATTERN), fast_path).when(
        trimmed.rlike(_NUMBER_PATTERN), fallback
    )


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return when(F.abs(number) < float("inf"), number)
