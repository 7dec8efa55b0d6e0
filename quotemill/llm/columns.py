"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    md5,
    regexp_extract_all,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def text_key(text: Column) -> Column:
    """Return a 16-byte hash of the text, for use as a join key independent of document ids."""
    return unhex(md5(coalesce(text, lit(""))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside higher-order functions, so an array
    indexed in a lambda would otherwise be recomputed for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` not in ``names``. They remain unambiguous after a join."""
    excluded = {name.lower() for name in names}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [df[f"`{name}`"] for name in escaped_names]
