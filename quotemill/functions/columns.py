"""Helpers for adding expensive columns to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    With plain ``withColumns``, predicate pushdown copies the expression into the filter, so the
    same text would be parsed several times. A single-row generator blocks the pushdown.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))
