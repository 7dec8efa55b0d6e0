"""NOT NULL and primary key constraints, which file-based tables do not enforce natively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when, zeroifnull

from quotemill.errors import ConstraintError


def build_constraint_report(
    df: DataFrame,
    table_name: str,
    key_cols: Sequence[str],
    required_cols: Sequence[str] = (),
) -> DataFrame:
    """Count total rows, rows with a null key or required column, and duplicate keys.

    Returns one row, even for an empty table. Keys containing a null never count as duplicates.
    """
    return _count_violations(df, table_name, key_cols, required_cols, lit(False)).drop(
        "exempt_rows"
    )


def enforce_constraints(
    df: DataFrame,
    table_name: str,
    key_cols: Sequence[str],
    required_cols: Sequence[str] = (),
    exempt: Column | None = None,
) -> Row:
    """Validate constraints and return a report that includes ``row_count`` and ``exempt_rows``.

    Raises :class:`ConstraintError` on any violation. Rows matching ``exempt`` are counted in the
    same pass but not validated.
    """
    report = _count_violations(
        df,
        table_name,
        key_cols,
        required_cols,
        lit(False) if exempt is None else exempt,
    )
    report = report.first()
    if not report.passed:
        raise ConstraintError(
            f"rows for {table_name} are refused: {report.null_rows} with a null in "
            f"{', '.join([*key_cols, *required_cols])}; {report.repeated_keys} repeated keys"
        )
    return report


def _count_violations(
    df: DataFrame,
    table_name: str,
    key_cols: Sequence[str],
    required_cols: Sequence[str],
    exempt: Column,
) -> DataFrame:
    key_counts = df.groupBy(*key_cols).agg(
        count_if(~exempt).alias("copies"),
        count_if(~exempt & _any_null([*key_cols, *required_cols])).alias("with_null"),
        count_if(exempt).alias("exempt"),
    )
    duplicate_count = when(
        ~_any_null(key_cols) & (col("copies") > 0), col("copies") - 1
    )
    return key_counts.agg(
        lit(table_name).alias("table_name"),
        zeroifnull(F.sum("copies")).alias("row_count"),
        zeroifnull(F.sum("with_null")).alias("null_rows"),
        count_if(duplicate_count > 0).alias("repeated_keys"),
        zeroifnull(F.sum(duplicate_count)).alias("surplus_rows"),
        zeroifnull(F.sum("exempt")).alias("exempt_rows"),
    ).withColumn("passed", expr("null_rows = 0 AND repeated_keys = 0"))


def _any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))
