"""Percent changes, the two rounding modes for published figures, and display formats.

Spark's ``round`` uses a double's shortest decimal representation, so it differs from both modes
near ties. They are implemented in plain double arithmetic instead, which is also much cheaper than
converting every value to a decimal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_number,
    lit,
    replace,
    try_divide,
    when,
)

# Differences and deviations within this tolerance are treated as floating-point error.
EPSILON = 1e-6


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the change from ``old`` to ``new`` in percent; null if ``old`` is null or 0."""
    return (try_divide(new, old) - 1) * 100


def round_decimal(column: str, places: int) -> Column:
    """Round like SQL numerics: to 15 significant digits, then half away from zero.

    The first step absorbs floating-point error, so 2.6749999999999994 is a tie and rounds to 2.68.
    """
    scaled, midpoint, offset = _rounding_tie_exprs(column, places)
    tolerance = f"5e-15 * power(10D, double(floor(log10({midpoint}))))"
    rounded_magnitude = f"{midpoint} + if({offset} >= -{tolerance}, 0.5D, -0.5D)"
    # Adding zero normalizes -0.0 to 0.0.
    return expr(f"""CASE
            WHEN abs({scaled} - rint({scaled})) + 1e-14 * abs({scaled}) < 0.5D
                THEN rint({scaled}) / 1e{places}
            WHEN abs({scaled}) >= 1e14 THEN double(format_string('%.14e', `{column}`))
            ELSE signum(`{column}`) * ({rounded_magnitude}) / 1e{places}
        END + 0D""")


def round_binary(column: str, places: int) -> Column:
    """Round the double's exact binary value half to even, matching Python's ``round``.

    The double 2.675 is stored just below the midpoint, so it rounds to 2.67.
    """
    scaled, midpoint, offset = _rounding_tie_exprs(column, places)
    rounded = (
        f"signum(`{column}`) * rint({midpoint} + signum({offset}) / 4D) / 1e{places}"
    )
    return expr(f"if(abs({scaled}) < 1e15, {rounded} + 0D, `{column}`)")


def format_price(column: str) -> Column:
    """Format with exactly two decimals, such as ``0.50`` or ``-12.35``."""
    return _format_signed(column, plus="")


def format_change(column: str) -> Column:
    """Format a percentage with two decimals and an explicit sign, such as ``+0.50%``."""
    return concat(_format_signed(column, plus="+"), lit("%"))


def _format_signed(column: str, plus: str) -> Column:
    digits = replace(format_number(F.abs(round_binary(column, 2)), 2), lit(","))
    return concat(when(col(column) < 0, "-").otherwise(plus), digits)


def _rounding_tie_exprs(column: str, places: int) -> tuple[str, str, str]:
    """Return SQL for the scaled value, the midpoint nearest its magnitude, and the offset from it.

    The magnitude is split into its high 24 bits and the remainder. Each part can be scaled without
    rounding error, so the sign of the offset is exact.
    """
    if not 0 <= places <= 9:
        raise ValueError(f"places must be between 0 and 9, not {places}")
    magnitude = f"abs(`{column}`)"
    scale = f"1e{places}"
    high = f"double(float({magnitude}))"
    midpoint = f"(double(floor({magnitude} * {scale})) + 0.5D)"
    return (
        f"`{column}` * {scale}",
        midpoint,
        f"({high} * {scale} - {midpoint}) + ({magnitude} - {high}) * {scale}",
    )
