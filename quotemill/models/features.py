"""Feature and train/test split helpers shared by several models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, least, lit, signum

RETURN_LIMIT_PCT = 10.0


def clipped_return() -> Column:
    """Clip ``return_pct`` to +/-10% so that stock splits and bad ticks cannot dominate a model."""
    return signum("return_pct") * least(F.abs("return_pct"), lit(RETURN_LIMIT_PCT))


def first_test_day(prices: DataFrame, test_days: int) -> date:
    """Return the first of the latest ``test_days`` trading days, which are held out for testing."""
    latest = (
        prices.select("trade_date")
        .distinct()
        .orderBy(desc("trade_date"))
        .limit(test_days)
    )
    return latest.agg(F.min("trade_date")).first()[0] or date.max
