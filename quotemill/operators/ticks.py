"""Validation filters and trade ordering for archived ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, struct

from quotemill.functions.times import fits_timestamp, ms_to_date
from quotemill.scaling.segments import SegmentedSeries, split_series
from quotemill.schemas import BAR_KEY

TRADE_ORDER = ("ts", "tick_id")


def trade_sort_key() -> Column:
    """Return the sort key for archived ticks: trade time, with arrival order as the tiebreaker."""
    return struct(*TRADE_ORDER)


def is_complete() -> Column:
    """Check whether a tick has a ticker, a price and a trade time within the timestamp range."""
    return (
        isnotnull("ticker")
        & isnotnull("price")
        & isnotnull("ts")
        & fits_timestamp("ts")
    )


def filter_complete_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the ticks that satisfy :func:`is_complete`."""
    return ticks.filter(is_complete())


def filter_positive_price_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the complete ticks with a positive price, as required for ratios and logarithms."""
    return filter_complete_ticks(ticks).filter("price > 0")


def segment_daily_ticks(ticks: DataFrame) -> SegmentedSeries:
    """Segment complete ticks as one series per ticker and ``trade_date``, in trade order."""
    return split_series(
        ticks.withColumn("trade_date", ms_to_date("ts")), BAR_KEY, TRADE_ORDER
    )
