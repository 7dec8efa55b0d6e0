"""Latest quotes and the prior daily closes used to compare them."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lead,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from quotemill.functions.numbers import percent_change, round_binary
from quotemill.functions.times import ms_to_timestamp
from quotemill.operators.messages import message_sort_key
from quotemill.operators.ticks import TRADE_ORDER, filter_complete_ticks
from quotemill.schemas import BAR_KEY
from quotemill.storage.scratch import checkpoint_to_parquet


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return each ticker's latest archived tick by trade time rather than arrival time."""
    return (
        filter_complete_ticks(ticks)
        .groupBy("ticker")
        .agg(F.max(struct(*TRADE_ORDER, "price", "volume")).alias("tick"))
        .select(
            "ticker",
            "tick.tick_id",
            "tick.price",
            zeroifnull("tick.volume").alias("volume"),
            ms_to_timestamp("tick.ts").alias("quote_ts"),
        )
    )


def update_quotes(quotes: DataFrame, ticks: DataFrame, updated_at: Column) -> DataFrame:
    """Return the full quote table after upserting live ticks in ``trigger`` order.

    In each trigger, a ticker's latest trade replaces its quote, even if that quote is newer. The
    change is relative to the replaced price, and is 0 for a first quote or after a zero price.
    """
    latest_per_trigger = (
        ticks.groupBy("ticker", "trigger")
        .agg(
            max_by(struct("price", "volume", "ts"), message_sort_key("ts")).alias(
                "tick"
            )
        )
        .select(
            "ticker",
            "trigger",
            "tick.price",
            zeroifnull("tick.volume").alias("volume"),
            ms_to_timestamp("tick.ts").alias("quote_ts"),
            updated_at.alias("updated_at"),
        )
    )
    # The stored quote has a null trigger, so it sorts as the oldest.
    newest_first = Window.partitionBy("ticker").orderBy(desc_nulls_last("trigger"))
    is_stored_quote = isnull("trigger")
    return (
        quotes.unionByName(latest_per_trigger, allowMissingColumns=True)
        .withColumns(
            {
                "age": row_number().over(newest_first),
                "replaced": coalesce(lead("price").over(newest_first), "price"),
            }
        )
        .filter("age = 1")
        .withColumn("change", zeroifnull(percent_change("price", "replaced")))
        .withColumns(
            {
                "prev_price": when(is_stored_quote, col("prev_price")).otherwise(
                    col("replaced")
                ),
                "change_pct": when(is_stored_quote, col("change_pct")).otherwise(
                    round_binary("change", 3)
                ),
            }
        )
        .select(*quotes.columns)
    )


class PriorCloses:
    """Look up the close of a ticker's latest bar before a given date.

    Nearly all live prices need the ticker's latest close, so those closes are cached. The history
    is rescanned only for earlier dates, and filtered to the tickers that need it.
    """

    def __init__(self, prices: DataFrame):
        self._history = prices.selectExpr("ticker", "trade_date AS close_date", "close")

    @cached_property
    def _last(self) -> DataFrame:
        latest_closes = self._history.groupBy("ticker").agg(
            F.max("close_date").alias("close_date"),
            max_by("close", "close_date").alias("prior_close"),
        )
        return checkpoint_to_parquet(latest_closes)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add ``prior_close`` to rows unique on ``ticker`` and ``trade_date``; null if missing."""
        joined = df.join(self._last, "ticker", "left")
        is_current = col("trade_date") > col("close_date")
        historical_keys = joined.filter(~is_current).select(*BAR_KEY)
        prior_close = when(is_current, col("prior_close"))
        if not historical_keys.isEmpty():
            # Checkpointing gives Spark the size, so it can broadcast without shuffling the history.
            historical_keys = checkpoint_to_parquet(historical_keys)
            prior_bars = historical_keys.join(self._history, "ticker").filter(
                "close_date < trade_date"
            )
            historical_closes = prior_bars.groupBy(*BAR_KEY).agg(
                max_by("close", "close_date").alias("earlier")
            )
            joined = joined.join(historical_closes, list(BAR_KEY), "left")
            prior_close = prior_close.otherwise(col("earlier"))
        return joined.select(*df.columns, prior_close.alias("prior_close"))
