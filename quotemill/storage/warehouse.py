"""The warehouse: a root folder with one subfolder per layer and one per table."""

from pyspark.sql import SparkSession

from quotemill import schemas
from quotemill.operators.candles import merge_partial_candles
from quotemill.storage.files import Folder
from quotemill.storage.scratch import new_scratch_path
from quotemill.storage.table import PIECE_COLUMN, LastWriteWins, Table, TableSpec

LAYERS = ("staging", "core", "analytics", "realtime")
MONTHLY_PARTITION = "trunc(trade_date, 'month')"


def hourly_partition(timestamp_column: str) -> str:
    """Return a SQL partition expression that converts a timestamp to hours since the epoch."""
    return f"unix_date(date({timestamp_column})) * 24L + hour({timestamp_column})"


STAGED_PRICES = TableSpec("staging.stock_prices_raw", schemas.DAILY_BARS)
# A load restates months of history for a subset of tickers but appends only its own rows. Reads
# return the latest version of each bar, and the nightly job compacts months with several loads.
STOCK_PRICES = TableSpec(
    "core.stock_prices",
    schemas.DAILY_BARS,
    key=schemas.BAR_KEY,
    required=("close",),
    partition_by=MONTHLY_PARTITION,
    fold=LastWriteWins(schemas.BAR_KEY),
)
TICKER_SUMMARY = TableSpec(
    "analytics.ticker_summary",
    "ticker string, last_close double, period_return_pct double, last_daily_return_pct double, "
    "volatility_30d double, period_high double, period_low double, avg_volume double, "
    "last_date date, refreshed_at timestamp_ntz",
    key=("ticker",),
)
LIVE_QUOTES = TableSpec("realtime.live_quotes", schemas.QUOTES, key=("ticker",))
# Every trigger includes ticks that are hours late. Rewriting those partitions would cause heavy
# write amplification, so each trigger appends partial candles, merged on read and at compaction.
MINUTE_CANDLES = TableSpec(
    "realtime.ohlc_1min",
    schemas.CANDLES,
    key=schemas.CANDLE_KEY,
    partition_by=hourly_partition("minute_ts"),
    fold=lambda deltas_df: merge_partial_candles(deltas_df, PIECE_COLUMN),
)
KEYED_TABLES = (STOCK_PRICES, LIVE_QUOTES, MINUTE_CANDLES)


class Warehouse:
    """A catalog of the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def create(self) -> None:
        """Create any missing layers and keyed tables. Idempotent, so any job can call it first."""
        for layer in LAYERS:
            Folder(self.spark, self.path_of(layer)).create()
        for spec in KEYED_TABLES:
            self.table(spec).create()

    def table(self, spec: TableSpec) -> Table:
        """Return a cached handle to a table, which need not exist yet."""
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(self.spark, self.path_of(spec.name), spec)
        return self._tables[spec.name]

    def opened_tables(self) -> list[Table]:
        """Return the tables opened through this instance."""
        return list(self._tables.values())

    def unused_folders(self) -> list[str]:
        """Return :meth:`Table.unused_folders` for every table in the warehouse."""
        layers = (Folder(self.spark, self.path_of(layer)) for layer in LAYERS)
        paths = (f"{layer.path}/{name}" for layer in layers for name in layer.names())
        tables = (Table(self.spark, path, TableSpec(path, schema="")) for path in paths)
        return [
            folder
            for table in tables
            if table.exists()
            for folder in table.unused_folders()
        ]

    def path_of(self, name: str) -> str:
        """Return the path of a layer or a ``layer.table``."""
        return f"{self.root}/{name.replace('.', '/')}"
