"""Readers for a directory of market data sets, each a ``<name>.parquet`` file or subdirectory.

The directory may also be a warehouse, in which case its tables serve as the matching data sets.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.storage import warehouse

DATA_SETS = {
    "watchlists": schemas.WATCHLISTS,
    "download_files": schemas.DOWNLOAD_FILES,
    "price_downloads": schemas.PRICE_DOWNLOADS,
    "staged_prices": schemas.DAILY_BARS,
    "daily_prices": schemas.DAILY_BARS,
    "ticks": schemas.TICKS,
    "tick_messages": schemas.TICK_MESSAGES,
    "feed_frames": schemas.FEED_FRAMES,
    "stored_candles": schemas.CANDLES,
    "stored_quotes": schemas.QUOTES,
}
_WAREHOUSE_TABLES = {
    "staged_prices": warehouse.STAGED_PRICES,
    "daily_prices": warehouse.STOCK_PRICES,
    "stored_candles": warehouse.MINUTE_CANDLES,
    "stored_quotes": warehouse.LIVE_QUOTES,
}
_BATCH_BYTES_PER_CORE = 64 << 20


def read_data_set(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one data set with its declared schema."""
    if name in _WAREHOUSE_TABLES:
        table = warehouse.Warehouse(spark, data_dir).table(_WAREHOUSE_TABLES[name])
        if table.exists():
            return table.read()
    return spark.read.schema(DATA_SETS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text data set with enough partitions to parse it on all cores.

    Text compresses well, so a file too small to split can still be expensive to parse. Such input
    is repartitioned across the cores. Input with more partitions than cores is not shuffled.
    """
    df = read_data_set(spark, data_dir, name)
    return _repartition_if_small(df, whole=df)


def stream_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a raw text data set directly from its source path, in micro-batches of whole files."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = spark.readStream.schema(DATA_SETS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A file stream requires a directory or glob; the braces turn a single file path into a glob.
    stream = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return _repartition_if_small(stream, whole=read_data_set(spark, data_dir, name))


def _repartition_if_small(rows: DataFrame, whole: DataFrame) -> DataFrame:
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if whole.rdd.getNumPartitions() > num_cores:
        return rows
    # Hash-partition on the first column, a unique id. Round-robin would make Spark sort first.
    return rows.repartition(num_cores, rows.columns[0])
