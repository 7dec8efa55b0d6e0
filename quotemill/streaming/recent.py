"""Hourly partitioning and pruning, so a micro-batch reads only the time range it can affect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.times import HOUR_MS
from quotemill.storage.table import Table


def hourly_partition_from_ms(column: str) -> str:
    """Return an hourly partition SQL expression for an epoch-millisecond column."""
    return f"floor({column} / {HOUR_MS})"


def read_between(table: Table, column: str, start_ms: int, end_ms: int) -> DataFrame:
    """Read an inclusive range of ``column`` from a table partitioned hourly on that column."""
    hours = range(start_ms // HOUR_MS, end_ms // HOUR_MS + 1)
    df = table.read(
        partition for partition in table.partitions() if int(partition) in hours
    )
    return df.filter(col(column).between(start_ms, end_ms))
