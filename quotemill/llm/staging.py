"""Staging tables between job phases, written to shared storage so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.storage.scratch import new_scratch_path, temporary_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame and reads it back. Tables are deleted on exit."""
    with temporary_folder(spark, "interim") as staging_dir:
        yield lambda df: _materialize(df, f"{staging_dir}/{uuid.uuid4().hex}")


def materialize_for_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a lazy result will read after its operator has returned."""
    return _materialize(df, new_scratch_path(df.sparkSession, "table"))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write so that later phases can reuse the disk space.

    Only the thread that enabled the setting disables it, which restores the session's config.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
