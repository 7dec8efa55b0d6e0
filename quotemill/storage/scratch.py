"""Scratch space in the folder that all machines share, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.storage.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_resolve_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path in the shared scratch folder and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        root, _, folder_name = path.rpartition("/")
        Folder(spark, root).remove(folder_name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared scratch folder so that it survives executor loss."""
    _resolve_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame like :func:`checkpoint`, but as Parquet.

    This has more overhead, but large datasets read back faster. Spark also gets size statistics,
    so it can choose a broadcast join before shuffling the other side.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root, and set it as the checkpoint directory if the context has none."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="quotemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root
