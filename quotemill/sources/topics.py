"""Message topics backed by Kafka or by a folder of Parquet files.

Both are read as rows of ``msg_id``, ``position``, ``msg_key``, ``payload`` and ``received_at``.
"""

from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.times import ms_to_timestamp
from quotemill.schemas import FEED_FRAMES, TICK_MESSAGES
from quotemill.storage.files import Folder

_KAFKA_SCHEME = "kafka://"
# A Kafka message ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16
# Default micro-batch size limits. Any remaining backlog is deferred to later batches, not dropped.
_BATCH_BYTES_PER_CORE = 64 << 20
_BATCH_MESSAGES_PER_CORE = 1_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with exactly-once delivery for streaming writes."""

    path: str

    def stream_messages(self, spark: SparkSession) -> DataFrame:
        """Stream tick messages, starting from the earliest file."""
        return self._stream(spark, TICK_MESSAGES)

    def stream_frames(self, spark: SparkSession) -> DataFrame:
        """Stream raw feed frames, starting from the earliest file."""
        return self._stream(spark, FEED_FRAMES)

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Read all tick messages published so far."""
        return spark.read.schema(TICK_MESSAGES).parquet(self.path)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the streamed messages to the topic."""
        return messages_df.writeStream.format("parquet").option("path", self.path)

    def _stream(self, spark: SparkSession, schema: str) -> DataFrame:
        # A reader may start before the first writer.
        Folder(spark, self.path).create()
        max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once writes.

    Attributes:
        options: Additional connector options, such as ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def stream_messages(self, spark: SparkSession) -> DataFrame:
        """Stream tick messages, defaulting to the latest offsets if there is no checkpoint."""
        max_offsets = spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
        reader = spark.readStream.format("kafka")
        reader = reader.options(
            startingOffsets="latest", maxOffsetsPerTrigger=max_offsets
        )
        return from_kafka_records(reader.options(**self._options("subscribe")).load())

    def stream_frames(self, spark: SparkSession) -> DataFrame:
        """Stream raw feed frames."""
        messages_df = self.stream_messages(spark)
        return messages_df.selectExpr("msg_id AS frame_id", "payload", "received_at")

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Read all tick messages that the broker retains."""
        reader = spark.read.format("kafka").options(**self._options("subscribe"))
        return from_kafka_records(reader.load())

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the streamed messages to the topic, keyed by ticker."""
        records_df = to_kafka_records(messages_df)
        return records_df.writeStream.format("kafka").options(**self._options("topic"))

    def _options(self, topic_option: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            topic_option: self.name,
        } | self.options


Topic = FolderTopic | KafkaTopic


def topic_at(address: str) -> Topic:
    """Return the topic for ``kafka://host:port[,...]/name[?option=value&...]`` or a folder path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    location, _, query_string = address.removeprefix(_KAFKA_SCHEME).partition("?")
    servers, _, name = location.partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, not {address!r}")
    return KafkaTopic(servers, name, dict(parse_qsl(query_string)))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Each ticker maps to a single partition, so offsets preserve per-ticker ordering.
    """
    return records_df.select(
        (col("offset") * (1 << _PARTITION_BITS) + col("partition")).alias("msg_id"),
        lit(None).cast("int").alias("position"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        ms_to_timestamp(unix_millis("timestamp")).alias("received_at"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the ``key`` and ``value`` columns that the Kafka sink expects."""
    return messages_df.selectExpr("msg_key AS key", "payload AS value")
