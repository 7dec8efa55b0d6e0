"""Streaming producer that flattens raw feed frames into tick messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.messages import get_rejected_frames, tick_messages
from quotemill.sources.topics import Topic
from quotemill.streaming.runner import StreamRunner

REJECTED_FRAMES = "realtime.refused_frames"


def start_producer(
    frames: DataFrame,
    runner: StreamRunner,
    topic: Topic,
    subscriptions: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Publish one keyed message per trade, and quarantine malformed frames and trades.

    Args:
        subscriptions: If given, publish only trades whose symbol exactly matches a ``ticker`` in it.
    """
    ticks = tick_messages(frames)
    if subscriptions is not None:
        ticks = ticks.join(
            subscriptions, ticks["msg_key"] == subscriptions["ticker"], "semi"
        )
    return [
        runner.start(topic.writer(ticks), "producer"),
        runner.append_to_folder(get_rejected_frames(frames), REJECTED_FRAMES),
    ]
