"""Detect events where the price has moved by a given fraction since the previous event.

Each event sets the anchor price for the next, so window functions cannot compute them. A day can
still be split across tasks: for any entry anchor, a segment's first event is a tick that sets a
new high or low in that segment, and all later events depend only on that tick. The steps are:

1. list each segment's *entry candidates* and the exit state that each one leads to;
2. resolve each segment's entry anchor in one pass over these short lists;
3. scan all segments in parallel.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lag,
    when,
    zeroifnull,
)

from quotemill.operators.ticks import (
    TRADE_ORDER,
    filter_positive_price_ticks,
    segment_daily_ticks,
)
from quotemill.scaling.segments import SEGMENT_COLUMN
from quotemill.schemas import BAR_KEY

# Subtracted from the threshold so a move of exactly that size counts despite floating-point error.
_FLOAT_TOLERANCE = 1e-9
_BLOCK_SIZE = 512
_SEGMENT_KEY = (*BAR_KEY, SEGMENT_COLUMN)
_SEGMENT_SCHEMA = f"ticker string, trade_date date, {SEGMENT_COLUMN} int"


def detect_price_moves(ticks: DataFrame, min_move: float = 0.005) -> DataFrame:
    """Return the ticks whose price moved by at least ``min_move`` since the day's previous event.

    ``min_move`` is a fraction. A day's first tick sets the initial anchor and is not an event.
    """
    threshold = min_move - _FLOAT_TOLERANCE
    daily_series = segment_daily_ticks(
        filter_positive_price_ticks(ticks).select("ticker", *TRADE_ORDER, "price")
    )
    # One row per segment of a split day; the row count is independent of the input size.
    entry_states = (
        daily_series.rows.filter(col(SEGMENT_COLUMN) > 0)
        .groupBy(*_SEGMENT_KEY)
        .applyInArrow(
            lambda segment: _find_entry_candidates(segment, threshold),
            f"{_SEGMENT_SCHEMA}, price double, place bigint, last_anchor double, events bigint",
        )
        .groupBy(*BAR_KEY)
        .applyInArrow(
            lambda candidates: _resolve_entry_states(candidates, threshold),
            f"{_SEGMENT_SCHEMA}, entry_anchor double, events_before bigint",
        )
    )
    is_segment_start = isnull("price_before")
    return (
        daily_series.rows.withColumn(
            "price_before", lag("price").over(daily_series.within)
        )
        # A tick that repeats the previous price cannot be an event.
        .filter("price IS DISTINCT FROM price_before")
        .join(broadcast(entry_states), list(_SEGMENT_KEY), "left")
        .sortWithinPartitions(*_SEGMENT_KEY, *TRADE_ORDER)
        .select(
            "tick_id",
            "ticker",
            "ts",
            "price",
            when(is_segment_start, coalesce("entry_anchor", "price"))
            .otherwise(0.0)
            .alias("entry_anchor"),
            zeroifnull("events_before").alias("events_before"),
        )
        .mapInArrow(
            lambda batches: _scan(batches, threshold),
            "tick_id bigint, ticker string, ts bigint, price double, anchor_price double, "
            "event_no bigint",
        )
    )


def _reaches_threshold(
    price: np.ndarray, anchor: np.ndarray | float, threshold: float
) -> np.ndarray:
    return abs(price / anchor - 1) >= threshold


def _scan(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the events in sorted segments; a non-zero ``entry_anchor`` marks a segment start."""
    anchor, last_event_number = math.nan, 0
    for batch in batches:
        prices, entry_anchors, events_before = (
            batch[name].to_numpy()
            for name in ("price", "entry_anchor", "events_before")
        )
        # Prepend each segment's anchor to its prices, and the carried-over anchor to the batch.
        starts = np.r_[0, np.flatnonzero(entry_anchors)]
        prices = np.insert(prices, starts, np.r_[anchor, entry_anchors[starts[1:]]])
        offsets = starts + np.arange(len(starts))
        events_before = np.r_[last_event_number, events_before[starts[1:]]]
        ends = np.r_[offsets[1:], len(prices)]
        next_indices = np.minimum(
            _find_next_move_indices(prices, threshold), np.repeat(ends, ends - offsets)
        )
        chain = _trace_event_chain(next_indices)

        segments = np.searchsorted(offsets, chain, "right") - 1
        event_numbers = (
            events_before[segments]
            + np.arange(len(chain))
            - np.searchsorted(chain, offsets)[segments]
        )
        event_indices = np.flatnonzero(chain != offsets[segments])
        anchor = prices[chain[-1]]
        last_event_number = event_numbers[-1]
        yield (
            batch.select(["tick_id", "ticker", "ts", "price"])
            .take(chain[event_indices] - segments[event_indices] - 1)
            .append_column("anchor_price", pa.array(prices[chain[event_indices - 1]]))
            .append_column("event_no", pa.array(event_numbers[event_indices]))
        )


def _find_next_move_indices(prices: np.ndarray, threshold: float) -> np.ndarray:
    """Return, for each price, the index of the first later price whose move reaches ``threshold``.

    Uses a vectorised binary search over a sparse table of range minima and maxima.
    """
    last_index = len(prices) - 1
    indices = np.arange(len(prices))
    sparse_table = [(prices, prices)]
    for level in range(last_index.bit_length() - 1):
        (lows, highs), shifted = sparse_table[-1], np.minimum(
            indices + (1 << level), last_index
        )
        sparse_table.append(
            (np.minimum(lows, lows[shifted]), np.maximum(highs, highs[shifted]))
        )
    indices += 1
    for level, (lows, highs) in reversed(list(enumerate(sparse_table))):
        clamped = np.minimum(indices, last_index)
        has_moved = _reaches_threshold(
            lows[clamped], prices, threshold
        ) | _reaches_threshold(highs[clamped], prices, threshold)
        indices += np.where(has_moved, 0, 1 << level)
    return indices


def _trace_event_chain(next_indices: np.ndarray) -> np.ndarray:
    """Return the indices visited by following ``next_indices`` from 0, using pointer doubling."""
    jump_table = np.r_[next_indices, len(next_indices)]
    chain = np.array([0])
    while chain[-1] < len(next_indices):
        chain = np.r_[chain, jump_table[chain]]
        jump_table = jump_table[jump_table]
    return chain[chain < len(next_indices)]


def _find_entry_candidates(segment: pa.Table, threshold: float) -> pa.Table:
    """Return the ticks that could be a segment's first event, each with its exit state."""
    segment = segment.sort_by([(name, "ascending") for name in TRADE_ORDER])
    prices = segment["price"].to_numpy()
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    # Once prices span well over twice the threshold, any anchor would have triggered an event.
    is_narrow_range = lows[:-1] / highs[:-1] > 1 - 3 * threshold
    is_new_extreme = (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])
    indices = np.r_[0, 1 + np.flatnonzero(is_new_extreme & is_narrow_range)]
    last_anchors, event_counts = zip(
        *_compute_exit_states(prices, indices.tolist(), threshold), strict=True
    )
    return (
        segment.select([*_SEGMENT_KEY, "price"])
        .take(indices)
        .append_column("place", [indices])
        .append_column("last_anchor", [last_anchors])
        .append_column("events", [event_counts])
    )


def _compute_exit_states(
    prices: np.ndarray, anchor_indices: list[int], threshold: float
) -> list[tuple[float, int]]:
    """Return the final anchor and the number of later events for each starting anchor index."""
    block_starts = np.arange(0, len(prices), _BLOCK_SIZE)
    block_bounds = np.array(
        [ufunc.reduceat(prices, block_starts) for ufunc in (np.minimum, np.maximum)]
    )

    def find_next_event(index: int) -> int | None:
        anchor, start = prices[index], index + 1
        hits = np.flatnonzero(
            _reaches_threshold(prices[start : start + _BLOCK_SIZE], anchor, threshold)
        )
        if not hits.size:
            next_block = start // _BLOCK_SIZE + 1
            block_hits = np.flatnonzero(
                _reaches_threshold(block_bounds[:, next_block:], anchor, threshold).any(
                    axis=0
                )
            )
            if not block_hits.size:
                return None
            start = block_starts[next_block + block_hits[0]]
            hits = np.flatnonzero(
                _reaches_threshold(
                    prices[start : start + _BLOCK_SIZE], anchor, threshold
                )
            )
        return int(start + hits[0])

    # Chains are identical once they converge, so cache exit states to visit each event only once.
    exit_states: dict[int, tuple[float, int]] = {}
    for index in anchor_indices:
        chain = []
        while index is not None and index not in exit_states:
            chain.append(index)
            index = find_next_event(index)
        last_anchor, event_count = (
            (prices[chain[-1]], -1) if index is None else exit_states[index]
        )
        for distance, visited in enumerate(reversed(chain), start=1):
            exit_states[visited] = (last_anchor, event_count + distance)
    return [exit_states[index] for index in anchor_indices]


def _resolve_entry_states(candidates: pa.Table, threshold: float) -> pa.Table:
    """Return the anchor and cumulative event count at the start of each segment of one day."""
    candidates = candidates.sort_by(
        [(SEGMENT_COLUMN, "ascending"), ("place", "ascending")]
    )
    prices, indices, last_anchors, event_counts = (
        candidates[name].to_numpy()
        for name in ("price", "place", "last_anchor", "events")
    )
    starts = np.flatnonzero(indices == 0)
    entry_anchors = [prices[0], last_anchors[0]]
    events_before = [0, event_counts[0]]
    for start, end in zip(starts[1:-1], starts[2:], strict=True):
        hits = start + np.flatnonzero(
            _reaches_threshold(prices[start:end], entry_anchors[-1], threshold)
        )
        entry_anchors.append(last_anchors[hits[0]] if hits.size else entry_anchors[-1])
        events_before.append(
            events_before[-1] + (1 + event_counts[hits[0]] if hits.size else 0)
        )
    return (
        candidates.select(_SEGMENT_KEY)
        .take(starts)
        .append_column("entry_anchor", [entry_anchors[: len(starts)]])
        .append_column("events_before", [events_before[: len(starts)]])
    )
