"""NumPy views of the array columns that a task receives through Arrow."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

# Small enough for a chunk's working set to fit in the CPU cache.
_SERIES_PER_CHUNK = 128


@dataclass(frozen=True)
class Ragged:
    """Variable-length series concatenated into one flat array."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
        return cls(values, pc.list_value_length(column).to_numpy())

    @property
    def starts(self) -> np.ndarray:
        """The index of each series' first value."""
        return np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The index of the series that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def steps(self, first_step: int = 0) -> Iterator[np.ndarray]:
        """Yield the flat indices of each time step from ``first_step``, skipping exhausted series.

        This lets a recurrence advance all series in one vectorised operation per time step.
        """
        offsets = self.starts
        for step in range(first_step, self.lengths.max(initial=0)):
            yield offsets[self.lengths > step] + step


def by_day(
    series: pa.Table | pa.RecordBatch,
    column: str,
    calendar: np.ndarray | None = None,
    absent: float = 0.0,
) -> np.ndarray:
    """Pivot series into a dense matrix with a column per ``calendar`` day (default: their days)."""
    days = Ragged.of(series["days"])
    calendar = np.unique(days.values) if calendar is None else calendar
    matrix = np.full((series.num_rows, len(calendar)), absent)
    matrix[days.owners, np.searchsorted(calendar, days.values)] = Ragged.of(
        series[column]
    ).values
    return matrix


def build_calendar(series: DataFrame) -> np.ndarray:
    """Return the sorted distinct days across all series."""
    days = series.select(explode("days").alias("day")).distinct()
    return np.sort(days.toArrow()["day"].to_numpy())


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of at most ``_SERIES_PER_CHUNK`` series."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _SERIES_PER_CHUNK):
            yield batch.slice(offset, _SERIES_PER_CHUNK)


def iter_dense_chunks(
    batches: Iterable[pa.RecordBatch], column: str, calendar: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk with the indices of its days in ``calendar`` and its dense matrix.

    A matrix spans only its chunk's days, so one long history does not widen all the others.
    """
    for chunk in iter_chunks(batches):
        days = np.unique(Ragged.of(chunk["days"]).values)
        yield chunk, np.searchsorted(calendar, days), by_day(chunk, column, days)


def explode_series(series: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    """Explode series into one row per ticker and day and append ``columns``; NaN becomes null."""
    keys = {
        "ticker": series["ticker"].take(Ragged.of(series["days"]).owners),
        "trade_date": pc.list_flatten(series["days"]),
    }
    return pa.record_batch(
        keys | {n: pa.array(v, from_pandas=True) for n, v in columns.items()}
    )
