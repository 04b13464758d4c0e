"""Helpers for processing partitions with NumPy and Arrow in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

TEXT_BYTES_PER_CHUNK = 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "4m"


def map_batches(
    df: DataFrame, batch_fn: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `mapInArrow`, setting a batch size small enough for full-document rows unless one is already configured."""
    conf = df.sparkSession.conf
    if not conf.get(_ARROW_BATCH_SETTING, None):
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    return df.mapInArrow(batch_fn, schema)


def split_text_batches(
    batches: Batches, text_col: str = "text", size: int = TEXT_BYTES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most `size` bytes of text plus one row."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy().astype(np.int64)
        )
        offsets = run_starts((np.cumsum(lengths) - lengths) // size)
        for offset, num_rows in zip(offsets, np.diff(offsets, append=len(lengths))):
            yield batch.slice(offset, num_rows)


def rebatch(
    batches: Batches, size: int, whole: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about `size` bytes, keeping consecutive rows with equal values in column `whole` together."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        if buffered_bytes >= size:
            split_idx = (
                pc.index(
                    pc.not_equal(batch[whole], buffer[-1][whole][-1]), True
                ).as_py()
                if whole
                else 0
            )
            if split_idx >= 0:
                yield pa.concat_batches([*buffer, batch.slice(0, split_idx)])
                buffer = []
                buffered_bytes = 0
                batch = batch.slice(split_idx)
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow ListArray from flat values and the start offset of each list."""
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a uint64 hash for each sliding window of `window_size` unsigned values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.ones(num_windows, np.uint64)
    for offset in range(window_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)
