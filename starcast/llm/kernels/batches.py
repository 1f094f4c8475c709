"""Arrow rebatching helpers that keep a task's working memory independent of input batch size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.kernels.ragged import lengths_to_bounds, run_bounds

Batches = Iterable[pa.RecordBatch]

# Kernels allocate a few arrays with 8 bytes per byte of text. At this size they fit in CPU cache.
SLICE_BYTES = 2**17

_ROW_BYTES = 32


def _cumulative_bytes(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Return a column's cumulative size with per-row overhead. List elements count as one byte."""
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(batch[column].type)
        else pc.binary_length
    )
    return lengths_to_bounds(
        length_fn(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
    )


def _split_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, end - start) for start, end in pairwise(bounds.tolist()))


def slice_batches(
    batches: Batches, column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``n_bytes`` in ``column``, not counting their last row."""
    for batch in batches:
        yield from _split_batch(
            batch, run_bounds(_cumulative_bytes(batch, column)[:-1] // n_bytes)
        )


def slice_array(texts: pa.Array) -> Iterator[pa.Array]:
    """Apply ``slice_batches`` to a single array."""
    return (
        batch["text"] for batch in slice_batches([pa.record_batch({"text": texts})])
    )


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that all rows with the same key are in one batch.

    The caller must bound the number of rows per key.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(run_bounds(combined[key].to_numpy())[-2])
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def slice_batches_by_key(
    batches: Batches, key: str, column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches like ``slice_batches``, but only at key boundaries."""
    for batch in rebatch_by_key(batches, key):
        group_bounds = run_bounds(batch[key].to_numpy())
        slice_ids = _cumulative_bytes(batch, column)[group_bounds[:-1]] // n_bytes
        yield from _split_batch(batch, group_bounds[run_bounds(slice_ids)])
