"""Per-task aggregation for a pass that fits effects across all folds and variants.

A *block* is a batch of ratings with ``user_id``, ``movie_id``, ``half_day`` and ``held_out_by``
(the holdout fold). It holds either all ratings of some users, or a subset of the ratings of hot
(high-volume) users.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RATINGS_PER_BLOCK = 100_000
_CELLS_PER_TASK = 20_000


class FoldValues(NamedTuple):
    """Per-fold values for each key. The axes of ``values`` are fold, measure and key."""

    keys: pa.Array
    values: np.ndarray


class UserFit(NamedTuple):
    """Inputs for refitting a block's user effects, plus precomputed effects for ``hot`` users."""

    earlier: Mapping[str, FoldValues]
    means: Sequence[float | None]
    lams: Sequence[float]
    hot: FoldValues


class AggregationPass(NamedTuple):
    """A pass summing ratings by ``grain``, minus the effects from ``taken`` and ``users``."""

    grain: str
    folds: Sequence[int]
    n_variants: int
    taken: Mapping[str, FoldValues]
    users: UserFit | None


def to_fold_values(
    table: pa.Table, folds: Sequence[int], n_variants: int
) -> FoldValues:
    """Convert a table of (fold, key, effects array) rows to dense ``FoldValues``."""
    fold, key, effects = (column.combine_chunks() for column in table.columns)
    keys = key.unique()
    values = np.zeros((len(folds), n_variants, len(keys)))
    row_effects = effects.flatten().to_numpy().reshape(-1, n_variants)
    values[
        _find_key_indices(fold, pa.array(folds, fold.type)),
        :,
        _find_key_indices(key, keys),
    ] = row_effects
    return FoldValues(keys, values)


def pack_blocks(
    batches: Iterable[pa.RecordBatch], is_hot: bool
) -> Iterator[pa.RecordBatch]:
    """Compress ratings into one row per block. Input must be sorted by user unless ``is_hot``."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _RATINGS_PER_BLOCK:
            rows = pa.concat_batches(buffered)
            split_idx = (
                len(rows)
                if is_hot
                else _find_key_indices(rows["user_id"], rows["user_id"][-1:]).argmax()
            )
            if split_idx:
                yield _serialize_block(rows[:split_idx], is_hot)
            buffered = [rows[split_idx:]]
            n_buffered = len(rows) - split_idx
    if n_buffered:
        yield _serialize_block(pa.concat_batches(buffered), is_hot)


def sum_blocks(
    batches: Iterable[pa.RecordBatch], spec: AggregationPass
) -> Iterator[pa.RecordBatch]:
    """Sum a task's blocks by fold and key, flushing between blocks on reaching the key limit."""
    partial_sums = None
    for batch in batches:
        for payload, is_hot in zip(batch["ratings"], batch["is_hot"].to_pylist()):
            options = pa.ipc.IpcReadOptions(use_threads=False)
            block = pa.ipc.open_stream(
                payload.as_buffer(), options=options
            ).read_next_batch()
            effects = dict(spec.taken)
            if spec.users:
                effects["user_id"] = (
                    spec.users.hot if is_hot else _fit_user_effects(block, spec)
                )
            block_sums = _sum_block(block, spec._replace(taken=effects))
            partial_sums = (
                _merge_sums(partial_sums, block_sums) if partial_sums else block_sums
            )
            if len(partial_sums.keys) >= _CELLS_PER_TASK:
                yield from _to_record_batches(partial_sums, spec)
                partial_sums = None
    if partial_sums:
        yield from _to_record_batches(partial_sums, spec)


def _sum_block(block: pa.RecordBatch, spec: AggregationPass) -> FoldValues:
    """Return the training rating count, then each variant's residual sum, per fold and key."""
    keys = block[spec.grain].unique()
    ratings = block["rating"].to_numpy()
    group_ids = _find_key_indices(block[spec.grain], keys)
    sort_order = np.argsort(group_ids, kind="stable")
    held_out_by = block["held_out_by"].to_numpy()[sort_order]
    effects = [
        (effect.values, _find_key_indices(block[grain], effect.keys))
        for grain, effect in spec.taken.items()
    ]
    sums = np.zeros((len(spec.folds), 1 + spec.n_variants, len(keys)))
    for fold_idx, fold in enumerate(spec.folds):
        train_indices = sort_order[held_out_by != fold]
        group_starts = np.flatnonzero(np.diff(group_ids[train_indices], prepend=-1))
        groups = group_ids[train_indices[group_starts]]
        train_ratings = ratings[train_indices]
        fold_effects = [
            (values[fold_idx], indices[train_indices]) for values, indices in effects
        ]
        sums[fold_idx, 0][groups] = np.diff(group_starts, append=len(train_indices))
        for variant in range(spec.n_variants):
            residuals = train_ratings
            for values, indices in fold_effects:
                residuals = residuals - values[variant].take(indices)
            sums[fold_idx, 1 + variant][groups] = np.add.reduceat(
                residuals, group_starts
            )
    return FoldValues(keys, sums)


def _fit_user_effects(block: pa.RecordBatch, spec: AggregationPass) -> FoldValues:
    """Refit a block's user effects locally, which is far cheaper than shuffling them."""
    keys, sums = _sum_block(
        block, spec._replace(grain="user_id", taken=spec.users.earlier)
    )
    n = np.maximum(sums[:, :1], 1)
    totals = sums[:, 1:]
    means = np.array(spec.users.means, float)
    lams = np.array(spec.users.lams, float)
    return FoldValues(keys, (totals - n * means[:, None, None]) / (n + lams[:, None]))


def _merge_sums(acc: FoldValues, block_sums: FoldValues) -> FoldValues:
    keys = pa.concat_arrays([acc.keys, block_sums.keys]).unique()
    sums = acc.values
    if len(keys) > sums.shape[2]:
        sums = np.pad(
            sums, [(0, 0), (0, 0), (0, max(len(keys), _CELLS_PER_TASK) - sums.shape[2])]
        )
    key_indices = _find_key_indices(block_sums.keys, keys)
    for idx in np.ndindex(sums.shape[:2]):
        sums[idx][key_indices] += block_sums.values[idx]
    return FoldValues(keys, sums)


def _to_record_batches(
    partial_sums: FoldValues, spec: AggregationPass
) -> Iterator[pa.RecordBatch]:
    for fold, sums in zip(spec.folds, partial_sums.values):
        nonempty = np.flatnonzero(sums[0])
        offsets = np.arange(len(nonempty) + 1, dtype=np.int32) * spec.n_variants
        yield pa.record_batch(
            {
                "fold": np.full(len(nonempty), fold, np.int32),
                spec.grain: partial_sums.keys.take(nonempty),
                "n_ratings": sums[0, nonempty].astype(np.int64),
                "totals": pa.ListArray.from_arrays(
                    offsets, sums[1:, nonempty].T.ravel()
                ),
            }
        )


def _serialize_block(block: pa.RecordBatch, is_hot: bool) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write(block)
    return pa.record_batch(
        {"is_hot": [is_hot], "ratings": [sink.getvalue().to_pybytes()]}
    )


def _find_key_indices(values: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each value's index in ``keys``, or -1 if it is absent. Nulls match each other."""
    return pc.index_in(values, keys).fill_null(-1).to_numpy().astype(np.intp)
