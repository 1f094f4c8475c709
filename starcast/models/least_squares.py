"""NumPy kernels that each alternating least squares (ALS) task runs on its partition of ratings.

Several models are trained together. A ``factors`` value concatenates their factor vectors, and an
``equations`` value concatenates the upper triangles of their normal equations.
A *system* is the augmented matrix of such equations, with the right-hand side as its last column.
If a fold holds out all pairs of a user or movie, it has no ratings and a zero vector in that fold.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Batch sizes: large enough to amortize NumPy overhead, small enough to fit in the CPU cache.
_SYSTEMS_PER_BATCH = 1000
_PAIRS_PER_SLAB = 8192

_USER_SCHEMA = pa.schema(
    {
        "fold": "int32",
        "id": "int64",
        "n_ratings": "int64",
        "factors": pa.list_(pa.float32()),
    }
)


class FactorSettings(NamedTuple):
    """The factor dimension and the per-rating L2 penalties on the user and movie vectors."""

    dim: int
    user_penalty: float
    movie_penalty: float


Models = Sequence[FactorSettings]


class _AdjacencyLists(NamedTuple):
    """Pairs grouped by user or by movie. ``partners`` are indices into the other side's ids."""

    lengths: np.ndarray
    n_ratings: np.ndarray
    partners: np.ndarray
    weights: np.ndarray
    ratings: np.ndarray


class _Block(NamedTuple):
    """A block's sorted ids, per-user pair counts, and pairs sorted by user and movie."""

    user_ids: np.ndarray
    movie_ids: np.ndarray
    lengths: np.ndarray
    movie_of: np.ndarray
    held_out_by: np.ndarray
    n_ratings: np.ndarray
    ratings: np.ndarray
    spreads: np.ndarray

    @property
    def user_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.user_ids), dtype=np.int32), self.lengths)

    def by_user(self, fold: int) -> _AdjacencyLists:
        """Group a fold's training pairs into one (possibly empty) adjacency list per user."""
        indices = np.flatnonzero(self.held_out_by != fold)
        return self._lists(indices, self.user_of, self.movie_of, len(self.user_ids))

    def by_movie(self, fold: int) -> _AdjacencyLists:
        """Group a fold's training pairs into one (possibly empty) adjacency list per movie."""
        indices = np.flatnonzero(self.held_out_by != fold)
        indices = indices[np.argsort(self.movie_of[indices], kind="stable")]
        return self._lists(indices, self.movie_of, self.user_of, len(self.movie_ids))

    def _lists(
        self, indices: np.ndarray, src: np.ndarray, dst: np.ndarray, n: int
    ) -> _AdjacencyLists:
        src_idx = src[indices].astype(int)
        weights = self.n_ratings[indices]
        counts = np.bincount(src_idx, minlength=n), np.bincount(
            src_idx, weights, n
        ).astype(np.int64)
        return _AdjacencyLists(
            *counts, dst[indices], weights.astype(np.float32), self.ratings[indices]
        )


def pack_block(pairs: pa.Table) -> pa.Table:
    """Compress a block's pairs into one row, so that a task can unpack one block at a time."""
    user_ids, user_idx = np.unique(pairs["user_id"].to_numpy(), return_inverse=True)
    movie_ids, movie_idx = np.unique(pairs["movie_id"].to_numpy(), return_inverse=True)
    int_columns = (
        movie_idx,
        pairs["held_out_by"].to_numpy(),
        pairs["n_ratings"].to_numpy(),
    )
    movie_idx, held_out_by, n_ratings = (
        x.astype(np.min_scalar_type(x.max())) for x in int_columns
    )
    ratings = pairs["rating"].to_numpy().astype(np.float32)
    spreads = pairs["spread"].to_numpy()
    order = np.lexsort((held_out_by, movie_idx, user_idx))
    sorted_columns = (
        values[order]
        for values in (movie_idx, held_out_by, n_ratings, ratings, spreads)
    )
    block = _Block(user_ids, movie_ids, np.bincount(user_idx), *sorted_columns)
    batch = pa.record_batch(
        [_as_lists(values[None]) for values in block], _Block._fields
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    packed = {"movie_ids": batch["movie_ids"], "pairs": [sink.getvalue().to_pybytes()]}
    return pa.table({"block": pairs["block"].take([0]), **packed})


def init_user_vectors(
    user_ids: np.ndarray, model: FactorSettings, seed: int
) -> np.ndarray:
    """Generate positive random vectors that depend only on the id and seed, using SplitMix64.

    They are scaled so that the user and movie penalties roughly balance.
    """
    positions = np.arange(model.dim, dtype=np.uint64)
    state = user_ids.astype(np.uint64)[:, None] * np.uint64(model.dim) + positions
    state = state * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed % 2**64)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    scale = 3 / np.sqrt(model.dim) * (model.movie_penalty / model.user_penalty) ** 0.25
    return (state / 2.0**64 * scale).astype(np.float32)


def equation_widths(models: Models) -> list[int]:
    """Return the number of floats that each model occupies in an ``equations`` value."""
    return [model.dim * (model.dim + 3) // 2 for model in models]


def compute_partial_equations(
    lists: pa.Table, movies: pa.Table | None, models: Models, seed: int
) -> pa.Table:
    """Solve or initialize a task's user vectors and sum its partial normal equations per movie.

    A movie with only held-out pairs gets an all-zero partial, so the task still receives its vector.
    """
    fold = lists["fold"][0].as_py()
    movie_ids = np.unique(_flatten_lists(lists["movie_ids"]))
    n_ratings = np.zeros(len(movie_ids), np.int64)
    packed = np.zeros((len(movie_ids), sum(equation_widths(models))), np.float32)
    model_equations = _split_columns(packed, equation_widths(models))
    for block in _blocks(lists):
        if movies is None:
            user_vectors = [
                init_user_vectors(block.user_ids, model, seed) for model in models
            ]
        else:
            _, movie_vectors = _movie_vectors(block, movies, models)
            user_vectors = _user_vectors(block.by_user(fold), movie_vectors, models)
        by_movie = block.by_movie(fold)
        movie_idx = np.searchsorted(movie_ids, block.movie_ids)
        n_ratings[movie_idx] += by_movie.n_ratings
        for model_idx, indices, systems in _build_normal_equations(
            by_movie, user_vectors
        ):
            upper = _upper_triangle(models[model_idx].dim)
            model_equations[model_idx][movie_idx[indices]] += systems.reshape(
                len(indices), -1
            ).take(upper, axis=1)
    partials = pa.table(
        {
            "fold": pa.repeat(lists["fold"][0], len(movie_ids)),
            "movie_id": movie_ids,
            "n_ratings": n_ratings,
            "tasks": _as_lists(
                np.full((len(movie_ids), 1), lists["task"][0].as_py(), np.int32)
            ),
            "equations": _as_bytes(packed),
        }
    )
    return pa.Table.from_batches(partials.to_batches(_SYSTEMS_PER_BATCH))


def merge_partial_equations(
    partials: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum partial equations by movie, fold and optional ``team``. Equal keys must be adjacent."""
    pending = []
    for batch in partials:
        for start in range(0, len(batch), _SYSTEMS_PER_BATCH):
            chunk = batch.slice(start, _SYSTEMS_PER_BATCH)
            merged = _sum_partials_by_key(pa.concat_batches([*pending, chunk]))
            pending = [merged[-1:]]
            if len(merged) > 1:
                yield merged[:-1]
    yield from pending


def solve_movies(
    partials: Iterable[pa.RecordBatch], models: Models
) -> Iterator[pa.RecordBatch]:
    """Merge partial equations, presorted by movie and fold, and solve for the movie vectors."""
    return (
        _solve_packed(movies, models) for movies in merge_partial_equations(partials)
    )


def solve_fold(
    lists: pa.Table, movies: pa.Table | None, models: Models, seed: int
) -> pa.Table:
    """Run one ALS iteration for a single-task fold, whose partial equations need no merging."""
    equations = compute_partial_equations(lists, movies, models, seed).to_batches()
    return pa.Table.from_batches(_solve_packed(batch, models) for batch in equations)


def solve_users(lists: pa.Table, movies: pa.Table, models: Models) -> pa.Table:
    """Solve for the user vectors in zero or more blocks."""
    results = [_USER_SCHEMA.empty_table()]
    for block in _blocks(lists):
        by_user = block.by_user(lists["fold"][0].as_py())
        _, movie_vectors = _movie_vectors(block, movies, models)
        users = {
            "fold": pa.repeat(lists["fold"][0], len(block.user_ids)),
            "id": block.user_ids.copy(),
            "n_ratings": by_user.n_ratings,
            "factors": _as_lists(
                np.hstack(_user_vectors(by_user, movie_vectors, models))
            ),
        }
        results.append(pa.table(users).filter(by_user.lengths > 0))
    return pa.concat_tables(results)


def sum_errors(
    lists: pa.Table, movies: pa.Table, models: Models, score_training: bool
) -> pa.Table:
    """Sum ratings and squared errors per block for training, warm and cold-start held-out pairs."""
    fold, records = lists["fold"][0].as_py(), []
    for block in _blocks(lists):
        by_user = block.by_user(fold)
        user_idx = block.user_of
        movie_idx = block.movie_of
        is_trained, movie_vectors = _movie_vectors(block, movies, models)
        user_vectors = _user_vectors(by_user, movie_vectors, models)
        held_out_mask = block.held_out_by == fold
        cold_mask = ~is_trained[movie_idx] | (by_user.lengths == 0)[user_idx]
        for is_held_out, is_cold in ((False, False), (True, False), (True, True)):
            indices = np.flatnonzero(
                (held_out_mask == is_held_out) & (cold_mask == is_cold)
            )
            weights = block.n_ratings[indices].astype(int)
            ratings = block.ratings[indices]
            squared_errors = np.full(len(models), block.spreads[indices].sum())
            is_scored = is_held_out or score_training
            for start in range(0, len(indices) if is_scored else 0, _PAIRS_PER_SLAB):
                slab = slice(start, start + _PAIRS_PER_SLAB)
                rows = user_idx[indices[slab]]
                columns = movie_idx[indices[slab]]
                for model_idx, (user_factors, movie_factors) in enumerate(
                    zip(user_vectors, movie_vectors)
                ):
                    pred = np.einsum(
                        "pk,pk->p", user_factors[rows], movie_factors[columns]
                    ).astype(float)
                    squared_errors[model_idx] += (
                        weights[slab] * (ratings[slab] - pred) ** 2
                    ).sum()
            records.append(
                {
                    "fold": np.int32(fold),
                    "is_held_out": is_held_out,
                    "is_cold": is_cold,
                    "n": weights.sum(),
                    "total": (weights * ratings).sum(),
                    "squares": squared_errors * is_scored,
                }
            )
    return pa.Table.from_pylist(records)


def _blocks(lists: pa.Table) -> Iterator[_Block]:
    """Deserialize a task's blocks one at a time, ordered by block number."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for row in np.argsort(lists["block"].to_numpy()):
        table = pa.ipc.open_stream(
            lists["pairs"][row].as_buffer(), options=options
        ).read_all()
        yield _Block(*map(_flatten_lists, table.columns))


def _movie_vectors(
    block: _Block, movies: pa.Table, models: Models
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a mask of the block's trained movies and each model's vectors for all its movies."""
    dims = [model.dim for model in models]
    block_movies = movies.take(pc.index_in(block.movie_ids, movies["movie_id"]))
    factors = _flatten_lists(block_movies["factors"]).reshape(-1, sum(dims))
    return block_movies["n_ratings"].to_numpy() > 0, _split_columns(factors, dims)


def _user_vectors(
    by_user: _AdjacencyLists, movie_vectors: Sequence[np.ndarray], models: Models
) -> list[np.ndarray]:
    n_ratings = by_user.n_ratings
    vectors = [np.zeros((len(n_ratings), model.dim), np.float32) for model in models]
    for model_idx, indices, systems in _build_normal_equations(by_user, movie_vectors):
        vectors[model_idx][indices] = _solve_cholesky(
            systems, models[model_idx].user_penalty * n_ratings[indices]
        )
    return vectors


def _build_normal_equations(
    lists: _AdjacencyLists, fixed_vectors: Sequence[np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the model index, list indices and systems for each batch of non-empty ``lists``.

    Lists of similar length are padded with zero-weight pairs and multiplied as one array (a slab).
    """
    lengths, _, partners, weights, ratings = lists
    starts = np.cumsum(lengths) - lengths
    padded_vectors = [np.pad(vectors, [(0, 0), (0, 1)]) for vectors in fixed_vectors]
    longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    for start in range(0, len(longest_first), _SYSTEMS_PER_BATCH):
        indices = longest_first[start : start + _SYSTEMS_PER_BATCH]
        slabs = []
        rows = slice(0, 0)
        while rows.stop < len(indices):
            offsets = np.arange(lengths[indices[rows.stop]])
            rows = slice(rows.stop, rows.stop + max(1, _PAIRS_PER_SLAB // len(offsets)))
            valid_mask = offsets < lengths[indices[rows], None]
            pair_idx = (starts[indices[rows], None] + offsets) * valid_mask
            masked_weights = weights[pair_idx] * valid_mask
            slabs.append(
                (
                    rows,
                    partners[pair_idx].astype(int),
                    masked_weights,
                    ratings[pair_idx],
                )
            )
        for model_idx, vectors in enumerate(padded_vectors):
            systems = np.empty(
                (len(indices), vectors.shape[1] - 1, vectors.shape[1]), np.float32
            )
            for rows, slab_partners, slab_weights, slab_ratings in slabs:
                augmented = vectors.take(slab_partners, axis=0)
                weighted = np.einsum("lpk,lp->lpk", augmented, slab_weights)
                augmented[..., -1] = slab_ratings
                np.matmul(weighted[..., :-1].mT, augmented, out=systems[rows])
            yield model_idx, indices, systems


def _solve_cholesky(systems: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve ridge systems from their upper triangles by Cholesky decomposition.

    Each step is vectorized across systems, which is faster than ``linalg.solve`` at this small size.
    """
    u = np.ascontiguousarray(np.moveaxis(systems, 0, -1))
    dim = systems.shape[1]
    for i in range(dim):
        u[i, i:] -= np.einsum("ks,kjs->js", u[:i, i], u[:i, i:])
        u[i, i] = np.maximum(u[i, i], 0) + penalties
        u[i, i:] /= np.sqrt(u[i, i])
    x = u[:, dim]
    for i in reversed(range(dim)):
        x[i] = (x[i] - np.einsum("js,js->s", u[i, i + 1 : dim], x[i + 1 :])) / u[i, i]
    return x.T


def _sum_partials_by_key(partials: pa.RecordBatch) -> pa.RecordBatch:
    """Merge consecutive partial equations with the same keys into one row."""
    key_columns = {"fold", "movie_id", "team"}.intersection(partials.schema.names)
    keys = {name: partials[name].to_numpy() for name in key_columns}
    is_new_key = np.any([key[1:] != key[:-1] for key in keys.values()], axis=0)
    bounds = np.flatnonzero(np.r_[True, is_new_key, True])
    starts, lengths = bounds[:-1], np.diff(bounds)
    equations = _from_bytes(partials["equations"])
    tasks = partials["tasks"]
    sums = np.empty((len(starts), equations.shape[1]), np.float32)
    for length in np.unique(lengths):
        runs = np.flatnonzero(lengths == length)
        sums[runs] = equations[starts[runs, None] + np.arange(length)].sum(axis=1)
    merged = {
        **{name: key[starts] for name, key in keys.items()},
        "n_ratings": np.add.reduceat(partials["n_ratings"].to_numpy(), starts),
        "tasks": pa.ListArray.from_arrays(tasks.offsets.take(bounds), tasks.values),
        "equations": _as_bytes(sums),
    }
    return pa.record_batch(merged, partials.schema)


def _solve_packed(movies: pa.RecordBatch, models: Models) -> pa.RecordBatch:
    model_equations = _split_columns(
        _from_bytes(movies["equations"]), equation_widths(models)
    )
    n_ratings = np.maximum(movies["n_ratings"].to_numpy(), 1)
    vectors = []
    for (dim, _, penalty), equations in zip(models, model_equations):
        systems = np.empty((dim * (dim + 1), len(movies)), np.float32)
        systems[_upper_triangle(dim)] = equations.T
        vectors.append(
            _solve_cholesky(systems.T.reshape(-1, dim, dim + 1), penalty * n_ratings)
        )
    return movies.drop_columns("equations").append_column(
        "factors", _as_lists(np.hstack(vectors))
    )


def _upper_triangle(dim: int) -> np.ndarray:
    """Return the flat indices of a system's upper triangle, as stored in ``equations``."""
    return np.flatnonzero(np.arange(dim)[:, None] <= np.arange(dim + 1))


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _split_columns(matrix: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    return np.hsplit(matrix, np.cumsum(widths)[:-1])


def _as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _as_bytes(matrix: np.ndarray) -> pa.Array:
    """Encode each row as a binary value, which Spark transfers much faster than a long array."""
    offsets = pa.array(
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(matrix)]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def _from_bytes(rows: pa.Array) -> np.ndarray:
    width = len(rows[0].as_py()) // 4
    packed = rows.cast(pa.binary(4 * width))
    values = np.frombuffer(
        packed.buffers()[1], np.float32, (packed.offset + len(rows)) * width
    )
    return values.reshape(-1, width)[packed.offset :]
