"""NumPy kernels for the neighbourhood model, run per task on a strip (partition) of target movies.

Movies are indexed from 0 in id order. With ``n`` strips, movie ``m`` is row ``m // n`` of strip
``m % n``. Each user row lists the rated ``movies`` in ascending order and their ``residuals``.
Target rows store their arrays as binary values, which Spark transfers much faster than long arrays.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_PRODUCTS_PER_STEP = 50_000
_TIE_DECIMALS = 9

# Residual vectors below the minimum norm have no defined cosine, and similarities below the
# minimum round to zero.
_MIN_LENGTH = 1e-9
_MIN_SIMILARITY = 0.5e-9

_SUMS = ("n_users", "products", "target_squares", "other_squares")
_SHIFT_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "movie_no": pa.int32(),
        "n_neighbours": pa.int32(),
        "shift": pa.float64(),
    }
)


def sum_cosine_terms(
    strip: int, users: Iterable[pa.RecordBatch], n_strips: int, n_movies: int
) -> Iterator[pa.RecordBatch]:
    """Sum the cosine similarity terms of each (target, movie) pair over users who rated both."""
    strip_movies = np.arange(strip, n_movies, n_strips, dtype=np.int32)
    sums = np.zeros((len(_SUMS), len(strip_movies) * n_movies))
    for batch in users:
        movies, residuals = (
            batch[name].flatten().to_numpy() for name in ("movies", "residuals")
        )
        lengths = batch["movies"].value_lengths().to_numpy()
        user_idx = np.repeat(np.arange(len(batch)), lengths)
        starts = np.cumsum(lengths) - lengths
        target_idx = np.flatnonzero(movies % n_strips == strip)
        target_idx = target_idx[np.argsort(movies[target_idx], kind="stable")]
        chunk_ids = np.cumsum(lengths[user_idx[target_idx]]) // _PRODUCTS_PER_STEP
        for chunk in np.split(target_idx, np.flatnonzero(np.diff(chunk_ids)) + 1):
            counts = lengths[user_idx[chunk]]
            offsets = starts[user_idx[chunk]] - (np.cumsum(counts) - counts)
            other_idx = np.arange(counts.sum()) + np.repeat(offsets, counts)
            rows = movies[chunk].astype(np.int64) // n_strips
            pair_idx = np.repeat(rows * n_movies, counts) + movies[other_idx]
            x = np.repeat(residuals[chunk], counts)
            y = residuals[other_idx]
            for total, terms in zip(sums, (1.0, x * y, x * x, y * y)):
                np.add.at(total, pair_idx, terms)
    for row in range(len(strip_movies)):
        target_sums = sums[:, row * n_movies : (row + 1) * n_movies]
        co_rated = np.flatnonzero(target_sums[0]).astype(np.int32)
        if len(co_rated):
            columns = [
                strip_movies[[row]],
                [co_rated.tobytes()],
                [target_sums[:, co_rated].tobytes()],
            ]
            yield pa.record_batch(columns, ["target", "others", "sums"])


def compute_target_similarities(
    target: int, parts: Iterable[pa.RecordBatch], n_movies: int, shrinkage: float
) -> pa.RecordBatch:
    """Merge a target's partial sums across user partitions and return its positive similarities."""
    totals = np.zeros((len(_SUMS), n_movies))
    for batch in parts:
        for others, sums in zip(
            _decode_arrays(batch["others"], np.int32),
            _decode_arrays(batch["sums"], float),
        ):
            for total, terms in zip(totals, sums.reshape(len(_SUMS), -1)):
                total[others] += terms
    n_users = totals[0]
    dot_products = totals[1]
    norms = np.sqrt(totals[2:])
    others = np.flatnonzero(norms.min(axis=0) >= _MIN_LENGTH).astype(np.int32)
    cosines = dot_products[others] / (norms[0, others] * norms[1, others])
    similarities = cosines * n_users[others] / (n_users[others] + shrinkage)
    mask = (similarities > _MIN_SIMILARITY) & (others != target)
    columns = [
        np.int32([target]),
        [others[mask].tobytes()],
        [similarities[mask].tobytes()],
    ]
    return pa.record_batch(columns, ["target", "others", "similarities"])


def compute_user_adjustments(
    users: pa.Table, targets: pa.Table, n_strips: int, n_movies: int, n_neighbours: int
) -> pa.Table:
    """Compute a rating adjustment for each movie in a user's ``asked`` list.

    The adjustment is the similarity-weighted mean of the user's residuals on the nearest neighbours
    among the movies they rated.
    """
    if not len(users) or not len(targets):
        return _SHIFT_SCHEMA.empty_table()
    similarities = np.zeros((len(range(0, n_movies, n_strips)), n_movies))
    decoded = _decode_arrays(targets["others"], np.int32), _decode_arrays(
        targets["similarities"], float
    )
    for target, others, values in zip(targets["target"].to_numpy(), *decoded):
        similarities[target // n_strips, others] = values
    results = []
    for batch in users.to_batches():
        names = ("asked", "movies", "residuals")
        queries, movies, residuals = (
            batch[name].flatten().to_numpy() for name in names
        )
        user_idx = np.repeat(
            np.arange(len(batch)), batch["asked"].value_lengths().to_numpy()
        )
        lengths = batch["movies"].value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        counts = np.empty(len(queries), np.int32)
        adjustments = np.empty(len(queries))
        for chunk in _batch_by_length(lengths[user_idx]):
            offsets = np.arange(lengths[user_idx[chunk[0]]])
            is_valid = offsets < lengths[user_idx[chunk], None]
            rating_idx = (starts[user_idx[chunk], None] + offsets) * is_valid
            candidates = (
                similarities[queries[chunk, None] // n_strips, movies[rating_idx]]
                * is_valid
            )
            ranking = np.argsort(
                -candidates.round(_TIE_DECIMALS), axis=1, kind="stable"
            )
            nearest = np.arange(len(chunk))[:, None], ranking[:, :n_neighbours]
            weights = candidates[nearest]
            counts[chunk] = np.count_nonzero(weights, axis=1)
            totals = np.where(counts[chunk], weights.sum(axis=1), 1)
            adjustments[chunk] = (weights * residuals[rating_idx[nearest]]).sum(
                axis=1
            ) / totals
        columns = [batch["user_id"].take(user_idx), queries, counts, adjustments]
        results.append(pa.record_batch(columns, _SHIFT_SCHEMA))
    return pa.Table.from_batches(results)


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield chunks of list indices, longest first, that fit one step when padded to the longest."""
    remaining = np.argsort(-lengths)
    while len(remaining):
        chunk, remaining = np.split(
            remaining, [max(1, _PRODUCTS_PER_STEP // lengths[remaining[0]])]
        )
        yield chunk


def _decode_arrays(
    column: pa.Array | pa.ChunkedArray, kind: type
) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py(), kind) for value in column)
