"""Per-task kernel of ``top_k_by_dot_product``: scores a query block against a candidate tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCORES_PER_STEP = 500_000
_STRETCHES_PER_PLACE = 4
_ROUNDING_MARGIN = 1e-9
_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "candidate_id": pa.int64(), "score": pa.float64()}
)


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _select_top_k_candidates(
    scores: np.ndarray, length: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of a superset of each row's top ``length`` finite scores.

    Each row is split into chunks. If the maxima of ``length`` chunks reach a threshold, any score
    more than ``tolerance`` below that threshold can be pruned.
    """
    chunk_size = max(1, scores.shape[1] // (_STRETCHES_PER_PLACE * length))
    chunk_maxima = np.maximum.reduceat(
        scores, np.arange(0, scores.shape[1], chunk_size), axis=1
    )
    threshold = np.sort(chunk_maxima, axis=1)[:, -length:][:, :1]
    mask = scores > threshold - tolerance - _ROUNDING_MARGIN * (1 + np.abs(threshold))
    return np.divmod(np.flatnonzero(mask), scores.shape[1])


def best_of_tile(
    block: pa.Table, tile: pa.Table, length: int, max_score: float, decimals: int | None
) -> pa.Table:
    """Return each query's top ``length`` candidates in the tile, excluding its ``barred`` ids.

    Floating-point error in a matrix product can vary by position, making equal scores differ. The
    product is therefore only used to prune candidates. The remaining pairs are rescored
    individually so that ties are exact.
    """
    if not len(block) or not len(tile):
        return _SCHEMA.empty_table()
    tile = tile.sort_by("candidate_id")
    candidate_ids = tile["candidate_id"].to_numpy()
    candidates = _to_matrix(tile)
    results = []
    for queries in block.combine_chunks().to_batches(
        max(1, _SCORES_PER_STEP // len(tile))
    ):
        vectors = _to_matrix(queries)
        excluded = queries["barred"]
        scores = vectors @ candidates.T
        excluded_columns = np.searchsorted(candidate_ids, excluded.flatten().to_numpy())
        scores[pc.list_parent_indices(excluded).to_numpy(), excluded_columns] = -np.inf

        rows, columns = _select_top_k_candidates(
            scores, length, 0 if decimals is None else 10.0**-decimals
        )
        exact_scores = (
            (vectors[rows] * candidates[columns])
            .sum(axis=1)
            .clip(-max_score, max_score)
        )
        if decimals is not None:
            exact_scores = exact_scores.round(decimals)
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_k = np.lexsort((columns, -exact_scores, rows))[ranks < length]
        ids = [queries["query_id"].take(rows[top_k]), candidate_ids[columns[top_k]]]
        results.append(pa.record_batch([*ids, exact_scores[top_k]], _SCHEMA))
    return pa.Table.from_batches(results)
