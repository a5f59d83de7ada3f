"""Dense linear algebra on Arrow batches, for matrix products that Spark SQL does not provide."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# Maximum number of cells in an intermediate matrix, to bound memory use per task.
MAX_CELLS = 1_000_000
# Relative tolerance for the error from rounding a score to single precision.
SCORE_TOLERANCE_FACTOR = 1 + 1e-6
MAX_ITEMS_PER_TILE = 256
# Sized so that the product of a query batch and a tile fits in the CPU cache.
QUERIES_PER_BATCH = 1024


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(lists), width)


def nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index (lowest on ties) and Euclidean distance to it."""
    batch_size = max(1, MAX_CELLS // len(centers))
    nearest = np.empty(len(points), np.int32)
    for start in range(0, len(points), batch_size):
        nearest[start : start + batch_size] = _nearest_center_indices(
            points[start : start + batch_size], centers
        )
    return nearest, np.sqrt(_squared_norms(points - centers[nearest]))


def _nearest_center_indices(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Find nearest centers with one matrix product, using exact distances to resolve near ties."""
    center_norms = _squared_norms(centers)
    approx_scores = center_norms - 2 * points @ centers.T
    tolerance = 1e-12 * (_squared_norms(points)[:, None] + center_norms)
    is_candidate = approx_scores - tolerance <= (approx_scores + tolerance).min(
        axis=1, keepdims=True
    )
    nearest = approx_scores.argmin(axis=1)
    ambiguous = np.flatnonzero(is_candidate.sum(axis=1) != 1)
    if len(ambiguous):
        nearest[ambiguous] = np.argmin(
            [_squared_norms(points[ambiguous] - c) for c in centers], axis=0
        )
    return nearest


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)


class TopLists(NamedTuple):
    """The top-N item ``ids`` and ``scores`` for each query. Empty slots have a score of -inf."""

    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def empty(cls, n_queries: int, n: int) -> "TopLists":
        """Create a list of ``n`` empty slots for each query."""
        return cls(
            np.zeros((n_queries, n), np.int64),
            np.full((n_queries, n), -np.inf, np.float32),
        )


def update_top_dot_products(
    queries: np.ndarray,
    item_ids: np.ndarray,
    items: np.ndarray,
    current_top: TopLists,
    excluded: np.ndarray = np.zeros((2, 0), np.int64),
) -> TopLists:
    """Merge ``items`` into each query's top-N list, ranked by dot product.

    Each column of ``excluded`` is a (query index, item id) pair to skip. Items are scanned in
    descending norm order, and a query stops early once no remaining item can reach its Nth score.
    Scores are rounded to single precision so that identical items tie; ties go to the smaller id.
    A tile of items is scored exactly only for queries that a cheaper upper bound cannot prune.
    """
    top_ids = current_top.ids.copy()
    top_scores = current_top.scores.copy()
    n = top_scores.shape[1]
    item_norms = np.sqrt(_squared_norms(items))
    query_norms = np.sqrt(_squared_norms(queries))
    pending = np.arange(len(queries))
    unit_queries = (queries / np.where(query_norms, query_norms, 1)[:, None]).astype(
        np.float32
    )
    norm_order = np.argsort(-item_norms)
    excluded_ranks = pd.Index(item_ids[norm_order]).get_indexer(excluded[1])
    excluded = excluded[:, np.argsort(excluded_ranks)]
    excluded_ranks = np.sort(excluded_ranks)
    tile_size = min(MAX_ITEMS_PER_TILE, max(1, MAX_CELLS // max(1, len(queries))))
    for start in range(0, len(items), tile_size):
        tile = norm_order[start : start + tile_size]
        norm_bounds = query_norms[pending] * item_norms[tile[0]]
        thresholds = top_scores[pending, -1]
        can_improve = norm_bounds * SCORE_TOLERANCE_FACTOR >= thresholds
        if not can_improve.any():
            break
        is_active = np.zeros(len(queries), bool)
        tile_bounds = _product_bounds(
            unit_queries, items[tile] / (item_norms[tile[0]] or 1)
        )
        is_active[pending] = (
            norm_bounds * tile_bounds + np.finfo(np.float32).tiny >= thresholds
        )
        # Dropping finished queries copies the arrays, so defer it until enough have finished.
        if can_improve.mean() < 0.9:
            pending = pending[can_improve]
            unit_queries = unit_queries[can_improve]
        tile = tile[np.argsort(item_ids[tile])]
        active = np.flatnonzero(is_active)
        scores = (queries[active] @ items[tile].T).astype(np.float32)
        tile_excluded = excluded[
            :, slice(*np.searchsorted(excluded_ranks, [start, start + tile_size]))
        ]
        rows, ids = tile_excluded[:, is_active[tile_excluded[0]]]
        scores[np.searchsorted(active, rows), np.searchsorted(item_ids[tile], ids)] = (
            -np.inf
        )

        improved = scores.max(axis=1) >= top_scores[active, -1]
        active = active[improved]
        columns, scores = _top_n_per_row(scores[improved], min(n, len(tile)))
        ids = np.hstack([top_ids[active], item_ids[tile][columns]])
        scores = np.hstack([top_scores[active], scores])
        top_indices = np.lexsort((ids, -scores))[:, :n]
        top_ids[active] = np.take_along_axis(ids, top_indices, axis=1)
        top_scores[active] = np.take_along_axis(scores, top_indices, axis=1)
    return TopLists(top_ids, top_scores)


def _product_bounds(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return an upper bound on each query's maximum dot product. Norms must be at most 1."""
    items = items.astype(np.float32)
    batches = np.split(
        queries, range(QUERIES_PER_BATCH, len(queries), QUERIES_PER_BATCH)
    )
    tolerance = (items.shape[1] + 4) * np.finfo(np.float32).eps
    return (
        np.concatenate([(items @ batch.T).max(axis=0) for batch in batches]) + tolerance
    )


def _top_n_per_row(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``n`` columns and values, leftmost on ties. Mutates ``scores``."""
    rows = np.arange(len(scores))
    columns, values = [], []
    for _ in range(n):
        columns.append(scores.argmax(axis=1))
        values.append(scores[rows, columns[-1]])
        scores[rows, columns[-1]] = -np.inf
    return np.column_stack(columns), np.column_stack(values)
