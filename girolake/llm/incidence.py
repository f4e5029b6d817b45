"""NumPy routines that each task runs on its tile of a sparse incidence matrix."""

from collections.abc import Sequence

import numpy as np

# Columns above the entry limit are cheaper to multiply as dense stripes of `_STRIPE_COLUMNS` columns.
_MAX_SPARSE_ENTRIES = 16
_STRIPE_COLUMNS = 2048


def count_pairwise_overlaps(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Multiply a binary matrix by its transpose; the diagonal of the result is not reliable.

    Each row is given as an array of its distinct nonzero column ids.
    """
    entries = np.concatenate(rows)
    sort_order = np.argsort(entries)
    row_indices = np.repeat(np.arange(len(rows)), [len(row) for row in rows])[
        sort_order
    ]
    _, col_counts = np.unique(entries[sort_order], return_counts=True)

    def select_columns(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        col_indices = np.repeat(np.arange(np.count_nonzero(mask)), col_counts[mask])
        return row_indices[np.repeat(mask, col_counts)], col_indices

    overlaps = np.zeros((len(rows), len(rows)), np.int64)
    is_dense = col_counts > _MAX_SPARSE_ENTRIES
    _add_sparse_overlaps(overlaps, *select_columns((col_counts > 1) & ~is_dense))
    _add_dense_overlaps(overlaps, *select_columns(is_dense))
    return overlaps


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _add_sparse_overlaps(
    overlaps: np.ndarray, row_indices: np.ndarray, col_indices: np.ndarray
) -> None:
    """Add sparse-column overlaps. Entries are sorted by column, so only small offsets can match."""
    for offset in range(1, _MAX_SPARSE_ENTRIES):
        matches = np.flatnonzero(col_indices[:-offset] == col_indices[offset:])
        if not len(matches):
            return
        pairs = row_indices[matches], row_indices[matches + offset]
        np.add.at(overlaps, pairs, 1)
        np.add.at(overlaps, pairs[::-1], 1)


def _add_dense_overlaps(
    overlaps: np.ndarray, row_indices: np.ndarray, col_indices: np.ndarray
) -> None:
    num_cols = col_indices.max(initial=-1) + 1
    for start in range(0, num_cols, _STRIPE_COLUMNS):
        entry_slice = slice(
            *np.searchsorted(col_indices, [start, start + _STRIPE_COLUMNS])
        )
        stripe = np.zeros(
            (len(overlaps), min(num_cols - start, _STRIPE_COLUMNS)), np.float32
        )
        stripe[row_indices[entry_slice], col_indices[entry_slice] - start] = 1
        overlaps += (stripe @ stripe.T).astype(np.int64)
