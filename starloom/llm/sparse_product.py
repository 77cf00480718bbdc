"""Multiply two row blocks of a sparse binary matrix to count shared columns per row pair."""

import numpy as np

from starloom.llm.arrays import (
    lengths_to_offsets,
    chunk_by_weight,
    owners,
    positions_in_sequence,
)

# A dense multiply-add is about this many times cheaper than a scatter-add for one pair.
DENSE_SPEEDUP = 256
# Maximum number of elements per dense panel, and of pairs per sparse chunk.
WORKSPACE = 1 << 21

RowBlock = tuple[np.ndarray, np.ndarray]


def count_overlaps(left: RowBlock, right: RowBlock) -> np.ndarray:
    """Compute ``left @ right.T``. Each block is a tuple of flattened column IDs and row lengths.

    Frequent columns are multiplied as dense panels; the rest are accumulated pair by pair.
    """
    (left_ids, left_lengths), (right_ids, right_lengths) = left, right
    result = np.zeros((len(left_lengths), len(right_lengths)), np.int64)
    if not len(left_ids) or not len(right_ids):
        return result
    ids, columns = np.unique(np.concatenate([left_ids, right_ids]), return_inverse=True)
    left_entries = np.stack([owners(left_lengths), columns[: len(left_ids)]])
    right_entries = np.stack([owners(right_lengths), columns[len(left_ids) :]])
    operands = left_entries, right_entries
    pair_counts = np.multiply(
        *(np.bincount(entries[1], minlength=len(ids)) for entries in operands)
    )
    is_dense = pair_counts * DENSE_SPEEDUP >= result.size
    for mask, add_product in (
        (is_dense, _add_dense_product),
        (~is_dense & (pair_counts > 0), _add_sparse_product),
    ):
        if mask.any():
            add_product(
                result, *(_select_columns(entries, mask) for entries in operands)
            )
    return result


def _select_columns(
    entries: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and renumbered column indices of the entries in the selected columns."""
    rows, columns = entries[:, mask[entries[1]]]
    return rows, (np.cumsum(mask) - 1)[columns]


def _add_dense_product(result: np.ndarray, left, right) -> None:
    n_columns = left[1].max() + 1
    width = min(max(WORKSPACE // max(result.shape), 1), n_columns)
    for start in range(0, n_columns, width):
        panels = [np.zeros((height, width), np.float32) for height in result.shape]
        for panel, (rows, columns) in zip(panels, (left, right)):
            in_panel = (columns >= start) & (columns < start + width)
            panel[rows[in_panel], columns[in_panel] - start] = 1
        result += (panels[0] @ panels[1].T).astype(np.int64)


def _add_sparse_product(result: np.ndarray, left, right) -> None:
    (left_rows, left_columns), (right_rows, right_columns) = left, right
    rows_by_column = right_rows[np.argsort(right_columns)]
    column_counts = np.bincount(right_columns)
    offsets = lengths_to_offsets(column_counts)[left_columns]
    match_counts = column_counts[left_columns]
    for chunk in chunk_by_weight(match_counts, WORKSPACE):
        counts = match_counts[chunk]
        matched_rows = rows_by_column[
            np.repeat(offsets[chunk], counts) + positions_in_sequence(counts)
        ]
        np.add.at(
            result.ravel(),
            np.repeat(left_rows[chunk] * result.shape[1], counts) + matched_rows,
            1,
        )
