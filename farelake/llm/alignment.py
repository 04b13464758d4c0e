"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its half-open word span [start, end) in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment using O(len(passage)) memory. All fields are 0 if no words match."""
    score, query_end, end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, row, column) for the maximum of the score matrix. Ties resolve to the first occurrence."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for row_idx, word in enumerate(query, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        # The gap penalty is linear, so a cumulative maximum gives the best horizontal gap for every cell.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best_cell[0]:
            best_cell = int(row[col_idx]), row_idx, col_idx
    return best_cell
