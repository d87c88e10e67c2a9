"""Edit distance and local alignment for sequences of word hashes."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_UNREACHED = -(1 << 40)
_ORIGIN_BITS = 12
_WORD_CLASSES = 4096


def banded_distance(
    source: np.ndarray, target: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance between two sequences, or ``None`` if it exceeds ``max_distance``.

    Uses Ukkonen's banded alignment. It visits only the diagonals that can reach the end within ``max_distance``
    edits and stores only the furthest row of each, so memory is linear in the band width.
    """
    end_diagonal = len(target) - len(source)
    if abs(end_diagonal) > max_distance:
        return None
    centre = max_distance + 1
    furthest = np.full(2 * centre + 1, _UNREACHED)
    furthest[centre] = -1
    for edits in range(max_distance + 1):
        low = centre + max(-edits, end_diagonal - max_distance + edits)
        high = centre + min(edits, end_diagonal + max_distance - edits) + 1
        diagonals = np.arange(low, high) - centre
        substituted = furthest[low:high]
        deleted = furthest[low + 1 : high + 1]
        inserted = furthest[low - 1 : high - 1]
        ends = np.minimum(len(source), len(target) - diagonals)
        rows = np.minimum(
            np.maximum(np.maximum(substituted, deleted) + 1, inserted), ends
        )
        furthest[low:high] = _extend_diagonals(source, target, diagonals, rows, ends)
        if furthest[centre + end_diagonal] == len(source):
            return edits
    return None


def _extend_diagonals(
    source: np.ndarray,
    target: np.ndarray,
    diagonals: np.ndarray,
    rows: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Advance each diagonal's row while the sequences match."""
    active = np.flatnonzero(rows < ends)
    active = active[source[rows[active]] == target[rows[active] + diagonals[active]]]
    while len(active):
        lookahead = rows[active, None] + np.arange(64)
        matches = source.take(lookahead, mode="clip") == target.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        matches = np.logical_and.accumulate(
            matches & (lookahead < ends[active, None]), axis=1
        )
        rows[active] += matches.sum(axis=1)
        active = active[matches[:, -1]]
    return rows


def score_upper_bounds(queries: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return an upper bound on each row pair's local alignment score, in time linear in the passage length.

    The bound is the passage's maximum subarray score when every word that may be in the query matches, in any order.
    """
    rows = np.arange(len(queries))[:, None]
    in_query = np.zeros((len(queries), _WORD_CLASSES), bool)
    in_query[rows, queries & (_WORD_CLASSES - 1)] = True
    prefix_sums = np.where(
        in_query[rows, passages & (_WORD_CLASSES - 1)], MATCH, max(MISMATCH, GAP)
    ).cumsum(axis=1)
    return (
        prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=1)
    ).max(axis=1)


def smith_waterman(
    queries: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row pair's best local alignment score, with its start and end offsets in the passage.

    Both matrices must be padded with values that never match. Passages are limited to 4,095 words.
    """
    # Each cell packs its score into the high bits and the alignment's start column into the low bits.
    match, mismatch, gap = (
        np.int32(score << _ORIGIN_BITS) for score in (MATCH, MISMATCH, GAP)
    )
    columns = np.arange(passages.shape[1] + 1, dtype=np.int32)
    cells = np.tile(columns, (len(passages), 1))
    best = cells.copy()
    for word in queries.T:
        diagonal = cells[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        cells[:, 1:] = np.maximum(np.maximum(diagonal, cells[:, 1:] + gap), columns[1:])
        cells = np.maximum.accumulate(cells - columns * gap, axis=1) + columns * gap
        np.maximum(best, cells, out=best)
    ends = (best >> _ORIGIN_BITS).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), ends], 1 << _ORIGIN_BITS)
    return scores, starts, ends
