"""Bounded Levenshtein distance using the banded variant of Myers' bit-parallel algorithm (Hyyrö, 2003)."""

from __future__ import annotations


def is_within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the strings differ by at most ``limit`` code point insertions, deletions and substitutions."""
    return _banded_distance(first, second, limit) is not None


def levenshtein_distance(first: str, second: str) -> int:
    """Compute the exact edit distance, doubling the band limit until the distance is within it."""
    limit = 2
    while (distance := _banded_distance(first, second, limit)) is None:
        limit *= 2
    return distance


def _banded_distance(first: str, second: str, limit: int) -> int | None:
    """Return the edit distance, or None if it exceeds ``limit``.

    Only the ``2 * limit + 1`` diagonals around the main diagonal can affect the result. Their vertical deltas
    are stored in two bit vectors that shift down one row per column, so each column takes a constant
    number of operations. The scan exits early once the score on the final diagonal exceeds the limit.
    """
    if len(first) < len(second):
        first, second = second, first
    distance = len(first) - len(second)
    if distance > limit:
        return None
    prefix_length = common_prefix_length(first, second)
    first = first[prefix_length:]
    second = second[prefix_length:]
    suffix_length = common_prefix_length(first[::-1], second[::-1])
    pattern = first[: len(first) - suffix_length]
    text = second[: len(second) - suffix_length]

    # In column j, bit b represents row j + b - limit. Virtual rows above the first have a vertical delta of -1.
    # As in the paper, vp/vn and hp/hn mark positive/negative vertical and horizontal deltas, and d0 zero diagonal deltas.
    band_width = 2 * limit + 1
    band_mask = (1 << band_width) - 1
    final_diagonal_bit = 1 << (limit + distance)
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    for column, char in enumerate(text):
        match_mask, top_row = 0, column - limit
        row = pattern.find(char, max(top_row, 0), top_row + band_width)
        while row >= 0:
            match_mask |= 1 << (row - top_row)
            row = pattern.find(char, row + 1, top_row + band_width)
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & final_diagonal_bit:
            distance += 1
            if distance > limit:
                return None
        hp, hn = vn | ~(d0 | vp), d0 & vp
        d0 >>= 1
        vp, vn = (hn | ~(d0 | hp)) & band_mask, d0 & hp
    return distance


def common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first.startswith(second[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low
