"""Bounded-depth suffix arrays and longest previous factors (Crochemore and Ilie, 2008)."""

from __future__ import annotations

import numpy as np

BYTE_LIMITS = np.array([256**n_bytes for n_bytes in range(1, 8)], np.uint64)


def build_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset of `data`, zero-padded past the end, as a uint64.

    Values are big-endian so that numeric order matches lexicographic byte order.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def get_prefixes(
    uint64_windows: np.ndarray, offsets: np.ndarray | slice, length: int
) -> np.ndarray:
    """Return the first `length` bytes (at most eight) at each offset as an integer."""
    return uint64_windows[offsets] >> np.uint64(8 * max(0, 8 - length))


def build_suffix_array(
    uint64_windows: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Each must be at least that long.

    Returns the sort order and each suffix's longest common prefix (LCP) length with its predecessor.
    Each pass reads eight more bytes and sorts only the tied groups that are now out of order.
    """
    order = np.arange(len(starts))
    offsets = starts.copy()
    lcp = np.full(len(starts), depth, np.int16)
    lcp[:1] = 0
    for bytes_read in range(0, depth, 8):
        keys = get_prefixes(uint64_windows[bytes_read:], offsets, depth - bytes_read)
        is_tied = lcp == depth
        inversions = np.flatnonzero(is_tied[1:] & (keys[1:] < keys[:-1]))
        if len(inversions):
            src, dst = _sort_within_groups(np.cumsum(~is_tied), inversions, keys)
            order[dst], offsets[dst], keys[dst] = order[src], offsets[src], keys[src]
        mismatches = np.flatnonzero(is_tied[1:] & (keys[1:] != keys[:-1]))
        unmatched_bytes = 1 + np.searchsorted(
            BYTE_LIMITS, keys[mismatches] ^ keys[mismatches + 1], "right"
        )
        lcp[mismatches + 1] = min(bytes_read + 8, depth) - unmatched_bytes
    return order, lcp


def _sort_within_groups(
    group_ids: np.ndarray, flagged_rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (source, destination) indices that sort each group containing a flagged row by `keys`."""
    needs_sort = np.zeros(group_ids[-1] + 1, bool)
    needs_sort[group_ids[flagged_rows]] = True
    rows = np.flatnonzero(needs_sort[group_ids])
    by_key = rows[np.argsort(keys[rows])]
    by_group = np.sort(group_ids[by_key] << 32 | np.arange(len(rows))) & 0xFFFFFFFF
    return by_key[by_group], rows


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each sorted suffix's longest prefix that also occurs at a smaller position.

    The best match is the nearest suffix with a smaller position on either side in sort order. Suffixes
    that share a position, such as a document id, do not match each other. Factors shorter than
    `min_length` are reported as 0, which lets their search stop early.
    """
    left_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    right_lengths = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(left_lengths, right_lengths[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix that has a smaller position.

    Uses vectorized pointer jumping, tracking the minimum LCP along each path.
    """
    pointers = np.arange(-1, len(lcp) - 1)
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while len(active):
        active = active[positions[pointers[active]] >= positions[active]]
        skipped = pointers[active]
        lengths[active], pointers[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            pointers[skipped],
        )
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0)
