"""Group suffixes that share a long common prefix, using the Burrows-Wheeler transform (BWT) of one shard.

Based on Beller, Gog, Ohlebusch and Schnattinger (2013): the suffix array interval of a string of length l, extended
backward by one symbol, ends where the longest common prefix (LCP) of adjacent suffixes is l, unless a smaller value is
already known there. Breadth-first extension thus finds LCP values in increasing order and can stop at a threshold.
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. ``symbols`` must end with a unique 0 sentinel."""
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // symbol_bits
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    suffixes = positions = np.arange(size)
    while len(positions):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        order[positions], ranks[suffixes] = suffixes, np.maximum.accumulate(
            positions * is_group_start[:-1]
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


def _wavelet_levels(bwt: np.ndarray) -> list[np.ndarray]:
    """Build a wavelet matrix, stored as the count of zero bits before each position, least significant bit first.

    The levels stably sort the BWT by symbol, so mapping a position through all of them applies the
    last-to-first (LF) mapping.
    """
    levels = []
    for bit in range(int(bwt.max()).bit_length()):
        is_zero = bwt & (1 << bit) == 0
        zero_counts = np.zeros(len(bwt) + 1, np.int32)
        np.cumsum(is_zero, dtype=np.int32, out=zero_counts[1:])
        levels.append(zero_counts)
        bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])
    return levels


def _extend_backward(levels: list[np.ndarray], intervals: np.ndarray) -> np.ndarray:
    """Return all one-symbol backward extensions of the half-open suffix array intervals (one interval per column)."""
    for zero_counts in levels:
        zero_ranks = zero_counts.take(intervals)
        intervals = np.concatenate(
            [zero_ranks, zero_counts[-1] + intervals - zero_ranks], axis=1
        )
        intervals = intervals.compress(intervals[0] < intervals[1], axis=1)
    return intervals


def bounded_lcp(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``threshold``."""
    size, levels = len(bwt), _wavelet_levels(bwt)
    lcp = np.full(size + 1, threshold, np.min_scalar_type(threshold))
    lcp[[0, size]] = 0
    intervals = np.array([[0], [size]], np.int32)
    for length in range(threshold):
        intervals = _extend_backward(levels, intervals)
        intervals = intervals.compress(lcp.take(intervals[1]) == threshold, axis=1)
        if not intervals.size:
            break
        lcp[intervals[1]] = length
    return lcp[:size]


def prefix_classes(data: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return a class ID per position. IDs are equal if and only if the next ``prefix_length`` bytes match."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    symbols = np.append(codes.take(data), np.uint16(0))
    order = suffix_array(symbols)
    class_ids = np.empty(len(symbols), np.int64)
    class_ids[order] = (
        np.cumsum(bounded_lcp(symbols[order - 1], prefix_length) < prefix_length) - 1
    )
    return class_ids[:-1]
