"""Longest common prefixes (LCP) of a shard's suffixes, computed from its Burrows-Wheeler transform (Beller et al., 2013)."""

import numpy as np

from dutyfree.llm.arrays import segment_offsets, spread


def suffix_array(symbols: np.ndarray, min_depth: int) -> np.ndarray:
    """Return the start indices of all rotations, sorted by at least their first `min_depth` symbols.

    Each pass packs as many consecutive ranks as fit into one sort key, multiplying the sorted prefix length.
    """
    size = len(symbols)
    position_bits = (size - 1).bit_length()
    ranks = (np.cumsum(np.bincount(symbols) > 0, dtype=np.uint64) - np.uint64(1))[
        symbols
    ]
    depth = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((64 - position_bits) // rank_bits, 2)
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = (keys << rank_bits) | np.roll(ranks, -i * depth)
        if ranks_per_key * rank_bits + position_bits <= 64:
            packed = np.sort((keys << position_bits) | np.arange(size, dtype=np.uint64))
            order = (packed & np.uint64((1 << position_bits) - 1)).view(np.int64)
        else:
            order = np.argsort(keys)
        depth *= ranks_per_key
        if depth >= min_depth:
            return order
        keys = keys[order]
        ranks[order] = segment_offsets(keys[1:] != keys[:-1])


def bounded_lcp(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation with its predecessor, capped at `max_length`.

    Rotations that share a prefix form an interval. Backward extension of the intervals for one prefix
    length yields those for the next, and an interval that ends at a new position determines the LCP
    there. Only those intervals are extended further, up to `max_length`.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[order] = np.arange(size)
    same_symbol = bwt[order[1:]] == bwt[order[:-1]]
    prev_occurrence = np.full(size, -1)
    next_occurrence = np.full(size, size)
    (
        prev_occurrence[order[1:][same_symbol]],
        next_occurrence[order[:-1][same_symbol]],
    ) = (order[:-1][same_symbol], order[1:][same_symbol])

    lcp = np.full(size + 1, max_length)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_length):
        # Each symbol's first and last occurrence in an interval map to the bounds of its extended interval.
        widths = ends - starts
        rows = spread(starts, widths)
        is_first = prev_occurrence[rows] < np.repeat(starts, widths)
        is_last = next_occurrence[rows] >= np.repeat(ends, widths)
        starts = np.sort(lf_mapping[rows.compress(is_first)])
        ends = np.sort(lf_mapping[rows.compress(is_last)]) + 1
        is_new = lcp[ends] == max_length
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        lcp[ends] = length
    return lcp[:size]


def window_equivalence_classes(strings: list[bytes], window_size: int) -> np.ndarray:
    """Return a class ID for each window of each string, in order. Windows share an ID if and only if they are equal."""
    sizes = np.array([len(string) for string in strings])
    offsets = segment_offsets(sizes)
    symbols = np.insert(
        np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16), offsets[1:], 256
    )
    order = suffix_array(symbols, window_size)
    class_ids = np.empty(len(symbols), np.int64)
    class_ids[order] = (
        np.cumsum(bounded_lcp(symbols[order - 1], window_size) < window_size) - 1
    )
    return class_ids[
        spread(offsets[:-1] + np.arange(len(sizes)), sizes - window_size + 1)
    ]
