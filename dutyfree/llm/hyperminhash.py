"""HyperMinHash sketches (Yu and Weber, 2020), which store each bucket's minimum hash in floating-point form.

Each 16-bit register uses six bits for the hash's leading-zero count and ten for the bits after its
first set bit. Zero marks an empty bucket. Functions operate on matrices with one sketch per row.
"""

import math

import numpy as np

from dutyfree.llm.arrays import GOLDEN_GAMMA, mix64, segment_ids

BUCKET_BITS = 8
MANTISSA_BITS = 10
REGISTERS = 1 << BUCKET_BITS
# Maximum probability that a pair exactly at the threshold shares no LSH band.
# Its estimate falls more than MARGIN_STDDEVS below the threshold about as rarely.
MAX_FALSE_NEGATIVE_RATE = 2e-6
MARGIN_STDDEVS = 5


def sketch(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the sketch registers for each sorted set of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    slots = segment_ids(np.array([len(s) for s in hash_sets])) * REGISTERS + (
        hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    min_idx = np.flatnonzero(np.diff(slots, prepend=-1))
    fraction, exponent = np.frexp(
        (hashes[min_idx] << BUCKET_BITS >> 11 | 1).astype(np.float64)
    )
    leading_zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros(len(hash_sets) * REGISTERS, np.uint16)
    registers[slots[min_idx]] = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, REGISTERS)


def band_width(threshold: float) -> int:
    """Return the largest LSH band width that meets `MAX_FALSE_NEGATIVE_RATE` at the threshold, or 1 if none does."""
    widths = [
        width
        for width in range(1, 17)
        if (1 - threshold**width) ** (REGISTERS // width) <= MAX_FALSE_NEGATIVE_RATE
    ]
    return max(widths, default=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty register from the first non-empty one in its fixed random probe order (Shrivastava, 2017)."""
    probes = np.argsort(
        mix64(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64)).reshape(REGISTERS, -1),
        axis=0,
    )
    dense = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe in probes:
        dense[rows, buckets] = probed_values = registers[rows, probe[buckets]]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return dense


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute LSH keys by hashing each band of `width` registers together with its band index."""
    num_bands = REGISTERS // width
    dense = _densify(registers)
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for i in range(width):
        keys = (keys + dense[:, i * num_bands : (i + 1) * num_bands]) * GOLDEN_GAMMA
    return mix64(keys).view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of registers used for each pair of non-empty sets.

    Different minima can round to the same register value, more often when the sets are similar in size.
    The expected number of these collisions is subtracted from the match count.
    """
    num_used = np.count_nonzero(left | right, axis=1)
    matches = np.count_nonzero(left == right, axis=1) - (REGISTERS - num_used)
    size_balance = left_sizes * right_sizes / (left_sizes + right_sizes) ** 2
    collision_prob = size_balance / (2 * math.log(2) * (1 << MANTISSA_BITS))
    mismatches = np.count_nonzero(np.minimum(left, right), axis=1) - matches
    return (
        matches - mismatches * collision_prob / (1 - collision_prob)
    ) / num_used, num_used


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Check whether each pair's Jaccard estimate is above the threshold or within sampling error of it."""
    estimate, num_used = estimate_jaccard(left, right, left_sizes, right_sizes)
    unsampled = np.maximum(
        1 - num_used * (1 + threshold) / (left_sizes + right_sizes), 0
    )
    return (
        estimate
        >= threshold
        - MARGIN_STDDEVS * np.sqrt(threshold * (1 - threshold) * unsampled / num_used)
        - 2 / num_used
    )
