"""Minimizer sampling: select a subset of sequence positions such that identical windows select the same position.

See Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def window_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols, given 64-bit ``values`` that each span ``covered`` symbols."""
    while covered < width:
        step = min(covered, width - covered)
        mixed = values[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 32
        mixed += values[step:]
        values, covered = mixed, covered + step
    return values


def find_minimizers(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the leftmost minimum in each window of ``window_size`` hashes, under a pseudorandom ordering.

    Adjacent windows usually share a minimizer. Returns the first window index and the minimizer position for each run
    of such windows.
    """
    minima = (hashes * _HASH_MULTIPLIER & ~_LOW_32_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    run_starts = np.flatnonzero(np.concatenate(([True], minima[1:] != minima[:-1])))
    return run_starts, (minima[run_starts] & _LOW_32_MASK).astype(np.int64)
