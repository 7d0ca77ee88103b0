"""Hash all words of a text at once, by array operations over its bytes."""

from __future__ import annotations

import numpy as np

from panelcast.llm.workers import per_worker

MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))
LEAST_POWERS = 1 << 19
LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
LETTERS[[9, 10, 11, 12, 13, 32]] = 0  # white space, which separates words


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first powers of an odd number, kept by the worker for the next texts."""
    kept = per_worker(f"powers-{base}", dict)
    if "powers" not in kept or len(kept["powers"]) < count:
        kept["powers"] = np.cumprod(np.full(max(count, LEAST_POWERS), base))
    return kept["powers"][:count]


def word_hashes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start, and their hashes.

    A letter counts times a power of its place; a word's sum, divided by the
    power of its start, no longer depends on where it stands.
    """
    space = (letters == 32) | (letters - np.uint8(9) < 5)
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(LETTERS[letters] * _powers(MIX, len(letters)), out=sums[1:])
    return starts, mixed(np.diff(sums[starts], append=sums[-1]) * _powers(UNMIX, len(letters))[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive word hashes, whichever place it has."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(MIX, len(words)), out=sums[1:])
    return mixed((sums[length:] - sums[:count]) * _powers(UNMIX, count))
