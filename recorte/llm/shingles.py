"""Word shingles of texts as sorted 64-bit fingerprints."""

import numpy as np

WIDTH = 5
FACTOR = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of FACTOR modulo 2**64."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, FACTOR, np.uint64)]))
    return _powers[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """The values with their bits spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One fingerprint per word, with A-Z as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    if not len(inside):
        return np.zeros(0, np.uint64)
    letters = data[inside]
    letters = letters + np.where((letters >= 65) & (letters <= 90), np.uint8(32), np.uint8(0))
    starts = np.concatenate([[0], np.flatnonzero(np.diff(inside) > 1) + 1])
    lengths = np.diff(np.append(starts, len(inside)))
    within = np.arange(len(inside)) - np.repeat(starts, lengths)
    weighted = (letters.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[within]
    return mixed(np.add.reduceat(weighted, starts) + lengths.astype(np.uint64))


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Distinct shingles in ascending order; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    n = min(width, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * powers(n + 1)[k + 1]
    return np.unique(mixed(total))
