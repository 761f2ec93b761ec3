"""Anchors: places that equal strings of a given length choose alike.

Among the short strings (grams) inside a window, the one with the smallest hash
is its anchor. Windows with equal content have equal anchors, wherever they lie,
so windows need to be compared only within the group of one anchor.
"""

from typing import NamedTuple

import numpy as np

from recorte.llm.shingles import FACTOR, mixed

GRAM = 128
#: Windows handled at once; their places fit into the low bits beside the hash.
BLOCK = 1 << 22
PLACE_BITS = np.uint64(24)


class Run(NamedTuple):
    """Consecutive windows with one anchor: first start, number of windows, anchor."""

    start: int
    count: int
    anchor: int


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash of the `gram` bytes from each place on, put together from those of half as many, and so on."""
    h, width, factor = data.astype(np.uint64) + np.uint64(1), 1, FACTOR
    done, done_width = None, 0
    while True:
        if gram & width:
            done = h if done is None else done[:len(done) - width] * np.uint64(factor) + h[done_width:]
            done_width += width
        if done_width == gram:
            return mixed(done)
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor % 2**64


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, length: int, gram: int = GRAM) -> list[Run]:
    """All windows of `length` bytes, in runs that share an anchor of `gram` bytes."""
    runs, windows = [], len(data) - length + 1
    for begin in range(0, windows, BLOCK):
        n = min(BLOCK, windows - begin)
        hashes = gram_hashes(data[begin:begin + n + length - 1], gram)
        placed = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        chosen = smallest_within(placed, length - gram + 1)
        starts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        at = (chosen[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
        counts = np.diff(np.append(starts, n))
        runs += map(Run, (starts + begin).tolist(), counts.tolist(), hashes[at].view(np.int64).tolist())
    return runs
