"""Repeated strings of a minimum length, from a Burrows-Wheeler transform."""

import numpy as np

END = 0xFF  # never occurs in UTF-8
PACKED = 8
#: Places below this fit beside two ranks into 63 bits, where plain sorting is several times faster.
SMALL = 1 << 21


def _ranked(high: np.ndarray, low: np.ndarray | int, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ascending order of (high, low), and the rank of each in that order, equal for ties."""
    n, keys = len(high), high << low_bits | low
    if n < SMALL:
        ordered = np.sort(keys << 21 | np.arange(n))
        order, keys = ordered & (SMALL - 1), ordered >> 21
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
    return order, rank


def packed_bytes(data: np.ndarray, width: int) -> np.ndarray:
    """The `width` bytes from each place on as one number, the text being a circle."""
    around = np.concatenate([data, np.resize(data, width)]).astype(np.uint64)
    packed = np.zeros(len(data), np.uint64)
    for k in range(width):
        packed = packed << np.uint64(8) | around[k:len(data) + k]
    return packed


def sorted_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the (cyclic) suffixes in the order of their first `depth` bytes or more."""
    known = 5
    order, rank = _ranked(packed_bytes(data, known).view(np.int64), 0, 0)
    while known < depth:
        order, rank = _ranked(rank, np.roll(rank, -known), len(data).bit_length())
        known *= 2
    return order


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Whether the string of `length` bytes at each place of the joined texts occurs at another place.

    The texts are joined with an end mark after each; strings never cross it.

    Neighbours in sorted order that share fewer than `length` bytes are told
    apart by increasing length of what they share. An interval holds all
    suffixes that begin with some string; putting each byte that precedes one of
    them in front of that string gives the intervals of the next length, found
    by counting in the transform. An interval whose right border is new there
    shares one byte less than its length with its neighbour; only such intervals
    are extended further. Borders without a length in the end separate suffixes
    that share `length` bytes or more.
    """
    data = np.frombuffer(b"".join(t + bytes([END]) for t in texts), np.uint8)
    n = len(data)
    if n <= max(length, PACKED):
        return np.zeros(n, bool)
    order = sorted_suffixes(data, max(length, PACKED))
    first = packed_bytes(data, PACKED)[order]
    before = data[order - 1].astype(np.int64)
    places = np.sort(before * n + np.arange(n))  # by byte, then by place: a search in it counts

    # The first few lengths follow from the packed bytes.
    differ = first[1:] != first[:-1]
    told = np.concatenate([[True], differ, [True]])
    borders = np.flatnonzero(told)
    last_byte_only = np.concatenate([(first[1:] ^ first[:-1]) < 256, [True]])
    low, high = borders[:-1], borders[1:]
    new = last_byte_only[high - 1]
    low, high = low[new], high[new]
    for _ in range(PACKED, length):
        if not len(low):
            break
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        pairs = np.sort(owner << 8 | before[inside])
        pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])]
        owner, byte = pairs >> 8, pairs & 255
        low, high = (np.searchsorted(places, byte * n + edge[owner]) for edge in (low, high))
        new = ~told[high]
        low, high = low[new], high[new]
        told[high] = True
    alike = ~told
    repeated = np.zeros(n, bool)
    repeated[order] = alike[:-1] | alike[1:]
    ends = np.flatnonzero(data == END)
    room = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
    return repeated & (room >= length)
