"""Simple-8b: unsigned integers packed into 64-bit words, as many to a word as fit.

The four highest bits of a word select how many values of how many bits fill the
other 60. A value of more than 60 bits is preceded by an escape word with its
highest bits. Blocks of ``BLOCK`` values start on a word of their own, whose place is
kept, so that a reader can begin at any block. Words are decoded all at once, by
selector.
"""

from __future__ import annotations

import numpy as np

#: Values to a word, by selector; selector 0 is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE, SINGLE = 0, 14
PAYLOAD = np.uint64((1 << 60) - 1)
BLOCK = 4096


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each value, the selector of a word that starts there: the one that holds most."""
    n = len(values)
    at = np.arange(n)
    room = np.minimum(np.minimum(BLOCK - at % BLOCK, n - at), COUNTS.max()).astype(np.uint8)
    best = np.full(n, SINGLE, np.uint8)
    for selector in range(SINGLE - 1, 0, -1):
        count, seen = int(COUNTS[selector]), 1
        fits = values >> np.uint64(BITS[selector]) == 0
        while seen < min(count, n):                 # fits[i]: values i to i + seen - 1 are all small enough
            more = min(seen, count - seen, n - seen)
            fits = fits[:-more] & fits[more:]
            seen += more
        if not fits.any():
            break
        best[:len(fits)][fits & (room[:len(fits)] >= count)] = selector
    return best


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and the index of the first word of each block."""
    values = np.ascontiguousarray(values, np.uint64)
    selector = _selectors(values)
    step = COUNTS[selector].tolist()
    starts, at = [], 0
    while at < len(values):
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    selector = selector[starts]
    escaped = (values[starts] > PAYLOAD) & (selector == SINGLE)
    place = np.arange(len(starts)) + np.cumsum(escaped)
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    for s in np.flatnonzero(np.bincount(selector)):
        chosen = selector == s
        shifts = (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
        parts = (values[starts[chosen][:, None] + np.arange(COUNTS[s])] & PAYLOAD) << shifts
        words[place[chosen]] = np.bitwise_or.reduce(parts, axis=1) | np.uint64(int(s) << 60)
    words[place[escaped] - 1] = values[starts[escaped]] >> np.uint64(60)
    blocks = place[np.searchsorted(starts, np.arange(0, len(values), BLOCK))]
    return words, blocks - escaped[np.searchsorted(starts, np.arange(0, len(values), BLOCK))]


def decode(words: np.ndarray) -> np.ndarray:
    """All values of ``words``, which begin with a block."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    ends = np.cumsum(counts)
    starts = ends - counts
    out = np.empty(int(ends[-1]) if len(words) else 0, np.uint64)
    for s in np.flatnonzero(np.bincount(selector)):
        if s == ESCAPE:
            continue
        chosen = selector == s
        shifts = (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
        out[starts[chosen][:, None] + np.arange(COUNTS[s])] = (
            (words[chosen][:, None] & PAYLOAD) >> shifts) & np.uint64((1 << int(BITS[s])) - 1)
    escapes = selector == ESCAPE
    out[starts[escapes]] |= words[escapes] << np.uint64(60)
    return out


def decode_range(words: np.ndarray, blocks: np.ndarray, first: int, count: int) -> np.ndarray:
    """``count`` values from number ``first`` on, reading only the blocks that hold them."""
    if not count:
        return np.empty(0, np.uint64)
    begin, end = first // BLOCK, (first + count - 1) // BLOCK + 1
    stop = int(blocks[end]) if end < len(blocks) else len(words)
    skip = first - begin * BLOCK
    return decode(words[int(blocks[begin]):stop])[skip:skip + count]
