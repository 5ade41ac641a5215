"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
#: Shingles are 48-bit hashes: two different ones of a pair of long texts coincide about once in 10^8 pairs.
GRAM_BITS = 48

_draw = np.random.default_rng(20240229)
#: A random number for each byte; capital letters share that of small ones, white space has none.
BYTE = _draw.integers(1, 1 << 63, 256, np.uint64)
BYTE[65:91] = BYTE[97:123]
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
PLACE = _draw.integers(0, 1 << 63, WIDTH + 1, np.uint64) | np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    powers = np.full(n, base)
    powers[:1] = 1
    return np.cumprod(powers)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xCA5A826395121157)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, ascending, one text after the other, and their number in each.

    Words stand between ASCII white space, A-Z equal a-z. A shingle is WIDTH
    successive words; a text with fewer words has all of them as its only one.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    starts = starts - starts[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    blank = BLANK[data]
    first = ~blank
    first[1:] &= blank[:-1]
    first[starts[:-1][starts[:-1] < len(data)]] |= ~blank[starts[:-1][starts[:-1] < len(data)]]
    begin = np.flatnonzero(first)
    # a word ends before the next blank or the next text
    stop = np.concatenate([np.flatnonzero(blank), starts[1:]])
    stop.sort()
    end = stop[np.searchsorted(stop, begin, "right")]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[data] * _powers(BASE, len(data)))])
    word = mixed((sums[end] - sums[begin]) * _powers(BASE_INVERSE, len(data))[begin])
    before = np.searchsorted(begin, starts)  # words before each text
    count = np.diff(before)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), count)
    size = max(len(word) - WIDTH + 1, 0)
    gram = np.repeat(PLACE[WIDTH:] * np.uint64(WIDTH), size)
    for k in range(WIDTH):
        gram += word[k:k + size] * PLACE[k]
    inside = owner[:size] == owner[WIDTH - 1:WIDTH - 1 + size]
    short = np.flatnonzero((count > 0) & (count < WIDTH))
    whole = PLACE[WIDTH] * count[short].astype(np.uint64)
    for k in range(WIDTH - 1):
        has = count[short] > k
        whole[has] += word[before[short[has]] + k] * PLACE[k]
    top = np.uint64(GRAM_BITS)
    keys = np.concatenate([mixed(gram[inside]) >> np.uint64(64 - GRAM_BITS) | owner[:size][inside] << top,
                           mixed(whole) >> np.uint64(64 - GRAM_BITS) | short.astype(np.uint64) << top])
    keys = np.unique(keys)
    sizes = np.bincount((keys >> top).astype(np.int64), minlength=len(texts))
    return keys & np.uint64((1 << GRAM_BITS) - 1), sizes


def signatures(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set given as by :func:`shingle_sets`, the same for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams + np.uint64(1)))])
    ends = np.cumsum(sizes)
    return mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
