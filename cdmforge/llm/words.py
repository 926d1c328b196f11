"""Word hashes of whole Arrow text columns, computed with numpy.

The functions work on UTF-8 bytes: a word is a maximal run of bytes that ``is_word`` allows, with
ASCII capitals read as small letters. Equal words have equal 64-bit hashes on every machine and in
every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that belong to a word: all but white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to a word: ASCII letters and digits, and all bytes of other characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Bytes hashed at once; a longer text is hashed in pieces cut between words.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64)
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, PIECE), _powers(pow(_BASE, -1, 2**64), PIECE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (the finisher of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_piece(data: np.ndarray, is_word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in ``data``; a text begins at each place in ``first``."""
    up, down = (_UP, _DOWN) if len(data) <= PIECE else (
        _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data)))
    inside = is_word[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    first = first[first < len(data)]
    before[first] = False
    after[first[first > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    sums = np.cumsum(_CODES[data] * up[:len(data)], dtype=np.uint64)
    below = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends] - below) * down[starts]), starts


def _hash_long(data: np.ndarray, is_word: np.ndarray) -> np.ndarray:
    """Word hashes of one text longer than a piece."""
    parts, at, start = [], 0, np.zeros(1, dtype=np.int64)
    while at < len(data):
        size = PIECE
        while at + size < len(data):
            gaps = np.flatnonzero(~is_word[data[at:at + size]])
            if len(gaps):
                size = int(gaps[-1]) + 1
                break
            size *= 2  # one word fills the piece
        parts.append(_hash_piece(data[at:at + size], is_word, start)[0])
        at += size
    return np.concatenate(parts)


def hashed_words(texts: pa.Array, is_word: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, hashes, bounds)`` for runs of rows holding about a megabyte of text.

    The words of row ``row + i`` are ``hashes[bounds[i]:bounds[i + 1]]``. Null texts have none.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, side="right")) - 1)
        piece, first = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        if len(piece) > PIECE:
            hashes = _hash_long(piece, is_word)
            yield row, hashes, np.array([0, len(hashes)])
        elif len(piece):
            hashes, starts = _hash_piece(piece, is_word, first)
            yield row, hashes, np.searchsorted(starts, first)
        else:
            yield row, np.zeros(0, dtype=np.uint64), np.zeros(end - row + 1, dtype=np.int64)
        row = end


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` words; runs of different lengths have different hashes."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, k, dtype=np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + hashes[j:j + n]
    return mix(total)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values
