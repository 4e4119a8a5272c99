"""Vectorised hashing of the words and word shingles of many texts at once.

Texts arrive as Arrow string arrays. Their UTF-8 bytes are hashed in place with NumPy,
so no Python object is made for a word. A word is a run of bytes other than ASCII white
space, A-Z count as a-z, and every hash has 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # texts are taken in blocks of about this size; one text is never cut


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE[65:91] = _BYTE[97:123]
_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x5851F42D4C957F2D)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = [_powers(_BASE, BLOCK_BYTES), _powers(_UNBASE, BLOCK_BYTES)]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, start of each text and the end) block by block.

    A null text is an empty one.
    """
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    at = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        yield first, end, raw[at[first]: at[end]], at[first: end + 1] - at[first]
        first = end


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each text's words begin in that array."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    up, down = _POWERS if n <= BLOCK_BYTES else (_powers(_BASE, n), _powers(_UNBASE, n))
    gap = _GAP[data]
    cut = np.zeros(n + 1, bool)
    cut[starts] = True
    begins = ~gap
    begins[1:] &= gap[:-1] | cut[1:-1]
    ends = ~gap
    ends[:-1] &= gap[1:] | cut[1:-1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:n], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * down[first]), np.searchsorted(first, starts)


def line_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length in characters of every line in order, and where each text's lines begin.

    White space at both ends of a line is left out. Lines end at a line feed or with their
    text; an empty text is one empty line. The hash of a line without other characters is 0.
    """
    n = len(data)
    up, down = _POWERS if n <= BLOCK_BYTES else (_powers(_BASE, n), _powers(_UNBASE, n))
    feeds = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate([starts[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([starts[1:], feeds]), kind="stable")
    texts = np.arange(len(starts) - 1) + np.searchsorted(feeds, starts[:-1])
    filled = np.flatnonzero(~_GAP[data])
    left, right = np.searchsorted(filled, begins), np.searchsorted(filled, ends)
    some = left < right
    first, last = filled[left[some]], filled[right[some] - 1] + 1
    sums, chars = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.int64)
    np.cumsum(_BYTE[data] * up[:n], out=sums[1:])
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    hashes, length = np.zeros(len(begins), np.uint64), np.zeros(len(begins), np.int64)
    hashes[some], length[some] = mix((sums[last] - sums[first]) * down[first]), chars[last] - chars[first]
    return hashes, length, np.append(texts, len(begins))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` words from each position on; the last ``size - 1`` have none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k: k + n]
    return mix(total)


def text_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; fewer than ``size`` words make one shingle."""
    return np.unique(shingle_hashes(words, min(size, len(words)) or 1))
