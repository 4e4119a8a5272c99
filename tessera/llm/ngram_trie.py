"""A compact trie of n-grams: contexts, Elias-Fano pointers to their followers, quantised shares.

The levels are flat arrays in anonymous memory maps, so closing a trie gives its memory back at
once. A follower is stored by 32 bits of its hash, relative to its context. Two followers of one
context are mixed up with a chance of one in 2**32; contexts have their whole hash.
"""

from __future__ import annotations

import mmap

import numpy as np

DISCOUNT = 0.5
_STEPS, _LOWEST = 700, -45  # steps of a quantised number for each doubling, and the lowest power of two


def quantised(values: np.ndarray) -> np.ndarray:
    """16-bit codes of numbers from 2**-45 to 2**48, right to one part in 2,000; 0 stays 0."""
    codes = np.rint((np.log2(np.maximum(values, 2.0 ** _LOWEST)) - _LOWEST) * _STEPS) + 1
    return np.where(values > 0, codes, 0).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    """The numbers that ``quantised`` codes stand for."""
    return np.where(codes > 0, np.exp2((codes.astype(np.float64) - 1) / _STEPS + _LOWEST), 0.0)


def _mapped(values: np.ndarray) -> np.ndarray:
    """A copy of ``values`` in a memory map of its own."""
    if not values.nbytes:
        return values
    out = np.frombuffer(mmap.mmap(-1, values.nbytes), values.dtype)
    out[:] = values
    return out


class Pointers:
    """A rising sequence of integers in Elias-Fano form.

    The lower bits of each number are kept as they are. The upper bits are the number of zeros
    before its one in a bit string.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.shift = max(int(values[-1]) // n, 1).bit_length() - 1
        low = values & ((1 << self.shift) - 1)
        self.low = _mapped(low.astype(np.min_scalar_type((1 << self.shift) - 1)))
        ones = (values >> self.shift) + np.arange(n)
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64, np.uint8)
        bits[ones] = 1
        self.words = _mapped(np.packbits(bits, bitorder="little").view("<u8"))
        self.upto = _mapped(np.cumsum(np.bitwise_count(self.words), dtype=np.int64))  # ones up to each word's end

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.upto, at, "right")
        bits = self.words[word]
        left = at - self.upto[word] + np.bitwise_count(bits)  # ones to pass within the word
        place = np.zeros(len(at), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count((bits >> place.astype(np.uint64)) & np.uint64((1 << width) - 1))
            beyond = left >= inside
            left = np.where(beyond, left - inside, left)
            place += width * beyond
        return ((64 * word + place - at) << self.shift) | self.low[at].astype(np.int64)


class Trie:
    """Followers of contexts with their discounted shares, from counted (context, follower) pairs.

    ``spread`` marks pairs of contexts whose followers are dealt over several tries. Their shares
    need totals over all tries, so this one keeps discounted counts and offers its own ``totals``.
    """

    def __init__(self, context: np.ndarray, follower: np.ndarray, n: np.ndarray, spread: np.ndarray):
        cuts = np.unique(context[spread])
        seen = n > 0
        context, follower, n = context[seen], follower[seen], n[seen]
        contexts, rank = np.unique(context, return_inverse=True)
        keys, place = np.unique(rank.astype(np.uint64) << np.uint64(32) | follower >> np.uint64(32), return_inverse=True)
        counts = np.bincount(place, n, len(keys))
        owner = (keys >> np.uint64(32)).astype(np.int64)
        kinds = np.bincount(owner, minlength=len(contexts))
        total = np.bincount(owner, counts, len(contexts))
        cut = np.isin(contexts, cuts)
        self.totals = contexts[cut], total[cut].astype(np.int64), kinds[cut]
        self.contexts = _mapped(contexts)
        self.starts = Pointers(np.concatenate([[0], np.cumsum(kinds)]))
        self.followers = _mapped(keys.astype(np.uint32))
        self.shares = _mapped(quantised((counts - DISCOUNT) / np.where(cut, 1, total)[owner]))
        self.rests = _mapped(quantised(DISCOUNT * kinds / np.maximum(total, 1)))

    def find(self, context: np.ndarray, follower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each pair's share and of what its context leaves to shorter ones (all, if unseen)."""
        share, rest = np.zeros(len(context), np.uint16), np.full(len(context), quantised(np.ones(1))[0])
        if not len(self.contexts):
            return share, rest
        rank = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        known = np.flatnonzero(self.contexts[rank] == context)
        rank, wanted = rank[known], (follower[known] >> np.uint64(32)).astype(np.uint32)
        rest[known] = self.rests[rank]
        low, end = self.starts[rank], self.starts[rank + 1]
        high, unsure = end.copy(), np.arange(len(low))
        while len(unsure):  # the first follower that is not less than the wanted one
            middle = (low[unsure] + high[unsure]) >> 1
            less = self.followers[middle] < wanted[unsure]
            low[unsure[less]] = middle[less] + 1
            high[unsure[~less]] = middle[~less]
            unsure = unsure[low[unsure] < high[unsure]]
        at = np.minimum(low, len(self.followers) - 1)
        share[known] = np.where((low < end) & (self.followers[at] == wanted), self.shares[at], 0)
        return share, rest
