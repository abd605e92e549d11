"""Minimal perfect hash tables of words that keep the words themselves to verify what is looked up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from headway.llm.terms import distinct

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Places of a level for each word that is still without one.
SPACE = 2


def _hashes(words: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words.cast(pa.binary()).to_pylist()),
                       np.uint64, len(words))


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    x = hashes + np.array([level], np.uint64) * MULTIPLIER
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n words to the slots 0 to n - 1, and every other word to -1.

    Words hash into a level of bits. One that is alone at its place sets the bit;
    the others go on to the next, smaller level. The slot of a word is the number of bits
    set before its own. The word stored for the slot is compared with the one looked
    up, so no other word is ever taken for it.
    """

    def __init__(self, seed: int, sizes: list[int], taken: np.ndarray, words: pa.Array):
        self.seed, self.sizes, self.taken, self.words = seed, sizes, taken, words
        self.before = np.cumsum(taken, dtype=np.int32) - taken

    @classmethod
    def build(cls, words: pa.Array) -> PerfectHash:
        """The table of distinct words."""
        seed = 0
        while len(distinct(hashes := _hashes(words, seed))) < len(words):
            seed += 1
        left, sizes, levels, order = np.arange(len(words)), [], [], []
        while len(left):
            size = SPACE * len(left)
            places = _places(hashes[left], len(sizes), size)
            alone = np.bincount(places, minlength=size)[places] == 1
            bits = np.zeros(size, bool)
            bits[places[alone]] = True
            order.append(left[alone][np.argsort(places[alone])])
            levels.append(bits)
            sizes.append(size)
            left = left[~alone]
        order = np.concatenate(order) if order else np.empty(0, np.int64)
        return cls(seed, sizes, np.concatenate(levels) if levels else np.empty(0, bool), words.take(pa.array(order)))

    def slots(self, words: pa.Array) -> np.ndarray:
        """The slot of each word, -1 for words that the table does not hold."""
        hashes, found = _hashes(words, self.seed), np.full(len(words), -1, np.int64)
        left, start = np.arange(len(words)), 0
        for level, size in enumerate(self.sizes):
            places = start + _places(hashes[left], level, size)
            hit = self.taken[places]
            found[left[hit]] = self.before[places[hit]]
            left, start = left[~hit], start + size
        there = np.flatnonzero(found >= 0)
        same = pc.equal(self.words.take(pa.array(found[there])), words.take(pa.array(there)))
        found[there[~same.to_numpy(zero_copy_only=False)]] = -1
        return found
