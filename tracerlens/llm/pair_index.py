"""A minimal perfect hash of integer keys, built by many tasks and used by all.

Keys are split into blocks of bounded size. In each block a key takes the bit that its
hash names unless another key wants it too; those that clash try again in the
block's next, smaller level. All levels of all blocks are one bit array, so the
number of set bits before a key's own bit is its place among all keys: each has one, and
there are no gaps. The keys themselves, in that order, show whether a
key was there at all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

BITS_PER_KEY = 2
SCHEMA = "block long, sizes array<long>, bits binary, keys array<long>"


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Another 64-bit hash for each level."""
    h = (keys.astype(np.uint64) + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def build_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The levels of the distinct keys (``key``) of one ``block``: their sizes in bits, their bits and the keys by place."""
    keys, sizes, bits, placed = np.sort(rows["key"].to_numpy()), [], [], []
    while len(keys):
        size = -(-BITS_PER_KEY * len(keys) // 64) * 64
        wanted = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(wanted, minlength=size) == 1
        fits = alone[wanted]
        placed.append(keys[fits][np.argsort(wanted[fits])])
        sizes.append(size)
        bits.append(np.packbits(alone, bitorder="little").tobytes())
        keys = keys[~fits]
    return pd.DataFrame({"block": [rows["block"].iloc[0]], "sizes": [sizes], "bits": [b"".join(bits)], "keys": [np.concatenate(placed)]})


@dataclass
class PairIndex:
    sizes: np.ndarray
    """Bits per block and level."""
    starts: np.ndarray
    """First bit per block and level."""
    words: np.ndarray
    before: np.ndarray
    """Set bits before each word."""
    keys: np.ndarray

    @classmethod
    def of(cls, blocks: pd.DataFrame) -> PairIndex:
        """Put blocks (rows of ``SCHEMA``, numbered from 0) together."""
        blocks = blocks.sort_values("block")
        sizes = np.zeros((len(blocks), blocks["sizes"].str.len().max()), np.int64)
        for row, some in zip(sizes, blocks["sizes"]):
            row[:len(some)] = some
        words = np.frombuffer(b"".join(map(bytes, blocks["bits"])), np.uint64)
        starts = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
        before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        return cls(sizes, starts, words, before, np.concatenate([*blocks["keys"]]))

    def find(self, keys: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The place of each key, given its block, or -1 if the key is none of the index."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[block[left], level] > 0]
            bit = (mixed(keys[left], level) % self.sizes[block[left], level].astype(np.uint64)).astype(np.int64) + self.starts[block[left], level]
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift & np.uint64(1)) == 1
            below = word[hit] & ((np.uint64(1) << shift[hit]) - np.uint64(1))
            out[left[hit]] = self.before[bit[hit] >> 6] + np.bitwise_count(below)
            left = left[~hit]
        return np.where((out >= 0) & (self.keys[out] == keys), out, -1)
