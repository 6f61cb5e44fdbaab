"""Canonical Huffman codes of limited length, and blocks of ids coded with them.

Blocks of ids are independent: each starts at a known bit, so that any block can be
read alone, and all blocks of an array are decoded side by side from one table.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
BLOCK_IDS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Best code lengths of at most ``max_bits`` for the ids' counts, by package-merge; 0 for unused ids.

    The limit is raised if there are more used ids than codes of that length.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    items, kinds = leaves, []
    is_leaf = np.ones(len(leaves), bool)
    for _ in range(max_bits):
        kinds.append(is_leaf)
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        items, is_leaf = both[rank], rank < len(leaves)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(kinds):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Codebook:
    """The canonical code that follows from the lengths: by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        self.bits = int(self.lengths.max(initial=1))
        # In a table of all words of the longest length, each id fills the words its code begins.
        widths = np.int64(1) << (self.bits - self.lengths[order].astype(np.int64))
        first = np.cumsum(widths) - widths
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = (first // widths).astype(np.uint64)
        self._ids = np.zeros(1 << self.bits, np.uint32)
        self._ids[:widths.sum()] = np.repeat(order, widths)
        self._sizes = np.ones(1 << self.bits, np.uint8)
        self._sizes[:widths.sum()] = np.repeat(self.lengths[order], widths)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit at which every block starts."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        word = starts >> 5
        wide = self.codes[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
        words = np.zeros(int(word[-1]) + 2, np.uint64)
        group = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[group]] = np.add.reduceat(wide >> np.uint64(32), group)
        words[word[group] + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), group)
        return words.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8], starts[::BLOCK_IDS]

    def decode(self, payload: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all blocks in a row; ``starts`` has their first bits, ``counts`` their numbers of ids."""
        if not len(starts):
            return np.zeros(0, np.uint32)
        words = np.frombuffer(payload + bytes(12 + -len(payload) % 4), ">u4").astype(np.uint64)
        wide = (words[:-1] << np.uint64(32)) | words[1:]
        # Long blocks first: those still open are then always the first ones.
        order = np.argsort(-counts, kind="stable")
        at, left = starts[order].astype(np.int64), counts[order]
        begin = (np.cumsum(counts) - counts)[order]
        out = np.zeros(int(counts.sum()), np.uint32)
        mask = np.uint64((1 << self.bits) - 1)
        for step in range(int(left[0])):
            n = int(np.searchsorted(-left, -step, "left"))
            at, begin = at[:n], begin[:n]
            window = (wide[at >> 5] >> (64 - self.bits - (at & 31)).astype(np.uint64)) & mask
            out[begin + step] = self._ids[window]
            at = at + self._sizes[window]
        return out
