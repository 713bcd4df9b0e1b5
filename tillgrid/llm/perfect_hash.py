"""A minimal perfect hash function based on BBHash (Limasset et al., 2017).

Each level is a bitmap. A key that hashes to a unique position sets that bit, and colliding keys
move on to the next, smaller level. A key's slot is its rank: the number of set bits before its own.
This uses about 3.3 bits per key, and a lookup probes 1.6 levels on average, for any number of keys.
"""

from __future__ import annotations

import numpy as np

from tillgrid.llm.words import mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """Maps ``n`` keys, each a pair of unsigned 64-bit hashes, to unique slots 0 to ``n - 1``."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        """Initialize from the concatenated bitmaps ``words`` and their lengths ``level_words``."""
        self._level_words = level_words
        self._words = words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_words = -(-len(keys) * _BITS_PER_KEY // 64)
            positions = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        lengths = np.array([len(level) for level in levels], np.int64)
        return cls(lengths, np.concatenate([np.zeros(0, "<u8"), *levels]))

    @classmethod
    def from_bytes(cls, content: bytes) -> PerfectHash:
        values = np.frombuffer(content, "<u8")
        header_length = int(values[0]) + 1
        return cls(values[1:header_length], values[header_length:])

    def to_bytes(self) -> bytes:
        """Serialize the level count, level lengths and bitmaps as little-endian 64-bit integers."""
        header = np.array([len(self._level_words), *self._level_words], "<u8")
        return header.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key returns either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            word_idx, bit_idx = np.divmod(
                _bit_positions(keys[pending], level, n_words), 64
            )
            word_idx = word_idx + level_offset
            masks = np.uint64(1) << bit_idx.astype(np.uint64)
            words = self._words[word_idx]
            found = (words & masks) != 0
            ranks = self._set_before[word_idx] + np.bitwise_count(
                words & (masks - np.uint64(1))
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            level_offset = level_offset + n_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)
