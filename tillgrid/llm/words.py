"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_SPACE = ord(" ")
# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, indexed consecutively across the batch.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Text ``i`` spans the word indices from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        # Pad with trailing spaces so an 8-byte read from the start of any word stays in bounds.
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        is_word_byte = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._starts, text_starts)

    def phrase(self, start: int, stop: int) -> bytes:
        """Join the words in the non-empty range ``[start, stop)`` with single spaces."""
        return b" ".join(self._data[self._starts[start] : self._ends[stop - 1]].split())

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        lengths = (self._ends - self._starts).astype(np.uint64)
        suffixes = self._read(np.maximum(self._ends - 8, self._starts), 8)
        return mix64(mix64(self._read(self._starts, 8) + lengths) + suffixes)

    def stem_hashes(self, num_bytes: int) -> np.ndarray:
        """Hash the first ``num_bytes`` bytes (at most eight) of each word."""
        return mix64(self._read(self._starts, num_bytes))

    def _read(self, offsets: np.ndarray, num_bytes: int) -> np.ndarray:
        """Read up to ``num_bytes`` at one offset per word as an integer, stopping at word end."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        unused_bits = 64 - 8 * np.minimum(self._ends - offsets, num_bytes)
        return uint64_view[offsets] << unused_bits.astype(np.uint64)


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    shingles = word_hashes[:count]
    for shift in range(1, width):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[shift : shift + count]
        )
    return shingles
