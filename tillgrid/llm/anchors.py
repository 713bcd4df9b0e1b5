"""Minimizer-based text fragmentation, where identical windows always get the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-width substrings. It depends only
on the window's bytes, and adjacent windows usually share it. A fragment is a run of consecutive
windows with the same anchor position, so a few fragments cover all the windows of a text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

WINDOWS_PER_CHUNK = 1 << 15

_HASH_BASE = 0x9E3779B97F4A7C15


def iter_fragments(
    text: bytes, window_size: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of fragment anchors, start offsets and end offsets for each chunk of ``text``.

    Anchors hash ``width`` bytes. Each window of ``window_size`` bytes lies in exactly one fragment.
    """
    for offset in range(0, len(text) - window_size + 1, WINDOWS_PER_CHUNK):
        chunk_size = min(WINDOWS_PER_CHUNK + window_size - 1, len(text) - offset)
        hashes = _rolling_hashes(
            np.frombuffer(text, np.uint8, chunk_size, offset), width
        )
        anchor_positions = _sliding_argmin(hashes, window_size - width + 1)
        split_points = np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1
        boundaries = np.concatenate(([0], split_points, [len(anchor_positions)]))
        starts = boundaries[:-1]
        ends = boundaries[1:] + window_size - 1
        yield hashes[anchor_positions[starts]].view(
            np.int64
        ), offset + starts, offset + ends


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute polynomial rolling hashes modulo 2^64 as differences of prefix sums."""
    powers, inverse_powers = _compute_base_powers(len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers[
        : len(prefix_sums) - width
    ]


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's leftmost minimum, comparing the top 32 bits."""
    index_mask = np.uint64((1 << 32) - 1)
    keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & index_mask).view(np.int64)


@functools.cache
def _compute_base_powers(size_log2: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << size_log2, base, np.uint64)) for base in bases)
