"""Vectorised hashing of words and of sliding windows over words or bytes.

All hashes are polynomial sums modulo 2**64 over randomised symbol values, passed
through a finalising mix. They depend on content only, so equal windows get equal
hashes in every document, task and run.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

# Bytes hashed at once; longer texts are worked through in pieces of about this size.
PIECE_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E6C63D0876A9A35
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


# One pseudo-random odd value per byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@lru_cache(maxsize=4)
def _powers_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    return _powers_of(1 << max(16, (n - 1).bit_length()))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds."""
    sums = _prefix_sums(values)
    down = _powers(len(values) + 1)[1]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, by start position."""
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    sums = _prefix_sums(values)
    return mix((sums[width:] - sums[:-width]) * _powers(len(values) + 1)[1][:len(values) - width + 1])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values, by start position."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words ``[^\\x20\\x09-\\x0D]+`` in UTF-8 bytes."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def pieces(data: bytes):
    """Cut a long text at white space into pieces of about ``PIECE_BYTES`` bytes."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        cut = _SPACE.search(data, start + PIECE_BYTES)
        if cut is None:
            break
        yield data[start:cut.start()]
        start = cut.start()
    yield data[start:] if start else data


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    found = []
    for piece in pieces(data):
        starts, ends = word_bounds(piece)
        if len(starts):
            found.append(range_hashes(BYTE_VALUES[np.frombuffer(piece, dtype=np.uint8)], starts, ends))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
