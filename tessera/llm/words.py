"""Vectorised word splitting and hashing over Arrow columns of UTF-8 bytes.

Words are the runs of bytes between white space (space and the controls 9 to 13). A column is
hashed in one go from its data buffer: the hash of a word is a polynomial over its
bytes, read off a running sum, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the 64-bit scratch arrays, not the length of a text.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
#: Bytes that separate words: white space alone, or every ASCII sign but letters and digits.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    names: np.ndarray  #: 64-bit hash of each word
    starts: np.ndarray  #: first byte of each word in the batch's data buffer
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, and the number of words at the end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[65:91] += np.uint64(32)
    return mix((values + np.uint64(1)) * np.uint64(_BASE))


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    """Powers of the odd base modulo 2**64, and of its inverse; made once in each process."""
    if not _POWERS:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(SLICE_BYTES + 1, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Data buffer of a binary column and the offsets of its values; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def split_words(column: pa.Array, lower: bool = False, between: np.ndarray = WHITE) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z before hashing."""
    data, offsets = column_bytes(column)
    low, high = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
    solid = np.zeros(high - low + 2, bool)
    solid[1:-1] = ~between[data[low:high]]
    cut = np.zeros(high - low + 1, bool)
    cut[offsets - low] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut)) + low
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut)) + low
    names = np.empty(len(starts), np.uint64)
    codes = _CODES[lower]
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        begin, end = int(starts[at]), int(ends[to - 1])
        if end - begin > SLICE_BYTES:  # one word longer than a slice
            word = data[begin:end].tobytes()
            digest = hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest()
            names[at] = int.from_bytes(digest, "little")
        else:
            power, inverse = _powers()
            total = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(codes[data[begin:end]] * power[:end - begin], out=total[1:])
            s, e = starts[at:to] - begin, ends[at:to] - begin
            names[at:to] = mix((total[e] - total[s]) * inverse[s])
        at = to
    return Words(names, starts, ends, np.searchsorted(starts, offsets))


def sequences(names: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive names, sensitive to their order."""
    count = max(0, len(names) - length + 1)
    total = np.full(count, seed * 2 + 1, np.uint64)
    for k in range(length):
        total = (total ^ names[k:k + count]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return total


def slices(column: pa.Array, most: int = SLICE_BYTES):
    """Split a column into ranges of rows of about ``most`` bytes: pairs of first row and end."""
    _, offsets = column_bytes(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        to = min(to, len(column))
        yield row, to
        row = to
