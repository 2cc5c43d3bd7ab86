"""Words, byte strings and n-grams of Arrow text columns as numpy arrays.

A text column is one run of UTF-8 bytes with row offsets. Words and n-grams of
all its rows are found and hashed with a few array operations, so Python never
loops over words. Hashes are 64-bit polynomials over random byte codes: the
prefix sum ``H`` of ``code[i] * B**i`` gives the hash of any slice as
``(H[end] - H[start]) * B**-start``, modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text handled at once; about 60 bytes of arrays are held for each.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
#: The same codes with A-Z equal to a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


def _byte_class(pattern: str) -> np.ndarray:
    spaces = {0x20, *range(0x09, 0x0E)}
    if pattern == "spaced":
        return np.array([b not in spaces for b in range(256)])
    return np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


#: Bytes of words that white space separates, and of words of letters, digits and non-ASCII characters.
SPACED = _byte_class("spaced")
ALPHANUMERIC = _byte_class("alphanumeric")

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``B**i`` and ``B**-i`` for i < n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n + 1 row offsets; null counts as empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), ends.astype(np.int64)


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def prefix_hash(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The prefix sums from which ``slice_hash`` takes the hash of any slice."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data))[0], out=sums[1:])
    return sums


def slice_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


class Words(NamedTuple):
    """Words of a row range: row (from its first), byte start and end (in its bytes), hash, and each row's first word."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, codes: np.ndarray = FOLDED_CODES) -> Words:
    """The words of the rows that ``offsets`` bound: runs of bytes in the class ``inside``, never across rows."""
    base, data = offsets[0], data[offsets[0] : offsets[-1]]
    edges = offsets - base
    flags = inside[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = flags[:-1], flags[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    before[inner], after[inner - 1] = False, False
    start, end = np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after) + 1
    first = np.searchsorted(start, edges)
    row = np.repeat(np.arange(len(edges) - 1), np.diff(first))
    return Words(row, start, end, slice_hash(prefix_hash(data, codes), start, end), first)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive values; a caller drops those that cross rows."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    forward, back = powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * forward[:-1], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * back[: len(hashes) - n + 1] + np.uint64(n))
