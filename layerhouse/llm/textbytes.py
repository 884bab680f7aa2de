"""Vectorised byte, word and shingle hashing of Arrow text columns.

Texts of a slice lie end to end in one UTF-8 buffer. A string's hash is a
polynomial of its bytes, read off running sums, so hashing every word of a
slice takes a handful of numpy passes whatever the lengths are. All
arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Hashing takes some 30 bytes for each byte of a slice, in every Python worker; jobs that run when memory is short take slices of this size.
SMALL_SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SPREAD = U64(0xD6E8FEB86659FD93)


def odd_constants(seed: int, n: int) -> np.ndarray:
    """``n`` random odd 64-bit numbers, the same for a seed everywhere."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, n, dtype=U64) | U64(1)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_CODES = odd_constants(1, 256)
WORD_CODES = BYTE_CODES[LOWER]
_SHINGLE_CODES = odd_constants(2, 64)


class TextSlice(NamedTuple):
    """Some rows' texts end to end: row ``first + i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``max_bytes``; a longer text has a slice of its own. NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(32))) * _SPREAD
    x = (x ^ (x >> U64(32))) * _SPREAD
    return x ^ (x >> U64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, U64), np.full(n, pow(_BASE, -1, 2**64), U64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    up, down = _powers(1 << max(20, (n - 1).bit_length()))
    return up[:n], down[:n]


def running_sums(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running sums S of coded bytes times powers: bytes i to j hash to (S[j] - S[i]) * inverse power i."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(codes[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


class Words(NamedTuple):
    """Word hashes of a slice; row i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words_of(texts: TextSlice, codes: np.ndarray = WORD_CODES) -> Words:
    """Runs of other characters than space and tab to carriage return, by default with A-Z lower-cased."""
    data, bounds = texts.data, texts.bounds
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, U64), np.zeros(len(bounds), np.int64), none, none)
    blank = BLANK[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = blank[:-1], blank[1:]
    before[bounds[:-1][bounds[:-1] < n]] = True
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    sums = running_sums(data, codes)
    hashes = mixed((sums[ends] - sums[starts]) * powers(n + 1)[1][starts])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles and their bounds per row.

    A row with fewer words has one shingle of all its words; a row without
    words has none. Repeated shingles are kept.
    """
    hashes, bounds = words.hashes, words.bounds
    n, counts = len(hashes), np.diff(bounds)
    padded = np.concatenate([hashes, np.zeros(size, U64)])
    out = np.zeros(n, U64)
    for j in range(size):
        out += padded[j:j + n] * _SHINGLE_CODES[j]
    whole = np.ones(n, bool)
    for j in range(1, size):
        whole[bounds[1:][counts >= j] - j] = False
    short = (counts > 0) & (counts < size)
    at, have = bounds[:-1][short], counts[short]
    alone = np.zeros(len(at), U64)
    for j in range(size - 1):
        alone += np.where(j < have, padded[at + j] * _SHINGLE_CODES[j], U64(0))
    out[at], whole[at] = alone, True
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mixed(out[whole]), kept[bounds]


def row_minima(values: np.ndarray, bounds: np.ndarray, empty: int) -> np.ndarray:
    """The smallest value of each row; ``empty`` for rows without values."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    some = bounds[1:] > bounds[:-1]
    if some.any():
        out[some] = np.minimum.reduceat(values, bounds[:-1][some])
    return out


def list_array(parts: list[np.ndarray], value_type: pa.DataType) -> pa.ListArray:
    """An Arrow list column of numpy rows."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, value_type))
