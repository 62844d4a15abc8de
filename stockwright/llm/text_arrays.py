"""Hashes of words and passages over whole batches of texts, as arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << np.uint8(5)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of the base and of its inverse, modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers whose high and low bits depend on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_MIXERS[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_MIXERS[1])
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` gets the hash of any range of bytes."""
    size = 1 << max(20, int(len(data)).bit_length())
    out = np.zeros(len(data) + 1, np.uint64)
    np.take(_BYTE_CODES, data, out=out[1:], mode="clip")  # with this mode it writes to ``out`` directly
    out[1:] *= _powers(size)[0][:len(data)]
    np.cumsum(out[1:], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from start up to end. Equal ranges have equal hashes wherever they stand."""
    size = 1 << max(20, int(len(prefix) - 1).bit_length())
    return mixed((prefix[end] - prefix[start]) * _powers(size)[1][start] + (end - start).astype(np.uint64))


@lru_cache(maxsize=1)
def _pair_codes() -> list[np.ndarray]:
    """What the first two bytes of a word, the next two and so on add to its hash, up to 16 bytes. A byte 0 adds nothing."""
    powers, codes = _powers(1 << 20)[0], np.append(np.uint64(0), _BYTE_CODES[1:])
    return [(codes * powers[i] + codes[:, None] * powers[i + 1]).ravel() for i in range(0, 16, 2)]


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """What ``range_hashes`` gives, faster for many short ranges, as words are."""
    if np.count_nonzero(data) < len(data):
        return range_hashes(prefix_hashes(data), start, end)
    size = end - start
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=1)  # the eight bytes from each place on

    def sums(start: np.ndarray, size: np.ndarray, codes: list[np.ndarray]) -> np.ndarray:
        pairs = (eight[start] & _FIRST_BYTES.take(size, mode="clip")).view("<u2").reshape(-1, 4)
        out = codes[0].take(pairs[:, 0], mode="clip")
        for i in range(1, 4):
            out += codes[i].take(pairs[:, i], mode="clip")
        return out

    out = sums(start, size, _pair_codes()[:4])
    more = np.flatnonzero(size > 8)
    out[more] += sums(start[more] + 8, size[more] - 8, _pair_codes()[4:])
    more = more[size[more] > 16]
    if len(more):
        # The rest of long words, one after the other.
        rest = size[more] - 16
        last = np.cumsum(rest)
        own = data[np.repeat(start[more] + 16 - (last - rest), rest) + np.arange(last[-1])]
        powers, inverses = _powers(1 << max(20, len(own).bit_length()))
        prefix = prefix_hashes(own)
        out[more] += (prefix[last] - prefix[last - rest]) * inverses[last - rest] * powers[16]
    return mixed(out + size.astype(np.uint64))


def sequence_hashes(items: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the items from start up to end, which depend on their order."""
    size = 1 << max(20, int(len(items)).bit_length())
    powers, inverses = _powers(size)
    prefix = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * powers[:len(items)], out=prefix[1:])
    return mixed((prefix[end] - prefix[start]) * inverses[start] + (end - start).astype(np.uint64))


def texts(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins and ends."""
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts, of about ``size`` bytes and 32,768 texts at most: first text, text after the last, bytes, offsets."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + (1 << 15), len(offsets) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word, a run of bytes that are not ASCII white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data - np.uint8(9) > 4) & (data != 32)
    bounds = np.flatnonzero(inside[1:] != inside[:-1])
    edge = offsets[1:-1]  # a word ends where its text ends
    touching = np.unique(edge[inside[edge] & inside[edge + 1]])
    if len(touching):
        bounds = np.insert(bounds, np.repeat(np.searchsorted(bounds, touching), 2), np.repeat(touching, 2))
    start, end = bounds[::2].copy(), bounds[1::2].copy()
    return start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))


def sorted_set(x: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def gram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` items in a row."""
    if len(items) < n:
        return np.zeros(0, np.uint64)
    out = items[:len(items) - n + 1].copy()
    for i in range(1, n):
        out *= np.uint64(_BASE)
        out += items[i:len(items) - n + 1 + i]
    return mixed(out)


def sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` values in a row."""
    if len(x) < n:
        return x[:0]
    done, low = 1, x
    while done < n:
        step = min(done, n - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return low


def lookup(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The position of each key in a sorted table, or -1."""
    out = np.full(len(keys), -1, np.int64)
    if len(table) and len(keys):
        # Most keys aren't there; a table of bits rules most of them out without a search.
        bits = np.uint64((1 << max(10, min(24, int(len(table)).bit_length() + 3))) - 1)
        there = np.zeros(int(bits) + 1, bool)
        there[table & bits] = True
        maybe = np.flatnonzero(there[keys & bits])
        at = np.minimum(np.searchsorted(table, keys[maybe]), len(table) - 1)
        out[maybe] = np.where(table[at] == keys[maybe], at, -1)
    return out


class Words:
    """The words of a run of texts: their hashes, text numbers and each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.start, self.end, self.doc = words(data, offsets)
        self.hashes = word_hashes(data, self.start, self.end)
        self.first = np.searchsorted(self.doc, np.arange(len(offsets)))

    def windows(self, n: int) -> np.ndarray:
        """Where ``n`` words of one text begin."""
        last = len(self.doc) - n + 1
        return np.flatnonzero(self.doc[:last] == self.doc[n - 1:]) if last > 0 else np.zeros(0, np.int64)
