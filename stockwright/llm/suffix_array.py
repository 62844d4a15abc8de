"""Suffix arrays by two-stage sorting."""

from __future__ import annotations

import numpy as np


def loads(data: np.ndarray) -> np.ndarray:
    """At each position the next 8 bytes as one number that compares like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def below_successor(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that begins a byte later."""
    change = np.flatnonzero(data[1:] != data[:-1])
    lengths = np.diff(np.concatenate([[-1], change, [len(data) - 1]]))
    return np.repeat(np.append(data[change] < data[change + 1], False), lengths)


def _sort(at: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions sorted by their first ``depth`` bytes: 8 bytes first, then 4 more at a time where tied."""
    at = at[np.argsort(eight[at])]
    own, done = eight[at], 8
    new = np.concatenate([[True], own[1:] != own[:-1]])[:len(at)]
    slots, rank = np.arange(len(at)), np.cumsum(new)
    while done < depth:
        tied = ~new | np.append(~new[1:], False)
        slots, rank = slots[tied], rank[tied]
        if not len(slots):
            break
        ahead = at[slots] + done
        more = np.where(ahead < len(eight), eight[np.minimum(ahead, len(eight) - 1)], 0) >> np.uint64(32)
        key = rank.astype(np.uint64) << np.uint64(32) | more
        order = np.argsort(key)
        at[slots], key = at[slots][order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank, done = np.cumsum(new), done + 4
    return at


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted directly. A scan over the
    buckets of first bytes, from the smallest, puts every other suffix in its place: it follows
    from the place of its successor, which the scan has passed already.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    small = below_successor(data)
    direct = _sort(np.flatnonzero(small), loads(data), depth)
    direct = np.split(direct, np.cumsum(np.bincount(data[direct], minlength=256))[:-1])
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    out = []
    for byte in range(256):
        large = induced[byte]
        before = np.concatenate(large) if large else np.zeros(0, np.int64)
        while len(before):  # runs of one byte: a suffix comes after its successor in the same bucket
            before = before[before > 0] - 1
            before = before[data[before] == byte]
            large.append(before)
        bucket = np.concatenate([*large, direct[byte]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first.astype(np.int64), prepend=-1))
        for own in np.split(before, cuts[1:]) if len(before) else []:
            induced[data[own[0]]].append(own)
    return np.concatenate(out)


def same_as_previous(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` has a common prefix of ``length`` bytes or more with the one before it.

    All of them must be at least ``length`` bytes long, and ``length`` at least 8."""
    eight = loads(data)
    same = np.ones(len(order), bool)
    same[:1] = False
    for step in [*range(0, length - 8, 8), length - 8]:
        own = eight[order + step]
        same[1:] &= own[1:] == own[:-1]
    return same
