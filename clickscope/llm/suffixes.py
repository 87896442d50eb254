"""Suffix arrays in numpy: Larsson-Sadakane refinement and Kasai's common prefixes."""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position, and from the end, as one number that sorts like them; bytes beyond the end are 0."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data) + 1, np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k:k + len(data) + 1]
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of all suffixes of the bytes ``data`` in sorted order.

    Suffixes are first sorted by eight bytes. Every further pass doubles the
    sorted length with the ranks found so far, and touches only groups that are still tied.
    """
    n, depth = len(data), 8
    words = _words(data)[:n]
    order = np.argsort(words, kind="stable")
    first = np.ones(n, bool)
    first[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    active = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(active):
        some = order[active]
        # Suffixes that end within ``depth`` bytes come first, the shortest before all others.
        behind = np.where(some + depth < n, rank[np.minimum(some + depth, n - 1)], n - some - depth - 1)
        key = rank[some] * (n + depth + 2) + behind + depth + 1
        by = np.argsort(key)
        order[active], key = some[by], key[by]
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        rank[order[active]] = np.maximum.accumulate(np.where(first, active, 0))
        active = active[~(first & np.append(first[1:], True))]
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix of the suffix array ``order`` shares with the one before it; 0 for the first.

    Going through the text, a suffix shares at least one byte less with its
    neighbour than the suffix one byte longer did, and exactly one less
    if the same byte stands before both. So only the other suffixes are compared, eight
    bytes at a time.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], n
    text = np.concatenate([data.astype(np.int16), [-1]])
    at = np.flatnonzero(np.concatenate([[True], (before[1:] == 0) | (before[1:] == n) | (text[:n - 1] != text[before[1:] - 1])]))
    words, shared, open_ = _words(data), np.zeros(n, np.int64), np.arange(len(at))
    length, other = np.zeros(len(at), np.int64), before[at]
    while len(open_):
        a, b = at[open_] + length[open_], other[open_] + length[open_]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        same = (differ == 0) & (np.maximum(a, b) < n)
        length[open_] += np.where(differ == 0, 8, (differ.astype(">u8").view(np.uint8).reshape(-1, 8) != 0).argmax(1))
        open_ = open_[same]
    shared[at] = np.minimum(length, n - np.maximum(at, other)) + at
    return (np.maximum.accumulate(shared) - np.arange(n))[order]
