"""Hashes of word shingles for many texts at once, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93

_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        _powers = np.cumprod(np.concatenate([np.ones((2, 1), np.uint64), np.repeat(steps, n, axis=1)], axis=1), axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit numbers."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(_STEP)
    x = (x ^ x >> np.uint64(29)) * np.uint64(_STEP)
    return x ^ x >> np.uint64(32)


def shingle_hashes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles' hashes, text after text, and the number of each text's shingles.

    Words lie between ASCII white space, and A-Z count as lower case. A shingle is ``size``
    consecutive words; a text of fewer words, but not none, has one of all its words.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), np.uint8)
    gaps = (data == 32) | (data - np.uint8(9) < 5)
    starts = np.flatnonzero(gaps[:-1] & ~gaps[1:]) + 1
    ends = np.flatnonzero(~gaps[:-1] & gaps[1:]) + 1
    power, inverse = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data.astype(np.uint64) * power[: len(data)], out=total[1:])
    words = mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    first = np.cumsum([1, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, first)
    n = np.diff(bounds)
    made = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        made[: len(words) - k] = made[: len(words) - k] * np.uint64(_BASE) + words[k:]
    made = mixed(made)
    keep = np.ones(len(words), bool)
    for k in range(1, size):  # the last words of a text start no shingle
        keep[bounds[1:][n >= k] - k] = False
    for i in np.flatnonzero((n > 0) & (n < size)):
        whole = n[i : i + 1].astype(np.uint64)
        for at in range(bounds[i], bounds[i + 1]):
            whole = mixed(whole * np.uint64(_BASE) + words[at : at + 1])
        made[bounds[i]], keep[bounds[i]] = whole[0], True
    return made[keep], np.where(n >= size, n - size + 1, np.minimum(n, 1))


def parts(text: bytes, size: int, limit: int = 1 << 22) -> Iterator[bytes]:
    """A long text in parts that share ``size`` - 1 words, so that each shingle is in one."""
    text, at = text.rstrip(), 0
    while len(text) - at > limit:
        end = at + limit
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        back = end
        for _ in range(size - 1):
            back = len(text[at:back].rstrip()) + at
            while back > at and not text[back - 1 : back].isspace():
                back -= 1
        if end == len(text) or back == at:
            break
        yield text[at:end]
        at = back
    yield text[at:]


def similar(sets: list[np.ndarray], least: float, width: int = 4_096) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of at least ``least``, as a matrix.

    Products of membership matrices, ``width`` tokens at a time, count what sets share.
    """
    sizes = np.array(list(map(len, sets)))
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)[n[column] > 1]
    column = (np.cumsum(n > 1) - 1)[column[n[column] > 1]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, column.max(initial=-1) + 1, width):
        own = (column >= start) & (column < start + width)
        has = np.zeros((len(sets), width), np.float32)
        has[row[own], column[own] - start] = 1
        common += has @ has.T
    return common >= least / (1 + least) * (sizes[:, None] + sizes) - 1e-9
