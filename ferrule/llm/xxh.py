"""XXH64 of many byte strings at once, for strings that lie in one buffer."""

from __future__ import annotations

import numpy as np
import xxhash

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)
#: Longer strings are hashed one by one.
LONGEST = 160


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _round(lane: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    return _turned(lane + word * _P2, 31) * _P1


def _of_length(data: bytes, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes that begin at ``at``."""

    def read(offset: int, kind: str) -> np.ndarray:
        width = np.dtype(kind).itemsize
        view = np.ndarray((len(data) - width + 1,), kind, data, strides=(1,))
        return view[at + offset].astype(np.uint64)

    start = np.uint64(seed)
    done = length // 32 * 32
    if done:
        lanes = [np.full(len(at), s) for s in (start + _P1 + _P2, start + _P2, start, start - _P1)]
        for stripe in range(0, done, 32):
            lanes = [_round(lane, read(stripe + 8 * k, "<u8")) for k, lane in enumerate(lanes)]
        h = sum(_turned(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
        for lane in lanes:
            h = (h ^ _round(np.uint64(0), lane)) * _P1 + _P4
    else:
        h = np.full(len(at), start + _P5)
    h = h + np.uint64(length)
    while done + 8 <= length:
        h = _turned(h ^ _round(np.uint64(0), read(done, "<u8")), 27) * _P1 + _P4
        done += 8
    if done + 4 <= length:
        h = _turned(h ^ read(done, "<u4") * _P1, 23) * _P2 + _P3
        done += 4
    for last in range(done, length):
        h = _turned(h ^ read(last, "u1") * _P5, 11) * _P1
    h = (h ^ h >> np.uint64(33)) * _P2
    h = (h ^ h >> np.uint64(29)) * _P3
    return h ^ h >> np.uint64(32)


def xxh64(data: bytes, begins: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """The hash of ``data[b:e]`` for each pair of ``begins`` and ``ends``."""
    lengths = np.minimum(ends - begins, LONGEST + 1).astype(np.uint16)
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=LONGEST + 2)
    out, first = np.empty(len(begins), np.uint64), 0
    with np.errstate(over="ignore"):
        for length in np.flatnonzero(counts).tolist():
            rows = order[first : first + counts[length]]
            first += counts[length]
            if length <= LONGEST:
                out[rows] = _of_length(data, begins[rows], length, seed)
            else:
                out[rows] = [xxhash.xxh64_intdigest(data[begins[r] : ends[r]], seed) for r in rows.tolist()]
    return out
