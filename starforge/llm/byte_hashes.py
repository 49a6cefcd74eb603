"""XXH64 and CRC-32 of many short byte runs of one buffer at once.

Each step handles one more piece of all runs that are long enough. Runs beyond
``SHORT`` bytes are rare and go through the libraries one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import xxhash

SHORT = 31

# The five multipliers that XXH64 defines.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def _crc_table() -> np.ndarray:
    """The remainder of every byte under the reversed CRC-32 polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _long(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, out: np.ndarray, digest: Callable[[bytes], int]) -> None:
    for i in np.flatnonzero(sizes > SHORT).tolist():
        out[i] = digest(data[starts[i] : starts[i] + sizes[i]].tobytes())


def xxh64(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XXH64 with seed 0 of ``sizes`` bytes from each of ``starts``; ``data`` has 8 bytes to spare at its end."""
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    out = _P5 + sizes.astype(np.uint64)
    for step in range(SHORT // 8):
        some = np.flatnonzero(sizes >= 8 * step + 8)
        mixed = out[some] ^ _turn(eight[starts[some] + 8 * step] * _P2, 31) * _P1
        out[some] = _turn(mixed, 27) * _P1 + _P4
    at = starts + (sizes & ~7)
    some = np.flatnonzero(sizes & 4)
    mixed = out[some] ^ (eight[at[some]] & np.uint64(0xFFFFFFFF)) * _P1
    out[some] = _turn(mixed, 23) * _P2 + _P3
    at = starts + (sizes & ~3)
    for step in range(3):
        some = np.flatnonzero((sizes & 3) > step)
        out[some] = _turn(out[some] ^ data[at[some] + step].astype(np.uint64) * _P5, 11) * _P1
    out = (out ^ out >> np.uint64(33)) * _P2
    out = (out ^ out >> np.uint64(29)) * _P3
    out ^= out >> np.uint64(32)
    _long(data, starts, sizes, out, xxhash.xxh64_intdigest)
    return out


def crc32(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of ``sizes`` bytes from each of ``starts``, as unsigned numbers."""
    order = np.argsort(-sizes, kind="stable")
    begin, falling = starts[order], -sizes[order]
    found = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    for step in range(min(SHORT, int(sizes.max(initial=0)))):
        reach = int(np.searchsorted(falling, -step, side="left"))
        part = found[:reach]
        found[:reach] = _CRC[(part ^ data[begin[:reach] + step]) & np.uint32(255)] ^ part >> np.uint32(8)
    out = np.empty(len(starts), dtype=np.int64)
    out[order] = ~found
    _long(data, starts, sizes, out, zlib.crc32)
    return out
