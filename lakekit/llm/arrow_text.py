"""Texts of an Arrow batch as one byte array, cut and hashed without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; the arrays beside them take about forty times that.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Words made for it share any polynomial modulo a power of two; a second one modulo a prime tells them apart.
_PRIME = (1 << 31) - 1
_SMALL_BASE = 1_103_515_245
_powers: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``limit`` bytes: first row, end row, bytes, offsets. A longer text comes alone."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def _prime_powers(base: int, n: int) -> np.ndarray:
    """Powers of a base modulo the prime."""
    table = _powers.get(-base)
    if table is None or len(table) < n:
        table = np.ones(1, np.uint64)
        while len(table) < max(n, 1 << 16):
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), _PRIME)) % np.uint64(_PRIME)])
        _powers[-base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHash:
    """64-bit hashes of any ranges of a sequence of bytes, from prefix sums; equal ranges have equal hashes."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        scale = _power_table(_INVERSE, len(self.sums))
        wide = mix((self.sums[end] - self.sums[start]) * scale[start] + (end - start).astype(np.uint64))
        prime = np.uint64(_PRIME)
        sums = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values * _prime_powers(_SMALL_BASE, len(self.values)) % prime, out=sums[1:])
        back = _prime_powers(pow(_SMALL_BASE, -1, _PRIME), len(sums))
        return mix(wide + (sums[end] - sums[start]) % prime * back[start] % prime)

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all ranges of one width."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * _power_table(_INVERSE, n) + np.uint64(width))


def runs_of(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; no run crosses an offset."""
    n = len(mask)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.zeros(n, bool)
    before[1:] = mask[:-1]
    starts = np.flatnonzero(mask & (~before | edge[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = mask[1:]
    return starts, np.flatnonzero(mask & (~after | edge[1:])) + 1
