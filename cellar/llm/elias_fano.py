"""Elias-Fano coding of a non-decreasing integer sequence, with constant-time select.

Each value is cut into ``width`` low bits, stored packed, and a high part, stored
in unary: value ``i`` sets bit ``(value >> width) + i``. That takes about
``2 + log2(last / n)`` bits a value. ``select`` finds the i-th set bit from a
sampled position (one every ``SAMPLE`` values) and a scan of a few bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 256


@dataclass(frozen=True)
class EliasFano:
    n: int
    width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        if n == 0:
            return cls(0, 0, b"", b"", b"")
        width = max(0, int(values[-1] // n).bit_length() - 1)
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        high[ones] = 1
        low = (values[:, None] >> np.arange(width)) & 1
        return cls(
            n,
            width,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::SAMPLE].astype("<u4").tobytes(),
        )

    def select(self, i: int) -> int:
        """The ``i``-th value, reading only the bytes it needs."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(np.frombuffer(self.samples, "<u4", 1, 4 * (i // SAMPLE))[0])
        left, byte = i % SAMPLE, at >> 3
        word = self.high[byte] >> (at & 7) << (at & 7)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = 8 * byte + (word & -word).bit_length() - 1
        first = i * self.width
        chunk = int.from_bytes(self.low[first >> 3 : (first + self.width + 7) >> 3], "little")
        return (one - i) << self.width | chunk >> (first & 7) & ((1 << self.width) - 1)

    def values(self) -> np.ndarray:
        """All values at once."""
        if self.n == 0:
            return np.zeros(0, dtype=np.int64)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")
        high = np.flatnonzero(bits)[: self.n] - np.arange(self.n)
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")
        low = low[: self.n * self.width].reshape(self.n, self.width).astype(np.int64)
        return (high << self.width) + (low << np.arange(self.width)).sum(axis=1)
