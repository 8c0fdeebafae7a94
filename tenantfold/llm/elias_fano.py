"""Elias-Fano coding of ascending offsets: about 2 + log2(universe / count) bits each, with random access.

Each value is split: the low bits are stored as they are, the high part in unary as one bit vector, in
which the i-th set bit lies at ``high part + i``. The position of every 128th set bit is kept as well, so
``select`` reads one short stretch of the vector instead of all of it.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QQB")  # count, bytes of low bits, low bits per value
_STEP = 128


def encode(values: np.ndarray) -> bytes:
    """Ascending, non-negative integers as bytes."""
    values = np.asarray(values, np.int64)
    n = len(values)
    width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    low = (values[:, None] >> np.arange(width) & 1).astype(np.uint8)
    ones = (values >> width) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    low_bytes = np.packbits(low.ravel(), bitorder="little").tobytes()
    samples = ones[::_STEP].astype("<u8").tobytes()
    return _HEADER.pack(n, len(low_bytes), width) + samples + low_bytes + np.packbits(high, bitorder="little").tobytes()


class Offsets:
    """Read access to encoded offsets without decoding them all."""

    def __init__(self, data: bytes):
        self.count, low_bytes, self.width = _HEADER.unpack_from(data)
        at = _HEADER.size
        self._samples = np.frombuffer(data, "<u8", -(-self.count // _STEP), at).astype(np.int64)
        at += 8 * len(self._samples)
        self._low = np.frombuffer(data, np.uint8, low_bytes, at)
        self._high = np.frombuffer(data, np.uint8, -1, at + low_bytes) if len(data) > at + low_bytes else np.empty(0, np.uint8)

    def select(self, i: int) -> int:
        """The i-th value, from 0."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        sample = int(self._samples[i // _STEP])
        last = int(self._samples[i // _STEP + 1]) if i // _STEP + 1 < len(self._samples) else 8 * len(self._high)
        bits = np.unpackbits(self._high[sample // 8 : last // 8 + 1], bitorder="little")[sample % 8 :]
        one = sample + int(np.flatnonzero(bits)[i % _STEP])
        return (one - i) << self.width | self._low_bits(i, i + 1)[0]

    def all(self) -> np.ndarray:
        """Every value."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        return (ones - np.arange(self.count)) << self.width | self._low_bits(0, self.count)

    def _low_bits(self, first: int, last: int) -> np.ndarray:
        a, b = first * self.width, last * self.width
        bits = np.unpackbits(self._low[a // 8 : -(-b // 8)], bitorder="little")[a % 8 : a % 8 + b - a]
        return bits.reshape(last - first, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))
