"""Elias-Fano coding: non-decreasing integers in little more than the fewest bits that tell them apart.

Each value is split. The low bits are stored as they are. The high bits are stored as a bit array in
which value ``i`` sets bit ``high + i``, so finding a value means finding the i-th set bit. The places
of every 256th set bit are kept as 32-bit numbers, so that search reads a few bytes.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEADER = struct.Struct("<QQB")
# Values whose low bits are packed or unpacked at once; a multiple of eight, so that slices end at whole bytes.
_SLICE = 65_536


def encoded(values: np.ndarray) -> bytes:
    """``values`` (non-decreasing, from 0 to 2 ** 63 - 1) as bytes that :class:`EliasFano` reads."""
    values = np.asarray(values, np.uint64)
    n, largest = len(values), int(values[-1]) if len(values) else 0
    low = max((largest // max(n, 1)).bit_length() - 1, 0)
    places = (values >> np.uint64(low)) + np.arange(n, dtype=np.uint64)
    high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    high[places] = 1
    shifts = np.arange(low, dtype=np.uint64)
    parts = [values[i : i + _SLICE, None] >> shifts & np.uint64(1) for i in range(0, n if low else 0, _SLICE)]
    lows = b"".join(np.packbits(p.astype(np.uint8), bitorder="little").tobytes() for p in parts)
    return _HEADER.pack(n, len(high), low) + places[::SAMPLE].astype("<u4").tobytes() + np.packbits(high, bitorder="little").tobytes() + lows


class EliasFano:
    """Reads encoded integers: ``[i]`` finds one, :meth:`all` returns all of them. ``size`` is their length in bytes."""

    def __init__(self, data: bytes | memoryview):
        self.n, bits, self.low = _HEADER.unpack_from(data)
        samples, high = -(-self.n // SAMPLE), (bits + 7) // 8
        at = _HEADER.size + 4 * samples
        self.size = at + high + (self.n * self.low + 7) // 8
        self.samples = np.frombuffer(data, "<u4", samples, _HEADER.size)
        self.high = np.frombuffer(data, np.uint8, high, at)
        self.lows = np.frombuffer(data, np.uint8, self.size - at - high, at + high)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        begin, missing = int(self.samples[i // SAMPLE]), i % SAMPLE
        at, width = begin // 8, 64
        while True:  # a longer piece each time, as high bits may lie far apart
            bits = np.unpackbits(self.high[at : at + width], bitorder="little")
            bits[: begin - 8 * at] = 0
            found = np.flatnonzero(bits)
            if len(found) > missing:
                break
            width *= 4
        first = i * self.low
        piece = int.from_bytes(self.lows[first // 8 : (first + self.low + 7) // 8].tobytes(), "little")
        return (8 * at + int(found[missing]) - i) << self.low | (piece >> first % 8) & ((1 << self.low) - 1)

    def all(self) -> np.ndarray:
        values = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        values <<= self.low
        weights = np.int64(1) << np.arange(self.low)
        for i in range(0, self.n if self.low else 0, _SLICE):
            count = min(_SLICE, self.n - i)
            first = i * self.low // 8
            bits = np.unpackbits(self.lows[first : first + (count * self.low + 7) // 8], count=count * self.low, bitorder="little")
            values[i : i + count] += bits.reshape(count, self.low) @ weights
        return values
