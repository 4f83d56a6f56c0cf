"""Elias-Fano coding of ascending numbers, with constant-time selection.

Each number less the first is split: its low bits are packed as they are, and
its high part is written in unary into a bit vector, one set bit for each
number.  That takes about ``2 + log2(range / count)`` bits a number.  Number
``i`` is found from the place of the ``i``-th set bit; the places of every
64th set bit are kept, so a selection reads a short stretch of the vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 64


@dataclass
class EliasFano:
    """``count`` ascending numbers from ``first`` on; equal ones may repeat."""

    first: int
    count: int
    low_bits: int
    low: bytes      #: packed low parts, least bit first
    high: bytes     #: bit vector, least bit first
    samples: bytes  #: places of set bits 0, 64, 128, ... as unsigned 64-bit integers

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.int64)
        if not len(numbers):
            return cls(0, 0, 0, b"", b"", b"")
        rest = (numbers - numbers[0]).astype(np.uint64)
        low_bits = max(0, int(rest[-1] // np.uint64(len(rest))).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((rest[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(rest))
        high = np.zeros(places[-1] + 1, np.uint8)
        high[places] = 1
        return cls(int(numbers[0]), len(numbers), low_bits, low.tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE].astype("<u8").tobytes())

    def all(self) -> np.ndarray:
        """Every number, in order."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.count * self.low_bits)
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))
        return self.first + ((places - np.arange(self.count)) << self.low_bits) + low

    def select(self, i: int) -> int:
        """Number ``i``, from the stretch of the bit vector after its sample."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        sample, missing = divmod(i, SAMPLE)
        at, skip = divmod(int.from_bytes(self.samples[8 * sample:8 * sample + 8], "little"), 8)
        byte = self.high[at] >> skip << skip
        while missing >= byte.bit_count():
            missing, at = missing - byte.bit_count(), at + 1
            byte = self.high[at]
        for _ in range(missing):
            byte &= byte - 1
        place = at * 8 + (byte & -byte).bit_length() - 1
        start, stop = i * self.low_bits, (i + 1) * self.low_bits
        low = int.from_bytes(self.low[start // 8:(stop + 7) // 8], "little") >> start % 8 & (1 << self.low_bits) - 1
        return self.first + (place - i << self.low_bits) + low
