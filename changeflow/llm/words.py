"""Words of many texts at once: positions and 64-bit fingerprints, as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09 to 0x0D).  A fingerprint of a run of values is a polynomial
over 64-bit integers with a final mix, taken from running sums, so the
fingerprints of all overlapping runs cost one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _grow_powers(size: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < size:
        def ladder(base: int) -> np.ndarray:
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)
        _powers, _inverse_powers = ladder(_BASE), ladder(pow(_BASE, -1, 2**64))


def run_fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of ``values[start:end]`` for each pair of positions."""
    _grow_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts])


def least_in_windows(values: np.ndarray, width: int, rightmost: bool = False) -> np.ndarray:
    """Index of the least value in each window of ``width`` values, the first of equals or the last."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        take = values[right] <= values[left] if rightmost else values[right] < values[left]
        best = np.where(take, right, left)
        reach += step
    return best


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text begins (one more at the end)."""
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    places = places[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), places - places[0]
    return np.frombuffer(data, np.uint8)[places[0]:places[-1]], places - places[0]


@dataclass
class Words:
    """All words of a column of texts, in order."""

    data: np.ndarray    #: the texts' bytes
    texts: np.ndarray   #: where each text begins in ``data``, and the end
    starts: np.ndarray  #: where each word begins in ``data``
    ends: np.ndarray
    first: np.ndarray   #: index of each text's first word, and the number of words

    def fingerprints(self) -> np.ndarray:
        return run_fingerprints(_BYTE_VALUES[self.data], self.starts, self.ends)

    def row(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(texts: pa.Array) -> Words:
    """Find the words of every text; a null text has none."""
    data, places = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = np.unique(places[(places > 0) & (places < len(data))])
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, places, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, places))
