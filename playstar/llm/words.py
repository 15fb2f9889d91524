"""Words of whole texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a maximal run of word bytes of the UTF-8 text; A-Z count as a-z.
Texts are handled in slices of about a megabyte (a longer text is a slice of its
own), so memory stays bounded however many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Bytes of words made of letters and digits: 0-9, a-z and everything beyond ASCII.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[0x41:0x5B] += 0x20
LETTERS[[b for b in range(128) if not (chr(b).isalnum())]] = 0

#: Bytes of words that white space (space, \t, \n, \v, \f, \r) separates.
NON_SPACE = np.arange(256, dtype=np.uint8)
NON_SPACE[0x41:0x5B] += 0x20
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = 0


class Words(NamedTuple):
    """Words of consecutive texts: word k of text i is at ``offsets[i] + k``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefix_sums: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.empty(0, np.uint64), np.empty(0, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _UNBASE):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def span_hashes(w: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges; equal bytes give equal hashes wherever they stand."""
    _, inverse = _power_tables(int(len(w.prefix_sums)))
    return mix((w.prefix_sums[ends] - w.prefix_sums[starts]) * inverse[starts])


def _words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> Words:
    folded = letters[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = folded != 0
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cuts = bounds[1:-1]
    starts_here, ends_here = inside & ~before, before & ~inside
    joined = cuts[inside[cuts] & before[cuts]]  # two texts that meet inside a run
    starts_here[joined] = ends_here[joined] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    powers, _ = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * powers[: len(data)], out=sums[1:])
    w = Words(starts, np.searchsorted(starts, bounds), starts, ends, sums)
    return w._replace(hashes=span_hashes(w, starts, ends))


def word_slices(texts: pa.Array, letters: np.ndarray) -> Iterator[tuple[int, Words]]:
    """(index of the first text, words) of consecutive slices of ``texts``; NULL has no words."""
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield first, _words(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], letters)
        first = last


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 for each n of ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
