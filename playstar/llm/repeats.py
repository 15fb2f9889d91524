"""Periodic runs in texts: stretches in which the same few words follow each other again and again.

A run with period ``q`` is a stretch of words that equal the words ``q`` places on, that
no neighbouring word extends, that has no smaller period, and that is at least four periods
and six words long.  Stuck generators, broken scrapers and keyword lists leave such runs.

They are found by seeds and diagonals:

* a run of period ``q`` overlaps its own copy, ``q`` words on, by at least ``3 * q`` words.  So
  if ``k`` is ``q`` rounded up to a power of two, every k-gram of the overlap occurs twice, ``q`` words apart;
* the k-grams are indexed for k = 1, 2, 4, ... within each text, and each occurrence is
  paired with the next one of its text only.  In a run that is the one a period on: a
  nearer one would give the run a smaller period.  The pairs of one distance (lag) lie on a diagonal;
* along each diagonal a pair inside what the last one covers is no new seed.  A seed is extended
  to the furthest covered word of its lag, which ends the run.

An occurrence whose k-gram is found once in its text can't belong to a run of a longer
period, so it leaves the index; ordinary prose has none left after a few doublings.
Words are separated by space, tab, \\n, \\v, \\f and \\r, and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least so many periods and so many words.
MIN_PERIODS, MIN_WORDS = 4, 6
#: Texts are searched together up to about so many bytes; a longer one is searched alone.
SLICE_BYTES = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def seeds(ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(k, place, lag) of the k-grams of ``ids`` that occur again ``lag`` places on, with k / 2 < lag <= k."""
    place, gram, k = np.arange(len(ids)), np.asarray(ids, np.int64), 1
    while len(place):
        order = np.argsort(gram, kind="stable")
        ordered, at = gram[order], place[order]
        again = ordered[1:] == ordered[:-1]
        lag = np.diff(at)
        near = again & (lag <= k) & (2 * lag > k)
        yield k, at[:-1][near], lag[near]
        # the next grams are pairs of these, k places apart, as far as both occur twice
        twice = np.zeros(len(at), bool)
        twice[1:] = again
        twice[:-1] |= again
        name = np.full(len(ids), -1)
        name[at[twice]] = np.cumsum(np.concatenate([[True], ~again]))[twice]
        place = np.flatnonzero(name[: max(0, len(ids) - k)] >= 0)
        place = place[name[place + k] >= 0]
        gram = name[place] * (len(ids) + 1) + name[place + k]
        k *= 2


def periodic_runs(ids: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start, then period."""
    found = [np.empty((0, 3), np.int64)]
    for k, place, lag in seeds(ids):
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        fresh = np.ones(len(place), bool)
        fresh[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)  # the others lie in what their lag has covered
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(place))[: len(first)] - 1
        start, period = place[first], lag[first]
        length = place[last] + k + period - start
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut to its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def _slices(texts: Iterator[bytes]) -> Iterator[list[list[bytes]]]:
    """The words of each text, for some texts at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text.split())
        size += len(text)
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _found(texts: pa.Array) -> pa.Array:
    starts, rows, short = [np.zeros(1, np.int64)], [], []
    for part in _slices((t.as_py() or "").encode() for t in texts):
        ids: list[int] = []
        for words in part:
            known: dict[bytes, int] = {}
            first = len(ids)  # no two texts share a number
            ids += [known.setdefault(w, first + len(known)) for w in words]
        runs = periodic_runs(np.array(ids, np.int64))
        ends = np.cumsum([len(words) for words in part])
        cuts = np.searchsorted(runs[:, 0], ends)
        for words, end, a, b in zip(part, ends, np.append(0, cuts), cuts):
            own = runs[a:b] - [end - len(words), 0, 0]
            rows.append(own)
            short.append(collapsed(words, own).decode())
        starts.append(starts[-1][-1] + cuts)
    found = np.concatenate([np.empty((0, 3), np.int64), *rows])
    fields = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], names=["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(starts).astype(np.int32)), fields)
    return pa.StructArray.from_arrays([lists, pa.array(short, pa.string())], names=["runs", "collapsed"])


def repeated_words(text: str | Column) -> Column:
    """(runs, collapsed) of a text.

    ``runs`` has (start, length, period) of every periodic run in words, by start, then period;
    ``collapsed`` is the text's words joined by single spaces, without those after the first period of a run.
    NULL and blank texts have no runs and an empty ``collapsed``.
    """
    return F.arrow_udf(_found, f"runs {RUNS}, collapsed string")(text)
