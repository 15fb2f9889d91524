"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search over words.

The patterns are the windows of ten consecutive words of every benchmark item; an
item of fewer words is one window.  Windows of one length are searched together:

* a block is two neighbouring words.  The shift table says how far the search may
  jump from a position whose block ends there without passing the end of a window;
  a block that no window holds lets it jump nine words at once;
* where the shift is 0 the block ends some window.  The bucket of windows that end
  in this block is compared with the text word by word.

Many stretches of text advance side by side as numpy vectors, so the search costs
a few vector steps per stretch rather than an interpreter step per word.

Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
NULL and empty texts have no words and no hits.  The benchmark is held in memory by
every task, and by the driver, in blocks of at most ``BLOCK_CHARS`` characters; a larger
benchmark is searched block by block, each in a pass of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.tables import written
from playstar.llm.words import LETTERS, Words, mix, run_indices, word_slices

WINDOW_WORDS = 10
BLOCK_CHARS = 200_000_000
#: Text positions that one lane of the vectorised search covers.
LANE = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HITS = "n_words bigint, hits array<struct<start:bigint,end:bigint>>, item_ids array<string>"


class WindowSearch:
    """Wu-Manber search for windows of ``size`` words that start at ``starts`` in ``words``."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, size: int):
        self.words, self.size, self.block = words, size, min(2, size)
        bits = int(np.clip(np.ceil(np.log2(len(starts) * size + 1)) + 3, 10, 24))
        self.mask = np.uint64((1 << bits) - 1)
        self.shifts = np.full(1 << bits, size - self.block + 1, np.int64)
        for end in range(self.block - 1, size):
            np.minimum.at(self.shifts, self.blocks(words, starts + end) & self.mask, size - 1 - end)
        suffixes = self.blocks(words, starts + size - 1)
        order = np.argsort(suffixes, kind="stable")
        self.suffixes, self.starts = suffixes[order], starts[order]

    def blocks(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(words[ends - 1] * _STEP + words[ends]) if self.block == 2 else words[ends]

    def find(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """(start in the text's words, start in ``self.words``) of every occurrence."""
        n_windows = np.maximum(np.diff(w.offsets) - self.size + 1, 0)
        lanes = -(-n_windows // LANE)
        first = np.repeat(w.offsets[:-1], lanes) + run_indices(lanes) * LANE
        last = np.minimum(first + LANE, np.repeat(w.offsets[:-1] + n_windows, lanes)) + self.size - 2
        at = first + self.size - 1
        found = [], []
        inside = np.arange(self.size)
        while len(at):
            block = self.blocks(w.hashes, at)
            shift = self.shifts[block & self.mask]
            stop = np.flatnonzero(shift == 0)
            low = np.searchsorted(self.suffixes, block[stop], "left")
            high = np.searchsorted(self.suffixes, block[stop], "right")
            here = at[stop] - self.size + 1
            while len(here := here[(more := low < high)]):
                low, high = low[more], high[more]
                window = self.starts[low]
                same = (w.hashes[here[:, None] + inside] == self.words[window[:, None] + inside]).all(axis=1)
                found[0].append(here[same])
                found[1].append(window[same])
                low = low + 1
            at = at + np.maximum(shift, 1)
            on = at <= last
            at, last = at[on], last[on]
        return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in found)


class BenchmarkSearch:
    """The windows of benchmark items, a search for each length."""

    def __init__(self, ids: list, texts: list):
        slices = list(word_slices(pa.array(texts, pa.string()), LETTERS))
        words = np.concatenate([w.hashes for _, w in slices]) if slices else np.empty(0, np.uint64)
        n_words = np.concatenate([np.diff(w.offsets) for _, w in slices]) if slices else np.empty(0, np.int64)
        starts = np.cumsum(n_words) - n_words
        self.searches, self.items = [], []
        for size in np.unique(np.minimum(n_words[n_words > 0], WINDOW_WORDS)):
            items = np.flatnonzero(n_words >= size if size == WINDOW_WORDS else n_words == size)
            n = n_words[items] - size + 1
            windows = np.repeat(starts[items], n) + run_indices(n)
            keys = np.zeros(len(windows), np.uint64)
            for k in range(size):
                keys = mix(keys * _STEP + words[windows + k])
            # equal windows of several items are searched once
            _, one, group = np.unique(keys, return_index=True, return_inverse=True)
            self.searches.append(WindowSearch(words, windows[one], int(size)))
            holders = np.repeat(items, n)[order := np.argsort(group, kind="stable")]
            ends = np.cumsum(np.bincount(group))
            self.items.append({int(s): [ids[i] for i in holders[a:b]] for s, a, b in zip(windows[one], np.append(0, ends[:-1]), ends)})

    def hits(self, w: Words) -> tuple[dict[int, list[tuple[int, int]]], dict[int, set]]:
        """By text: the word ranges that occurrences cover, joined where they touch, and the items they are from."""
        ranges: dict[int, list] = {}
        items: dict[int, set] = {}
        for search, holders in zip(self.searches, self.items):
            here, window = search.find(w)
            texts = np.searchsorted(w.offsets, here, "right") - 1
            for text, start, source in zip(texts.tolist(), (here - w.offsets[texts]).tolist(), window.tolist()):
                ranges.setdefault(text, []).append((start, start + search.size))
                items.setdefault(text, set()).update(holders[source])
        return {k: joined(v) for k, v in ranges.items()}, items


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _scan(block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what one block of the benchmark finds to the hits of the blocks before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = BenchmarkSearch(*block.value)
        for batch in batches:
            n_words, hits, items = [], batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist()
            for first, w in word_slices(batch.column("__text"), LETTERS):
                n_words.append(np.diff(w.offsets))
                found, from_items = search.hits(w)
                for k, ranges in found.items():
                    before = [(x["start"], x["end"]) for x in hits[first + k]]
                    hits[first + k] = [{"start": a, "end": b} for a, b in joined(before + ranges)]
                    items[first + k] = sorted({*items[first + k], *(str(i) for i in from_items[k] if i is not None)})
            new = {"n_words": np.concatenate(n_words) if n_words else [], "hits": hits, "item_ids": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema], schema=batch.schema
            )

    return run


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[tuple[list, list]]:
    """(item ids, texts) of the benchmark in blocks of at most ``BLOCK_CHARS`` characters (a longer item is a block).

    Items are fetched as blocks are asked for.  A benchmark without texts is one empty block.
    """
    ids, texts, room = [], [], BLOCK_CHARS
    for i, t in benchmark.select(item_id, text).where(F.length(text) > 0).toLocalIterator():
        if texts and len(t) > room:
            yield ids, texts
            ids, texts, room = [], [], BLOCK_CHARS
        room -= len(t)
        ids.append(i)
        texts.append(t)
    yield ids, texts


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, hits (word ranges inside benchmark passages) and item_ids (the items they are from).

    Columns of these names in ``docs`` are replaced.  An item without an id counts
    for the hits but is not listed.
    """
    new = ("n_words", "hits", "item_ids")
    empty = {"n_words": F.lit(0).cast("bigint"), "hits": F.array().cast("array<struct<start:bigint,end:bigint>>"), "item_ids": F.array().cast("array<string>")}
    rows = docs.select(*[c for c in docs.columns if c not in new], F.col(text).alias("__text"), *[c.alias(k) for k, c in empty.items()])
    # a block leaves the driver's Python memory once it is broadcast, before the next one is fetched
    blocks = map(docs.sparkSession.sparkContext.broadcast, benchmark_blocks(benchmark))
    for k, block in enumerate(blocks):
        rows = (written(rows, "decontamination") if k else rows).mapInArrow(_scan(block), rows.schema)
    return rows.drop("__text")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, unchanged.

    An item of fewer than ten words can be a common phrase.  Such items count only in documents that are mostly made of them.
    """
    found = benchmark_hits(docs.select(F.struct("*").alias("row"), F.col(text)), benchmark)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    passage = F.exists("hits", lambda h: h["end"] - h["start"] >= WINDOW_WORDS)
    return found.where(~passage & (n_hit * 2 <= F.col("n_words"))).select("row.*")
