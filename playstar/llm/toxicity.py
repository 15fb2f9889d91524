"""Toxicity scores by a factorization machine over hashed terms.

The terms of a text are its distinct words and the beginnings of its longer words
(inflected and compound words share evidence that way), hashed to ``2**TERM_BITS``
numbers.  Terms that toxic labels clearly favour or avoid are kept.  A first machine over
these scores the training texts, and terms whose texts are clearly more or less toxic than it
expects are kept too: they say little alone, but much beside the others.  For each term the
machine learns a weight and a short vector; the product of two terms' vectors
is the weight of their meeting in one text, so an insult beside the mention of a
group can count for more than both alone.

It is fitted on at most about ``MAX_TRAINING_TEXTS`` labelled texts, chosen by a hash
of their ids; scoring runs over every text in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.tables import written
from playstar.llm.words import LETTERS, Words, mix, span_hashes, word_slices

TERM_BITS = 22
#: Bytes of a longer word's beginning that are terms of their own.
PREFIXES = (4, 5, 6, 7, 8)
MAX_TRAINING_TEXTS = 20_000
#: Texts that must hold a term, and the standard deviations its toxic share must lie from the mean, to keep it.
MIN_TEXTS, MIN_DEVIATION = 4, 5.0
#: A machine is never taken to be surer of its own training texts than this; else one odd text would make all its terms stand out.
MIN_DOUBT = 0.02
#: The first pass keeps terms that say something alone, the second those that do so beside them.
PASSES = 2
FACTORS, EPOCHS, BATCH, RATE, DECAY = 4, 30, 64, 0.2, 1e-3


class Model(NamedTuple):
    """``slots`` maps a hashed term to its row in ``weights`` and ``factors``, or to -1."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def hashed_terms(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text index, term) of every word and of the beginnings of longer words."""
    texts = np.repeat(np.arange(len(w.offsets) - 1), np.diff(w.offsets))
    owners, found = [texts], [w.hashes]
    for k in PREFIXES:
        longer = np.flatnonzero(w.ends - w.starts > k)
        owners.append(texts[longer])
        found.append(mix(span_hashes(w, w.starts[longer], w.starts[longer] + k) + np.uint64(k)))
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def distinct(texts: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, ordered by text and term."""
    both = np.unique(texts << TERM_BITS | term)
    return both >> TERM_BITS, both & ((1 << TERM_BITS) - 1)


def raw_scores(model: Model, texts: np.ndarray, slot: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic function, and the sum of the terms' vectors, of each of n texts."""
    v = model.factors[slot]
    sums = np.stack([np.bincount(texts, v[:, f], n) for f in range(v.shape[1])], axis=1)
    pairs = (sums**2).sum(axis=1) - np.bincount(texts, (v**2).sum(axis=1), n)
    return model.bias + np.bincount(texts, model.weights[slot], n) + pairs / 2, sums


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(slots: np.ndarray, lists: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Model:
    """Minimises the logistic loss with adaptive steps; text i has the kept terms ``lists[i]``."""
    rng = np.random.default_rng(seed)
    n_terms = int(slots.max()) + 1
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    model = Model(slots, float(np.log(share / (1 - share))), np.zeros(n_terms), rng.normal(0, 0.01, (n_terms, FACTORS)))
    seen_w, seen_v = np.ones(n_terms), np.ones((n_terms, FACTORS))
    for _ in range(EPOCHS if len(labels) else 0):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // BATCH)):
            slot = np.concatenate([lists[r] for r in rows])
            texts = np.repeat(np.arange(len(rows)), [len(lists[r]) for r in rows])
            score, sums = raw_scores(model, texts, slot, len(rows))
            error = logistic(score) - labels[rows]
            touched, place = np.unique(slot, return_inverse=True)
            e = error[texts]
            g = np.bincount(place, e, len(touched)) + DECAY * model.weights[touched]
            seen_w[touched] += g**2
            model.weights[touched] -= RATE * g / np.sqrt(seen_w[touched])
            pull = e[:, None] * (sums[texts] - model.factors[slot])
            gv = np.stack([np.bincount(place, pull[:, f], len(touched)) for f in range(FACTORS)], axis=1) + DECAY * model.factors[touched]
            seen_v[touched] += gv**2
            model.factors[touched] -= RATE * gv / np.sqrt(seen_v[touched])
            model = model._replace(bias=model.bias - RATE * float(error.mean()))
    return model


def _surprise_batches(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(label, text) to (term, n_texts, excess, variance), a row per term and task.

    ``excess`` is by how many more texts with the term are toxic than ``model`` expects, ``variance`` that of the expectation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_texts, excess, variance = np.zeros(1 << TERM_BITS, np.int64), np.zeros(1 << TERM_BITS), np.zeros(1 << TERM_BITS)
        for batch in batches:
            labels = np.asarray(batch.column(0), np.float64)
            for first, w in word_slices(batch.column(1), LETTERS):
                n = len(w.offsets) - 1
                expected = logistic(raw_scores(model.value, *kept(model.value.slots, w), n)[0]).clip(MIN_DOUBT, 1 - MIN_DOUBT)
                texts, term = distinct(*hashed_terms(w))
                np.add.at(n_texts, term, 1)
                np.add.at(excess, term, (labels[first : first + n] - expected)[texts])
                np.add.at(variance, term, (expected * (1 - expected))[texts])
        term = np.flatnonzero(n_texts)
        yield pa.RecordBatch.from_arrays([pa.array(x[term] if k else term) for k, x in enumerate((term, n_texts, excess, variance))], names=["term", "n_texts", "excess", "variance"])

    return run


def _kept_batches(slots) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(label, text) to (label, slots of the kept terms)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, w in word_slices(batch.column(1), LETTERS):
                texts, slot = kept(slots.value, w)
                n = len(w.offsets) - 1
                ends = np.searchsorted(texts, np.arange(n + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(slot.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), lists], names=["label", "slots"])

    return run


def kept(slots: np.ndarray, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text index, slot) of each text's distinct kept terms."""
    texts, term = hashed_terms(w)
    slot = slots[term]
    on = slot >= 0
    return distinct(texts[on], slot[on].astype(np.int64))


def _slots(terms: np.ndarray) -> np.ndarray:
    """The place of each hashed term in ``terms``, or -1."""
    slots = np.full(1 << TERM_BITS, -1, np.int32)
    slots[terms] = np.arange(len(terms))
    return slots


def surprising_terms(sample: DataFrame, model: Model) -> np.ndarray:
    """The hashed terms whose texts are clearly more or less toxic than ``model`` expects of them."""
    shared = sample.sparkSession.sparkContext.broadcast(model)
    counted = sample.mapInArrow(_surprise_batches(shared), "term bigint, n_texts bigint, excess double, variance double").groupBy("term")
    sums = counted.agg(F.sum("n_texts").alias("n"), F.sum("excess").alias("excess"), F.sum("variance").alias("variance"))
    far = F.abs("excess") >= MIN_DEVIATION * F.sqrt("variance")
    found = sums.where((F.col("n") >= MIN_TEXTS) & far).select("term").toArrow()  # fewer than 2**TERM_BITS
    shared.unpersist()
    return np.sort(np.asarray(found.column("term"), np.int64))


def fitted(sample: DataFrame, terms: np.ndarray) -> Model:
    """The machine over these terms, fitted on ``sample`` (label, text)."""
    slots = _slots(terms)
    found = sample.mapInArrow(_kept_batches(sample.sparkSession.sparkContext.broadcast(slots)), "label int, slots array<int>").toArrow()
    lists = [np.asarray(x.values, np.int64) for x in found.column("slots")] if found.num_rows else []
    return fit(slots, lists, np.asarray(found.column("label"), np.float64))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """The machine fitted on labelled texts; rows without an id, label or text teach nothing."""
    rated = labels.where(F.col(label).isNotNull()).groupBy(id_column).agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, MAX_TRAINING_TEXTS / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(id_column, text).where(F.col(text).isNotNull())
    sample = written(rows.join(F.broadcast(chosen), id_column).select("label", text), "labelled")  # about MAX_TRAINING_TEXTS rows
    terms = np.empty(0, np.int64)
    model = fitted(sample, terms)  # expects the mean everywhere
    for _ in range(PASSES):
        terms = np.union1d(terms, surprising_terms(sample, model))
        model = fitted(sample, terms)
    return model


def toxicity_score(model: Model, spark: SparkSession) -> Callable[[str], Column]:
    """A column function from a text to its score between 0 and 1; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # 2**TERM_BITS integers and the kept terms' rows

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for _, w in word_slices(texts, LETTERS):
            out.append(logistic(raw_scores(shared.value, *kept(shared.value.slots, w), len(w.offsets) - 1)[0]))
        return pa.array(np.concatenate(out))

    return score
