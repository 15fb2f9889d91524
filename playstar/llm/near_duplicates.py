"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its five-word shingles.  Two documents are linked
when their weighted Jaccard similarity (shared shingle occurrences over all
occurrences) reaches the threshold; classes are the connected groups of links.

1. Each document gets a weighted MinHash signature.  A shingle of weight ``w`` is
   a Poisson process over the weight axis ``[0, w)``.  The axis is cut into the
   dyadic levels ``[0,1) [1,2) [2,4) [4,8) ...`` that each have a process of their
   own, so a heavy shingle costs its logarithm; a level that ``w`` covers in part
   keeps the points below ``w``.  Every point falls on one signature position,
   which keeps the earliest.  Points later than any position still needs are
   never generated.
2. The signature is cut into bands.  Documents that agree on a band become
   candidates: each is paired with the group's centre, the document that meets the most others
   in all its groups.  Edited copies of one text are each nearer to it than to each other, and it
   meets the most of them.  The centres of a document's groups are mostly the same few, so n copies
   give a few times n pairs, never n squared.
3. Candidates are verified on their whole texts by exact multiset overlap.
   A document that is not similar enough to its centre also meets what is most similar to the centre.
4. A long passage that many documents share fills their common bands, and then the
   centre of a group can be a stranger to a similar pair inside it.  Documents of groups
   with such strangers are therefore searched again.  All pairs that share a rare shingle and can
   still reach the threshold are verified.  Documents put together from passages that are all
   common are told apart by combinations: those that share a passage are grouped by a second
   one, and so on, until a group is small enough to verify all its pairs.  A group with no further
   passage has them all in common, and its documents meet its ends.
5. Verified links are joined into classes by repeated smallest-label exchange.

Equal texts are one node throughout.  NULL text counts as empty; documents of
fewer than five words have one shingle of all their words; documents without
words are alike only if their texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.tables import written
from playstar.llm.words import NON_SPACE, Words, mix, run_indices, word_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 26 bands of 5 positions would do for a pair at similarity 0.8 (it shares a band with probability 0.99997).
#: The others serve documents with a passage that many share: a pair of them needs a band that the passage does not fill.
BANDS, BAND_ROWS = 40, 5
#: Candidates at least so similar, but not enough, share a passage that can fill the bands of similar texts.
#: A shorter passage leaves a pair at similarity 0.8 enough bands of its own.
STRANGERS_FROM = 0.5
#: All pairs of the searched texts that share a shingle, or several passages, are considered if these texts are no more than so many.
RARE_TEXTS = 16
#: Part of a text's shingles that a passage has at least to be combined with others: ten passages at most, of which two can be left out.
PASSAGE_SHARE = 0.1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(w: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, shingle hash, count) of the distinct shingles, ordered by text and hash."""
    n_words = np.diff(w.offsets)
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    texts = np.repeat(np.arange(len(n)), n)
    first = np.repeat(w.offsets[:-1], n) + run_indices(n)
    length = np.minimum(n_words, size)[texts]
    h = np.zeros(len(first), np.uint64)
    padded = np.concatenate([w.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        h = np.where(k < length, mix(h + padded[first + k]), h)
    order = np.lexsort((h, texts))
    texts, h = texts[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    return texts[at], h[at], np.diff(np.append(at, len(h)))


def weighted_minhash(texts: np.ndarray, items: np.ndarray, weights: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signatures, one row of ``size`` positions per text; a text without items has infinite ones.

    The chance that two texts agree on a position is their weighted Jaccard similarity.
    """
    levels = np.frexp(weights.astype(np.float64) - 0.5)[1].clip(0) + 1  # [0,1) [1,2) [2,4) ... up to the weight
    owner = np.repeat(np.arange(len(items)), levels)
    level = run_indices(levels)
    width = np.where(level == 0, 1.0, np.exp2(np.maximum(level - 1, 0)))
    low = np.where(level == 0, 0.0, width)
    covered = np.minimum(1.0, (weights[owner] - low) / width)
    seeds = mix(items[owner] + level.astype(np.uint64) * _STEP)
    texts = texts[owner]
    total = np.bincount(texts, width * covered, n_texts)
    signature = np.full(n_texts * size, np.inf)
    horizon = size * (np.log(size) + 3) / np.maximum(total, 1)
    open_texts = total > 0
    while open_texts.any():
        at = np.flatnonzero(open_texts[texts])
        time, seed, k = np.zeros(len(at)), seeds[at], 0
        while len(at):
            k += 1
            draw = mix(seed + np.uint64(k * int(_STEP) % 2**64))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[at]
            on = time <= horizon[texts[at]]
            at, time, seed, draw = at[on], time[on], seed[on], draw[on]
            place = mix(draw ^ _STEP)
            kept = (place >> np.uint64(32)).astype(np.float64) * 2.0**-32 < covered[at]
            slot = texts[at] * size + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            np.minimum.at(signature, slot[kept], time[kept])
        open_texts &= np.isinf(signature.reshape(n_texts, size)).any(axis=1)
        horizon = horizon * 2
    return signature.reshape(n_texts, size)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, node, text) to (id, node, bands): a key for each band of the text's signature, none without words."""
    for batch in batches:
        for first, w in word_slices(batch.column(2), NON_SPACE):
            n = len(w.offsets) - 1
            texts, items, counts = shingles(w)
            signature = weighted_minhash(texts, items, counts, n, BANDS * BAND_ROWS)
            filled = np.diff(w.offsets) > 0
            # single precision: the last bits of a logarithm differ between code paths
            parts = signature[filled].astype(np.float32).view(np.uint32).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
            for k in range(BAND_ROWS):
                keys = mix(keys * _STEP + parts[:, :, k])
            ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), batch.column(1).slice(first, n), bands], names=["id", "node", "bands"]
            )


def _similarity_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, text_a, text_b) to (a, b, similarity) by exact multiset overlap."""
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            sides = []
            for k in (2, 3):
                found = [(f, *shingles(w)) for f, w in word_slices(part.column(k), NON_SPACE)]
                sides.append([np.concatenate([x[0] + x[1] for x in found]), *(np.concatenate([x[i] for x in found]) for i in (2, 3))])
            pair, item, count = (np.concatenate(x) for x in zip(*sides))
            order = np.lexsort((item, pair))
            pair, item, count = pair[order], item[order], count[order]
            both = np.flatnonzero((pair[1:] == pair[:-1]) & (item[1:] == item[:-1]))
            shared = np.bincount(pair[both], np.minimum(count[both], count[both + 1]), part.num_rows)
            total = np.bincount(pair, count, part.num_rows) - shared
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(shared / np.maximum(total, 1))], names=["a", "b", "similarity"]
            )


def text_node(text: str) -> Column:
    """The node of a text: equal texts, and only they, share it."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def _row_key(id_column: str, node: Column) -> Column:
    """Key of the rows with this id and text.  Unlike the node it spreads a text's many copies over all tasks."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary"), node)))


def sketches(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(node, id, n_rows, bands) per distinct text; ``id`` is the smallest id of its rows."""
    rows = docs.select(F.col(id_column).alias("id"), text_node(text).alias("node"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketched = rows.mapInArrow(_sketch_batches, f"id {kind}, node binary, bands array<bigint>")
    return sketched.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("n_rows"), F.first("bands").alias("bands"))


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Distinct (a, b), where a is the centre of a band's group and b another node in it; ``nodes`` has (node, bands).

    Centres are chosen by one order for all groups, so no pair is returned in both directions: first come
    the nodes that meet the most others, counted in all their groups.
    """
    bands = nodes.select("node", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(bands.join(sizes, "band"), "shared")
    met = shared.groupBy("node").agg(F.struct(-F.sum("n"), "node").alias("place"))
    placed = written(shared.select("node", "band").join(met, "node").select("band", "place"), "placed")
    centres = placed.groupBy("band").agg(F.min("place").alias("first"))
    return placed.join(centres, "band").where("place != first").select(F.col("first.node").alias("a"), F.col("place.node").alias("b")).distinct()


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to (node, item, count), a row per distinct shingle."""
    for batch in batches:
        for first, w in word_slices(batch.column(1), NON_SPACE):
            texts, items, counts = shingles(w)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(texts + first)), pa.array(items.view(np.int64)), pa.array(counts)], names=["node", "item", "count"]
            )


def crowded_nodes(compared: DataFrame, min_similarity: float) -> DataFrame:
    """The nodes of all groups whose centre (a) has a long passage in common with a stranger."""
    strangers = (F.col("similarity") >= STRANGERS_FROM) & (F.col("similarity") < min_similarity)
    centres = compared.where(strangers).select("a").distinct()
    return compared.join(centres, "a").select(F.col("b").alias("node")).union(centres).distinct()


def next_centres(compared: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b) with a < b of nodes that are not similar enough to their centre, and what that centre is similar to.

    These are the centre's own centres and the nearest node of its group.  The nearest may be the text that all are
    copies of, which a hardly edited copy can keep from being a centre.
    """
    similar = F.col("similarity") >= min_similarity
    linked = compared.where(similar)
    nearest = linked.groupBy("a").agg(F.max(F.struct("similarity", "b"))["b"].alias("next"))
    beyond = nearest.union(linked.select("b", "a"))
    met = compared.where(~similar).select("a", "b").join(beyond, "a")
    return met.select(F.least("next", "b").alias("a"), F.greatest("next", "b").alias("b")).where("a < b")


def pairs_by_passages(texts: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b) of the nodes that may be alike by what they have in common; ``texts`` has (node, passages).

    ``passages`` is an array of (passage, share of the text) in one order for all texts.  Nodes with the same passages
    so far are a group.  All pairs of a small group are returned; the nodes of a larger one are grouped again by each
    further passage.  A similar text has nearly all of them too, so the shares of those left out in between may add up to
    ``1 - min_similarity`` only.  Where the rest could be left out, a larger group's nodes are paired with its ends.
    """
    found = []
    spare = 1 - min_similarity + 1e-6
    shares = F.transform(F.sequence(F.lit(0), F.size("passages")), lambda i: F.aggregate(F.slice("passages", 1, i), F.lit(0.0), lambda x, p: x + p["share"]))
    # before: the shares of the passages in front of each one, and of all
    start = texts.select("node", "passages", shares.alias("before"), F.lit(0).cast("long").alias("key"), F.lit(0).alias("at"), F.lit(0.0).alias("without"))

    def further(groups: DataFrame) -> DataFrame:
        without = lambda i: F.col("without") + F.get("before", i) - F.get("before", F.col("at"))
        steps = F.transform("passages", lambda p, i: F.struct(F.xxhash64("key", p["passage"]).alias("key"), (i + 1).alias("at"), without(i).alias("without"), i.alias("i")))
        steps = F.filter(steps, lambda s: (s["i"] >= F.col("at")) & (s["without"] <= spare))
        return groups.select("node", "passages", "before", F.explode(steps).alias("s")).select("node", "passages", "before", "s.key", "s.at", "s.without")

    groups = further(start)
    while True:
        groups = written(groups, "groups")
        sizes = groups.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high")).where("n > 1")
        sized = written(groups.join(sizes, "key"), "sized")
        small = sized.where(F.col("n") <= RARE_TEXTS).select("key", "node")
        large = sized.where(F.col("n") > RARE_TEXTS)
        last = large.where(F.col("without") + F.element_at("before", -1) - F.get("before", F.col("at")) <= spare)
        pairs = small.withColumnRenamed("node", "a").join(small.withColumnRenamed("node", "b"), "key").select("a", "b")
        pairs = pairs.union(last.select("low", "node")).union(last.select("node", "high")).where("a < b").distinct()
        found.append(written(pairs, "together"))
        groups = further(large)
        if groups.isEmpty():
            return reduce(DataFrame.union, found)


def pairs_outside_passages(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Distinct (a, b) with a < b of the ``texts`` (node, text) that may be similar by what few of them hold, or hold together."""
    rows = written(texts.select("node", "text").mapInArrow(_shingle_batches, "node binary, item bigint, count bigint"), "shingles")
    holders = rows.groupBy("item").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
    rare = F.col("n") <= RARE_TEXTS
    held = rows.join(holders, "item")
    # common shingles with equal holders, as far as these tell, are one passage
    passage = F.when(~rare, F.xxhash64("n", "low", "high"))
    parts = held.withColumn("passage", passage).groupBy("node", "passage").agg(
        F.sum("count").alias("size"), F.collect_list(F.when(rare & (F.col("n") > 1), F.struct("item", "count"))).alias("rare")
    )
    nodes = written(
        parts.groupBy("node").agg(
            F.sum("size").alias("size"),
            F.sum(F.when(F.col("passage").isNull(), 0).otherwise(F.col("size"))).alias("common"),
            F.flatten(F.collect_list("rare")).alias("rare"),
            F.collect_list(F.when(F.col("passage").isNotNull(), F.struct("passage", "size"))).alias("parts"),
        ),
        "passages",
    )
    side = lambda k: nodes.select(F.inline("rare"), F.struct("node", "size", "common").alias(k)).withColumnRenamed("count", f"count_{k}")
    met = side("a").join(side("b"), "item").where("a.node < b.node").groupBy("a", "b").agg(F.sum(F.least("count_a", "count_b")).alias("shared"))
    # similarity s means that s / (1 + s) of both texts' shingles are shared; the common ones add at most the smaller number
    needed = (F.col("a.size") + F.col("b.size")) * (min_similarity / (1 + min_similarity)) - 1e-6
    near = met.where(F.col("shared") + F.least("a.common", "b.common") >= needed).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    long = F.filter("parts", lambda p: p["size"] >= PASSAGE_SHARE * F.col("size"))
    shares = F.transform(long, lambda p: F.struct(p["passage"].alias("passage"), (p["size"] / F.col("size")).alias("share")))
    together = pairs_by_passages(nodes.select("node", F.array_sort(shares).alias("passages")), min_similarity)
    return near.union(together).distinct()


def similar_pairs(docs: DataFrame, nodes: DataFrame, id_column: str, text: str, min_similarity: float) -> DataFrame:
    """Verified links (a, b, similarity) between the different texts of ``docs``; ``nodes`` are its sketches."""
    pairs = written(candidate_pairs(nodes), "pairs")
    met = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes, "node")
    rows = docs.select(_row_key(id_column, text_node(text)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = written(rows.join(met.select("node", _row_key("id", F.col("node")).alias("key")), "key").dropDuplicates(["key"]), "texts")

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
        )
        checked = both.select("a", "b", "text_a", "text_b").mapInArrow(_similarity_batches, "a binary, b binary, similarity double")
        return written(checked, "compared")

    first = compared(pairs)
    crowded = texts.join(crowded_nodes(first, min_similarity), "node")
    known = pairs.union(pairs.select("b", "a"))
    further = pairs_outside_passages(crowded, min_similarity).union(next_centres(first, min_similarity)).distinct()
    second = compared(further.join(known, ["a", "b"], "left_anti"))
    return first.union(second).where(F.col("similarity") >= min_similarity)


def connected_labels(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each linked node can reach over ``links`` (a, b).

    Each pass links every node to the smallest label near it and then follows
    that label's own label, so the passes grow with the logarithm of a chain.
    """
    edges = written(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))), "links")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        near = edges.join(labels.select(F.col("node").alias("b"), "label"), "b").select(F.col("a").alias("node"), "label")
        # a label's node also learns what its members have reached
        up = near.join(labels.select("node", F.col("label").alias("old")), "node").select(F.col("old").alias("node"), "label")
        best = labels.union(near).union(up).groupBy("node").agg(F.min("label").alias("label"))
        jumped = best.join(best.select(F.col("node").alias("label"), F.col("label").alias("next")), "label", "left")
        new = written(jumped.select("node", F.coalesce("next", "label").alias("label")), "labels")
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where("label != old")
        if changed.isEmpty():
            return new
        labels = new


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """A row per distinct text: (node, id, n_rows, class_node, class_id, n_texts).

    ``id`` is the smallest id of the text's ``n_rows`` rows.  ``class_node`` and
    ``class_id`` name the class's representative, its text with the smallest id
    (NULL ids last); ``n_texts`` counts the class's distinct texts.
    """
    nodes = written(sketches(docs, id_column, text), "sketches")
    labels = connected_labels(similar_pairs(docs, nodes, id_column, text, min_similarity))
    classed = written(nodes.drop("bands").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "classes")
    first = classed.groupBy("label").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("r"), F.count("*").alias("n_texts"))
    return classed.join(first, "label").select(
        "node", "id", "n_rows", F.col("r.node").alias("class_node"), F.col("r.id").alias("class_id"), "n_texts"
    )


def with_class(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, class_id, n_texts) for every row of ``docs``: the class's smallest id and its number of distinct texts."""
    classes = near_duplicate_classes(docs, id_column, text)
    rows = docs.select(F.col(id_column), text_node(text).alias("node"))
    return rows.join(classes.select("node", "class_id", "n_texts"), "node").drop("node")


def keep_one_per_class(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate class: its representative."""
    classes = near_duplicate_classes(docs, id_column, text)
    kept = classes.where("node = class_node").select(_row_key("id", F.col("node")).alias("__key"))
    rows = docs.withColumn("__key", _row_key(id_column, text_node(text)))
    return rows.join(kept, "__key").dropDuplicates(["__key"]).drop("__key")
