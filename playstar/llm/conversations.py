"""Repair of chat transcripts: the cheapest edits that make the speakers take proper turns.

A transcript is well-formed if it is empty, or an optional system message and then user and
assistant in turn, ending with the assistant.  Turns can be kept (0), given another speaker
(2) or deleted (3), and empty turns can be inserted (2).  Blank turns and turns that repeat
an earlier one must go; a turn that stays although its text breaks off costs 1 more.

The edits form a lattice: a node is a number of turns read and the last speaker written, an
edit is an arc with a whole-number cost, and a repair is a path to the end.  Paths are found
by an auction.  Each node has a price, at most the cost of any arc out of it plus the price at
its other end.  From one node after the other a path grows along the cheapest arc; where
a node's price is too low for that, the price is raised and the path steps back.  When
it reaches a node of known cost, all prices on it are exact.  Starting at the last
turn keeps each search within a layer or two.  In the end the arcs whose cost is exactly the
difference of their prices are those of all cheapest repairs, and following the first letter
in ASCII order (Delete, Insert, Keep, Rerole) among them gives the one that is reported.

Only two characters of each turn meet in the task of a conversation, which its audit
needs in any case.  The texts stay in bounded parts: neighbouring turns of one range of the
sorted table.  Turns of one conversation are ordered by turn (NULL first), role and text;
NULL roles and texts count as one space, and NULL ids are one conversation.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.tables import written

SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
#: The speaker written last; the end can follow nothing or an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_SPEAKS = {USER: "u", ASSISTANT: "a"}


def arcs(speakers: str, states: str, i: int, last: int) -> Iterator[tuple[str, int, int, int]]:
    """(letter, cost, turns read, speaker written) of the edits after ``i`` turns, in the order of their letters.

    ``speakers`` has the first letter of each turn's role, ``states`` an x for turns that must go and
    a t for texts that break off.
    """
    then = _NEXT[last]
    if i < len(states):
        yield "D", 3, i + 1, last
    yield "I", 2, i, then
    if i < len(states) and states[i] != "x":
        broken = int(states[i] == "t")
        if speakers[i] == _SPEAKS[then]:
            yield "K", broken, i + 1, then
        elif speakers[i] == "s" and last == NOTHING:
            yield "K", broken, i + 1, SYSTEM
        yield "R", 2 + broken, i + 1, then


def prices(speakers: str, states: str) -> array:
    """The least cost from every node to the end, at ``4 * turns read + speaker``."""
    n = len(states)
    price = array("q", bytes(32 * (n + 1)))
    done = {4 * n + NOTHING, 4 * n + ASSISTANT}
    for i in range(n, -1, -1):
        if i < n:  # no edit lowers the price, so the least one of the next layer is never too high
            low = min(price[4 * i + 4 : 4 * i + 8])
            price[4 * i : 4 * i + 4] = array("q", [low] * 4)
            done = {4 * i + 4 + last for last in range(4)}
        for origin in range(4 * i, 4 * i + 4):
            path = [origin]
            while path[-1] not in done:
                node = path[-1]
                cost, to = min((c + price[4 * j + s], 4 * j + s) for _, c, j, s in arcs(speakers, states, *divmod(node, 4)))
                if price[node] < cost:
                    price[node] = cost
                    if node != origin:
                        path.pop()
                else:
                    path.append(to)
            done.update(path)
    return price


@lru_cache(1 << 14)
def cheapest_repair(speakers: str, states: str) -> tuple[int, str]:
    """(cost, letters of the edits) of the cheapest repair, the first in ASCII order."""
    price = prices(speakers, states)
    letters, i, last = [], 0, NOTHING
    while i < len(states) or last not in (NOTHING, ASSISTANT):
        here = price[4 * i + last]
        letter, _, i, last = next(arc for arc in arcs(speakers, states, i, last) if arc[1] + price[4 * arc[2] + arc[3]] == here)
        letters.append(letter)
    return price[NOTHING], "".join(letters)


def by_part(audit: str, lengths: list[int]) -> Iterator[str]:
    """The edits of each part; inserted turns go with the turn after them, at the end with the last part."""
    at = 0
    for k, n in enumerate(lengths):
        start = at
        while n:
            n -= audit[at] != "I"
            at += 1
        yield audit[start : at if k < len(lengths) - 1 else None]


def _repaired(parts: pa.Array) -> pa.Array:
    """From the parts (speakers, states) of a conversation to its repair; after is the speaker in front of each part."""
    out = []
    for turns in parts:
        turns = turns.as_py()
        speakers = "".join(p["speakers"] for p in turns)
        cost, audit = cheapest_repair(speakers, "".join(p["states"] for p in turns))
        pieces, last, read = [], "", 0
        for edits in by_part(audit, [len(p["states"]) for p in turns]):
            pieces.append({"edits": edits, "after": last})
            for e in edits:
                if e != "D":
                    last = "s" if e == "K" and speakers[read] == "s" else "a" if last == "u" else "u"
                read += e != "I"
        out.append({"cost": cost, "audit": audit, "parts": pieces})
    piece = pa.struct([("edits", pa.string()), ("after", pa.string())])
    return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("parts", pa.list_(piece))]))


def _applied(edits: pa.Array, after: pa.Array, states: pa.Array, sound: pa.Array) -> pa.Array:
    """The turns of a part after its edits; ``sound`` has (role, text) of those that need not go."""
    out = []
    for audit, last, marks, turns in zip(edits.to_pylist(), after.to_pylist(), states.to_pylist(), sound):
        rows, read, held = [], 0, iter(turns.as_py())
        for e in audit:
            turn = next(held) if e != "I" and marks[read] != "x" else {"role": None, "text": ""}
            read += e != "I"
            if e == "D":
                continue
            last = "s" if e == "K" and turn["role"][0] == "s" else "a" if last == "u" else "u"
            rows.append({"role": turn["role"] if e == "K" else ROLES[last], "text": turn["text"]})
        out.append(rows)
    return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


class Repair(NamedTuple):
    """``report`` has a row per conversation: its id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``parts`` has the repaired turns: the id, the number of the part and ``turns``, an array of
    (role, text).  In the order of their numbers the parts make up the conversation.
    """

    report: DataFrame
    parts: DataFrame


def _marked(turns: DataFrame, id_column: str) -> DataFrame:
    """Distinct turns with their number of copies, their speaker, whether they are blank, broken off or seen earlier."""
    blank = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = turns.select(F.struct(F.col(id_column).alias("id")).alias("conv"), "turn", blank("role").alias("role"), blank("text").alias("text"))
    rows = rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").cast("int").alias("copies")).withColumn("digest", F.md5("text"))
    rows = written(rows, "turns")
    # a structure with a NULL inside equals another one and comes first
    first = rows.groupBy("conv", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    body = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    return rows.join(first, ["conv", "role", "digest"]).select(
        "conv", "turn", "role", "text", "copies",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("speaker"),
        (body == "").alias("blank"),
        (F.struct("turn") > F.col("first")).alias("seen"),
        (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("broken"),
    )


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> Repair:
    """Finds the faults of every conversation in ``turns`` (id, turn, role, text) and repairs it.

    Each turn counts for its first fault: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (the text does
    not end a sentence).  ``gaps`` are turn numbers that are missing in between, ``illegal`` the neighbours
    whose speakers can't follow each other.
    """
    ordered = _marked(turns, id_column).repartitionByRange("conv", "turn", "role", "text").withColumn("part", F.spark_partition_id())
    must_go = F.col("blank") | F.col("seen")
    state = F.when(must_go, "x").when(F.col("broken"), "t").otherwise(".")
    # of equal turns all but the first are repeats
    again = F.col("copies") - 1
    turn = F.struct(
        "turn", "role", "text",
        F.repeat("speaker", F.col("copies")).alias("speakers"),
        F.concat(state, F.repeat(F.lit("x"), again)).alias("states"),
    )
    count = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
    parts = ordered.groupBy("conv", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("all"),
        count(F.when(F.col("blank"), F.col("copies"))).alias("blank"),
        count(F.when(~F.col("blank"), again + F.col("seen").cast("int"))).alias("duplicate"),
        count((~must_go & F.col("broken")).cast("int")).alias("truncated"),
    )
    text = lambda name: F.array_join(F.transform("all", lambda t: t[name]), "")
    sound = F.transform(F.filter("all", lambda t: ~t["states"].startswith("x")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    parts = written(parts.select("conv", "part", text("speakers").alias("speakers"), text("states").alias("states"), sound.alias("sound"), "blank", "duplicate", "truncated"), "parts")

    whole = parts.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("part", "speakers", "states"))).alias("all"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    )
    find = F.arrow_udf(_repaired, "cost bigint, audit string, parts array<struct<edits:string,after:string>>")
    repaired = written(whole.select("*", find("all").alias("repair")), "repairs")
    numbers = turns.groupBy(F.struct(F.col(id_column).alias("id")).alias("conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    speakers = F.array_join(F.transform("all", lambda p: p["speakers"]), "")
    illegal = F.length(speakers) - 1 - F.regexp_count(speakers, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    report = repaired.join(numbers, "conv").select(
        F.col("conv.id").alias(id_column), "gaps", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"), "repair.cost", "repair.audit"
    )
    pieces = repaired.select("conv", F.explode(F.arrays_zip("all.part", "repair.parts")).alias("p")).select("conv", "p.part", "p.parts.*")
    apply = F.arrow_udf(_applied, "array<struct<role:string,text:string>>")
    edited = parts.join(pieces, ["conv", "part"]).select("conv", "part", apply("edits", "after", "states", "sound").alias("turns"))
    return Repair(report, edited.select(F.col("conv.id").alias(id_column), "part", "turns"))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conversation, lines), sorted by conversation and part, to (conversation, digest): one running hash, whatever the length."""
    current, running = None, hashlib.sha256()
    empty = True
    for batch in batches:
        done: tuple[list, list] = ([], [])
        for conv, lines in zip(batch.column(0).to_pylist(), batch.column(1)):
            if current is not None and conv != current:
                done[0].append(current)
                done[1].append(running.hexdigest())
                running, empty = hashlib.sha256(), True
            current = conv
            if lines.is_valid:
                running.update((lines.as_py() if empty else "\n" + lines.as_py()).encode())
                empty = False
        yield pa.RecordBatch.from_arrays([pa.array(done[0], batch.schema.types[0]), pa.array(done[1], pa.string())], names=["conv", "digest"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.types[0]), pa.array([running.hexdigest()])], names=["conv", "digest"])


def text_digests(parts: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, digest) of each repaired conversation: the SHA-256 of its lines ``role:text``, joined by newlines."""
    lines = F.when(F.size("turns") > 0, F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"))
    rows = parts.select(F.struct(F.col(id_column).alias("id")).alias("conv"), lines.alias("lines"), "part")
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "part").select("conv", "lines")
    kind = ordered.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(_digest_batches, f"conv {kind}, digest string").select(F.col("conv.id").alias(id_column), "digest")
