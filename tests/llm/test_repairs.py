"""Periodic runs, secrets and transcript repair against brute force. All texts, chat turns and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from playstar.llm import conversations, repeats, secrets


def slow_runs(words):
    """Every (start, length, period) by comparing all words with those a period on."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            smaller = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(80):
            part = [rng.randrange(3) for _ in range(rng.randrange(1, 9))]
            words += part * rng.randrange(1, 7)
        assert [tuple(r) for r in repeats.periodic_runs(np.array(words, np.int64)).tolist()] == slow_runs(words)


def test_repeated_words(spark):
    long = "x y z " * 30_000
    texts = ["a b\ta b\n a b a b c", "a a a a a", "a A a A a A", None, "", " \n", long, "a\xa0a " * 8, "b " * 3, "b " * 3]
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, runs string").coalesce(1)
    found = [(([tuple(r) for r in x.runs]), x.collapsed) for x in docs.select(repeats.repeated_words("text").alias("x")).select("x.*").collect()]
    assert found[0] == ([(0, 8, 2)], "a b c")
    assert found[1] == ([], "a a a a a") and found[2] == ([], "a A a A a A")
    assert found[3] == found[4] == found[5] == ([], "")
    assert found[6] == ([(0, 90_000, 3)], "x y z")
    assert found[7] == ([(0, 8, 1)], "a\xa0a") and found[8] == found[9] == ([], "b b b")
    assert docs.limit(0).select(repeats.repeated_words("text")).count() == 0


def slow_repair(speakers, states):
    """The cheapest repair by trying edits in order of cost and letters."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, written = heapq.heappop(queue)
        if i == len(states) and written != "s" and written != "u":
            return cost, audit
        if (i, written) in seen:
            continue
        seen.add((i, written))
        then = "a" if written == "u" else "u"
        heapq.heappush(queue, (cost + 2, audit + "I", i, then))
        if i < len(states):
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, written))
            if states[i] != "x":
                broken = states[i] == "t"
                heapq.heappush(queue, (cost + 2 + broken, audit + "R", i + 1, then))
                if speakers[i] == then or speakers[i] == "s" and not written:
                    heapq.heappush(queue, (cost + broken, audit + "K", i + 1, speakers[i]))


def test_repairs_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(3000):
        n = rng.randrange(12)
        turns = "".join(rng.choice("suuaa-") for _ in range(n)), "".join(rng.choice("...tx") for _ in range(n))
        assert conversations.cheapest_repair(*turns) == slow_repair(*turns)


def test_price_search_takes_time_in_proportion():
    rng = random.Random(3)
    turns = "".join(rng.choice("sua") for _ in range(50_000)), "".join(rng.choice("..tx") for _ in range(50_000))
    cost, audit = conversations.cheapest_repair(*turns)
    assert len(audit.replace("I", "")) == 50_000 and cost > 0


def repaired(frames):
    digests = {r.conv_id: r.digest for r in conversations.text_digests(frames.parts).collect()}
    texts = {}
    for r in sorted(frames.parts.collect(), key=lambda r: r.part):
        texts.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
    for conv, turns in texts.items():
        assert digests[conv] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()
    return {r.conv_id: r for r in frames.report.collect()}, texts


def test_repair_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 3, "user", "One?"), (2, 5, "user", "Two?"), (2, None, "assistant", "early."), (2, 9, "assistant", "cut of"),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "user", " \n"), (3, 2, None, None),
        (None, 1, "user", "No id."), (None, 2, "assistant", "Still one."),
    ]
    turns = spark.createDataFrame([(*r, "mine") for r in rows], "conv_id int, turn int, role string, text string, part string")
    report, texts = repaired(conversations.repair_conversations(turns))
    fields = lambda c: tuple(report[c])[1:]
    assert fields(1) == (0, 0, 0, 0, 0, 0, "KKK") and texts[1] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi!")]
    assert fields(None) == (0, 0, 0, 0, 0, 0, "KK") and len(texts[None]) == 2
    assert fields(2)[:5] == (4, 0, 0, 1, 1) and (report[2].cost, report[2].audit) == slow_repair("auua", "...t")
    assert fields(3)[:5] == (0, 2, 1, 0, 3)
    assert (report[3].cost, report[3].audit) == slow_repair("uuu-", ".xxx")
    empty = conversations.repair_conversations(turns.limit(0))
    assert empty.report.count() == 0 and conversations.text_digests(empty.parts).count() == 0


def test_a_conversation_over_many_parts(spark):
    rng = random.Random(4)
    rows = [(7, i, rng.choice(["user", "assistant", "system"]), f"Turn {rng.randrange(2500)}" + rng.choice([".", ""])) for i in range(4000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        frames = conversations.repair_conversations(turns)
        report, texts = repaired(frames)
        assert frames.parts.count() > 1
    finally:
        spark.conf.set(coalesce, before)
    seen, states = set(), ""
    for _, _, role, text in rows:
        states += "x" if (role, text) in seen else "." if text[-1] == "." else "t"
        seen.add((role, text))
    assert (report[7].cost, report[7].audit) == slow_repair("".join(r[2][0] for r in rows), states)
    assert "".join(role[0] for role, _ in texts[7]).lstrip("s").replace("ua", "") == ""


BASE = {
    0: (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    1: ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    2: ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def test_secrets_of_known_form_equal_brute_force():
    rng = random.Random(5)
    pieces = ["password", "Secret", "api_key", "TOKEN", "toKen", ":", "=", " ", '"', "é", "AKIA", "A1B2C3D4", "0123456789abcdef", "ffee", "x", "\n", "."]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        expected = sorted((m.start(), k, m.end()) for k, (p, good) in BASE.items() for m in re.finditer(p, text) if good(m))
        regular, spans = secrets.secret_spans(text, [])
        assert regular == expected and set(regular) <= set(spans)


def test_window_entropy_equals_its_definition():
    rng = random.Random(6)
    mixed = secrets.ALPHABETS[2]
    for _ in range(300):
        token = "".join(rng.choice("aB3dEf7hIj+LmN0pQrStUvWxYz"[: rng.randrange(6, 26)]) for _ in range(rng.randrange(60)))
        dense = set()
        for i in range(len(token) - 19):
            window = token[i : i + 20]
            bits = -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())
            if bits >= mixed.bits - 1e-9 and all(p.search(window) for p in mixed.parts):
                dense |= set(range(i, i + 20))
        assert {i for a, b in secrets.dense_windows(token, mixed) for i in range(a, b)} == dense


def test_secrets(spark):
    key = "q7Rk2ZxT9vLm4WbN8sHd"  # made up
    texts = [
        f"été {key} here", "id 123e4567-e89b-12d3-a456-426614174000 is public", f"sha512-{key}{key}", f"see {key}example",
        "donaudampfschifffahrtsgesellschaft and TheQuickBrownFoxJumpsOver", f"token = '{key}'", None, "", "z" * 100_000, "1" * 30,
    ]
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, spans string")
    found = docs.select(secrets.secrets("text").alias("x")).select(secrets.span_list("x.regular"), secrets.span_list("x.spans")).collect()
    assert found[0] == ("", "random:4:24")
    assert all(r == ("", "") for r in found[1:5] + found[6:9])
    assert found[5] == ("assign:0:29",) * 2 and found[9] == ("hex:0:30",) * 2
    assert docs.select(F.size(secrets.secrets("text", ())["spans"]).alias("n")).collect()[3].n == 1
