"""Operators against brute force, and the hand-written edge cases of the star builders."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playstar.operators import (
    align_to_target,
    latest_per_key,
    top_k_with_ties,
    upsert_rows,
    with_neighbor,
)
from playstar.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from tests.helpers import as_bag

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.integers(0, 6), min_size=0, max_size=40), st.integers(1, 5))
def test_top_k_with_ties_brute_force(spark, values, k):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, plays bigint")
    got = {(r.id, r.plays, r["rank"]) for r in top_k_with_ties(df, "plays", k).collect()}
    expected = set()
    for i, v in rows:
        rank = 1 + sum(1 for _, w in rows if w > v)
        if rank <= k:
            expected.add((i, v, rank))
    assert got == expected


@SLOW
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 30), st.sampled_from(["free", "paid", "old"])),
        min_size=0,
        max_size=40,
        unique_by=lambda r: (r[0], r[1], r[2]),
    )
)
def test_with_neighbor_equals_plain_window(spark, rows):
    from pyspark.sql import Window

    df = spark.createDataFrame(rows, "user_id int, ts bigint, level string")
    bucket = F.call_function("div", F.col("ts"), F.lit(7))
    got = with_neighbor(df, ["user_id"], ["ts", "level"], ["level", "ts"], bucket, "previous")
    got = with_neighbor(got, ["user_id"], ["ts", "level"], ["level"], bucket, "next")
    w = Window.partitionBy("user_id").orderBy("ts", "level")
    expected = df.select(
        "*",
        F.lag("level").over(w).alias("prev_level"),
        F.lag("ts").over(w).alias("prev_ts"),
        F.lead("level").over(w).alias("next_level"),
    )
    cols = ["user_id", "ts", "level", "prev_level", "prev_ts", "next_level"]
    assert as_bag(got.select(cols).collect()) == as_bag(expected.select(cols).collect())


def test_latest_per_key_keeps_ties_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, "b"), (1, 5, "b"), (1, 3, "c"), (None, 9, "n"), (2, None, "z"), (2, 1, "y")],
        "k int, ts bigint, v string",
    )
    got = Counter(tuple(r) for r in latest_per_key(df, ["k"], "ts").collect())
    assert got == Counter([(1, 5, "a"), (1, 5, "b"), (1, 5, "b"), (2, 1, "y")])


def _non_null_keys(rows):
    return as_bag(r for r in rows if r[0] is not None and r[1] is not None)


def test_upsert_laws(spark):
    target = spark.createDataFrame(
        [(1, 10, "old"), (1, 10, "old2"), (2, 20, "keep"), (None, 30, "nullkey")], "s bigint, t bigint, v string"
    )
    batch = spark.createDataFrame([(1, 10, "new"), (1, 10, "new"), (None, 30, "nb")], "s bigint, t bigint, v string")
    once = upsert_rows(target, batch, ["s", "t"])
    assert as_bag(once.collect()) == as_bag(
        [(2, 20, "keep"), (None, 30, "nullkey"), (1, 10, "new"), (1, 10, "new"), (None, 30, "nb")]
    )
    twice = upsert_rows(once, batch, ["s", "t"])
    assert _non_null_keys(twice.collect()) == _non_null_keys(once.collect())
    assert sum(1 for r in twice.collect() if r[0] is None) == 3


def test_upsert_moves_rows_once(spark):
    rows = lambda v: spark.range(40).selectExpr("id % 7 AS s", "id AS t", "id % 3 AS day", f"'{v}' AS v")
    target, batch = rows("old"), rows("new").where("t % 2 = 0")
    merged = upsert_rows(target, batch, ["s", "t"], together=["day", "s"], parts=3)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert as_bag(merged.collect()) == as_bag(batch.union(target.where("t % 2 = 1")).collect())
    assert max(len({r.p for r in g}) for g in _by(merged.select("day", "s", F.spark_partition_id().alias("p")).collect())) == 1


def _by(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    return groups.values()


def test_align_to_target(spark):
    df = spark.createDataFrame([(1, "x", 7)], "user_id bigint, page string, extra int")
    out = align_to_target(df, STAGING_EVENTS)
    assert out.columns == STAGING_EVENTS.fieldNames()
    assert out.schema["user_id"].dataType.simpleString() == "int"
    r = out.first()
    assert r.user_id == 1 and r.page == "x" and r.ts is None


# Hand-written edge events: shared titles, duplicate catalogue rows, ties, unknown songs, NULL keys.
EDGE_EVENTS = [
    (1546214400000, 1, "free", "NextSong", "Alpha", "Ann", 200.5, 10),
    (1547337599999, 1, "paid", "NextSong", "Beta", "Ann", 210.0, 11),
    (1547337600000, 1, "free", "Home", None, None, None, 11),
    (1547337600000, 2, "free", "NextSong", "Delta", "Di", 1.0, 100),
    (1547337600000, 2, "paid", "NextSong", "alpha", "Ann", 200.5, 100),
    (1609459200000, None, "free", "NextSong", "Alpha", "Ann", 200.75, None),
]
EDGE_SONGS = [
    ("SO1", "Alpha", "AR1", 2001, 200.5, "Ann", "Oslo", 59.5, 10.75),
    ("SO2", "Alpha", "AR2", 0, 180.25, "Bo", None, None, None),
    ("SO3", "Beta", "AR1", 2003, 210.0, "Ann", "Bergen", 60.25, 5.25),
    ("SO3", "Beta", "AR1", 2003, 210.0, "Ann", "Bergen", 60.25, 5.25),
    (None, "Gamma", None, 1999, 99.0, "Cy", None, None, None),
]


def _edge_frames(spark, copies: int = 1):
    ev = []
    for ts, uid, level, page, song, artist, length, sid in EDGE_EVENTS:
        named = uid is not None
        ev.append(
            (
                ts,
                uid,
                f"First{uid}" if named else None,
                f"Last{uid}" if named else None,
                "F" if named else None,
                level,
                page,
                song,
                artist,
                length,
                sid,
                f"City{uid}" if named else None,
                f"Agent{uid}" if named else None,
            )
        )
    events = spark.createDataFrame(ev * copies, STAGING_EVENTS)
    songs = spark.createDataFrame(EDGE_SONGS * copies, STAGING_SONGS)
    return events, songs


_key = st.one_of(st.none(), st.integers(0, 3))


@SLOW
@given(
    st.lists(st.tuples(_key, _key, st.sampled_from(["a", "b"])), max_size=15),
    st.lists(st.tuples(_key, _key, st.sampled_from(["x", "y"])), max_size=15),
)
def test_upsert_laws_property(spark, target_rows, batch_rows):
    schema = "s int, t int, v string"
    target = spark.createDataFrame(target_rows, schema)
    batch = spark.createDataFrame(batch_rows, schema)
    once = upsert_rows(target, batch, ["s", "t"]).collect()
    batch_keys = {(s, t) for s, t, _ in batch_rows if s is not None and t is not None}
    kept = [r for r in target_rows if r[0] is None or r[1] is None or (r[0], r[1]) not in batch_keys]
    assert as_bag(once) == as_bag(kept + batch_rows)
    twice = upsert_rows(spark.createDataFrame(once, schema), batch, ["s", "t"]).collect()
    assert _non_null_keys(twice) == _non_null_keys(once)
    null_batch = sum(1 for s, t, _ in batch_rows if s is None or t is None)
    assert len(twice) == len(once) + null_batch


@SLOW
@given(st.lists(st.tuples(_key, st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["p", "q"])), max_size=25))
def test_latest_per_key_equals_self_join(spark, rows):
    df = spark.createDataFrame(rows, "k int, ts int, v string")
    got = latest_per_key(df, ["k"], "ts").collect()
    best = {}
    for k, ts, _ in rows:
        if k is not None and ts is not None:
            best[k] = max(best.get(k, ts), ts)
    expected = [r for r in rows if r[0] is not None and r[1] is not None and r[1] == best[r[0]]]
    assert as_bag(got) == as_bag(expected)
