"""Every builder and report equals its DuckDB statement, on the small tables and the odd ones."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from playstar.jobs import report_queries, star_jobs, star_queries
from playstar.plans import listening
from tests.helpers import as_bag


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_users_are_the_rows_at_each_latest_event(spark, request, which):
    folder = request.getfixturevalue(which)
    events = [e for e in table(folder, "log_events") if e["user_id"] is not None and e["ts"] is not None]
    latest = {}
    for e in events:
        latest[e["user_id"]] = max(e["ts"], latest.get(e["user_id"], e["ts"]))
    columns = ("user_id", "first_name", "last_name", "gender", "level")
    expected = [tuple(e[c] for c in columns) for e in events if e["ts"] == latest[e["user_id"]]]
    assert as_bag(star_queries.users_latest(spark, folder).collect()) == as_bag(expected)
    assert as_bag(star_jobs.run_load_users_dim(spark, folder).collect()) == as_bag(expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_strict_plays_match_on_title_artist_and_length(spark, request, which):
    folder = request.getfixturevalue(which)
    songs = {}
    for s in table(folder, "song_catalog"):
        if None not in (key := (s["title"], s["artist_name"], s["duration"])):
            songs.setdefault(key, []).append((s["song_id"], s["artist_id"]))
    expected = []
    for e in table(folder, "log_events"):
        if e["page"] == "NextSong":
            for ids in songs.get((e["song"], e["artist"], e["length"]), [(None, None)]):
                expected.append((e["user_id"], e["level"], *ids, e["session_id"], e["location"], e["user_agent"]))
    got = star_queries.songplays_strict(spark, folder)
    assert as_bag(got.drop("songplay_id", "start_time").collect()) == as_bag(expected)
    row = got.where("session_id is not null and start_time is not null").first()
    key = f"{row.session_id}{row.start_time:%Y-%m-%d %H:%M:%S}"
    assert row.songplay_id == hashlib.md5(key.encode()).hexdigest()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_calendar_parts_of_each_strict_play(spark, request, which):
    folder = request.getfixturevalue(which)
    copies = Counter((s["title"], s["artist_name"], s["duration"]) for s in table(folder, "song_catalog"))
    expected = []
    for e in table(folder, "log_events"):
        if e["page"] == "NextSong":
            t = None if e["ts"] is None else datetime(1970, 1, 1) + timedelta(seconds=e["ts"] // 1000)
            parts = (None,) * 6 if t is None else (t.hour, t.day, t.isocalendar().week, t.month, t.year, t.isoweekday() % 7)
            key = (e["song"], e["artist"], e["length"])
            expected += [(t, *parts)] * max(1, 0 if None in key else copies[key])
    assert as_bag(star_queries.time_from_fact(spark, folder).collect()) == as_bag(expected)


def test_a_long_session_is_dealt_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(listening, "SONGS_AT_ONCE", 7)
    plays = [(s, f"song {i}", "NextSong") for s in (1, 2) for i in range(60)] + [(3, "song 1", "NextSong"), (3, "song 2", "NextSong"), (3, "alone", "NextSong")]
    found = listening.songs_heard_together(spark.createDataFrame(plays, "session_id int, song string, page string")).collect()
    assert len(found) == 60 * 59 and {(r.song, r.other_song) for r in found if r.sessions == 3} == {("song 1", "song 2"), ("song 2", "song 1")}


def test_output_columns(spark, sf001):
    df = star_queries.time_dim(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint"] + ["smallint"] * 6
    df = report_queries.top_songs(spark, sf001)
    assert df.columns == ["song_id", "plays", "rank"]
    assert df.schema["rank"].dataType.simpleString() == "int"


def test_songs_heard_together_counts_pairs_where_their_lists_are(spark, sf01):
    plan = report_queries.songs_heard_together(spark, sf01)._jdf.queryExecution().toString()
    assert "hashpartitioning(a#" in plan
    assert not re.search(r"hashpartitioning\(a#\d+L?, b#", plan)


def test_wide_plays_are_multiplied_last(spark, sf01):
    rows = listening.songplays_wide(spark.read.parquet(f"{sf01}/log_events.parquet"), spark.read.parquet(f"{sf01}/song_catalog.parquet"))
    joins = re.findall(r"Join LeftOuter, .*", rows._jdf.queryExecution().optimizedPlan().toString())
    assert len(joins) == 4 and "_title#" in joins[0]
