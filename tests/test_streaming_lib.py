"""Streaming jobs on small hand-made arrivals equal the batch builders over the same rows."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from playstar.functions.calendar import utc_hour_start
from playstar.schemas import LOG_EVENTS
from playstar.sinks.warehouse import Warehouse
from playstar.streaming import sources as stream_sources
from playstar.streaming import star_stream
from tests.helpers import as_bag

H = 3_600_000
BASE = 1547337600000  # 2019-01-13 00:00 UTC


def _row(src, ts, uid, level, page="NextSong", song="S"):
    named = uid is not None
    return (
        src, ts, uid, f"F{uid}" if named else None, f"L{uid}" if named else None, "F" if named else None,
        level, page, song, "A", 200.0, 7, 0, "Here", "Agent", "Logged In", "PUT", 200, None,
    )


# Made-up arrivals for the test: three files; the second holds a late record, a tie and a NULL ts;
# the third a 1970 and a 2100 record.
FILES = [
    [_row("f1", BASE, 1, "free"), _row("f1", BASE + H, 2, "paid"), _row("f1", BASE + H, 2, "paid")],
    [
        _row("f2", BASE + 2 * H, 1, "paid"),
        _row("f2", BASE - 50 * H, 1, "old"),
        _row("f2", BASE + H, 2, "free"),
        _row("f2", None, 3, "free"),
        _row("f2", BASE + 3 * H, None, "free", page="Home"),
    ],
    [_row("f3", 5, 4, "free"), _row("f3", 4102444800000, 4, "paid"), _row("f3", BASE + 2 * H, 1, "paid")],
]


def _run(spark, label, start):
    wh = Warehouse.fresh(spark, label)
    landing = tempfile.mkdtemp(prefix="arrivals-")
    chk = wh.side_path("chk")
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, LOG_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        if i == 0:
            star_stream.run_to_end(start(wh, stream_sources.log_events_stream(spark, landing, 1), chk))
    star_stream.run_to_end(start(wh, stream_sources.log_events_stream(spark, landing, 1), chk))
    star_stream.run_to_end(start(wh, stream_sources.log_events_stream(spark, landing, 1), chk))
    return wh


def _all(spark):
    return spark.createDataFrame([r for rows in FILES for r in rows], LOG_EVENTS)


def test_hourly_counts_stream(spark):
    wh = _run(spark, "t_hourly_stream", star_stream.start_hourly_play_counts)
    ev = _all(spark)
    expected = (
        ev.where("page = 'NextSong' AND ts IS NOT NULL")
        .groupBy(utc_hour_start("ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    assert as_bag(wh.read("plays_per_hour").collect()) == as_bag(expected.collect())


def test_users_merge_is_idempotent(spark):
    wh = Warehouse.fresh(spark, "t_users_idem")
    batch = spark.createDataFrame(FILES[0], LOG_EVENTS)
    star_stream.merge_users(wh, batch, 0, "users")
    once = star_stream.read_users(wh, "users").collect()
    star_stream.merge_users(wh, batch, 0, "users")
    assert as_bag(star_stream.read_users(wh, "users").collect()) == as_bag(once)
