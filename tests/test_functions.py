"""Calendar parts and play ids, in two session time zones."""

from __future__ import annotations

import datetime as dt

import pytest

from playstar.functions.calendar import calendar_parts, epoch_ms_to_timestamp, utc_date
from playstar.functions.keys import surrogate_key

# (ts ms, timestamp, hour, day, week, month, year, weekday) — expected UTC calendar parts.
CALENDAR_CASES = [
    (-1, "1970-01-01 00:00:00", 0, 1, 1, 1, 1970, 4),
    (1546214400000, "2018-12-31 00:00:00", 0, 31, 1, 12, 2018, 1),
    (1547337599999, "2019-01-12 23:59:59", 23, 12, 2, 1, 2019, 6),
    (1547337600000, "2019-01-13 00:00:00", 0, 13, 2, 1, 2019, 0),
    (1552185000000, "2019-03-10 02:30:00", 2, 10, 10, 3, 2019, 0),
    (1582977600000, "2020-02-29 12:00:00", 12, 29, 9, 2, 2020, 6),
    (1609459200000, "2021-01-01 00:00:00", 0, 1, 53, 1, 2021, 5),
    (4102444800000, "2100-01-01 00:00:00", 0, 1, 53, 1, 2100, 5),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_parts_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CALENDAR_CASES] + [(None,)], "ts bigint")
        t = epoch_ms_to_timestamp("ts")
        parts = calendar_parts(t)
        rows = df.select("ts", t.cast("string").alias("t"), *[c.alias(n) for n, c in parts.items()]).collect()
        got = {r.ts: tuple(r)[1:] for r in rows}
        for ts, text, *p in CALENDAR_CASES:
            assert got[ts] == (text, *p), ts
        assert got[None] == (None,) * 7
        d = df.select(utc_date("ts").alias("d")).where("ts = 1547337599999").first().d
        assert d == dt.date(2019, 1, 12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_surrogate_key(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(100, 1547337600000), (None, 1547337600000), (100, 1552185000000)], "session_id bigint, ts bigint"
        )
        ids = [
            r.k for r in df.select(surrogate_key("session_id", epoch_ms_to_timestamp("ts")).alias("k")).collect()
        ]
        assert ids[0] == "06cbf76539d9e00a74ad8373f777282e"
        assert ids[1] is None
        import hashlib

        assert ids[2] == hashlib.md5(b"1002019-03-10 02:30:00").hexdigest()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
