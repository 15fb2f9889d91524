"""Match plays again when the song catalogue changes.

The fact holds song and artist ids looked up by title.  ``matched_songs`` remembers the
titles and ids that it was matched with.  When the staged catalogue differs, only plays of the
titles that differ are joined again, together with the other plays that share their keys.
The memory changes last, so a run that stops in between is made up for by the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions.calendar import day_number, in_days
from playstar.operators.filters import filter_plays
from playstar.plans import star
from playstar.schemas import SONGPLAYS
from playstar.sinks.fact import fact_upsert, read_fact
from playstar.sinks.loads import dimension_replace
from playstar.sinks.warehouse import Warehouse
from playstar.sources import tables

MATCHED = "matched_songs"
CHANGES = "fact_changes"
IDS = ("title", "song_id", "artist_id")


def changed_titles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Titles (as ``song``) whose ids, or the number of rows with them, differ between two catalogues."""
    side = lambda songs, n: songs.where("title IS NOT NULL").select(*IDS, F.lit(n).alias("n"))
    counts = side(old, -1).union(side(new, 1)).groupBy(*IDS).agg(F.sum("n").alias("n"))
    return counts.where("n != 0").select(F.col("title").alias("song")).distinct()


def row_changes(before: DataFrame, after: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """The rows in which two tables differ as multisets: ``change`` is 'removed' or 'added'; NULL equals NULL.

    Rows are compared where those equal in the columns ``together`` meet, by default in all columns.
    """
    columns = before.columns
    both = before.withColumn("n", F.lit(-1)).union(after.select(*columns).withColumn("n", F.lit(1)))
    both = both.repartition(*together) if together else both
    counts = both.groupBy(*columns).agg(F.sum("n").cast("int").alias("n")).where("n != 0")
    copies = F.explode(F.array_repeat(F.when(F.col("n") > 0, "added").otherwise("removed"), F.abs("n")))
    return counts.select(copies.alias("change"), *columns)


def _with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``session_id`` and ``start_time`` are in ``keys``.

    They meet by session and day, so a session's rows, which are much alike, stay side by side when they move.
    """
    day = day_number("start_time").alias("_day")
    times = keys.groupBy("session_id", day).agg(F.collect_set("start_time").alias("_times"))
    found = rows.select("*", day).join(times, ["session_id", "_day"]).where(F.array_contains("_times", F.col("start_time")))
    return found.select(*rows.columns)


def remember_matched(wh: Warehouse, songs: DataFrame) -> None:
    """The fact now holds the ids of ``songs``."""
    dimension_replace(wh, MATCHED, songs.where("title IS NOT NULL").select(*IDS))


def rematch_fact(wh: Warehouse, events: DataFrame, songs: DataFrame) -> bool:
    """Bring the fact's ids in line with ``songs``; returns whether any title had changed.

    ``events`` are those the fact was loaded from.  Every fact row that changes is listed in ``fact_changes``.
    Plays without a session or time have no key and keep the ids they have.
    """
    wh.create(MATCHED, T.StructType([T.StructField(c, T.StringType()) for c in IDS]))
    wh.create(CHANGES, T.StructType([T.StructField("change", T.StringType()), *SONGPLAYS.fields]))
    scratch, keys, matched = (wh.scratch_name(x) for x in ("titles", "keys", "matched"))
    try:
        changed_titles(wh.read(MATCHED), songs).write.saveAsTable(wh.qualified(scratch), format="parquet")
        if wh.read(scratch).isEmpty():
            return False
        plays = filter_plays(events).where("session_id IS NOT NULL AND ts IS NOT NULL")
        touched = plays.join(wh.read(scratch), "song", "left_semi").select("session_id", F.col("ts").alias("start_time")).distinct()
        touched.write.saveAsTable(wh.qualified(keys), format="parquet")
        touched = wh.read(keys)
        days = [r[0] for r in touched.select(day_number("start_time")).distinct().collect()]
        near = plays.where(in_days("ts", days)).withColumn("start_time", F.col("ts"))
        star.songplays(_with_keys(near, touched), songs).write.saveAsTable(wh.qualified(matched), format="parquet")
        batch = wh.read(matched)
        current = _with_keys(read_fact(wh).where(in_days("start_time", days)), touched)
        dimension_replace(wh, CHANGES, row_changes(current, batch, ["session_id", "start_time"]))
        if days:
            fact_upsert(wh, batch)
        remember_matched(wh, songs)
        return True
    finally:
        wh.drop(scratch)
        wh.drop(keys)
        wh.drop(matched)


#: Songs that reach the catalogue from this time on are new (2019-01-12 00:00 UTC).
NEW_SONGS_FROM = 1547251200000


def run_catalogue_rematch(spark: SparkSession, folder: str, since: int = NEW_SONGS_FROM) -> DataFrame:
    """Match the fact with the catalogue of old songs, then with that of all songs; returns the rows that the second changes."""
    events, songs = tables.log_events(spark, folder), tables.song_catalog(spark, folder)
    arrivals = tables.catalog_arrivals(spark, folder).groupBy(F.col("object_key").alias("src_key")).agg(F.min("arrived_at").alias("arrived_at"))
    old = songs.join(arrivals.where(F.col("arrived_at") >= since), "src_key", "left_anti")
    wh = Warehouse.fresh(spark, "catalogue")
    fact_upsert(wh, star.songplays(events.where("session_id IS NOT NULL AND ts IS NOT NULL"), old))
    remember_matched(wh, old)
    rematch_fact(wh, events, songs)
    return wh.read(CHANGES)


CATALOGUE_REMATCH_SQL = f"""
WITH late AS (SELECT object_key FROM catalog_arrivals GROUP BY 1 HAVING min(arrived_at) >= {NEW_SONGS_FROM}),
after_all AS (SELECT * FROM ({star.SONGPLAYS_SQL}) WHERE session_id IS NOT NULL AND start_time IS NOT NULL),
old AS (SELECT * FROM song_catalog WHERE src_key NOT IN (SELECT object_key FROM late)),
before_new AS (SELECT * FROM ({star.SONGPLAYS_SQL.replace("song_catalog", "old")}) WHERE session_id IS NOT NULL AND start_time IS NOT NULL)
SELECT 'removed' AS change, * FROM (SELECT * FROM before_new EXCEPT ALL SELECT * FROM after_all)
UNION ALL SELECT 'added', * FROM (SELECT * FROM after_all EXCEPT ALL SELECT * FROM before_new)
"""
