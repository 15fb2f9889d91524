"""Streaming maintenance of the star: running hourly counts, users, time, and the whole star.

Each job is a ``foreachBatch`` sink over a checkpointed file stream.  Keyed
merges go through :func:`playstar.sinks.partitioned.merge_into_partitions`,
so a batch rewrites only the partitions it touches, and every sink is safe to
re-run after a failure:

* the running counts per hour are rewritten whole (idempotent);
* new time rows are those whose ``start_time`` is not yet present (idempotent);
* users rows carry the batch that brought them and a merge replaces its own
  batch's rows (idempotent);
* the whole star is updated from the loads of the staged log that it lacks, and each
  log object is staged once whatever the checkpoint says (:mod:`playstar.sinks.staged_log`).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playstar.functions.calendar import day_number, in_days, utc_hour_start
from playstar.jobs import catalogue
from playstar.operators.filters import filter_plays
from playstar.operators.joins import latest_per_key
from playstar.plans import star
from playstar.schemas import TIME, USERS
from playstar.sinks import staged_log
from playstar.sinks.fact import create_fact_table, fact_upsert
from playstar.sinks.loads import dimension_replace
from playstar.sinks.partitioned import merge_into_partitions
from playstar.sinks.warehouse import Warehouse

USER_BUCKETS = 16

# ------------------------------------------------------------------ batch bookkeeping


def _batch_key(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """A batch's number across checkpoints: batch ids start at 0 again with every new checkpoint, the stream's id does not."""
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return int(stream[:8], 16) << 31 | batch_id


def _start(
    updates: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append"
) -> StreamingQuery:
    return (
        updates.writeStream.outputMode(mode)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(q: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ------------------------------------------------------------------ plays per hour


def hourly_play_updates(events: DataFrame) -> DataFrame:
    """Streaming running count of plays per UTC event hour.

    No watermark: records may arrive days late or carry skewed years, and none
    may be dropped.  The state is one row per hour that ever had a play (24 a
    day), so it stays small without one.
    """
    plays = filter_plays(events).where(F.col("ts").isNotNull())
    return plays.groupBy(utc_hour_start("ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("plays"))


def start_hourly_play_counts(
    wh: Warehouse, events: DataFrame, checkpoint: str, table: str = "plays_per_hour"
) -> StreamingQuery:
    """Keep ``table`` (hour_start, plays) current with the complete running counts after each batch.

    The counts table has one row per hour (under 9,000 a year), so each batch
    rewrites it whole in one small write; a batch re-run after a failure
    rewrites the same complete counts.
    """

    wh.create(table, T.StructType([T.StructField("hour_start", T.TimestampNTZType()), T.StructField("plays", T.LongType())]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        dimension_replace(wh, table, batch.select("hour_start", "plays"))

    return _start(hourly_play_updates(events), apply, checkpoint, mode="complete")


# ------------------------------------------------------------------ users


USERS_STATE = "users_state"
_USER_COLS = USERS.fieldNames()


def _user_bucket(buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def create_users_state(wh: Warehouse, table: str = USERS_STATE) -> None:
    state = [T.StructField("ts", T.LongType()), T.StructField("src_batch", T.LongType()), T.StructField("user_bucket", T.IntegerType())]
    wh.create(table, T.StructType([*USERS.fields, *state]), ("user_bucket",))


def merge_users(wh: Warehouse, events: DataFrame, batch_id: int, table: str = USERS_STATE, buckets: int = USER_BUCKETS) -> None:
    """Merge a batch of events into the users state: every row at each user's greatest ts.

    The batch's own latest rows per user are merged with the stored rows of
    the hash buckets they fall in; a late record with an older ts never
    replaces a newer one, and ties at the same ts are all kept.  Stored rows
    carry the id of the batch that brought them, and a merge first sets aside
    the rows of its own batch, so re-running a batch after a failure gives
    the same state as running it once.
    """
    create_users_state(wh, table)
    cand = (
        latest_per_key(events.select("ts", *_USER_COLS), ["user_id"], "ts")
        .withColumn("src_batch", F.lit(batch_id).cast("bigint"))
        .withColumn("user_bucket", _user_bucket(buckets))
    )

    def merge(current: DataFrame, staged: DataFrame) -> DataFrame:
        kept = current.where(F.col("src_batch") != F.lit(batch_id))
        return latest_per_key(kept.unionByName(staged), ["user_id"], "ts")

    merge_into_partitions(wh, table, cand, "user_bucket", merge)


def read_users(wh: Warehouse, table: str = USERS_STATE) -> DataFrame:
    return wh.read(table).select(*_USER_COLS)


def start_users_latest(wh: Warehouse, events: DataFrame, checkpoint: str, table: str = USERS_STATE) -> StreamingQuery:
    """Keep the users rows current as log files arrive."""
    create_users_state(wh, table)
    return _start(events, lambda b, i: merge_users(wh, b, _batch_key(wh.spark, checkpoint, i), table), checkpoint)


# ------------------------------------------------------------------ time


TIME_TABLE = "time_incremental"


def append_new_times(wh: Warehouse, events: DataFrame, table: str = TIME_TABLE) -> None:
    """Append time rows only for ts values not yet in the table (a NULL ts at most once).

    The batch's distinct ts are anti-joined (NULL-safe) with the stored rows of
    the days they fall on; files of other days are skipped by their value ranges.
    """
    wh.create(table, TIME)
    new = events.select(F.col("ts").alias("start_time")).distinct()
    days = [r[0] for r in new.select(day_number("start_time")).distinct().collect()]
    if not days:
        return
    existing = wh.read(table).where(in_days("start_time", days)).select("start_time")
    fresh = new.join(existing, new["start_time"].eqNullSafe(existing["start_time"]), "left_anti")
    # The new rows are materialized before the append: they are computed from
    # the table itself, which must not change while they are.
    scratch = wh.scratch_name(table)
    try:
        star.time_rows(fresh).write.saveAsTable(wh.qualified(scratch), format="parquet")
        wh.read(scratch).write.insertInto(wh.qualified(table))
    finally:
        wh.drop(scratch)


def read_time(wh: Warehouse, table: str = TIME_TABLE) -> DataFrame:
    return wh.read(table)


def start_time_dim_incremental(wh: Warehouse, events: DataFrame, checkpoint: str, table: str = TIME_TABLE) -> StreamingQuery:
    """Keep the time rows current as log files arrive, appending unseen timestamps only."""
    wh.create(table, TIME)
    return _start(events, lambda b, i: append_new_times(wh, b, table), checkpoint)


# ------------------------------------------------------------------ the whole star


def publish_new_loads(wh: Warehouse) -> None:
    """Bring fact, users and time up to date with the loads of the staged log that they lack.

    A fact key is replaced as a whole, so the plays of the new loads are joined by the other staged plays with
    the same keys, and the fact equals one load of all staged events.  The three tables
    are written by concurrent Spark jobs.  A run that stopped before its loads counted as
    published is repeated by the next one.
    """
    done, last = staged_log.published(wh), staged_log.newest(wh)
    if last <= done:
        return
    new, events, songs = staged_log.staged_events(wh, done), staged_log.staged_events(wh), wh.read("staging_songs")

    def publish_fact() -> None:
        keyed = F.col("session_id").isNotNull() & F.col("ts").isNotNull()
        plays = filter_plays(new)
        keys = plays.where(keyed).select("session_id", "ts").distinct()
        days = [r[0] for r in keys.select(day_number("ts")).distinct().collect()]
        same = filter_plays(events).where(keyed & in_days("ts", days)).join(keys, ["session_id", "ts"], "left_semi")
        fact_upsert(wh, star.songplays(same.unionByName(plays.where(~keyed)), songs))

    def publish_users() -> None:
        merge_users(wh, new if wh.exists(USERS_STATE) else events, last)
        dimension_replace(wh, "users", read_users(wh))

    with ThreadPoolExecutor(max_workers=3) as pool:
        steps = [pool.submit(publish_fact), pool.submit(publish_users), pool.submit(append_new_times, wh, new, "time")]
        for step in steps:
            step.result()
    staged_log.mark_published(wh, last)


def refresh_batch(wh: Warehouse, lines: DataFrame, paths: Sequence[str]) -> int:
    """Stage the log objects that are new among ``lines`` and update the star; returns how many were new."""
    count = staged_log.stage_log(wh, lines, paths)
    publish_new_loads(wh)
    return count


def follow_catalogue(wh: Warehouse, events: DataFrame) -> bool:
    """Bring the songs and artists dimensions and the ids of loaded plays in line with the staged catalogue.

    ``events`` are those the fact was loaded from.  The three loads read only staging and write different tables, so they run as concurrent Spark jobs.
    Returns whether the ids of titles had changed since the fact was last matched.
    """
    create_fact_table(wh)
    songs = wh.read("staging_songs")
    with ThreadPoolExecutor(max_workers=2) as pool:
        loads = [pool.submit(dimension_replace, wh, "songs", star.songs_dim(songs)), pool.submit(dimension_replace, wh, "artists", star.artists_dim(songs))]
        changed = catalogue.rematch_fact(wh, events, songs)
        for load in loads:
            load.result()
    return changed


def prepare_incremental_star(wh: Warehouse, song_lines: DataFrame) -> bool:
    """Stage the catalogue, load the songs and artists dimensions, and match published plays with it again.

    Returns whether the ids of titles had changed since the fact was last matched.
    """
    from playstar.jobs.staging import load_staging_songs

    staged_log.create_staged_log(wh)
    load_staging_songs(wh, song_lines, replace=True)
    wh.create("users", USERS)
    wh.create("time", TIME)
    return follow_catalogue(wh, staged_log.staged_events(wh))


def refresh_once(wh: Warehouse, song_lines: DataFrame, log_lines: DataFrame, paths: Callable[[], Sequence[str]]) -> int:
    """One incremental run of a process of its own; returns how many log objects were new.

    Most of a short run is the start of its first jobs, so the catalogue and the log (with its path
    mapping, which ``paths`` reads) are staged side by side.  The star is updated when both are there.
    """
    from playstar.jobs.staging import load_staging_songs

    staged_log.create_staged_log(wh)
    wh.create("users", USERS)
    wh.create("time", TIME)
    with ThreadPoolExecutor(max_workers=1) as pool:
        log = pool.submit(lambda: staged_log.stage_log(wh, log_lines, paths()))
        load_staging_songs(wh, song_lines, replace=True)
        count = log.result()
    follow_catalogue(wh, staged_log.staged_events(wh, upto=staged_log.published(wh)))
    publish_new_loads(wh)
    return count


def start_incremental_refresh(
    wh: Warehouse, lines: DataFrame, paths: Sequence[str], checkpoint: str
) -> StreamingQuery:
    """Stage newly arrived log files and update the star, batch by batch (see :func:`refresh_batch`)."""
    return _start(lines, lambda b, _: refresh_batch(wh, b, paths), checkpoint)
