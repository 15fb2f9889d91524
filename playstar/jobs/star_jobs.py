"""Batch jobs that keep a star up to date.

* :func:`refresh_dimensions` rebuilds users, songs, artists and time from staging.
* :func:`star_refresh` is one full run: empty and re-stage both staging tables,
  upsert the fact from all staged events, rebuild the dimensions, run the five
  NULL checks and fail on any failure.
* :func:`hourly_backfill` stages every hourly slice of a range (skipping empty
  hours, replacing re-staged hours) and brings the star up to date once.
* :func:`star_reset_rebuild` drops the star and staging tables, recreates the
  typed dimensions and rebuilds everything from empty.

The ``run_*`` functions take ``(spark, folder)``: they read the landed lines,
path mapping and existing fact found in the folder, run the job in a fresh
warehouse under the session's shared folder and return the resulting table as
read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar import quality
from playstar.jobs import catalogue
from playstar.jobs.staging import (
    DEFAULT_LOG_PREFIXES,
    hour_prefixes,
    load_staging_songs,
)
from playstar.plans import listening, star
from playstar.schemas import (
    ARTISTS_SPEC,
    SONGS_SPEC,
    STAGING_EVENTS,
    TIME_SPEC,
    USERS_SPEC,
)
from playstar.sinks import staged_log
from playstar.sinks.fact import create_fact_table, fact_upsert, read_fact
from playstar.sinks.loads import LoadResult, create_typed_tables, dimension_replace, table_reset
from playstar.sinks.warehouse import Warehouse
from playstar.sources import tables
from playstar.sources.json_staging import parse_lines, paths_from_table, strict_rows
from playstar.sources.landing import LOG_KEY_TEMPLATE, SONG_PREFIX, render_key, select_objects
from playstar.streaming import star_stream

STAR_TABLES = (
    "songplays", "users", "songs", "artists", "time", "staging_events", "staging_songs",
    staged_log.OBJECTS, staged_log.PUBLISHED, catalogue.MATCHED, star_stream.USERS_STATE,
)
DIMENSION_SPECS = {"users": USERS_SPEC, "songs": SONGS_SPEC, "artists": ARTISTS_SPEC, "time": TIME_SPEC}


def dimension_rows(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """New rows of the four dimensions from staged events and songs."""
    return {
        "users": star.users_latest(events),
        "songs": star.songs_dim(songs),
        "artists": star.artists_dim(songs),
        "time": star.time_dim(events),
    }


def refresh_dimensions(
    wh: Warehouse, events: DataFrame, songs: DataFrame, typed: bool = False
) -> dict[str, LoadResult]:
    """Replace the four dimensions; with ``typed``, a table whose rows break its rules keeps its old rows.

    The four loads read only staging and write different tables, so they run
    as concurrent Spark jobs.
    """
    rows = dimension_rows(events, songs)
    with ThreadPoolExecutor(max_workers=len(rows)) as pool:
        futures = {
            name: pool.submit(dimension_replace, wh, name, df, DIMENSION_SPECS[name] if typed else None)
            for name, df in rows.items()
        }
        return {name: f.result() for name, f in futures.items()}


def star_null_checks(wh: Warehouse) -> list[tuple]:
    """The five NULL checks over the warehouse's users, artists, songs and time tables."""
    return quality.null_checks({t: wh.read(t) for t in ("users", "artists", "songs", "time")})


def update_star(wh: Warehouse, typed: bool = False, events: DataFrame | None = None) -> dict[str, LoadResult]:
    """Upsert the fact from all staged events and rebuild the dimensions.

    ``events`` defaults to the staging_events table.  The dimensions read only
    staging, not the fact, so the upsert and the dimension loads run side by side.
    """
    events = events if events is not None else wh.read("staging_events")
    songs = wh.read("staging_songs")
    with ThreadPoolExecutor(max_workers=1) as pool:
        fact = pool.submit(fact_upsert, wh, star.songplays(events, songs))
        loads = refresh_dimensions(wh, events, songs, typed)
        fact.result()
    return loads


def star_refresh(
    wh: Warehouse,
    log_lines: DataFrame,
    song_lines: DataFrame,
    paths: Sequence[str],
    typed: bool = False,
) -> dict[str, LoadResult]:
    """One full run: re-stage events and songs in place of what was staged, upsert, rebuild, check.

    Incremental runs can follow on the same tables, and stage only what this one did not.
    """
    staged_log.stage_log(wh, log_lines, paths, full=True)
    load_staging_songs(wh, song_lines, replace=True)
    wh.drop(star_stream.USERS_STATE)  # the next incremental run builds it from the new events
    loads = update_star(wh, typed)
    staged_log.mark_published(wh, staged_log.newest(wh))
    catalogue.remember_matched(wh, wh.read("staging_songs"))
    quality.enforce_null_checks(star_null_checks(wh))
    return loads


def hourly_backfill(
    wh: Warehouse,
    lines: DataFrame,
    song_lines: DataFrame,
    paths: Sequence[str],
    start: datetime,
    end: datetime,
    template: str = LOG_KEY_TEMPLATE,
) -> list[str]:
    """Stage every hourly slice in ``[start, end)`` and bring the star up to date once.

    All hours are read in one pass; each staged row carries its slice key
    (``run_hour``), and the hourly staging table is overwritten per slice key
    with a dynamic partition overwrite, so re-staging an hour replaces its
    earlier rows and hours without objects are simply absent.  Songs are staged
    from all song objects.  Returns the hours that held objects.
    """
    keys = hour_prefixes(start, end, template)
    if not keys:
        raise ValueError("empty hour range")
    key_len = {len(k) for k in keys}
    if len(key_len) != 1:
        raise ValueError("hour keys of one template must share a length")
    n = key_len.pop()
    # Hour keys are fixed-width and zero-padded, so the range's objects are the
    # keys between the first hour's key and the end hour's key: a range pushed
    # to the scan (only the range is read, never the whole landing history),
    # then an in-set test on the hour key.
    end_key = render_key(template, end.replace(minute=0, second=0, microsecond=0))
    if end > end.replace(minute=0, second=0, microsecond=0):
        end_key = render_key(template, end.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1))
    hour_key = F.substring("object_key", 1, n)
    sliced = lines.where(
        (F.col("object_key") >= keys[0]) & (F.col("object_key") < end_key) & hour_key.isin(keys)
    ).withColumn("run_hour", hour_key)
    parsed = parse_lines(sliced, STAGING_EVENTS, paths)
    staged = strict_rows(parsed, STAGING_EVENTS, carry=("run_hour",))
    hourly = "staging_events_hourly"
    wh.create(hourly, T.StructType([*STAGING_EVENTS.fields, T.StructField("run_hour", T.StringType())]), ("run_hour",))
    staged.hint("rebalance", "run_hour").write.insertInto(wh.qualified(hourly), overwrite=True)
    loaded = sorted(r[0] for r in wh.read(hourly).select("run_hour").distinct().collect())
    load_staging_songs(wh, song_lines, replace=True)
    update_star(wh, events=wh.read(hourly).select(*STAGING_EVENTS.fieldNames()))
    quality.enforce_null_checks(star_null_checks(wh))
    return [k for k in loaded if k in set(keys)]


def star_reset_rebuild(
    wh: Warehouse, log_lines: DataFrame, song_lines: DataFrame, paths: Sequence[str]
) -> dict[str, LoadResult]:
    """Drop the seven tables, recreate the typed dimensions and an empty fact, rebuild from empty.

    A dimension whose new rows break its typed rules is rejected and stays
    empty; the fact is not undone.
    """
    table_reset(wh, STAR_TABLES)
    create_typed_tables(wh)
    create_fact_table(wh)
    return star_refresh(wh, log_lines, song_lines, paths, typed=True)


# ---------------------------------------------------------------- (spark, folder) runs


def _log_paths(spark: SparkSession, folder: str) -> list[str]:
    return paths_from_table(tables.json_paths(spark, folder), STAGING_EVENTS)


def _fact_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A fresh warehouse whose fact holds the folder's existing fact rows."""
    wh = Warehouse.fresh(spark, label)
    create_fact_table(wh, rows=tables.songplays_prior(spark, folder))
    return wh


def run_load_songplays_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log's plays (title lookup) into the existing fact; returns the fact."""
    wh = _fact_warehouse(spark, folder, "load_fact")
    fact_upsert(wh, star.songplays(tables.log_events(spark, folder), tables.song_catalog(spark, folder)))
    return read_fact(wh)


def run_fact_upsert_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the same batch twice; rows with a NULL key part grow, the others do not.

    The titles are looked up once: both loads read one stored batch.
    """
    wh = _fact_warehouse(spark, folder, "fact_rerun")
    dimension_replace(wh, "batch", star.songplays(tables.log_events(spark, folder), tables.song_catalog(spark, folder)))
    fact_upsert(wh, wh.read("batch"), stored=True)
    fact_upsert(wh, wh.read("batch"), stored=True)
    return read_fact(wh)


def _replace_dim(spark: SparkSession, folder: str, name: str) -> DataFrame:
    wh = Warehouse.fresh(spark, f"load_{name}")
    rows = dimension_rows(tables.staged_events(spark, folder), tables.staged_songs(spark, folder))[name]
    dimension_replace(wh, name, rows)
    return wh.read(name)


def run_load_users_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the users table with the latest attributes of each user."""
    return _replace_dim(spark, folder, "users")


def run_load_songs_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the songs table with the catalogue's distinct songs."""
    return _replace_dim(spark, folder, "songs")


def run_load_artists_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the artists table with the catalogue's distinct artists."""
    return _replace_dim(spark, folder, "artists")


def run_load_time_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the time table with every distinct event ts and its calendar parts."""
    return _replace_dim(spark, folder, "time")


def run_load_dimension_from_sql(spark: SparkSession, folder: str, text: str = listening.LOCATIONS_SQL) -> DataFrame:
    """Replace a table of listeners' locations by the rows of a query text over the staged events and songs."""
    wh = Warehouse.fresh(spark, "load_locations")
    wh.link("staging_events", tables.table_path(folder, "log_events"))
    wh.link("staging_songs", tables.table_path(folder, "song_catalog"))
    dimension_replace(wh, "locations", text)
    return wh.read("locations")


def run_songplays_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact with its dimensions' attributes as one flat table for dashboards."""
    wh = Warehouse.fresh(spark, "songplays_wide")
    rows = listening.songplays_wide(tables.log_events(spark, folder), tables.song_catalog(spark, folder))
    dimension_replace(wh, "songplays_wide", rows)
    return wh.read("songplays_wide")


def run_dimension_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load songs, then append the same rows again: every row twice, keys unchecked."""
    from playstar.sinks.loads import dimension_append

    wh = Warehouse.fresh(spark, "dim_append")
    rows = star.songs_dim(tables.song_catalog(spark, folder))
    dimension_replace(wh, "songs", rows)
    dimension_append(wh, "songs", rows)
    return wh.read("songs")


def run_typed_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four typed dimensions, rejecting any table with a rule violation; returns the report."""
    from playstar.sinks.loads import typed_table_load

    wh = Warehouse.fresh(spark, "typed_load")
    candidates = dimension_rows(tables.staged_events(spark, folder), tables.staged_songs(spark, folder))
    report = typed_table_load(wh, candidates)
    return spark.createDataFrame(
        report, "table_name string, column_name string, rule string, violations bigint, loaded boolean"
    )


def run_restage_events_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Fact batch after staging the same log and catalogue twice without clearing."""
    from playstar.schemas import STAGING_SONGS
    from playstar.sinks.loads import staging_append

    wh = Warehouse.fresh(spark, "restage_twice")
    for _ in range(2):
        staging_append(wh, "staging_events", tables.staged_events(spark, folder), STAGING_EVENTS)
        staging_append(wh, "staging_songs", tables.staged_songs(spark, folder), STAGING_SONGS)
    return star.songplays(wh.read("staging_events"), wh.read("staging_songs"))


def _window_lines(spark: SparkSession, folder: str, prefixes: Sequence[str]):
    lines = tables.landing_lines(spark, folder)
    return select_objects(lines, prefixes), select_objects(lines, [SONG_PREFIX])


def run_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One hourly-job run over the scheduled window onto the existing fact; returns the fact."""
    wh = _fact_warehouse(spark, folder, "star_refresh")
    log_lines, song_lines = _window_lines(spark, folder, DEFAULT_LOG_PREFIXES)
    star_refresh(wh, log_lines, song_lines, _log_paths(spark, folder))
    return read_fact(wh)


def run_hourly_backfill(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2019, 1, 12),
    end: datetime = datetime(2019, 1, 15),
) -> DataFrame:
    """Catch up every hour of the range onto the existing fact; returns the fact."""
    wh = _fact_warehouse(spark, folder, "backfill")
    lines = tables.landing_lines(spark, folder)
    hourly_backfill(wh, lines, select_objects(lines, [SONG_PREFIX]), _log_paths(spark, folder), start, end)
    return read_fact(wh)


def run_star_reset_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Drop everything, recreate typed dimensions and rebuild the star from empty; returns the fact."""
    wh = Warehouse.fresh(spark, "reset_rebuild")
    log_lines, song_lines = _window_lines(spark, folder, DEFAULT_LOG_PREFIXES)
    star_reset_rebuild(wh, log_lines, song_lines, _log_paths(spark, folder))
    return read_fact(wh)


# DuckDB statements of the load jobs' results over log_events, song_catalog and songplays_prior.
LOAD_SONGPLAYS_FACT_SQL = f"""
WITH b AS ({star.SONGPLAYS_SQL})
SELECT p.* FROM songplays_prior p
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.session_id = p.session_id AND b.start_time = p.start_time)
UNION ALL SELECT * FROM b
"""

FACT_UPSERT_RERUN_SQL = f"""
WITH b AS ({star.SONGPLAYS_SQL})
SELECT p.* FROM songplays_prior p
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.session_id = p.session_id AND b.start_time = p.start_time)
UNION ALL SELECT * FROM b
UNION ALL SELECT * FROM b WHERE session_id IS NULL OR start_time IS NULL
"""

DIMENSION_APPEND_SQL = f"{star.SONGS_DIM_SQL} UNION ALL {star.SONGS_DIM_SQL}"

RESTAGE_EVENTS_TWICE_SQL = """
WITH e AS (SELECT * FROM log_events UNION ALL SELECT * FROM log_events),
s AS (SELECT * FROM song_catalog UNION ALL SELECT * FROM song_catalog)
SELECT e.ts AS start_time, e.user_id, e.level, s.song_id, s.artist_id,
       e.session_id, e.location, e.user_agent
FROM e LEFT JOIN s ON s.title = e.song
WHERE e.page = 'NextSong'
"""


def _window_fact_sql(prefixes: Sequence[str], onto_prior: bool) -> str:
    """DuckDB statement of the fact after loading the staged window (onto the prior fact, or from empty)."""
    from playstar.jobs.staging import LOG_JSON_KEYS, STAGE_SONGS_SQL, staged_rows_sql

    events = staged_rows_sql(prefixes, STAGING_EVENTS, LOG_JSON_KEYS)
    batch = (
        f"SELECT e.ts AS start_time, e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, "
        f"e.user_agent FROM ({events}) e LEFT JOIN ({STAGE_SONGS_SQL}) s ON s.title = e.song "
        "WHERE e.page = 'NextSong'"
    )
    if not onto_prior:
        return batch
    return (
        f"WITH b AS ({batch}) SELECT p.* FROM songplays_prior p WHERE NOT EXISTS "
        "(SELECT 1 FROM b WHERE b.session_id = p.session_id AND b.start_time = p.start_time) "
        "UNION ALL SELECT * FROM b"
    )


STAR_REFRESH_SQL = _window_fact_sql(DEFAULT_LOG_PREFIXES, onto_prior=True)
HOURLY_BACKFILL_SQL = STAR_REFRESH_SQL
STAR_RESET_REBUILD_SQL = _window_fact_sql(DEFAULT_LOG_PREFIXES, onto_prior=False)
