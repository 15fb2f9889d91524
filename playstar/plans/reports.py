"""Reports over the log, the catalogue and the fact.

Pure DataFrame -> DataFrame functions.  Inputs: ``events`` has the activity-log
columns (``log_events``), ``songs`` the catalogue columns (``song_catalog``),
``fact`` the fact columns (``songplays``).

Every grouping is a hash aggregate with a map-side partial step, so a hot key
(a kiosk account, a hit title) is combined before the shuffle; distinct counts
go through Spark's two-level distinct aggregation; the only windows run over
bounded inputs (at most ``k`` rows, or the per-bucket rows of
``with_neighbor``).  Each ``*_SQL`` constant states the result in DuckDB SQL
over tables ``log_events``, ``song_catalog`` and ``songplays_prior``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.calendar import calendar_parts, epoch_ms_to_timestamp, utc_date, utc_hour_start
from playstar.operators.aggregates import max_per_key
from playstar.operators.filters import filter_plays, is_play
from playstar.operators.ranking import top_k_with_ties
from playstar.operators.sequences import with_neighbor
from playstar.plans.star import DUCK_TS, SONGPLAYS_SQL

HOUR_MS = 3_600_000

# DuckDB spelling of "UTC date of ts".
DUCK_DATE = f"CAST({DUCK_TS} AS DATE)"


def user_last_event_ts(events: DataFrame) -> DataFrame:
    """Latest non-NULL ts per user over all pages; NULL users form one group."""
    return max_per_key(events, ["user_id"], "ts", "last_ts")


USER_LAST_EVENT_TS_SQL = "SELECT user_id, max(ts) AS last_ts FROM log_events GROUP BY user_id"


def null_key_rows(songs: DataFrame) -> DataFrame:
    """Catalogue rows the song and artist dimensions drop for a NULL id, unchanged."""
    return songs.where(F.col("song_id").isNull() | F.col("artist_id").isNull())


NULL_KEY_ROWS_SQL = "SELECT * FROM song_catalog WHERE song_id IS NULL OR artist_id IS NULL"


def hourly_play_counts(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct listeners per UTC hour of the play."""
    return (
        fact.where(F.col("start_time").isNotNull())
        .groupBy(utc_hour_start("start_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


HOURLY_PLAY_COUNTS_SQL = f"""
SELECT date_trunc('hour', make_timestamp((start_time // 1000) * 1000000)) AS hour_start,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ({SONGPLAYS_SQL}) f WHERE start_time IS NOT NULL GROUP BY 1
"""


def _top(df: DataFrame, key: str, k: int) -> DataFrame:
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("plays"))
    return top_k_with_ties(counts, "plays", k).select(key, "plays", "rank")


def top_songs(fact: DataFrame, k: int = 10) -> DataFrame:
    """Song ids by fact rows, competition-ranked; every id ranked at most ``k`` (ties kept)."""
    return _top(fact, "song_id", k)


def top_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    """Artist ids by fact rows, competition-ranked; every id ranked at most ``k``."""
    return _top(fact, "artist_id", k)


def top_listeners(events: DataFrame, k: int = 10) -> DataFrame:
    """Users by play rows in the log, competition-ranked; every user ranked at most ``k``."""
    return _top(filter_plays(events), "user_id", k)


def _duck_top(source: str, key: str) -> str:
    return f"""
SELECT {key}, plays, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT {key}, count(*) AS plays, rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}) WHERE rnk <= 10
"""


TOP_SONGS_SQL = _duck_top(f"({SONGPLAYS_SQL}) f", "song_id")
TOP_ARTISTS_SQL = _duck_top(f"({SONGPLAYS_SQL}) f", "artist_id")
TOP_LISTENERS_SQL = _duck_top("(SELECT * FROM log_events WHERE page = 'NextSong') p", "user_id")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Events and exact distinct users per UTC day (rows with a ts)."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("active_users"))
    )


DAILY_ACTIVE_USERS_SQL = f"""
SELECT {DUCK_DATE} AS date, count(*) AS events, count(DISTINCT user_id) AS active_users
FROM log_events WHERE ts IS NOT NULL GROUP BY 1
"""

# Relative standard deviation of the HyperLogLog++ sketches behind the approximate counts.
APPROX_RSD = 0.01


def daily_active_users_approx(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Events (exact) and HyperLogLog++ distinct users per UTC day; mergeable, one sketch per day."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("user_id", rsd).alias("active_users_approx"),
        )
    )


def plays_by_level_weekday(fact: DataFrame) -> DataFrame:
    """Fact rows per UTC weekday (0 = Sunday) and level; NULL level is its own group."""
    weekday = calendar_parts(epoch_ms_to_timestamp("start_time"))["weekday"]
    return (
        fact.where(F.col("start_time").isNotNull())
        .groupBy(weekday.alias("weekday"), "level")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


PLAYS_BY_LEVEL_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(make_timestamp((start_time // 1000) * 1000000)) AS SMALLINT) AS weekday,
       level, count(*) AS plays
FROM ({SONGPLAYS_SQL}) f WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def session_summary(events: DataFrame) -> DataFrame:
    """One row per non-NULL session: user, events, plays, first/last ts and span."""
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_play("page")).cast("bigint").alias("plays"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("duration_ms", F.col("last_ts") - F.col("first_ts"))
    )


SESSION_SUMMARY_SQL = """
SELECT session_id, max(user_id) AS user_id, count(*) AS events,
       CAST(count_if(page = 'NextSong') AS BIGINT) AS plays, min(ts) AS first_ts, max(ts) AS last_ts,
       max(ts) - min(ts) AS duration_ms
FROM log_events WHERE session_id IS NOT NULL GROUP BY session_id
"""


def level_run_starts(events: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """First rows of each run of equal level per user, ordered by (ts, level).

    Columns: user_id, level, ts, prev_level (level of the previous run, NULL for
    a user's first run).  Repeated rows are removed first.  The previous row is
    found per hour bucket (:func:`with_neighbor`), so a heavy account is spread
    over many tasks instead of one.
    """
    d = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
        .select("user_id", "ts", "level")
        .distinct()
    )
    bucket = F.call_function("div", F.col("ts"), F.lit(bucket_ms))
    p = with_neighbor(d, ["user_id"], ["ts", "level"], ["level"], bucket, "previous")
    return p.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))


def user_level_history(events: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Level validity intervals per user: [valid_from, valid_to), valid_to NULL for the last run."""
    starts = level_run_starts(events, bucket_ms)
    bucket = F.call_function("div", F.col("ts"), F.lit(bucket_ms))
    n = with_neighbor(starts, ["user_id"], ["ts", "level"], ["ts"], bucket, "next")
    return n.select(
        "user_id", "level", F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to")
    )


_DUCK_RUNS = """
WITH d AS (SELECT DISTINCT user_id, ts, level FROM log_events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
p AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev_level FROM d),
s AS (SELECT user_id, level, ts, prev_level FROM p WHERE prev_level IS NULL OR prev_level <> level)
"""

USER_LEVEL_HISTORY_SQL = (
    _DUCK_RUNS
    + """
SELECT user_id, level, ts AS valid_from,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, level) AS valid_to
FROM s
"""
)


def level_transitions(events: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Per UTC date of a level change: upgrades (free to paid), downgrades (paid to free), other."""
    t = level_run_starts(events, bucket_ms).where(F.col("prev_level").isNotNull())
    up = (F.col("prev_level") == "free") & (F.col("level") == "paid")
    down = (F.col("prev_level") == "paid") & (F.col("level") == "free")
    return t.groupBy(utc_date("ts").alias("date")).agg(
        F.count_if(up).cast("bigint").alias("upgrades"),
        F.count_if(down).cast("bigint").alias("downgrades"),
        F.count_if(~up & ~down).cast("bigint").alias("other"),
    )


LEVEL_TRANSITIONS_SQL = (
    _DUCK_RUNS
    + f"""
SELECT {DUCK_DATE} AS date,
       CAST(count_if(prev_level = 'free' AND level = 'paid') AS BIGINT) AS upgrades,
       CAST(count_if(prev_level = 'paid' AND level = 'free') AS BIGINT) AS downgrades,
       CAST(count_if(NOT ((prev_level = 'free' AND level = 'paid') OR (prev_level = 'paid' AND level = 'free'))) AS BIGINT) AS other
FROM s WHERE prev_level IS NOT NULL GROUP BY 1
"""
)


def _titles(songs: DataFrame) -> DataFrame:
    return songs.where(F.col("title").isNotNull()).select("title").distinct()


def song_match_rate(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC date: plays, plays whose title is in the catalogue, and their share.

    The catalogue is reduced to distinct titles first, so a play counts once
    however many catalogue rows share its title.  Plays are counted per date and
    song before the join.
    """
    plays = filter_plays(events).where(F.col("ts").isNotNull())
    counts = plays.groupBy(utc_date("ts").alias("date"), "song").agg(F.count(F.lit(1)).alias("_n"))
    titles = _titles(songs).withColumn("_hit", F.lit(True))
    j = counts.join(titles, counts["song"] == titles["title"], "left")
    return (
        j.groupBy("date")
        .agg(F.sum("_n").alias("plays"), F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).alias("matched"))
        .withColumn("match_rate", F.col("matched").cast("double") / F.col("plays"))
    )


SONG_MATCH_RATE_SQL = f"""
SELECT {DUCK_DATE} AS date, count(*) AS plays,
       CAST(count_if(EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song)) AS BIGINT) AS matched,
       CAST(count_if(EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song)) AS DOUBLE) / count(*) AS match_rate
FROM log_events e WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""


def _loose(c: str):
    """Title text without white space at both ends, lower-cased (Unicode)."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def unmatched_song_titles(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Play titles with no exact catalogue match: play rows, and whether a loose match exists."""
    # counted before the join, so a hit title or all NULL songs are one row there
    counts = filter_plays(events).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))
    per_title = counts.join(_titles(songs), counts["song"] == F.col("title"), "left_anti")
    loose = songs.where(F.col("title").isNotNull()).select(_loose("title").alias("_loose")).distinct()
    loose = loose.withColumn("_near", F.lit(True))
    j = per_title.join(loose, _loose("song") == F.col("_loose"), "left")
    return j.select("song", "plays", F.coalesce(F.col("_near"), F.lit(False)).alias("near_match"))


UNMATCHED_SONG_TITLES_SQL = r"""
SELECT p.song, count(*) AS plays,
       coalesce(bool_or(EXISTS (SELECT 1 FROM song_catalog s
           WHERE lower(regexp_replace(s.title, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(p.song, '^\s+|\s+$', '', 'g')))), false) AS near_match
FROM log_events p
WHERE p.page = 'NextSong' AND NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song)
GROUP BY p.song
"""


def title_collisions(songs: DataFrame) -> DataFrame:
    """Titles carried by more than one distinct song id, with all their catalogue rows counted."""
    return (
        songs.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.countDistinct("song_id").alias("song_ids"), F.count(F.lit(1)).alias("catalogue_rows"))
        .where(F.col("song_ids") > 1)
    )


TITLE_COLLISIONS_SQL = """
SELECT title, count(DISTINCT song_id) AS song_ids, count(*) AS catalogue_rows
FROM song_catalog WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT song_id) > 1
"""


def duplicate_event_report(events: DataFrame, key: str = "src_key") -> DataFrame:
    """Per log file: rows, exact copies within the file, and distinct rows replayed from earlier files.

    A record is replayed when the same content (all columns but the file key,
    NULLs equal) occurs in a file whose key sorts lower.  The log is shuffled
    once: grouping on all columns gives each distinct row with its copy count
    (combined map-side, so a row copied very many times never lands whole in
    one task).  From those rows, per-file totals are a small grouping, and each
    content's first file is a grouped ``min`` over the de-duplicated rows; a
    file's replayed rows are its distinct rows minus the contents it holds first.
    """
    content = [c for c in events.columns if c != key]
    rows_with_copies = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = rows_with_copies.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("_distinct")
    )
    # reading the copies here too makes both branches the same aggregate, whose shuffle Spark reuses
    firsts = (
        rows_with_copies.groupBy(*content)
        .agg(F.min(key).alias(key), F.sum("_copies").alias("_copies"))
        .where("_copies > 0")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return per_file.join(firsts, key, "left").select(
        key,
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("extra_copies"),
        (F.col("_distinct") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("replayed"),
    )


DUPLICATE_EVENT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM log_events),
m AS (SELECT src_key, min(src_key) OVER (PARTITION BY ts, user_id, first_name, last_name, gender,
        level, page, song, artist, length, session_id, item_in_session, location, user_agent,
        auth, method, status, registration) AS first_key FROM d),
r AS (SELECT src_key, count(*) AS rows FROM log_events GROUP BY src_key),
x AS (SELECT src_key, count(*) AS n, CAST(count_if(src_key > first_key) AS BIGINT) AS replayed FROM m GROUP BY src_key)
SELECT r.src_key, r.rows, r.rows - x.n AS extra_copies, x.replayed FROM r JOIN x USING (src_key)
"""

# Object keys of hourly log files: log_data/YYYY/MM/DD/HH/<name>.
_HOURLY_KEY = r"^log_data/(\d{4})/(\d{2})/(\d{2})/(\d{2})/"


def file_hour(key_col: str = "src_key"):
    """The UTC hour named in an hourly log file key, as a zone-free timestamp (NULL if none)."""
    parts = [F.regexp_extract(F.col(key_col), _HOURLY_KEY, i) for i in range(1, 5)]
    ok = F.col(key_col).rlike(_HOURLY_KEY)
    return F.when(
        ok,
        F.make_timestamp_ntz(
            parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"), parts[3].cast("int"), F.lit(0), F.lit(0)
        ),
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per hourly file: rows, late rows (ts before the file hour), future rows, NULL ts and worst delay."""
    fh = file_hour("src_key")
    start_ms = (F.unix_date(F.to_date("_file_hour")).cast("bigint") * 24 + F.hour("_file_hour")) * HOUR_MS
    x = events.select("ts", fh.alias("_file_hour")).withColumn("_f", start_ms)
    late = F.col("ts") < F.col("_f")
    return x.groupBy(F.col("_file_hour").alias("file_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.count_if(F.col("ts") >= F.col("_f") + F.lit(HOUR_MS)).cast("bigint").alias("future_rows"),
        F.count_if(F.col("ts").isNull()).cast("bigint").alias("null_ts_rows"),
        F.max(F.when(late, F.col("_f") - F.col("ts"))).alias("max_delay_ms"),
    )


LATE_ARRIVAL_REPORT_SQL = r"""
WITH x AS (
  SELECT ts, make_timestamp(CAST(regexp_extract(src_key, '^log_data/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) AS BIGINT),
                            CAST(regexp_extract(src_key, '^log_data/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) AS BIGINT),
                            CAST(regexp_extract(src_key, '^log_data/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) AS BIGINT),
                            CAST(regexp_extract(src_key, '^log_data/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) AS BIGINT),
                            0, 0) AS file_hour
  FROM log_events),
y AS (SELECT ts, file_hour, epoch_ms(file_hour) AS f FROM x)
SELECT file_hour, count(*) AS rows, CAST(count_if(ts < f) AS BIGINT) AS late_rows,
       CAST(count_if(ts >= f + 3600000) AS BIGINT) AS future_rows, CAST(count_if(ts IS NULL) AS BIGINT) AS null_ts_rows,
       max(CASE WHEN ts < f THEN f - ts END) AS max_delay_ms
FROM y GROUP BY file_hour
"""


def user_play_stats(events: DataFrame) -> DataFrame:
    """Per user with a play: plays, distinct songs, sessions, first and last play ts."""
    return (
        filter_plays(events)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("song").alias("distinct_songs"),
            F.countDistinct("session_id").alias("sessions"),
            F.min("ts").alias("first_play_ts"),
            F.max("ts").alias("last_play_ts"),
        )
    )


USER_PLAY_STATS_SQL = """
SELECT user_id, count(*) AS plays, count(DISTINCT song) AS distinct_songs,
       count(DISTINCT session_id) AS sessions, min(ts) AS first_play_ts, max(ts) AS last_play_ts
FROM log_events WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY user_id
"""


def artist_attribute_conflicts(songs: DataFrame) -> DataFrame:
    """Artist ids with more than one distinct attribute tuple (NULLs equal), and their distinct names."""
    attrs = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select("artist_id", *attrs)
        .distinct()
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.countDistinct("artist_name").alias("names"))
        .where(F.col("variants") > 1)
    )


ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
SELECT artist_id, count(*) AS variants, count(DISTINCT artist_name) AS names
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_catalog WHERE artist_id IS NOT NULL)
GROUP BY artist_id HAVING count(*) > 1
"""


def song_attribute_conflicts(songs: DataFrame) -> DataFrame:
    """Song ids with more than one distinct (title, artist_id, year, duration) tuple."""
    return (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


SONG_ATTRIBUTE_CONFLICTS_SQL = """
SELECT song_id, count(*) AS variants
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL)
GROUP BY song_id HAVING count(*) > 1
"""


# Size (log2 of its registers) of the sketches for many small groups: about 1.2 % standard error.
SKETCH_LOG_SIZE = 13


def _listeners(log_size: int):
    """Distinct users by a sketch that lists a small group's users and takes its full size only for large ones."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size))


def listeners_per_song_approx(fact: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Per song id: exact fact rows and approximate distinct listeners."""
    return (
        fact.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("plays"), _listeners(log_size).alias("listeners_approx"))
    )


# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def play_length_quantiles_approx(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per level: plays with a length, and approximate median and 95th percentile length.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    groups (a handful of levels, each huge) are combined map-side.
    """
    q = F.percentile_approx("length", [0.5, 0.95], accuracy)
    return (
        filter_plays(events)
        .where(F.col("length").isNotNull())
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("level", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def page_counts_per_day(events: DataFrame) -> DataFrame:
    """Events and distinct users per (UTC date, page text as given)."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("date"), "page")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
    )


PAGE_COUNTS_PER_DAY_SQL = f"""
SELECT {DUCK_DATE} AS date, page, count(*) AS events, count(DISTINCT user_id) AS users
FROM log_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def prior_fact_orphans(fact: DataFrame, songs_dim: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL song id or artist id has no row in the songs or artists dimension."""
    song_ids = songs_dim.select(F.col("song_id").alias("_sid")).distinct().withColumn("_s", F.lit(True))
    artist_ids = artists_dim.select(F.col("artist_id").alias("_aid")).distinct().withColumn("_a", F.lit(True))
    j = fact.join(song_ids, fact["song_id"] == song_ids["_sid"], "left").join(
        artist_ids, F.col("artist_id") == artist_ids["_aid"], "left"
    )
    orphan = (F.col("song_id").isNotNull() & F.col("_s").isNull()) | (
        F.col("artist_id").isNotNull() & F.col("_a").isNull()
    )
    return j.where(orphan).select(*fact.columns)


PRIOR_FACT_ORPHANS_SQL = """
SELECT p.* FROM songplays_prior p
WHERE (p.song_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM song_catalog s WHERE s.song_id IS NOT NULL AND s.song_id = p.song_id))
   OR (p.artist_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM song_catalog s WHERE s.artist_id IS NOT NULL AND s.artist_id = p.artist_id))
"""


def fact_key_collisions(fact: DataFrame) -> DataFrame:
    """(session_id, start_time) keys held by more than one fact row, with distinct songs and levels."""
    return (
        fact.where(F.col("session_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("session_id", "start_time")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("song_id").alias("song_ids"),
            F.countDistinct("level").alias("levels"),
        )
        .where(F.col("rows") > 1)
    )


FACT_KEY_COLLISIONS_SQL = f"""
SELECT session_id, start_time, count(*) AS rows, count(DISTINCT song_id) AS song_ids,
       count(DISTINCT level) AS levels
FROM ({SONGPLAYS_SQL}) f WHERE session_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY session_id, start_time HAVING count(*) > 1
"""

FACT_KEYS = ("session_id", "start_time")


def fact_daily_reconciliation(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Per UTC play date: target rows, batch rows, target rows the upsert replaces, rows after.

    One left join flags the target rows whose key the batch holds; the result
    rows are the unflagged target rows plus the batch.  The per-date tallies
    are summed by a grouping (NULL start_time is one NULL date), not joined.
    """
    keys = list(FACT_KEYS)
    hits = batch.select(*keys).dropna().distinct().withColumn("_hit", F.lit(True))
    flagged = target.select(*keys).join(hits, keys, "left")
    zero = F.lit(0).cast("bigint")
    t = flagged.select(
        utc_date("start_time").alias("date"),
        F.lit(1).cast("bigint").alias("before_rows"),
        zero.alias("batch_rows"),
        F.when(F.col("_hit"), 1).otherwise(0).cast("bigint").alias("replaced_rows"),
        F.when(F.col("_hit"), 0).otherwise(1).cast("bigint").alias("after_rows"),
    )
    b = batch.select(
        utc_date("start_time").alias("date"),
        zero.alias("before_rows"),
        F.lit(1).cast("bigint").alias("batch_rows"),
        zero.alias("replaced_rows"),
        F.lit(1).cast("bigint").alias("after_rows"),
    )
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("before_rows", "batch_rows", "replaced_rows", "after_rows")]
    return t.unionByName(b).groupBy("date").agg(*sums)


FACT_DAILY_RECONCILIATION_SQL = f"""
WITH b AS ({SONGPLAYS_SQL}),
k AS (SELECT DISTINCT session_id, start_time FROM b WHERE session_id IS NOT NULL AND start_time IS NOT NULL),
t AS (SELECT p.start_time, (k.session_id IS NOT NULL) AS hit FROM songplays_prior p
      LEFT JOIN k ON p.session_id = k.session_id AND p.start_time = k.start_time),
u AS (SELECT start_time, 1 AS before_rows, 0 AS batch_rows, CASE WHEN hit THEN 1 ELSE 0 END AS replaced_rows,
             CASE WHEN hit THEN 0 ELSE 1 END AS after_rows FROM t
      UNION ALL SELECT start_time, 0, 1, 0, 1 FROM b)
SELECT CAST(make_timestamp((start_time // 1000) * 1000000) AS DATE) AS date,
       CAST(sum(before_rows) AS BIGINT) AS before_rows, CAST(sum(batch_rows) AS BIGINT) AS batch_rows,
       CAST(sum(replaced_rows) AS BIGINT) AS replaced_rows, CAST(sum(after_rows) AS BIGINT) AS after_rows
FROM u GROUP BY 1
"""


def weekly_retention(events: DataFrame) -> DataFrame:
    """Cohort retention: users by the UTC week (Monday start) of their first event, active N weeks later.

    One row per (cohort_week, weeks_since) with active users; cohort_size is
    the cohort's user count (its week-0 row).  Each step is a distinct or a
    grouping on (user, week), so a heavy account adds one row per active week,
    not one per event.
    """
    week = F.date_trunc("week", epoch_ms_to_timestamp("ts")).cast("date")
    activity = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", week.alias("week"))
        .distinct()
    )
    first = activity.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    joined = activity.join(first, "user_id").withColumn(
        "weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    per_cell = joined.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = per_cell.where(F.col("weeks_since") == 0).select(
        "cohort_week", F.col("active_users").alias("cohort_size")
    )
    return per_cell.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "active_users", "cohort_size")


WEEKLY_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {DUCK_TS}) AS DATE) AS week
           FROM log_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
c AS (SELECT f.cohort_week, CAST(datediff('day', f.cohort_week, a.week) / 7 AS INTEGER) AS weeks_since,
             count(*) AS active_users
      FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT c.cohort_week, c.weeks_since, c.active_users, s.active_users AS cohort_size
FROM c JOIN c AS s ON s.cohort_week = c.cohort_week AND s.weeks_since = 0
"""


def artist_daily_listeners_approx(fact: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Per UTC play date and artist id: exact fact rows and approximate distinct listeners."""
    return (
        fact.where(F.col("artist_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy(utc_date("start_time").alias("date"), "artist_id")
        .agg(F.count(F.lit(1)).alias("plays"), _listeners(log_size).alias("listeners_approx"))
    )


DAY_MS = 24 * HOUR_MS

# Labels of the gap between a user's consecutive sessions, in order of length.
SESSION_GAP_BUCKETS = ("first", "overlap", "<1h", "1h-1d", "1d-7d", ">=7d")


def user_session_gaps(events: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """How long users stay away between sessions: sessions and users per gap bucket.

    Sessions are those of :func:`session_summary` with a user and a first ts.
    Per user, in order of first ts (then session id), the gap is the session's
    first ts minus the previous session's last ts; a user's first session is
    'first', a negative gap 'overlap'.  The previous session is found per day
    bucket (:func:`with_neighbor`), so a heavy account is not one task.
    """
    sessions = session_summary(events).where(F.col("user_id").isNotNull() & F.col("first_ts").isNotNull())
    bucket = F.call_function("div", F.col("first_ts"), F.lit(bucket_ms))
    p = with_neighbor(
        sessions.select("user_id", "session_id", "first_ts", "last_ts"),
        ["user_id"],
        ["first_ts", "session_id"],
        ["last_ts"],
        bucket,
        "previous",
    )
    gap = F.col("first_ts") - F.col("prev_last_ts")
    label = (
        F.when(F.col("prev_last_ts").isNull(), "first")
        .when(gap < 0, "overlap")
        .when(gap < HOUR_MS, "<1h")
        .when(gap < DAY_MS, "1h-1d")
        .when(gap < 7 * DAY_MS, "1d-7d")
        .otherwise(">=7d")
    )
    return p.groupBy(label.alias("gap_bucket")).agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users")
    )


USER_SESSION_GAPS_SQL = f"""
WITH s AS ({SESSION_SUMMARY_SQL}),
t AS (SELECT user_id, first_ts,
             first_ts - lag(last_ts) OVER (PARTITION BY user_id ORDER BY first_ts, session_id) AS gap,
             lag(last_ts) OVER (PARTITION BY user_id ORDER BY first_ts, session_id) AS prev_last
      FROM s WHERE user_id IS NOT NULL AND first_ts IS NOT NULL)
SELECT CASE WHEN prev_last IS NULL THEN 'first' WHEN gap < 0 THEN 'overlap' WHEN gap < 3600000 THEN '<1h'
            WHEN gap < 86400000 THEN '1h-1d' WHEN gap < 604800000 THEN '1d-7d' ELSE '>=7d' END AS gap_bucket,
       count(*) AS sessions, count(DISTINCT user_id) AS users
FROM t GROUP BY 1
"""


def catalogue_duplicate_objects(songs: DataFrame, key: str = "src_key") -> DataFrame:
    """Song contents uploaded under more than one object key, the source of repeated catalogue rows.

    Content is every column but the object key, NULLs equal.  One row per such
    content: its song id, title and artist id, the number of distinct object
    keys holding it, its catalogue rows, and the first key (byte order).  One
    grouping with map-side combining; a content copied into very many objects
    is never gathered in one task.
    """
    content = [c for c in songs.columns if c != key]
    return (
        songs.groupBy(*content)
        .agg(
            F.countDistinct(key).alias("objects"),
            F.count(F.lit(1)).alias("rows"),
            F.min(key).alias("first_key"),
        )
        .where(F.col("objects") > 1)
        .select("song_id", "title", "artist_id", "objects", "rows", "first_key")
    )


CATALOGUE_DUPLICATE_OBJECTS_SQL = """
SELECT song_id, title, artist_id, count(DISTINCT src_key) AS objects, count(*) AS rows, min(src_key) AS first_key
FROM song_catalog
GROUP BY num_songs, song_id, title, artist_id, year, duration, artist_name, artist_location,
         artist_latitude, artist_longitude
HAVING count(DISTINCT src_key) > 1
"""


def level_share_per_day(fact: DataFrame) -> DataFrame:
    """Per UTC play date: fact rows, rows by paid and by free users, and the paid share.

    Levels compare exactly ('paid', 'free'); other or NULL levels count only in
    ``plays``.  One grouping with map-side combining.
    """
    return (
        fact.where(F.col("start_time").isNotNull())
        .groupBy(utc_date("start_time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("level") == "paid").cast("bigint").alias("paid_plays"),
            F.count_if(F.col("level") == "free").cast("bigint").alias("free_plays"),
        )
        .withColumn("paid_share", F.col("paid_plays").cast("double") / F.col("plays"))
    )


LEVEL_SHARE_PER_DAY_SQL = f"""
SELECT CAST(make_timestamp((start_time // 1000) * 1000000) AS DATE) AS date, count(*) AS plays,
       CAST(count_if(level = 'paid') AS BIGINT) AS paid_plays,
       CAST(count_if(level = 'free') AS BIGINT) AS free_plays,
       CAST(count_if(level = 'paid') AS DOUBLE) / count(*) AS paid_share
FROM ({SONGPLAYS_SQL}) f WHERE start_time IS NOT NULL GROUP BY 1
"""
