"""How songs are listened to: skipped plays, how fast uploads are found, and a flat extract of the fact.

Each ``*_SQL`` constant states the result in DuckDB SQL over the tables' names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.functions.calendar import calendar_parts, epoch_ms_to_timestamp, utc_date
from playstar.llm.tables import written
from playstar.operators.filters import filter_plays
from playstar.operators.sequences import with_neighbor
from playstar.plans import star
from playstar.plans.reports import DUCK_DATE, HOUR_MS

#: A play is skipped when the session's next one starts within so many milliseconds.
SKIP_MS = 30_000


def play_skip_rate(plays: DataFrame, skip_ms: int = SKIP_MS) -> DataFrame:
    """Per UTC date and level: plays, those skipped, and their share.

    Plays of one session at the same ts don't skip each other, so a record sent twice
    is no skip.  Plays are counted per session and ts first, and the next ts is found per
    hour (:func:`with_neighbor`), so a session that never ends is spread over many tasks.
    """
    plays = filter_plays(plays).where(F.col("ts").isNotNull() & F.col("session_id").isNotNull())
    counts = plays.groupBy("session_id", "ts", "level").agg(F.count("*").alias("n"))
    moments = counts.groupBy("session_id", "ts").agg(F.collect_list(F.struct("level", "n")).alias("levels"))
    hour = F.call_function("div", F.col("ts"), F.lit(HOUR_MS))
    followed = with_neighbor(moments, ["session_id"], ["ts"], ["ts"], hour, "next")
    skipped = F.coalesce(F.col("next_ts") - F.col("ts") <= skip_ms, F.lit(False))
    rows = followed.select(utc_date("ts").alias("date"), skipped.alias("skipped"), F.inline("levels"))
    return (
        rows.groupBy("date", "level")
        .agg(F.sum("n").alias("plays"), F.sum(F.when(F.col("skipped"), F.col("n")).otherwise(0)).alias("skipped"))
        .withColumn("skip_rate", F.col("skipped").cast("double") / F.col("plays"))
    )


PLAY_SKIP_RATE_SQL = f"""
WITH p AS (SELECT * FROM player_log WHERE page = 'NextSong' AND ts IS NOT NULL AND session_id IS NOT NULL),
moments AS (SELECT session_id, ts, coalesce(lead(ts) OVER (PARTITION BY session_id ORDER BY ts) - ts <= {SKIP_MS}, false) AS skipped
            FROM (SELECT DISTINCT session_id, ts FROM p))
SELECT {DUCK_DATE} AS date, level, count(*) AS plays, CAST(count_if(skipped) AS BIGINT) AS skipped,
       CAST(count_if(skipped) AS DOUBLE) / count(*) AS skip_rate
FROM p JOIN moments USING (session_id, ts) GROUP BY 1, 2
"""


def song_first_play_latency(songs: DataFrame, arrivals: DataFrame, events: DataFrame) -> DataFrame:
    """Per song id: first arrival of any of its catalogue objects, first play from then on, and the time between.

    A play belongs to every song of its title, as in the fact.  Songs without a notice have no
    arrival; earlier plays don't count.
    """
    songs = songs.where(F.col("song_id").isNotNull())
    arrived = arrivals.groupBy(F.col("object_key").alias("src_key")).agg(F.min("arrived_at").alias("arrived_at"))
    first = songs.select("song_id", "src_key").distinct().join(arrived, "src_key", "left")
    first = first.groupBy("song_id").agg(F.min("arrived_at").alias("first_arrival"))
    titles = songs.select("song_id", "title").distinct().join(first.dropna(), "song_id")
    plays = filter_plays(events).select("song", "ts").distinct()
    heard = plays.join(titles, (plays["song"] == titles["title"]) & (plays["ts"] >= titles["first_arrival"]))
    heard = heard.groupBy("song_id").agg(F.min("ts").alias("first_play"))
    return first.join(heard, "song_id", "left").withColumn("latency_ms", F.col("first_play") - F.col("first_arrival"))


SONG_FIRST_PLAY_LATENCY_SQL = f"""
WITH a AS (SELECT song_id, min(arrived_at) AS first_arrival
           FROM song_catalog LEFT JOIN catalog_arrivals ON src_key = object_key
           WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT a.song_id, first_arrival, min(start_time) AS first_play, min(start_time) - first_arrival AS latency_ms
FROM a LEFT JOIN ({star.SONGPLAYS_SQL}) f ON f.song_id = a.song_id AND start_time >= first_arrival
GROUP BY a.song_id, first_arrival
"""


def _one_row_per(key: str, dim: DataFrame, **attributes: str) -> DataFrame:
    """The greatest value of each attribute (output name = column) per non-NULL key, so that a join multiplies nothing."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.max(c).alias(name) for name, c in attributes.items()])


def songplays_wide(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every fact row with the attributes of its user, song, artist and time; what is not in a dimension is NULL.

    Where a dimension holds several rows of an id, each attribute is the greatest among them.  Plays get their user's
    attributes, and catalogue rows those of their song and artist, before they meet: shared titles multiply the plays then.
    """
    users = _one_row_per("user_id", star.users_latest(events), first_name="first_name", last_name="last_name", gender="gender")
    plays = filter_plays(events).drop("first_name", "last_name", "gender").join(users, "user_id", "left")
    by_song = _one_row_per("song_id", star.songs_dim(songs), song_title="title", year="year", duration="duration")
    by_artist = _one_row_per("artist_id", star.artists_dim(songs), artist_name="name")
    catalogue = songs.select("title", "song_id", "artist_id").join(by_song, "song_id", "left").join(by_artist, "artist_id", "left")
    time = calendar_parts(epoch_ms_to_timestamp("start_time"))
    fact = star.songplays(plays, catalogue, ("first_name", "last_name", "gender"), ("song_title", "year", "duration", "artist_name"))
    return fact.withColumnRenamed("song_title", "title").select("*", time["hour"].alias("hour"), time["weekday"].alias("weekday"))


SONGPLAYS_WIDE_SQL = f"""
WITH newest AS (SELECT * FROM log_events WHERE user_id IS NOT NULL QUALIFY ts = max(ts) OVER (PARTITION BY user_id)),
u AS (SELECT user_id, max(first_name) AS first_name, max(last_name) AS last_name, max(gender) AS gender FROM newest GROUP BY 1),
s AS (SELECT song_id, max(title) AS title, max(year) AS year, max(duration) AS duration FROM song_catalog GROUP BY 1),
a AS (SELECT artist_id, max(artist_name) AS artist_name FROM song_catalog GROUP BY 1),
t AS ({star.TIME_DIM_SQL})
SELECT f.*, first_name, last_name, gender, title, s.year, duration, artist_name, hour, weekday
FROM ({star.SONGPLAYS_SQL}) f LEFT JOIN u USING (user_id) LEFT JOIN s USING (song_id)
LEFT JOIN a USING (artist_id) LEFT JOIN t USING (start_time)
"""

#: Where listeners are, as a query text over the staged events.
LOCATIONS_SQL = """
SELECT location, COUNT(DISTINCT user_id) AS users, MAX(ts) AS last_ts
FROM staging_events WHERE location IS NOT NULL GROUP BY location
"""


#: Songs of one session that a row holds at most, about.
SONGS_AT_ONCE = 1000


def songs_heard_together(events: DataFrame, most: int = 10) -> DataFrame:
    """For each song the songs that share the most sessions with it, two at least; ties share a rank and stay.

    A song counts once a session, and songs of a single session pair with none.  Songs are numbered from the rarest to
    the most played, and each one counts the songs of its sessions with higher numbers.  So pairs move as lists of
    numbers, and a song of very many sessions has few songs to count.  The songs of a very long session are dealt into
    blocks, so no session is one row.
    """
    plays = filter_plays(events).where("song IS NOT NULL AND session_id IS NOT NULL").select("session_id", "song").distinct()
    shared = plays.groupBy("song").count().where("count > 1").orderBy("count", "song")
    numbered = written(shared.select("song", F.monotonically_increasing_id().alias("id")), "songs")
    heard = written(plays.join(numbered, "song").select("session_id", "id"), "heard")
    blocks = heard.groupBy("session_id").agg(F.ceil(F.count("*") / SONGS_AT_ONCE).cast("int").alias("blocks"))
    dealt = heard.join(blocks, "session_id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    lists = dealt.groupBy("session_id", "block").agg(F.sort_array(F.collect_list("id")).alias("songs"))
    every = dealt.select("session_id", F.col("id").alias("a"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    met = every.join(lists, ["session_id", "block"]).select("a", F.filter("songs", lambda b: b > F.col("a")).alias("others"))
    # all lists of a song are in one place before they are opened, so pairs are counted where they are
    pairs = met.where(F.size("others") > 0).repartition("a").select("a", F.explode("others").alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("sessions")).where("sessions > 1")
    both = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")), F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))
    ways = pairs.select(both.alias("way"), "sessions").select("way.*", "sessions")
    ranked = ways.withColumn("rank", F.rank().over(Window.partitionBy("id").orderBy(F.desc("sessions")))).where(F.col("rank") <= most)
    others = numbered.select(F.col("id").alias("other"), F.col("song").alias("other_song"))
    return ranked.join(numbered, "id").join(others, "other").select("song", "other_song", "sessions", "rank")


SONGS_HEARD_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT session_id, song FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL AND session_id IS NOT NULL),
pairs AS (SELECT x.song, y.song AS other_song, count(*) AS sessions FROM p x JOIN p y ON x.session_id = y.session_id AND x.song <> y.song
  GROUP BY ALL HAVING count(*) > 1)
SELECT song, other_song, sessions, CAST(rank() OVER (PARTITION BY song ORDER BY sessions DESC) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10
"""


#: Steps of the upgrade funnel count if they follow within so many milliseconds.
FUNNEL_MS = 7 * 86_400_000


def upgrade_funnel(events: DataFrame, within_ms: int = FUNNEL_MS) -> DataFrame:
    """Per UTC date of a user's first look at the upgrade page: users who looked, who then submitted it, and who then listened as paying users."""
    rows = events.where("user_id IS NOT NULL AND ts IS NOT NULL")

    def first_after(found: DataFrame, earlier: DataFrame, since: str, name: str) -> DataFrame:
        later = found.select("user_id", "ts").join(earlier, "user_id").where(F.col("ts") >= F.col(since))
        return later.groupBy("user_id").agg(F.min("ts").alias(name))

    viewed = rows.where("page = 'Upgrade'").groupBy("user_id").agg(F.min("ts").alias("viewed"))
    submitted = first_after(rows.where("page = 'Submit Upgrade'"), viewed, "viewed", "submitted")
    listened = first_after(filter_plays(rows).where("level = 'paid'"), submitted, "submitted", "listened")
    steps = viewed.join(submitted, "user_id", "left").join(listened, "user_id", "left")
    in_time = lambda c: F.coalesce(F.col(c) - F.col("viewed") <= within_ms, F.lit(False))
    return steps.groupBy(utc_date("viewed").alias("date")).agg(
        F.count("*").alias("viewers"), F.count_if(in_time("submitted")).alias("submitters"), F.count_if(in_time("listened")).alias("listeners")
    )


UPGRADE_FUNNEL_SQL = f"""
WITH e AS (SELECT * FROM log_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, min(ts) AS ts FROM e WHERE page = 'Upgrade' GROUP BY 1),
s AS (SELECT user_id, min(e.ts) AS submitted FROM e JOIN v USING (user_id) WHERE page = 'Submit Upgrade' AND e.ts >= v.ts GROUP BY 1),
l AS (SELECT user_id, min(ts) AS listened FROM e JOIN s USING (user_id) WHERE page = 'NextSong' AND level = 'paid' AND ts >= submitted GROUP BY 1)
SELECT {DUCK_DATE} AS date, count(*) AS viewers, count(*) FILTER (WHERE submitted - ts <= {FUNNEL_MS}) AS submitters,
       count(*) FILTER (WHERE listened - ts <= {FUNNEL_MS}) AS listeners
FROM v LEFT JOIN s USING (user_id) LEFT JOIN l USING (user_id) GROUP BY 1
"""
