"""Table schemas of the star and its staging area.

Every load applies one of these explicitly; nothing is inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STAGING_EVENTS = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

STAGING_SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.ShortType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
    ]
)

SONGPLAYS = T.StructType(
    [
        T.StructField("start_time", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

SONGPLAYS_STRICT = T.StructType(
    [
        T.StructField("songplay_id", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        *SONGPLAYS.fields[1:],
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)

SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.ShortType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

TIME = T.StructType(
    [
        T.StructField("start_time", T.LongType()),
        *[T.StructField(p, T.ShortType()) for p in ("hour", "day", "week", "month", "year", "weekday")],
    ]
)

# Raw activity log as the client writes it, before staging (one row per record).
LOG_EVENTS = T.StructType(
    [
        T.StructField("src_key", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("item_in_session", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("registration", T.LongType()),
    ]
)

SONG_CATALOG = T.StructType(
    [
        T.StructField("src_key", T.StringType()),
        T.StructField("num_songs", T.IntegerType()),
        *STAGING_SONGS.fields,
    ]
)

# Raw JSON lines as they land: one row per line of an object.
LANDING_LINES = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CATALOG_ARRIVALS = T.StructType([T.StructField("object_key", T.StringType()), T.StructField("arrived_at", T.LongType())])

PLAYER_LOG = T.StructType(
    [
        T.StructField("src_key", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("page", T.StringType()),
    ]
)

QUALITY_CHECKS = T.StructType(
    [
        T.StructField("check_no", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("check_sql", T.StringType()),
        T.StructField("expected_result", T.LongType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A typed dimension table: its schema, NOT NULL columns and byte widths."""

    name: str
    schema: T.StructType
    not_null: tuple[str, ...]
    max_bytes: dict[str, int] = field(default_factory=dict)

    def rules(self) -> list[tuple[str, str, int | None]]:
        """(column, rule, limit) in schema order: every not_null, then every max_bytes."""
        out: list[tuple[str, str, int | None]] = [(c, "not_null", None) for c in self.not_null]
        out += [(c, "max_bytes", n) for c, n in self.max_bytes.items()]
        return out


# Declared column rules of the four typed dimensions (widths count UTF-8 bytes).
USERS_SPEC = TableSpec(
    "users",
    USERS,
    ("user_id", "first_name", "last_name", "gender", "level"),
    {"first_name": 50, "last_name": 100, "gender": 1, "level": 10},
)
SONGS_SPEC = TableSpec(
    "songs",
    SONGS,
    ("song_id", "title", "artist_id", "year", "duration"),
    {"song_id": 30, "title": 300, "artist_id": 30},
)
ARTISTS_SPEC = TableSpec(
    "artists",
    ARTISTS,
    ("artist_id", "name"),
    {"artist_id": 30, "name": 300, "location": 200},
)
TIME_SPEC = TableSpec(
    "time",
    TIME,
    ("start_time", "hour", "day", "week", "month", "year", "weekday"),
)
DIMENSION_SPECS = (USERS_SPEC, SONGS_SPEC, ARTISTS_SPEC, TIME_SPEC)
