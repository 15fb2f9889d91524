"""Readers for the Parquet tables a deployment lands in one folder.

``log_events`` is the activity log as staged (one row per client record, with
the key of the file it arrived in), ``song_catalog`` the staged catalogue,
``landing_lines`` the raw JSON lines, ``songplays_prior`` the fact as an earlier
load left it, ``catalog_arrivals`` the notices of catalogue objects, ``player_log``
the log of the player itself, ``json_paths`` the positional path mapping and ``dq_checks`` the
configured quality checks.  Every reader applies an explicit schema; column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def log_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_events", schemas.LOG_EVENTS)


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_catalog", schemas.SONG_CATALOG)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines", schemas.LANDING_LINES)


def songplays_prior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "songplays_prior", schemas.SONGPLAYS)


def catalog_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_arrivals", schemas.CATALOG_ARRIVALS)


def player_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "player_log", schemas.PLAYER_LOG)


def json_paths(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "json_paths")


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dq_checks").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.QUALITY_CHECKS.fields]
    )


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log in staging_events columns (the file key and client extras dropped)."""
    return log_events(spark, folder).select(*schemas.STAGING_EVENTS.fieldNames())


def staged_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue in staging_songs columns."""
    return song_catalog(spark, folder).select(*schemas.STAGING_SONGS.fieldNames())
