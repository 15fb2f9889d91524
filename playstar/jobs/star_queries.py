"""Star table builders over the tables of one input folder.

Each function takes ``(spark, folder)``, reads the staged events and songs
found there and returns the builder's DataFrame (nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.plans import star
from playstar.sources import tables


def songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Fact batch: plays with ids looked up in the catalogue by title."""
    return star.songplays(tables.log_events(spark, folder), tables.song_catalog(spark, folder))


def users_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Users dimension rows: attributes at each user's latest event."""
    return star.users_latest(tables.log_events(spark, folder))


def songs_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Songs dimension rows: distinct catalogue attributes with a song id."""
    return star.songs_dim(tables.song_catalog(spark, folder))


def artists_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Artists dimension rows: distinct artist attributes with an artist id."""
    return star.artists_dim(tables.song_catalog(spark, folder))


def time_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension rows: each distinct event ts with UTC calendar parts."""
    return star.time_dim(tables.log_events(spark, folder))


def songplays_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict fact batch matched on title, artist and length, with an MD5 play id."""
    return star.songplays_strict(tables.log_events(spark, folder), tables.song_catalog(spark, folder))


def users_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct user attributes seen on plays, NULL ids kept."""
    return star.users_distinct(tables.log_events(spark, folder))


def songs_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct song attributes, NULL ids kept."""
    return star.songs_distinct(tables.song_catalog(spark, folder))


def artists_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct artist attributes with catalogue column names, NULL ids kept."""
    return star.artists_distinct(tables.song_catalog(spark, folder))


def time_from_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every strict-fact row."""
    return star.time_from_fact(songplays_strict(spark, folder))
