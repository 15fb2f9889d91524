"""Reports over the tables of one input folder; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.operators.align import align_to_target
from playstar.plans import listening, reports, star
from playstar.schemas import STAGING_EVENTS
from playstar.sources import tables


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return star.songplays(tables.log_events(spark, folder), tables.song_catalog(spark, folder))


def user_last_event_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest event time per user, logged-out events as one NULL-user group."""
    return reports.user_last_event_ts(tables.log_events(spark, folder))


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows the dimensions drop for a NULL id."""
    return reports.null_key_rows(tables.song_catalog(spark, folder))


def align_events_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows shaped like staging_events: bound by name, cast, extras dropped."""
    return align_to_target(tables.log_events(spark, folder), STAGING_EVENTS)


def hourly_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and distinct listeners per UTC hour."""
    return reports.hourly_play_counts(_fact(spark, folder))


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Most played song ids, ties kept."""
    return reports.top_songs(_fact(spark, folder))


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Most played artist ids, ties kept."""
    return reports.top_artists(_fact(spark, folder))


def top_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Users with the most plays, ties kept."""
    return reports.top_listeners(tables.log_events(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users and events per UTC day."""
    return reports.daily_active_users(tables.log_events(spark, folder))


def daily_active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct users per UTC day, exact events."""
    return reports.daily_active_users_approx(tables.log_events(spark, folder))


def plays_by_level_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per weekday and level."""
    return reports.plays_by_level_weekday(_fact(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per listening session."""
    return reports.session_summary(tables.log_events(spark, folder))


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription level validity intervals per user."""
    return reports.user_level_history(tables.log_events(spark, folder))


def level_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily upgrades, downgrades and other level changes."""
    return reports.level_transitions(tables.log_events(spark, folder))


def song_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of plays per day whose title finds the catalogue."""
    return reports.song_match_rate(tables.log_events(spark, folder), tables.song_catalog(spark, folder))


def unmatched_song_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Play titles without an exact catalogue match, with a loose-match flag."""
    return reports.unmatched_song_titles(tables.log_events(spark, folder), tables.song_catalog(spark, folder))


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by several song ids."""
    return reports.title_collisions(tables.song_catalog(spark, folder))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: copies within the file and replays of earlier files."""
    return reports.duplicate_event_report(tables.log_events(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly file: late, future and NULL-ts records and the worst delay."""
    return reports.late_arrival_report(tables.log_events(spark, folder))


def user_play_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Listening profile per user."""
    return reports.user_play_stats(tables.log_events(spark, folder))


def artist_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Artists whose catalogue rows disagree."""
    return reports.artist_attribute_conflicts(tables.song_catalog(spark, folder))


def song_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Song ids whose catalogue rows disagree."""
    return reports.song_attribute_conflicts(tables.song_catalog(spark, folder))


def listeners_per_song_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact plays and sketch-based distinct listeners per song."""
    return reports.listeners_per_song_approx(_fact(spark, folder))


def play_length_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile track length per level."""
    return reports.play_length_quantiles_approx(tables.log_events(spark, folder))


def page_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per page per UTC day."""
    return reports.page_counts_per_day(tables.log_events(spark, folder))


def prior_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Existing fact rows whose song or artist id the current dimensions lack."""
    songs = tables.song_catalog(spark, folder)
    return reports.prior_fact_orphans(
        tables.songplays_prior(spark, folder), star.songs_dim(songs), star.artists_dim(songs)
    )


def fact_daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per play date: rows before, batch, replaced and after an upsert of the log's plays."""
    return reports.fact_daily_reconciliation(tables.songplays_prior(spark, folder), _fact(spark, folder))


def fact_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys held by several batch rows."""
    return reports.fact_key_collisions(_fact(spark, folder))


# DuckDB statement of the aligned log rows.
ALIGN_TO_STAGING_SQL = """
SELECT ts, user_id, first_name, last_name, gender, level, page, song, artist, length,
       session_id, location, user_agent
FROM log_events
"""


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohort retention of the log's users."""
    return reports.weekly_retention(tables.log_events(spark, folder))


def artist_daily_listeners_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact plays and sketch-based listeners per artist per UTC day."""
    return reports.artist_daily_listeners_approx(_fact(spark, folder))


def user_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and users per bucket of time away between a user's sessions."""
    return reports.user_session_gaps(tables.log_events(spark, folder))


def catalogue_duplicate_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Song contents uploaded under more than one object key."""
    return reports.catalogue_duplicate_objects(tables.song_catalog(spark, folder))


def level_share_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per UTC day split by paid and free users, with the paid share."""
    return reports.level_share_per_day(_fact(spark, folder))


def play_skip_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of plays soon followed by another one of their session, per UTC date and level."""
    return listening.play_skip_rate(tables.player_log(spark, folder))


def song_first_play_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each song's arrival in the catalogue to its first play."""
    songs, arrivals = tables.song_catalog(spark, folder), tables.catalog_arrivals(spark, folder)
    return listening.song_first_play_latency(songs, arrivals, tables.log_events(spark, folder))


def songs_heard_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each song, the ten songs most often played in the same sessions, ties kept."""
    return listening.songs_heard_together(tables.log_events(spark, folder))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users who look at the upgrade page, submit it and then listen as paying users, per day."""
    return listening.upgrade_funnel(tables.log_events(spark, folder))
