"""Privacy deletion: every row of given users leaves the fact, the users table and the staged log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.jobs.star_jobs import LOAD_SONGPLAYS_FACT_SQL
from playstar.plans import star
from playstar.schemas import STAGING_EVENTS
from playstar.sinks import staged_log
from playstar.sinks.fact import PARTITION, create_fact_table, fact_upsert, read_fact
from playstar.sinks.loads import dimension_replace, staging_append
from playstar.sinks.partitioned import delete_rows
from playstar.sinks.warehouse import Warehouse
from playstar.sources import tables
from playstar.streaming.star_stream import USERS_STATE

CANCELLED_PAGE = "Cancellation Confirmation"


def cancelled_users(events: DataFrame) -> DataFrame:
    """Ids of the users who cancelled their account, even if they came back."""
    return events.where((F.col("page") == CANCELLED_PAGE) & F.col("user_id").isNotNull()).select("user_id").distinct()


def erase_users(wh: Warehouse, users: DataFrame) -> None:
    """Remove all rows of ``users`` (user_id) from songplays, users and staging_events; rows without a user stay.

    Only the partitions that hold such rows are rewritten.  A recurring load also remembers the users, so that no
    later load of the same log files brings them back.  The staged log, which may name
    the users to erase, comes last, so a run that stopped can be repeated.
    """
    ids = wh.scratch_name("erased")
    try:
        users.write.saveAsTable(wh.qualified(ids), format="parquet")
        erased = wh.read(ids)
        recurring = wh.exists(staged_log.OBJECTS)
        if recurring:
            new = erased.select(F.col("user_id").cast("int")).join(wh.read(staged_log.ERASED), "user_id", "left_anti")
            new.write.insertInto(wh.qualified(staged_log.ERASED))
            wh.drop(USERS_STATE)  # the next load builds it from the events that stay
        delete_rows(wh, "songplays", PARTITION, erased, "user_id")
        for table in ("users",) if recurring else ("users", "staging_events"):
            kept = wh.read(table)
            dimension_replace(wh, table, kept.join(erased, "user_id", "left_anti").select(*kept.columns))
        if recurring:
            delete_rows(wh, staged_log.EVENTS, "load_id", erased, "user_id")
    finally:
        wh.drop(ids)


def run_erase_cancelled_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star's fact, users and staged log, then erase the users who cancelled; returns the fact."""
    events = tables.staged_events(spark, folder)
    wh = Warehouse.fresh(spark, "erase_users")
    create_fact_table(wh, rows=tables.songplays_prior(spark, folder))
    staging_append(wh, "staging_events", events, STAGING_EVENTS)
    fact_upsert(wh, star.songplays(events, tables.song_catalog(spark, folder)))
    dimension_replace(wh, "users", star.users_latest(events))
    erase_users(wh, cancelled_users(wh.read("staging_events")))
    return read_fact(wh)


ERASE_CANCELLED_USERS_SQL = f"""
SELECT * FROM ({LOAD_SONGPLAYS_FACT_SQL}) f WHERE user_id IS NULL OR user_id NOT IN (
  SELECT user_id FROM log_events WHERE page = '{CANCELLED_PAGE}' AND user_id IS NOT NULL)
"""
