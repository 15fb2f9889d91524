"""Quality-check jobs: run the checks, write the report, then fail on any failing check.

The ``run_*`` functions take ``(spark, folder)``; they build the star tables
the checks name from the folder's log and catalogue, run the job in a fresh
warehouse, and return the written report.  The job's gate raises
:class:`~playstar.quality.QualityCheckError` after the report is written; the
``run_*`` functions record that outcome and return the report rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playstar import quality
from playstar.plans import star
from playstar.sinks.loads import dimension_replace
from playstar.sinks.warehouse import Warehouse
from playstar.sources import tables

log = logging.getLogger(__name__)


def quality_check_job(wh: Warehouse, checks: list[quality.SqlCheck], report_table: str = "dq_report") -> DataFrame:
    """Run every SQL check over the warehouse's tables, write the report to ``report_table``, then raise if any check failed."""
    report = quality.run_sql_checks(wh.spark, checks, wh.query)
    dimension_replace(wh, report_table, report)
    written = wh.read(report_table)
    quality.enforce(written)
    return written


def null_check_job(wh: Warehouse, star_tables: dict[str, DataFrame], report_table: str = "null_check_report") -> DataFrame:
    """Run the five NULL checks (one aggregate per table), write the report, raise on any NULL."""
    results = quality.null_checks(star_tables)
    dimension_replace(wh, report_table, quality.null_check_report(wh.spark, results))
    quality.enforce_null_checks(results)
    return wh.read(report_table)


def _gated(job, wh: Warehouse, report_table: str, *args) -> DataFrame:
    try:
        job(wh, *args, report_table=report_table)
    except quality.QualityCheckError as e:
        log.warning("quality gate: %s", e)
    return wh.read(report_table)


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The configured SQL checks over users, songs, artists and time, each built once from the log and catalogue."""
    events, songs = tables.log_events(spark, folder), tables.song_catalog(spark, folder)
    star_tables = {
        "users": star.users_latest(events),
        "songs": star.songs_dim(songs),
        "artists": star.artists_dim(songs),
        "time": star.time_dim(events),
    }
    checks = quality.checks_from_table(tables.quality_checks(spark, folder))
    wh = Warehouse.fresh(spark, "quality_checks")
    for name, rows in star_tables.items():
        dimension_replace(wh, name, rows)
    return _gated(quality_check_job, wh, "dq_report", checks)


def run_quality_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The five NULL checks over deliberately unvalidated tables (distinct users and songs)."""
    events, songs = tables.log_events(spark, folder), tables.song_catalog(spark, folder)
    star_tables = {
        "users": star.users_distinct(events),
        "artists": star.artists_dim(songs),
        "songs": star.songs_distinct(songs),
        "time": star.time_dim(events),
    }
    wh = Warehouse.fresh(spark, "null_checks")
    return _gated(null_check_job, wh, "null_check_report", star_tables)


def _null_checks_sql() -> str:
    sources = {
        "users": star.USERS_DISTINCT_SQL,
        "artists": star.ARTISTS_DIM_SQL,
        "songs": star.SONGS_DISTINCT_SQL,
        "time": star.TIME_DIM_SQL,
    }
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows, "
        f"count_if({c} IS NULL) = 0 AS passed FROM ({sources[t]}) d"
        for t, c in quality.STAR_NULL_CHECKS
    ]
    return " UNION ALL ".join(parts)


# DuckDB statement of the NULL-check report over the unvalidated tables.
QUALITY_NULL_CHECKS_SQL = _null_checks_sql()
