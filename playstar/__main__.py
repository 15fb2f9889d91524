"""Command-line entry: run a star job against landed JSON files.

    spark-submit --py-files playstar.zip playstar/__main__.py refresh \
        --landing s3a://bucket/landing --database sparkstar \
        --location s3a://bucket/warehouse/sparkstar.db --paths s3a://bucket/config/log_json_path.json

Subcommands: ``refresh`` (one full run over ``--prefix`` slices), ``backfill``
(every hour of ``--start``..``--end``), ``incremental`` (stage the log files
that arrived since the last run, exactly once, and update the star),
``stage`` (append the one slice that ``--template`` names to staging_events),
``checks`` (configured SQL checks).
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from playstar.schemas import LANDING_LINES, STAGING_EVENTS
from playstar.sinks.warehouse import Warehouse
from playstar.sources.json_staging import paths_from_mapping_file, paths_from_table
from playstar.sources.landing import LOG_KEY_TEMPLATE, LOG_PREFIX, SONG_PREFIX, hour_values, read_json_lines_files, render_key, select_objects


def _paths(spark: SparkSession, where: str) -> list[str]:
    if where.endswith(".json"):
        return paths_from_mapping_file(spark, where, STAGING_EVENTS)
    return paths_from_table(spark.read.parquet(where), STAGING_EVENTS)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="playstar")
    p.add_argument("command", choices=["refresh", "backfill", "incremental", "stage", "checks"])
    p.add_argument("--landing", help="root folder of landed objects")
    p.add_argument("--lines", help="Parquet table of landed lines (object_key, line_no, line) to update from, instead of --landing (incremental)")
    p.add_argument("--database", required=True)
    p.add_argument("--location", help="folder of the database (created if missing)")
    p.add_argument("--paths", help="path mapping: a .json mapping file or a Parquet (position, json_path) table")
    p.add_argument("--prefix", action="append", help="log key prefix to stage (repeatable)")
    p.add_argument("--start", help="start hour of a backfill, or the hour to stage, e.g. 2019-01-12T00")
    p.add_argument("--template", default=LOG_KEY_TEMPLATE, help="key template of the slice to stage")
    p.add_argument("--value", action="append", default=[], help="name=text for the template, beside the start hour's (repeatable)")
    p.add_argument("--end", help="backfill end hour (exclusive)")
    p.add_argument("--checks", help="Parquet table of (check_no, name, check_sql, expected_result)")
    a = p.parse_args(argv)

    from playstar import quality
    from playstar.jobs import star_jobs

    from playstar.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"playstar-{a.command}").getOrCreate()
    apply_recommended_conf(spark)
    wh = Warehouse(spark, a.database, a.location)
    if a.command == "checks":
        checks = quality.checks_from_table(spark.read.parquet(a.checks))
        quality.enforce(quality.run_sql_checks(spark, checks, wh.query))
        return
    if a.command == "incremental" and a.lines:
        from playstar.streaming import star_stream

        lines = spark.read.schema(LANDING_LINES).parquet(a.lines)
        logs = select_objects(lines, a.prefix or [LOG_PREFIX])
        star_stream.refresh_once(wh, select_objects(lines, [SONG_PREFIX]), logs, lambda: _paths(spark, a.paths))
        return
    paths = _paths(spark, a.paths)
    if a.command == "stage":
        from playstar.jobs.staging import load_staging_events

        hour = hour_values(datetime.fromisoformat(a.start)) if a.start else {}
        key = render_key(a.template, hour | dict(v.split("=", 1) for v in a.value))
        load_staging_events(wh, read_json_lines_files(spark, a.landing, [key]), paths)
        return
    songs = read_json_lines_files(spark, a.landing, [SONG_PREFIX])
    if a.command == "incremental":
        from playstar.streaming import star_stream
        from playstar.streaming.sources import json_files_stream

        star_stream.prepare_incremental_star(wh, songs)
        logs = json_files_stream(spark, a.landing.rstrip("/") + "/" + LOG_PREFIX)
        q = star_stream.start_incremental_refresh(wh, logs, paths, wh.side_path("incremental_checkpoint"))
        star_stream.run_to_end(q)
        return
    if a.command == "refresh":
        logs = read_json_lines_files(spark, a.landing, a.prefix or [LOG_PREFIX])
        star_jobs.star_refresh(wh, logs, songs, paths)
    else:
        from playstar.jobs.staging import hour_prefixes

        start, end = datetime.fromisoformat(a.start), datetime.fromisoformat(a.end)
        logs = read_json_lines_files(spark, a.landing, hour_prefixes(start, end), missing_ok=True)
        star_jobs.hourly_backfill(wh, logs, songs, paths, start, end)


if __name__ == "__main__":
    main()
