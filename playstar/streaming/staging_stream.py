"""Stage landed log lines into a staging location of their own, file by file, exactly once.

The stream's file source records in its checkpoint which files it has taken,
and the Parquet file sink records committed batches in its ``_spark_metadata``
log, so after a stop and restart every file is staged exactly once: no
duplicates, no gaps.  The staging folder belongs to this stream alone; rows a
batch job appended there would be invisible to readers of the sink's log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playstar.schemas import STAGING_EVENTS
from playstar.sources.json_staging import parse_lines, strict_rows


def start_staging_stream(
    lines: DataFrame, paths: Sequence[str], staging_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Start staging a stream of landed lines; processes what has arrived, then stops.

    Lines are converted as by the batch staging (blank lines skipped, a bad
    line fails the batch and nothing of it is committed).
    """
    rows = strict_rows(parse_lines(lines, STAGING_EVENTS, paths), STAGING_EVENTS)
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(staging_dir)
    )


def run_staging_stream(lines: DataFrame, paths: Sequence[str], staging_dir: str, checkpoint_dir: str) -> None:
    """Stage everything that has arrived and wait until done."""
    q = start_staging_stream(lines, paths, staging_dir, checkpoint_dir)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_staged(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Committed rows of a streaming staging folder (read through the sink's log)."""
    return spark.read.schema(STAGING_EVENTS).parquet(staging_dir)
