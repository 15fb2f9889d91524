"""Streaming readers of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.schemas import LANDING_LINES, LOG_EVENTS


def landed_lines_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Landed lines ``(object_key, line_no, line)`` from Parquet files arriving in ``landing_dir``."""
    r = spark.readStream.schema(LANDING_LINES)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing_dir)


def json_files_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed lines of raw JSON Lines files arriving anywhere under ``landing_dir``.

    ``object_key`` is the file path relative to ``landing_dir``; ``line_no`` is NULL.
    """
    base = landing_dir.rstrip("/") + "/"
    r = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    df = r.text(base)
    return df.select(
        F.substring_index(F.col("_metadata.file_path"), base, -1).alias("object_key"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def log_events_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Activity-log records (``log_events`` columns) from Parquet files arriving in ``landing_dir``."""
    r = spark.readStream.schema(LOG_EVENTS)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing_dir)
