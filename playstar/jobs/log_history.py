"""Quality measures of the staged log per arrival day, kept so that a new day needs only its own rows.

A day's measures are counts and a sketch of each column's distinct values.  Both can be
added up, so the last seven days are judged without reading their log rows again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.schemas import STAGING_EVENTS
from playstar.sinks.warehouse import Warehouse
from playstar.sources import tables

TABLE = "log_measures"
DAYS = 7
#: Sketches of 2^14 registers estimate distinct counts with a standard error under 1 %.
SKETCH_BITS = 14
MEASURES = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("null_rows", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
        T.StructField("arrival_date", T.DateType()),
    ]
)


def arrival_date(key: str = "src_key") -> Column:
    """Date in the name of a log file, ``log_data/YYYY/MM/DD/...``; NULL for other names."""
    return F.try_to_date(F.regexp_extract(key, r"^log_data/(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")


def day_measures(events: DataFrame) -> DataFrame:
    """One row per arrival day and staged column: rows, NULLs, and a sketch of the values."""

    def measured(c: str) -> Column:
        # sketches pass over empty text, which is a value here
        value = F.concat(F.lit("="), F.col(c).cast("string"))
        sketch = F.hll_sketch_agg(value, SKETCH_BITS)
        return F.struct(F.lit(c).alias("column_name"), F.count("*").alias("rows"), F.count_if(F.col(c).isNull()).alias("null_rows"), sketch.alias("sketch"))

    days = events.withColumn("arrival_date", arrival_date()).where("arrival_date IS NOT NULL").groupBy("arrival_date")
    found = days.agg(F.array(*[measured(c) for c in STAGING_EVENTS.fieldNames()]).alias("measures"))
    return found.select("arrival_date", F.inline("measures")).select(*MEASURES.fieldNames())


def record_measures(wh: Warehouse, events: DataFrame, day: datetime.date | None = None) -> None:
    """Measure the log and replace the measures of the days found; with ``day``, only that day's files are read."""
    wh.create(TABLE, MEASURES, partition_by=("arrival_date",))
    if day is not None:
        events = events.where(F.col("src_key").startswith(f"log_data/{day:%Y/%m/%d}/"))
    day_measures(events).write.insertInto(wh.qualified(TABLE), overwrite=True)


def quality_history(measures: DataFrame) -> DataFrame:
    """Per arrival day and column: its own counts, those of the ``DAYS`` days that end with it, and whether these had no NULL."""
    counted_on = F.explode(F.sequence("arrival_date", F.date_add("arrival_date", DAYS - 1)))
    own = F.col("day") == F.col("arrival_date")
    weeks = measures.withColumn("day", counted_on).groupBy(F.col("day"), "column_name").agg(
        F.max(F.when(own, F.col("rows"))).alias("rows"),
        F.max(F.when(own, F.col("null_rows"))).alias("null_rows"),
        F.sum("null_rows").alias("week_null_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_distinct_approx"),
    )
    weeks = weeks.where("rows IS NOT NULL").withColumnRenamed("day", "arrival_date")
    return weeks.withColumn("passed", F.col("week_null_rows") == 0)


def run_log_quality_history(spark: SparkSession, folder: str) -> DataFrame:
    """Measures the log's earlier days at once and its newest day by itself, as a daily job would."""
    events = tables.log_events(spark, folder)
    wh = Warehouse.fresh(spark, "log_history")
    newest = events.agg(F.max(arrival_date())).first()[0]
    record_measures(wh, events.where(arrival_date() < F.lit(newest)))
    if newest is not None:
        record_measures(wh, events, newest)
    return quality_history(wh.read(TABLE))
