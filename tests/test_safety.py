"""Loads that fail or restart keep the rows they had, and bad JSON lines are never staged as good."""

from __future__ import annotations

import datetime
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions.calendar import utc_hour_start
from playstar.sinks.loads import dimension_replace
from playstar.sinks.warehouse import Warehouse
from playstar.sources.json_staging import parse_lines

SCHEMA = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("length", T.DoubleType()), T.StructField("ts", T.LongType())])


@pytest.mark.parametrize(
    "line,good",
    [
        ('{"ts":1}', True),
        ('\t{"ts":1}', True),
        ('{"ts":1}]', False),
        ('{"ts":1}] junk', False),
        ('{"ts":1}} junk', False),
        ('{"ts":1}{"ts":2}', False),
        ('{"ts":1},{"ts":2}', False),
        ('{"user_id":"39.0"}', True),
        ('{"user_id":"39.0000000001"}', False),
        ('{"length":"2.5e2"}', True),
        ('{"ts":1.5473376e12}', True),
        ('{"ts":"150e-1"}', True),
        ('{"ts":"0.00e-5"}', True),
        ('{"ts":15e-1}', False),
        ('{"ts":"1e-10"}', False),
        ('{"ts":"1e30"}', False),
        ('{"ts":"."}', False),
        ('{"length":"200.5d"}', False),
        ('{"length":"0x1p3"}', False),
    ],
)
def test_json_lines(spark, line, good):
    row = parse_lines(spark.createDataFrame([(line,)], "line string"), SCHEMA).first()
    assert (row["_reason"] is None) == good


def test_hour_skipped_by_the_session_zone(spark):
    # 2019-03-10 02:30 UTC; the tests' session is in Los Angeles, where that day has no 02:30
    row = spark.range(1).select(utc_hour_start(F.lit(1552185000000)).cast("string").alias("h")).first()
    assert row.h == str(datetime.datetime(2019, 3, 10, 2))


def test_failed_replace_keeps_the_old_rows(spark, monkeypatch):
    wh = Warehouse(spark, f"safety_{uuid.uuid4().hex[:8]}")
    dimension_replace(wh, "songs", spark.createDataFrame([("a",), ("b",)], "song_id string"))
    new = spark.createDataFrame([("c",)], "song_id string")
    with pytest.raises(Exception):
        dimension_replace(wh, "songs", new.select(F.raise_error(F.lit("broken source")).cast("string").alias("song_id")))
    assert wh.read("songs").count() == 2

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(wh, "_remember", stop)  # all rows are written, but the table does not point to them yet
    with pytest.raises(OSError):
        dimension_replace(wh, "songs", new)
    monkeypatch.undo()
    assert wh.read("songs").count() == 2
    dimension_replace(wh, "songs", new)
    assert wh.read("songs").count() == 1


def test_replaced_tables_keep_types_and_rules(spark):
    wh = Warehouse.fresh(spark, "t_types")
    wh.create("songs", T.StructType([T.StructField("song_id", T.StringType()), T.StructField("year", T.ShortType())]), not_null=("song_id",))
    text = "song_id string, year string"
    dimension_replace(wh, "songs", spark.createDataFrame([("a", "1999"), ("b", None)], text))
    for bad in [("c", "abc"), ("c", "99999"), (None, "2000")]:
        with pytest.raises(Exception):
            dimension_replace(wh, "songs", spark.createDataFrame([bad], text))
        assert dict(wh.read("songs").dtypes)["year"] == "smallint"
        assert sorted(map(tuple, wh.read("songs").collect())) == [("a", 1999), ("b", None)]


def test_a_warehouse_is_opened_from_its_folder(spark):
    first = Warehouse.fresh(spark, "t_reopened")
    day = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("day", T.DateType())])
    first.create("plain", T.StructType([T.StructField("n", T.IntegerType())]))
    first.create("dated", day, ("day",))
    first.create("dropped", day)
    first.drop("dropped")
    dimension_replace(first, "plain", spark.range(3))
    spark.sql("SELECT 1 AS n, DATE'2019-01-01' AS day UNION ALL SELECT 2, NULL").write.insertInto(first.qualified("dated"))
    # another database at the same place knows nothing of the first one, like a new process
    second = Warehouse(spark, f"again_{uuid.uuid4().hex[:8]}", first.location)
    assert second.read("plain").count() == 3 and second.read("dated").where("day = DATE'2019-01-01'").count() == 1
    assert second.read("dated").count() == 2 and not second.exists("dropped")
    dimension_replace(second, "plain", spark.range(5))
    assert Warehouse(spark, f"again_{uuid.uuid4().hex[:8]}", first.location).read("plain").count() == 5
    assert len(second.unused_folders()) == 1  # the second run did not make the first one's folder
