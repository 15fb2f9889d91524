"""Slices by run values, the key profile, and dimensions from query texts."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from playstar.jobs import star_jobs
from playstar.schemas import STAGING_SONGS
from playstar.sinks.loads import dimension_replace
from playstar.sinks.warehouse import Warehouse
from tests.helpers import as_bag, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dimension_from_query_text(spark, request, which):
    folder = request.getfixturevalue(which)
    sql = "SELECT location, count(DISTINCT user_id), max(ts) FROM log_events WHERE location IS NOT NULL GROUP BY 1"
    assert as_bag(star_jobs.run_load_dimension_from_sql(spark, folder).collect()) == as_bag(duck(folder, sql))
    titles = star_jobs.run_load_dimension_from_sql(spark, folder, "SELECT title, count(*) AS n FROM staging_songs GROUP BY 1")
    assert as_bag(titles.collect()) == as_bag(duck(folder, "SELECT title, count(*) FROM song_catalog GROUP BY 1"))


def test_failing_query_text_keeps_the_table(spark):
    wh = Warehouse.fresh(spark, "t_text")
    dimension_replace(wh, "numbers", "SELECT id FROM range(3)")
    for text in ("SELECT missing FROM range(3)", "SELECT CAST(raise_error('stop') AS bigint) AS id FROM range(3)"):
        with pytest.raises(Exception):
            dimension_replace(wh, "numbers", text)
    assert sorted(r.id for r in wh.read("numbers").collect()) == [0, 1, 2]
    spark.range(9).createOrReplaceTempView("numbers")
    dimension_replace(wh, "numbers", "SELECT id + 1 FROM numbers")
    assert sorted(r.id for r in wh.read("numbers").collect()) == [1, 2, 3]
    assert spark.table("numbers").count() == 9
    spark.catalog.dropTempView("numbers")
