"""Load semantics of the sinks and the end-to-end jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playstar import quality
from playstar.jobs import quality_jobs, star_jobs
from playstar.schemas import USERS_SPEC
from playstar.sinks.loads import dimension_append, dimension_replace, typed_table_load
from playstar.sinks.warehouse import Warehouse
from playstar.sources import tables
from tests.helpers import as_bag

USERS_DDL = "user_id int, first_name string, last_name string, gender string, level string"


def test_dimension_replace_drops_old_rows(spark):
    wh = Warehouse.fresh(spark, "t_replace")
    dimension_replace(wh, "users", spark.createDataFrame([(1, "A", "B", "F", "free")], USERS_DDL))
    dimension_replace(wh, "users", spark.createDataFrame([(2, "C", "D", "M", "paid")] * 2, USERS_DDL))
    assert as_bag(wh.read("users").collect()) == as_bag([(2, "C", "D", "M", "paid")] * 2)


def test_failed_replace_keeps_old_rows(spark):
    wh = Warehouse.fresh(spark, "t_replace_fail")
    dimension_replace(wh, "users", spark.createDataFrame([(1, "A", "B", "F", "free")], USERS_DDL))
    bad = spark.createDataFrame([(2, "C", "D", "M", "paid")], USERS_DDL).withColumn(
        "level", F.raise_error(F.lit("boom")).cast("string")
    )
    with pytest.raises(Exception, match="boom"):
        dimension_replace(wh, "users", bad)
    assert wh.read("users").collect()[0].user_id == 1


def test_append_keeps_equal_keys(spark):
    wh = Warehouse.fresh(spark, "t_append")
    rows = spark.createDataFrame([(1, "A", "B", "F", "free")], USERS_DDL)
    dimension_replace(wh, "users", rows)
    dimension_append(wh, "users", rows)
    assert wh.read("users").count() == 2


def test_typed_load_rejects_whole_table_and_keeps_old_rows(spark):
    wh = Warehouse.fresh(spark, "t_typed")
    good = spark.createDataFrame([(1, "A", "B", "F", "free"), (1, "A", "B", "F", "paid")], USERS_DDL)
    report = typed_table_load(wh, {"users": good}, specs=(USERS_SPEC,))
    assert all(r[4] for r in report) and wh.read("users").count() == 2
    # Made-up rows: a NULL first name and a two-byte gender.
    bad = spark.createDataFrame([(3, None, "B", "F", "free"), (4, "E", "F", "é", "free")], USERS_DDL)
    report = typed_table_load(wh, {"users": bad}, specs=(USERS_SPEC,))
    by_rule = {(r[1], r[2]): r[3] for r in report}
    assert by_rule[("first_name", "not_null")] == 1 and by_rule[("gender", "max_bytes")] == 1
    assert not any(r[4] for r in report)
    assert sorted(r.level for r in wh.read("users").collect()) == ["free", "paid"]


def test_typed_load_report_shape(spark, sf001):
    df = star_jobs.run_typed_table_load(spark, sf001)
    rows = df.collect()
    assert len(rows) == 29
    assert len({(r.table_name, r.column_name, r.rule) for r in rows}) == 29
    for t in ("users", "songs", "artists", "time"):
        loaded = {r.loaded for r in rows if r.table_name == t}
        violations = sum(r.violations for r in rows if r.table_name == t)
        assert loaded == {violations == 0}


def test_backfill_equals_refresh(spark, sf001):
    a = star_jobs.run_hourly_backfill(spark, sf001).collect()
    b = star_jobs.run_star_refresh(spark, sf001).collect()
    assert as_bag(a) == as_bag(b)


def test_quality_check_statuses(spark, sf001):
    report = {r.check_no: r for r in quality_jobs.run_quality_checks(spark, sf001).collect()}
    checks = {r.check_no: r for r in tables.quality_checks(spark, sf001).collect()}
    assert set(report) == set(checks)
    for no, r in report.items():
        assert r.name and r.name.strip()
        if "userid" in checks[no].check_sql:
            assert r.status == "error" and r.actual is None
        if checks[no].check_sql.strip().upper().startswith("SELECT USER_ID"):
            assert r.status == "no_rows"
        if r.status in ("pass", "fail"):
            assert (r.status == "pass") == (r.actual == r.expected_result)


def test_quality_gate_raises_after_reporting(spark):
    checks = [
        quality.SqlCheck(1, "ok", "SELECT 0", 0),
        quality.SqlCheck(2, None, "SELECT missing_col FROM range(1)", 0),
        quality.SqlCheck(3, "later", "SELECT 0", 0),
    ]
    report = quality.run_sql_checks(spark, checks)
    rows = {r.check_no: r for r in report.collect()}
    assert rows[2].status == "error" and rows[3].status == "pass" and rows[2].name == "check 2"
    with pytest.raises(quality.QualityCheckError, match="check 2"):
        quality.enforce(report)


def test_null_checks_find_nulls(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in quality_jobs.run_quality_null_checks(spark, sf001).collect()}
    assert len(rows) == 5
    assert all(r.passed == (r.null_rows == 0) for r in rows.values())
