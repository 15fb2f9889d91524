"""Plan shape of the read queries: no Python per row, no cartesian products, pushdown present."""

from __future__ import annotations

import inspect

import pytest

from playstar.jobs import report_queries, star_queries

QUERIES = [
    fn
    for mod in (star_queries, report_queries)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_plan_has_no_python_or_cartesian(spark, sf001, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_play_filter_reaches_the_scan(spark, sf001):
    plan = star_queries.songplays(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page,NextSong)" in plan


def test_latest_per_user_limits_before_the_shuffle(spark, sf001):
    plan = star_queries.users_latest(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_level_history_windows_shuffle_by_user_and_bucket(spark, sf001):
    import re

    plan = report_queries.user_level_history(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    window_keys = [s for s in shuffles if "_bucket" in s]
    assert window_keys, shuffles
    assert all("user_id" in s for s in window_keys)


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_titles_are_counted_before_their_join(spark, sf001, no_broadcast):
    plan = report_queries.unmatched_song_titles(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    anti = plan.index("LeftAnti")
    assert "Aggregate [song" in plan[anti:] and "Aggregate [song" not in plan[:anti]


def test_duplicate_report_shuffles_the_log_once(spark, sf001, no_broadcast):
    report = report_queries.duplicate_event_report(spark, sf001)
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final
