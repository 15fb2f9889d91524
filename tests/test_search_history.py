"""Titles by edit distance, and quality measures of the log per arrival day."""

from __future__ import annotations

import datetime
import random

import pytest

from playstar.jobs import log_history
from playstar.operators.spelling import MOST, closest_titles
from playstar.sinks.warehouse import Warehouse
from playstar.sources import tables
from tests.helpers import duck


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_closest_titles_equal_all_pairs(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abAé \U0001F600", k=n))
    titles = [text(rng.randrange(9)) for _ in range(150)] + ["The long way home", "the long way Home", None, ""]
    typed = [text(rng.randrange(11)) for _ in range(150)] + ["Th long way hme", "nothing is like this", None, ""]
    rows = closest_titles(spark.createDataFrame([(t,) for t in typed], "typed string"), spark.createDataFrame([(t, 1) for t in titles], "title string, typed int")).collect()
    expected = set()
    for t in set(typed) - {None}:
        near = [(distance(t.lower(), n.lower()), n) for n in set(titles) - {None}]
        least = min(near)[0]
        expected |= {(t, n, d) for d, n in near if d == least} if least <= MOST else {(t, None, None)}
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_history(spark, request, which):
    folder = request.getfixturevalue(which)
    found = {(r.arrival_date, r.column_name): r for r in log_history.run_log_quality_history(spark, folder).collect()}
    columns = [f.name for f in log_history.STAGING_EVENTS.fields]
    day = "CAST(strptime(substr(src_key, 10, 10), '%Y/%m/%d') AS DATE)"
    exact = " UNION ALL ".join(
        f"SELECT d, '{c}', count_if(day = d), count_if(day = d AND v IS NULL), count_if(v IS NULL), count(DISTINCT v) "
        f"FROM (SELECT {day} AS day, {c} AS v FROM log_events) JOIN (SELECT DISTINCT {day} AS d FROM log_events) ON day BETWEEN d - 6 AND d GROUP BY d"
        for c in columns
    )
    expected = duck(folder, exact)
    assert len(expected) == len(found)
    for d, c, rows, nulls, week_nulls, values in expected:
        r = found[d, c]
        assert (r.rows, r.null_rows, r.week_null_rows, r.passed) == (rows, nulls, week_nulls, week_nulls == 0)
        assert abs(r.week_distinct_approx - values) <= (2 if values < 40 else values * 0.05)


def test_a_day_measured_again_changes_only_its_own_measures(spark, sf001):
    wh, events = Warehouse.fresh(spark, "measures"), tables.log_events(spark, sf001)
    log_history.record_measures(wh, events)
    rows = lambda: {(r.arrival_date, r.column_name): r.rows for r in wh.read(log_history.TABLE).collect()}
    before, day = rows(), datetime.date(2019, 1, 10)
    log_history.record_measures(wh, events.union(events), day)
    assert rows() == {k: n * 2 if k[0] == day else n for k, n in before.items()}
    log_history.record_measures(wh, events.limit(0))
    assert len(rows()) == len(before)
