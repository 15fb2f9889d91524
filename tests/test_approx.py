"""Approximate queries stay within their stated tolerances of the exact answers."""

from __future__ import annotations

import pytest

from playstar.jobs import report_queries
from playstar.plans import reports
from playstar.sources import tables


def _within(approx: int, exact: int) -> bool:
    if exact < 40:
        return abs(approx - exact) <= 2
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_daily_active_users_approx(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {r.date: r for r in report_queries.daily_active_users(spark, folder).collect()}
    approx = {r.date: r for r in report_queries.daily_active_users_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for d, r in approx.items():
        assert r.events == exact[d].events
        assert _within(r.active_users_approx, exact[d].active_users)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_play_length_quantiles_approx(spark, request, which):
    folder = request.getfixturevalue(which)
    ev = tables.log_events(spark, folder)
    lengths: dict = {}
    for r in ev.where("page = 'NextSong' AND length IS NOT NULL").select("level", "length").collect():
        lengths.setdefault(r.level, []).append(r.length)
    got = {r.level: r for r in reports.play_length_quantiles_approx(ev).collect()}
    assert got.keys() == lengths.keys()
    for level, values in lengths.items():
        n = len(values)
        r = got[level]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in values
            rank_hi = sum(1 for x in values if x <= v)
            rank_lo = sum(1 for x in values if x < v) + 1
            target = q * n
            tol = 0.01 * n
            assert rank_lo - tol - 1 <= target <= rank_hi + tol + 1, (level, q, v)
