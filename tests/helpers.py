"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def as_bag(rows) -> Counter:
    """Rows as a multiset of tuples (order-free, repeats counted)."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(folder: str, sql: str, tables=("log_events", "song_catalog", "songplays_prior", "catalog_arrivals", "player_log")):
    """Run DuckDB SQL over the Parquet tables of ``folder`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()
