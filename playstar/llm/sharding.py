"""Balanced shards on a consistent-hash ring with bounded loads.

The ring has ``CELLS`` cells.  Each shard owns ``POINTS`` of them, chosen by hash; a key
hashes to a cell and belongs to the next shard clockwise.  A shard takes no more rows
than its share, so what overflows continues clockwise to the next shard with room.  With
no slack the shards' row counts differ by at most one; slack trades balance for fewer
rows that move when the number of shards changes.

Only row counts per cell decide which part of a cell goes where, so Spark counts the
cells, the ring is walked over these at most ``CELLS * PARTS`` counts, and every row finds its
shard by its rank within its cell part.  Parts keep the rows of one key apart, and so no
window is as large as a hot key.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS, PARTS, POINTS = 4096, 8, 64


def ring_successors(n_shards: int) -> list[list[int]]:
    """For each cell all shards in the order in which the ring's points meet them clockwise."""
    points = sorted((zlib.crc32(f"{shard}/{k}".encode()) % CELLS, shard) for shard in range(n_shards) for k in range(POINTS))
    shards = [s for _, s in points]
    orders = [list(dict.fromkeys(shards[i:] + shards[:i])) for i in range(len(shards))]
    places = [p for p, _ in points]
    return [orders[bisect_left(places, cell) % len(points)] for cell in range(CELLS)]


def walk_ring(counts: dict[int, int], n_shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """(cell part, first rank, end rank, shard, first slot) for the rows counted by cell part.

    In every pass the rows that are left try their next shard clockwise, so as many as
    possible stay at their first one.
    """
    total = sum(counts.values())
    room = [int((total // n_shards + (s < total % n_shards)) * (1 + slack)) for s in range(n_shards)]
    orders, used, taken, out = ring_successors(n_shards), [0] * n_shards, dict.fromkeys(counts, 0), []
    left = sorted(counts)
    for step in range(n_shards):
        for part in left:
            shard = orders[part // PARTS][step]
            n = min(counts[part] - taken[part], room[shard] - used[shard])
            if n:
                out.append((part, taken[part], taken[part] + n, shard, used[shard]))
                taken[part] += n
                used[shard] += n
        left = [p for p in left if taken[p] < counts[p]]
    return out


def assign_shards(docs: DataFrame, key: str, n_shards: int, slack: float = 0.0) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's number within its shard, from 0 without gaps.

    Rows of a NULL key are spread like any others.  Pass the columns to be numbered, not
    whole texts: the rows are shuffled once.  Columns named shard and slot are replaced.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    cell = F.pmod(F.xxhash64(F.col(key)), F.lit(CELLS))
    part = F.pmod(F.xxhash64(*columns), F.lit(PARTS))
    rows = docs.select(*columns, (cell * PARTS + part).cast("int").alias("_part"))
    counts = {r["_part"]: r["n"] for r in rows.groupBy("_part").agg(F.count("*").alias("n")).collect()}  # CELLS * PARTS rows
    schema = "_part int, _first bigint, _end bigint, shard int, _slot bigint"
    places = docs.sparkSession.createDataFrame(walk_ring(counts, n_shards, slack), schema)
    # rows that are equal in all columns are interchangeable, so the ranks need no other tie-break
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_part").orderBy(*columns)) - 1)
    # at most CELLS * PARTS + n_shards * n_shards rows
    placed = ranked.join(F.broadcast(places), "_part").where("_rank >= _first and _rank < _end")
    return placed.select(*columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))
