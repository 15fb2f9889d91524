"""Previous/next row within a key, safe for keys that hold a large share of all rows.

A plain ``lag().over(partitionBy(key))`` sends every row of a key to one task.
Here each key's rows are cut into buckets (for example hours of the event time):

1. ``lag``/``lead`` run inside ``(key, bucket)`` windows;
2. the last (or first) row of each ``(key, bucket)`` is found by a partial
   aggregate (``max``/``min`` of a struct), one row per bucket;
3. a window over those per-bucket rows, whose count per key is bounded by the
   time span divided by the bucket width, hands each bucket the last row of the
   previous non-empty bucket (or the first of the next one);
4. that row fills the neighbour of each bucket's first (or last) row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbor(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    direction: str = "previous",
    prefix: str | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: its value on the neighbouring row.

    Rows of one ``key`` are ordered by ``order`` (non-NULL, unique within the key);
    ``bucket`` must be non-decreasing in that order.  The neighbour is the previous
    row (``direction='previous'``) or the next one (``'next'``); NULL when none.
    ``bucket`` must be an expression over ``order`` columns.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    key = list(key)
    fields = list(dict.fromkeys([*order, *carry]))
    b = "_bucket"
    x = df.withColumn(b, bucket)

    within = Window.partitionBy(*key, b).orderBy(*[F.col(o) for o in order])
    shift = F.lag if direction == "previous" else F.lead
    edge = shift(F.lit(True)).over(within)
    x = x.withColumn("_has_inner", edge.isNotNull())
    for c in carry:
        x = x.withColumn(f"_inner_{c}", shift(F.col(c)).over(within))

    pick = F.max if direction == "previous" else F.min
    per_bucket = x.groupBy(*key, b).agg(pick(F.struct(*[F.col(f) for f in fields])).alias("_edge"))
    over_buckets = Window.partitionBy(*key).orderBy(F.col(b))
    per_bucket = per_bucket.select(*key, b, shift(F.col("_edge")).over(over_buckets).alias("_outer"))

    x = x.join(per_bucket, [*key, b], "left")
    for c in carry:
        x = x.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_has_inner"), F.col(f"_inner_{c}")).otherwise(F.col(f"_outer.{c}")),
        )
    return x.drop(b, "_has_inner", "_outer", *[f"_inner_{c}" for c in carry])
