"""Top-k reports with ties, without a global sort of all groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(counts: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``counts`` whose competition rank by ``value`` (descending) is at most ``k``.

    rank = 1 + number of rows with a greater value (ties share a rank, gaps follow).

    A rank-``k`` row's value is among the ``k`` greatest *distinct* values, so the
    distinct values are reduced to their top ``k`` with a distributed top-k
    (``TakeOrderedAndProject``), ranked there (at most ``k`` rows), and joined
    back on the value.  The joined side has at most ``k`` rows, a proven bound,
    so it is broadcast; no task ever sees all rows.
    """
    per_value = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    top_values = per_value.orderBy(F.col(value).desc()).limit(k)
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.select(
        value,
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col),
    ).where(F.col(rank_col) <= k)
    return counts.join(F.broadcast(ranked), value, "inner")
