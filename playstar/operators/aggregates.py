"""Aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_per_key(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Greatest non-NULL ``column`` per key; NULL keys form one group (partial aggregation map-side)."""
    return df.groupBy(*keys).agg(F.max(column).alias(alias or f"max_{column}"))
