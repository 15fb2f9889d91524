"""Shape a DataFrame like a target table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_to_target(
    df: DataFrame, schema: T.StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Bind columns by name, cast to the target types, drop extras.

    A target column missing from ``df`` takes its default, or NULL.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
