"""Keyed replacement of fact rows (the data effect of delete-then-insert)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playstar.operators.joins import delete_matching


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], together: Sequence[str] = (), parts: int = 1) -> DataFrame:
    """Every target row whose key is not in the batch, plus the whole batch.

    A key replaces its whole target group; repeated batch keys all stay.  Rows
    with a NULL key part never match, so they survive in the target and are
    added from the batch (this is not SQL MERGE).  Column order is the target's.
    ``together`` and ``parts`` say where the rows come to lie (see :func:`delete_matching`).
    """
    return delete_matching(target, batch, keys, insert=True, together=together, parts=parts)
