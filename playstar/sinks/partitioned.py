"""Merge a batch into a partitioned Parquet table, rewriting only the partitions it touches.

Parquet tables have no row-level DELETE or MERGE.  A keyed merge is therefore
expressed per partition: the partitions a batch touches are read (with a
partition filter, so the others are never scanned), combined with the batch
by a DataFrame function, and written back with a dynamic partition overwrite
(the table must be created with :func:`playstar.sinks.warehouse.partitioned_by`).
That write stages its files until the job commits and then replaces only the
partitions it produced, so reading the same partitions in the job is safe,
untouched partitions keep their files, and a job that fails leaves the table
as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.sinks.warehouse import Warehouse

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def partition_filter(column: str, values: list) -> Column:
    """``column IN (values)``, with None meaning the NULL partition."""
    real = [v for v in values if v is not None]
    cond = F.col(column).isin(real) if real else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def merge_into_partitions(wh: Warehouse, table: str, batch: DataFrame, partition_col: str, merge: Merge, placed: bool = False, stored: bool = False) -> list:
    """Replace each partition the batch touches by ``merge(current rows of those partitions, batch)``.

    ``batch`` must carry the table's columns (any order) including
    ``partition_col``; ``merge`` must return the complete new content of every
    touched partition.  The batch is written to a scratch table first (it is
    read twice, and this cuts its lineage back to its sources); its distinct
    partition values are a bounded list (one per day or bucket) read to the
    driver.  Returns them.  With ``placed`` the merged rows are written where they lie,
    otherwise they are first brought together by partition.  A ``stored`` batch, read
    from another table as it is, is not copied.
    """
    columns = wh.read(table).columns
    batch_scratch = wh.scratch_name(table + "_batch")
    try:
        staged = batch.select(*columns)
        if not stored:
            staged.write.saveAsTable(wh.qualified(batch_scratch), format="parquet")
            staged = wh.read(batch_scratch)
        values = [r[0] for r in staged.select(partition_col).distinct().collect()]
        if not values:
            return []
        current = wh.read(table).where(partition_filter(partition_col, values))
        merged = merge(current, staged).select(*columns)
        if not placed:
            merged = merged.hint("rebalance", partition_col)
        merged.write.insertInto(wh.qualified(table), overwrite=True)
        return values
    finally:
        wh.drop(batch_scratch)


def clear_partition(wh: Warehouse, table: str, column: str, value: object) -> None:
    """Remove all rows of one partition, files included."""
    literal = "null" if value is None else f"'{value}'"
    target = f"{wh.qualified(table)} PARTITION (`{column}` = {literal})"
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in wh.read(table).schema.fields if f.name != column)
    # dropping the partition alone would leave its files behind
    wh.spark.sql(f"INSERT OVERWRITE {target} SELECT {nothing} WHERE false")
    wh.spark.sql(f"ALTER TABLE {wh.qualified(table)} DROP IF EXISTS PARTITION (`{column}` = {literal})")


def delete_rows(wh: Warehouse, table: str, partition_col: str, gone: DataFrame, key: str) -> None:
    """Remove the rows whose ``key`` is in ``gone``; only partitions that hold such rows are rewritten."""
    rows = wh.read(table).join(gone, key, "left_semi")
    merge_into_partitions(wh, table, rows, partition_col, lambda current, _: current.join(gone, key, "left_anti"))
    # an overwrite leaves a partition alone for which it has no rows: it held nothing else
    for (value,) in wh.read(table).join(gone, key, "left_semi").select(partition_col).distinct().collect():
        clear_partition(wh, table, partition_col, value)
