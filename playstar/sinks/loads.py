"""Loads into the star: staging appends, dimension replace and append, typed loads, resets.

Dimension loads never touch the target until the new rows are fully computed:
they are first written to a folder of their own, optionally validated there with one aggregate, and
only then take the old rows' place.  Inserts bind by position, like ``INSERT INTO t SELECT``, and
convert each value to the target's type; one that does not convert fails the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.operators.align import align_to_target
from playstar.schemas import DIMENSION_SPECS, TableSpec
from playstar.sinks.warehouse import Warehouse


def _rows(wh: Warehouse, source: DataFrame | str) -> DataFrame:
    return wh.query(source) if isinstance(source, str) else source


def _converted(column: str, source: T.DataType, target: T.StructField) -> Column:
    """The column in the target's type; a value that does not convert raises."""
    value = F.col(column)
    if source == target.dataType:
        return value.alias(target.name)
    typed = value.try_cast(target.dataType)
    message = F.concat(F.lit(f"{target.name}: no {target.dataType.simpleString()}: "), value.cast("string"))
    return F.when(value.isNotNull() & typed.isNull(), F.raise_error(message).cast(target.dataType)).otherwise(typed).alias(target.name)


def _by_position(df: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    """``df`` in the target's columns and types, position by position (widths must agree)."""
    target = wh.read(table).schema.fields
    if len(target) != len(df.columns):
        raise ValueError(f"{table}: {len(df.columns)} columns for a table of {len(target)}")
    numbered = df.toDF(*[f"_{i}" for i in range(len(target))])
    return numbered.select(*[_converted(f"_{i}", f.dataType, t) for i, (f, t) in enumerate(zip(df.schema.fields, target))])


def staging_append(wh: Warehouse, table: str, rows: DataFrame, schema) -> None:
    """Append rows to a staging table (created if missing) without clearing or de-duplicating."""
    wh.create(table, schema)
    align_to_target(rows, schema).write.insertInto(wh.qualified(table))


def staging_replace(wh: Warehouse, table: str, rows: DataFrame, schema) -> None:
    """Empty a staging table, then load rows into it (the batch jobs' staging)."""
    wh.create(table, schema)
    align_to_target(rows, schema).write.insertInto(wh.qualified(table), overwrite=True)


@dataclass
class LoadResult:
    """Outcome of a dimension load: rule violations found and whether the table changed."""

    table: str
    violations: list[tuple[str, str, int]]
    loaded: bool


def rule_violations(df: DataFrame, spec: TableSpec) -> list[tuple[str, str, int]]:
    """(column, rule, violating rows) for every rule of ``spec``, from one aggregate over ``df``."""
    rules = spec.rules()
    if not rules:
        return []
    aggs = []
    for i, (col, rule, limit) in enumerate(rules):
        bad = F.col(col).isNull() if rule == "not_null" else F.octet_length(F.col(col)) > F.lit(limit)
        aggs.append(F.count_if(bad).cast("bigint").alias(f"r{i}"))
    row = df.agg(*aggs).first()
    return [(col, rule, int(row[f"r{i}"])) for i, (col, rule, _) in enumerate(rules)]


def dimension_replace(
    wh: Warehouse, table: str, rows: DataFrame | str, spec: TableSpec | None = None
) -> LoadResult:
    """Replace a dimension's rows by ``rows`` (bound by position), or by those of a SQL text over the warehouse.

    The table keeps its columns, types and NOT NULL rules.  If ``spec`` is given, violations of its
    rules are counted and any keeps the old rows, as does a failure at any step.
    """
    rows = _rows(wh, rows)
    if not wh.exists(table):
        if spec is not None:
            wh.create(table, spec.schema, not_null=spec.not_null)
        else:
            wh.create(table, rows.schema)
    rows = _by_position(rows, wh, table)
    violations: list[tuple[str, str, int]] = []

    def keeps_rules(new: DataFrame) -> bool:
        violations.extend(rule_violations(new, spec))
        return all(n == 0 for _, _, n in violations)

    loaded = wh.replace(table, rows, keeps_rules if spec is not None else None)
    return LoadResult(table, violations, loaded)


def dimension_append(wh: Warehouse, table: str, rows: DataFrame | str) -> None:
    """Insert rows, or those of a SQL text, into an existing dimension, keeping its rows even on equal keys."""
    _by_position(_rows(wh, rows), wh, table).write.insertInto(wh.qualified(table))


def create_typed_tables(wh: Warehouse, specs=DIMENSION_SPECS) -> None:
    """``CREATE TABLE IF NOT EXISTS`` each typed dimension with its NOT NULL columns."""
    for spec in specs:
        wh.create(spec.name, spec.schema, not_null=spec.not_null)


def typed_table_load(wh: Warehouse, candidates: dict[str, DataFrame], specs=DIMENSION_SPECS) -> list[tuple]:
    """Load each candidate into its typed table, rejecting a whole table on any violation.

    Returns one (table_name, column_name, rule, violations, loaded) tuple per rule.
    """
    create_typed_tables(wh, specs)
    out: list[tuple] = []
    for spec in specs:
        if spec.name not in candidates:
            continue
        res = dimension_replace(wh, spec.name, candidates[spec.name], spec)
        out += [(spec.name, col, rule, n, res.loaded) for col, rule, n in res.violations]
    return out


def table_reset(wh: Warehouse, tables) -> None:
    """Drop tables if they exist, so the next load rebuilds them from empty."""
    for t in tables:
        wh.drop(t)
