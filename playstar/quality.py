"""Data-quality checks over the star's tables.

* :func:`run_sql_checks` runs configured SQL checks one after another; each
  check's first cell is compared with its expected value.  A check whose SQL
  fails or returns no rows fails by itself: it never stops later checks and
  never lends them an earlier result.
* :func:`null_checks` counts NULLs in key columns with one aggregate per table.
* :func:`enforce` raises naming the first failing check, after all are reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_no", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("expected_result", T.LongType()),
        T.StructField("actual", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

NULL_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("null_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

# The five NULL checks the hourly job runs: (table, column).
STAR_NULL_CHECKS = (
    ("users", "user_id"),
    ("artists", "name"),
    ("songs", "song_id"),
    ("time", "weekday"),
    ("users", "first_name"),
)


class QualityCheckError(ValueError):
    """At least one quality check did not pass."""


@dataclass(frozen=True)
class SqlCheck:
    check_no: int
    name: str | None
    check_sql: str
    expected_result: int

    def display_name(self) -> str:
        if self.name is None or not self.name.strip():
            return f"check {self.check_no}"
        return self.name


def checks_from_table(df: DataFrame) -> list[SqlCheck]:
    """Checks of a ``(check_no, name, check_sql, expected_result)`` table, in check_no order.

    The table is configuration, a handful of rows, so it is read to the driver.
    """
    rows = df.orderBy("check_no").collect()
    return [SqlCheck(r["check_no"], r["name"], r["check_sql"], r["expected_result"]) for r in rows]


def _first_cell(query: Callable[[str], DataFrame], sql: str):
    rows = query(sql).limit(1).collect()
    if not rows:
        return "no_rows", None
    v = rows[0][0]
    return "value", (None if v is None else int(v))


def run_sql_checks(
    spark: SparkSession, checks: Sequence[SqlCheck], query: Callable[[str], DataFrame] | None = None
) -> DataFrame:
    """Run every check in order and return the report (check_no, name, expected, actual, status).

    ``query`` turns a check's text into its rows, by default over the session's current
    database; :meth:`~playstar.sinks.warehouse.Warehouse.query` reads a warehouse's tables.
    """
    out = []
    for c in checks:
        try:
            kind, actual = _first_cell(query or spark.sql, c.check_sql)
        except Exception:
            out.append((c.check_no, c.display_name(), c.expected_result, None, "error"))
            continue
        if kind == "no_rows":
            status = "no_rows"
        else:
            status = "pass" if actual is not None and actual == c.expected_result else "fail"
        out.append((c.check_no, c.display_name(), c.expected_result, actual, status))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def null_checks(tables: Mapping[str, DataFrame], checks: Iterable[tuple[str, str]] = STAR_NULL_CHECKS) -> list[tuple]:
    """(table, column, null rows, passed) per check, one fused aggregate per table."""
    checks = list(checks)
    by_table: dict[str, list[str]] = {}
    for t, c in checks:
        by_table.setdefault(t, []).append(c)
    counts: dict[tuple[str, str], int] = {}
    for t, cols in by_table.items():
        row = tables[t].agg(
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n{i}") for i, c in enumerate(cols)]
        ).first()
        for i, c in enumerate(cols):
            counts[(t, c)] = int(row[f"n{i}"] or 0)
    return [(t, c, counts[(t, c)], counts[(t, c)] == 0) for t, c in checks]


def null_check_report(spark: SparkSession, results: list[tuple]) -> DataFrame:
    return spark.createDataFrame(results, NULL_REPORT_SCHEMA)


def enforce(report: DataFrame, status_col: str = "status", name_col: str = "name", order_col: str = "check_no") -> None:
    """Raise :class:`QualityCheckError` naming the first check whose status is not 'pass'."""
    failing = report.where(F.col(status_col) != "pass").orderBy(order_col).limit(1).collect()
    if failing:
        r = failing[0]
        raise QualityCheckError(f"quality check failed: {r[name_col]} ({r[status_col]})")


def enforce_null_checks(results: list[tuple]) -> None:
    """Raise naming the first NULL check that found NULLs."""
    for t, c, n, passed in results:
        if not passed:
            raise QualityCheckError(f"quality check failed: {t}.{c} has {n} NULL rows")
