"""Parse landed JSON lines into typed staging rows.

Two ways to bind JSON to columns:

* **paths**: a mapping of one JSON path per column, in column order (the i-th
  path fills the i-th column), e.g. ``$['userId']`` for ``user_id``;
* **auto**: each column takes the top-level key spelled exactly like it.

Each non-blank line must be exactly one JSON object.  It is parsed once into a
``VARIANT`` (inside ``[...]``, so two objects on one line are a syntax error
instead of silently keeping the first), and each column is read with
``try_variant_get(v, path, 'string')`` and converted by the rules below, all
with built-in JVM expressions (no Python per row):

* strings are kept exactly, with JSON escapes decoded and no trimming;
* absent key, JSON null, or ``""`` in a non-string column gives NULL;
* integer columns accept numbers and numeric text with a zero fraction
  (``"1547337600000.0"``, ``1.5473376e12``); text such as ``"x"``, a non-zero fraction or an
  out-of-range value does not convert;
* doubles accept numbers and numeric text.

A line that is not one object, or a value that does not convert, is *bad*.
:func:`parse_lines` marks bad lines with a reason; :func:`strict_rows` makes
the load fail on the first bad line (inside the write job, so nothing is
committed), :func:`split_good_bad` diverts bad lines to a quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the error of a load that a bad line stopped begins.
BAD_LINE = "bad JSON line"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


class MappingError(ValueError):
    """The path mapping does not fit the target table."""


def auto_paths(schema: T.StructType) -> list[str]:
    """Top-level key paths equal to the column names."""
    return ["$['" + f.name.replace("\\", "\\\\").replace("'", "\\'") + "']" for f in schema.fields]


def check_mapping(paths: Sequence[str], schema: T.StructType) -> list[str]:
    """Reject a mapping whose path count differs from the column count (before reading)."""
    paths = list(paths)
    if len(paths) != len(schema.fields):
        raise MappingError(f"path mapping has {len(paths)} paths for {len(schema.fields)} columns")
    return paths


def paths_from_table(mapping: DataFrame, schema: T.StructType) -> list[str]:
    """Paths of a ``(position, json_path)`` mapping table, in position order, checked.

    The mapping is configuration (one row per column), so it is read to the driver.
    """
    rows = mapping.select("position", "json_path").orderBy("position").collect()
    return check_mapping([r["json_path"] for r in rows], schema)


def _blank(line: Column) -> Column:
    return line.isNull() | (F.regexp_replace(line, r"\s", "") == F.lit(""))


def _is_whole(number: Column) -> Column:
    """Whether the text of a number has no fraction once its exponent is applied; its digits decide, however small they make it."""
    part = lambda k: F.regexp_extract(number, r"^\s*[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*$", k)
    digits = F.concat(part(1), part(2))
    significant = F.regexp_replace(digits, "0+$", "")
    behind_point = F.length(part(2)) - F.coalesce(part(3).try_cast("int"), F.lit(0)) - F.length(digits) + F.length(significant)
    return ~number.rlike("[.eE]") | (significant == "") | (behind_point <= 0)


def _convert(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, does-not-convert flag) for the text of one JSON value."""
    if isinstance(dtype, T.StringType):
        return raw, F.lit(False)
    empty = raw.isNull() | (raw == F.lit(""))
    if isinstance(dtype, _INTEGRAL):
        typed = F.when(_is_whole(raw), raw.try_cast("decimal(38,9)").try_cast(dtype))
    elif isinstance(dtype, _FRACTIONAL):
        typed = F.when(raw.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), raw.try_cast(dtype))
    else:
        typed = raw.try_cast(dtype)
    typed = F.when(~empty, typed)
    bad = ~empty & typed.isNull()
    return typed, bad


def parse_lines(
    lines: DataFrame, schema: T.StructType, paths: Sequence[str] | None = None, line_col: str = "line"
) -> DataFrame:
    """Typed columns of ``schema`` for each non-blank line, plus ``_reason`` (NULL for a good line).

    Other input columns (``object_key``, ``line_no``) are kept in front.
    """
    paths = check_mapping(paths, schema) if paths is not None else auto_paths(schema)
    line = F.col(line_col)
    keep = [c for c in lines.columns if c != line_col]
    x = with_object(lines, line)

    typed_cols, reasons = [], []
    for f, path in zip(schema.fields, paths):
        raw = F.try_variant_get(F.col("_v"), path, "string")
        typed, bad = _convert(raw, f.dataType)
        typed_cols.append(typed.alias(f.name))
        reasons.append(F.when(bad, F.concat(F.lit(f"{f.name}: cannot convert "), raw)))
    reason = F.when(~F.col("_ok"), F.lit("not exactly one JSON object")).otherwise(F.coalesce(*reasons))
    return x.select(*keep, line, *typed_cols, reason.alias("_reason"))


def with_object(lines: DataFrame, line: Column) -> DataFrame:
    """The lines that are not blank, with ``_ok`` (exactly one JSON object) and that object, ``_v``."""
    x = lines.where(~_blank(line))
    # the parser ignores text behind a closed value: a surplus "]" closes the first wrapping but breaks the second, "}" the other way round
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    x = x.withColumn("_arr", F.try_variant_get(wrapped, "$", "array<variant>"))
    closed = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull()
    is_object = (F.size(F.col("_arr")) == 1) & line.rlike(r"^\s*\{") & closed
    x = x.withColumn("_ok", F.coalesce(is_object, F.lit(False)))
    return x.withColumn("_v", F.when(F.col("_ok"), F.col("_arr")[0]))


def key_profile(lines: DataFrame, staged: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per source (first part of the object key) and top-level JSON key: the lines that have it, by kind of value.

    ``staged`` tells, per source prefix, the JSON paths that staging reads.  Lines that are
    not exactly one JSON object are left out.  Keys compare exactly.
    """
    read = [F.lit(source + path) for source, paths in staged.items() for path in paths]
    values = with_object(lines, F.col("line")).where("_ok").select(
        F.substring_index("object_key", "/", 1).alias("source"), F.explode(F.from_json("line", "map<string,variant>")).alias("key", "value")
    )
    kind = F.schema_of_variant("value")
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    counted = values.select("source", "key", kind.alias("_kind"), number.alias("_number")).groupBy("source", "key").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("_kind") == "VOID").alias("null_lines"),
        F.count_if(F.col("_kind") == "STRING").alias("text_lines"),
        F.count_if("_number").alias("number_lines"),
    )
    path = F.concat("source", F.lit("/$['"), "key", F.lit("']"))
    return counted.withColumn("staged", path.isin(read))


def strict_rows(
    parsed: DataFrame,
    schema: T.StructType,
    where: Sequence[str] = ("object_key", "line_no"),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Staging rows that raise on the first bad line when computed (nothing is committed).

    The check sits in the first column's expression, so it runs in the same
    pass that writes the rows.  ``carry`` columns are kept after the schema's.
    """
    first, *rest = schema.fieldNames()
    loc = [F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in where if c in parsed.columns]
    msg = F.concat_ws(":", *loc) if loc else F.lit("?")
    guard = F.when(
        F.col("_reason").isNotNull(),
        F.raise_error(F.concat(F.lit(BAD_LINE + " "), msg, F.lit(": "), F.col("_reason"))),
    ).otherwise(F.col(first))
    return parsed.select(guard.cast(schema[first].dataType).alias(first), *rest, *carry)


def split_good_bad(parsed: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(staging rows of good lines, quarantine rows ``object_key, line_no, line, reason``)."""
    good = parsed.where(F.col("_reason").isNull()).select(*schema.fieldNames())
    bad = parsed.where(F.col("_reason").isNotNull()).select(
        "object_key", "line_no", "line", F.col("_reason").alias("reason")
    )
    return good, bad


def paths_from_mapping_file(spark, path: str, schema: T.StructType) -> list[str]:
    """Paths of a mapping file ``{"jsonpaths": ["$['ts']", ...]}``, checked against ``schema``.

    The file is a few hundred bytes of configuration; it is read whole to the driver.
    """
    import json

    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    doc = json.loads(text)
    if not isinstance(doc, dict) or not isinstance(doc.get("jsonpaths"), list):
        raise MappingError(f"{path}: expected an object with a 'jsonpaths' list")
    return check_mapping(doc["jsonpaths"], schema)
