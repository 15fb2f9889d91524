"""Load landed JSON Lines files from storage into typed staging rows.

* :func:`json_load_auto` binds top-level keys to columns by exact name;
* :func:`json_load_paths` binds the i-th JSON path of a mapping to the i-th column;
* :func:`json_load_templated` fills a run's hour or values into a key template first, so a
  run reads only its own slice.

Each returns rows that fail the job on the first bad line when written, so an
append of them commits all lines or none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playstar.sources.json_staging import check_mapping, parse_lines, strict_rows
from playstar.sources.landing import read_json_lines_files, render_key


def json_load_auto(spark: SparkSession, root: str, prefixes: Sequence[str], schema: T.StructType) -> DataFrame:
    """Rows of every JSON object under the prefixes, keys matched to column names exactly."""
    return strict_rows(parse_lines(read_json_lines_files(spark, root, prefixes), schema), schema)


def json_load_paths(
    spark: SparkSession, root: str, prefixes: Sequence[str], schema: T.StructType, paths: Sequence[str]
) -> DataFrame:
    """Rows through a positional path mapping, checked against the columns before reading."""
    paths = check_mapping(paths, schema)
    return strict_rows(parse_lines(read_json_lines_files(spark, root, prefixes), schema, paths), schema)


def json_load_templated(
    spark: SparkSession,
    root: str,
    key_template: str,
    run: datetime | Mapping[str, str],
    schema: T.StructType,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the one slice named by the template filled from a run's hour or values.

    End templates with ``/`` so hour 1 never matches hours 10 and 11; a slice
    without files fails when listed.
    """
    key = render_key(key_template, run)
    lines = read_json_lines_files(spark, root, [key])
    if paths is not None:
        paths = check_mapping(paths, schema)
    return strict_rows(parse_lines(lines, schema, paths), schema)
