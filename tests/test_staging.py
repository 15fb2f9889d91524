"""JSON staging: compared with a brute-force parse by Python's json module, plus failure cases."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

import pytest
from playstar.schemas import STAGING_EVENTS, STAGING_SONGS
from playstar.sources.json_staging import MappingError, check_mapping, parse_lines, strict_rows

_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
_RANGES = {"int": 2**31, "bigint": 2**63, "smallint": 2**15}


class Bad(Exception):
    pass


def _convert(v, dtype: str):
    if dtype == "string":
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v) if isinstance(v, (dict, list)) else str(v).lower() if isinstance(v, bool) else str(v)
    if v is None or v == "":
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise Bad()
    if dtype == "double":
        try:
            return float(v)
        except ValueError as e:
            raise Bad() from e
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation as e:
        raise Bad() from e
    if d != d.to_integral_value() or abs(d) >= _RANGES[dtype] and d != -_RANGES[dtype]:
        raise Bad()
    return int(d)


def brute_force(lines, schema, keys):
    """Rows (or None when the load must fail) by json.loads per line."""
    out = []
    for line in lines:
        if line is None or _BLANK.fullmatch(line):
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            return None
        if not isinstance(obj, dict):
            return None
        try:
            out.append(tuple(_convert(obj.get(k), f.dataType.simpleString()) for f, k in zip(schema.fields, keys)))
        except Bad:
            return None
    return out


def _keys(paths):
    return [re.fullmatch(r"\$\['(.*)'\]", p).group(1) for p in paths]


# Made-up JSON lines for the conversion rules.
EDGE_LINES = [
    ('{"ts": 1540919166796.0, "userId": "39", "firstName": "Ann", "extra": 1}', True),
    ('{"ts": "1547337600000.0", "userId": 39}', True),
    ('{"userId": ""}', True),
    ('{"userId": null, "firstName": "  padded  "}', True),
    ("   ", True),
    ('{"userId": "x"}', False),
    ('{"userId": 39.5}', False),
    ('{"ts": 1}{"ts": 2}', False),
    ('{"ts": 1', False),
    ("[1, 2]", False),
]


@pytest.mark.parametrize("line,ok", EDGE_LINES)
def test_conversion_rules(spark, line, ok):
    paths = ["$['ts']", "$['userId']", "$['firstName']"] + [f"$['c{i}']" for i in range(10)]
    df = spark.createDataFrame([("k", 1, line)], "object_key string, line_no int, line string")
    parsed = parse_lines(df, STAGING_EVENTS, paths)
    rows = parsed.collect()
    if not line.strip():
        assert rows == []
        return
    assert (rows[0]["_reason"] is None) == ok
    expected = brute_force([line], STAGING_EVENTS, ["ts", "userId", "firstName"] + [f"c{i}" for i in range(10)])
    if ok:
        assert tuple(rows[0][f] for f in STAGING_EVENTS.fieldNames()) == expected[0]
    else:
        assert expected is None


def test_mapping_with_wrong_path_count_is_rejected():
    with pytest.raises(MappingError):
        check_mapping(["$['ts']"] * 12, STAGING_EVENTS)


def test_strict_rows_pass_good_lines(spark):
    df = spark.createDataFrame([("k", 1, '{"song_id": "S1", "year": "1999"}')], "object_key string, line_no int, line string")
    rows = strict_rows(parse_lines(df, STAGING_SONGS), STAGING_SONGS).collect()
    assert rows[0]["song_id"] == "S1" and rows[0]["year"] == 1999
