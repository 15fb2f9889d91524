"""Epoch-millisecond time handling that never depends on the session time zone.

Event times are epoch milliseconds.  They are turned into a zone-free
``timestamp_ntz`` by adding whole seconds (milliseconds divided by 1000,
truncated toward zero) to 1970-01-01 00:00:00, so every calendar part is a
UTC part whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Zone-free timestamp of whole seconds: epoch + (ms div 1000) seconds; NULL stays NULL."""
    # Spark's integral `div` truncates toward zero: -1 ms is second 0, -1999 ms second -1.
    seconds = F.call_function("div", _col(ms).cast("bigint"), F.lit(1000))
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def day_number(ms: Column | str) -> Column:
    """Days from the epoch to an epoch-millisecond value, rounded down."""
    return F.call_function("div", _col(ms) - F.pmod(_col(ms), F.lit(DAY_MS)), F.lit(DAY_MS))


def in_days(ms: Column | str, days: Iterable[int | None]) -> Column:
    """True for values within the days of these numbers; None stands for NULL values.

    Days in a row make one range, which scans can skip files by.
    """
    days = set(days)
    known = sorted(days - {None})
    found = _col(ms).isNull() if None in days else F.lit(False)
    starts = [d for d in known if d - 1 not in days]
    ends = [d for d in known if d + 1 not in days]
    for start, end in zip(starts, ends):
        found = found | ((_col(ms) >= start * DAY_MS) & (_col(ms) < (end + 1) * DAY_MS))
    return found


def utc_hour_start(ms: Column | str) -> Column:
    """UTC hour of an epoch-millisecond value, as a zone-free timestamp."""
    seconds = F.call_function("div", _col(ms).cast("bigint"), F.lit(1000))
    # arithmetic, as date_trunc would pass through the session time zone and its skipped hours
    return F.timestamp_add("SECOND", seconds - F.pmod(seconds, F.lit(3600)), F.expr(_EPOCH)).cast("timestamp_ntz")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday (0 = Sunday) as smallint.

    ``ts`` must be a zone-free timestamp (see :func:`epoch_ms_to_timestamp`).
    """
    t = _col(ts)
    parts = {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": F.dayofweek(t) - 1,
    }
    return {name: expr.cast("smallint") for name, expr in parts.items()}
