"""Column expressions: epoch conversion, UTC calendar parts, play ids, JSON value casts."""

from playstar.functions.calendar import (
    calendar_parts,
    epoch_ms_to_timestamp,
    utc_date,
    utc_hour_start,
)
from playstar.functions.keys import surrogate_key

__all__ = [
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "surrogate_key",
    "utc_date",
    "utc_hour_start",
]
