"""Row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def is_play(page: Column | str = "page") -> Column:
    """True for a play: the page is exactly ``NextSong`` (case and spaces count; NULL is no play)."""
    p = F.col(page) if isinstance(page, str) else page
    return F.coalesce(p == F.lit(PLAY_PAGE), F.lit(False))


def filter_plays(events: DataFrame, page: str = "page") -> DataFrame:
    """Keep events whose page is exactly ``NextSong``; pushed down to the scan as ``page = 'NextSong'``."""
    return events.where(F.col(page) == F.lit(PLAY_PAGE))
