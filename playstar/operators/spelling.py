"""Titles that typed texts may have meant, by edit distance, without comparing every text with every title.

A title is cut into ``MOST + 1`` segments.  If at most ``MOST`` characters were inserted,
deleted or replaced, one segment is untouched and stands at most ``MOST`` places from where it was.
So texts and titles meet through equal segments, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Greatest distance that is found.
MOST = 2


def _cut(length: Column, segment: Column) -> Column:
    """Where a segment of a title of this length starts."""
    return F.call_function("div", length * segment, F.lit(MOST + 1)).cast("int")


def _key(text: Column, length: Column, segment: Column, start: Column) -> Column:
    """Hash of the text's part at ``start`` as that segment of a title of this length."""
    return F.xxhash64(length, segment, F.substring(text, start + 1, _cut(length, segment + 1) - _cut(length, segment)))


def _title_keys(title: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(MOST)), lambda i: _key(title, F.length(title), i, _cut(F.length(title), i)))


def _typed_keys(typed: Column) -> Column:
    """Keys of all segments that a title within reach may share with the text."""
    size = F.length(typed)

    def of(length: Column, i: Column) -> Column:
        start, last = _cut(length, i), size - _cut(length, i + 1) + _cut(length, i)
        shifts = F.filter(F.sequence(start - MOST, start + MOST), lambda s: (s >= 0) & (s <= last))
        return F.transform(shifts, lambda s: _key(typed, length, i, s))

    lengths = F.sequence(F.greatest(size - MOST, F.lit(0)), size + MOST)
    return F.array_distinct(F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MOST)), lambda i: of(n, i))))))


def closest_titles(typed: DataFrame, titles: DataFrame) -> DataFrame:
    """(typed, title, distance): for each distinct text the titles at the least distance, if that is at most ``MOST``.

    ``typed`` and ``titles`` have a column of that name.  Letter case doesn't count but is kept; ties all stay.
    A text without such a title has one row with NULL title and distance.  NULLs are left out.
    """
    typed = typed.select("typed").dropna().distinct().withColumn("text", F.lower("typed"))
    titles = titles.select("title").dropna().distinct().withColumn("name", F.lower("title"))
    left = typed.select("text").distinct().select("text", F.explode(_typed_keys(F.col("text"))).alias("key"))
    right = titles.select("name").distinct().select("name", F.explode(F.array_distinct(_title_keys(F.col("name")))).alias("key"))
    near = left.join(right, "key").withColumn("distance", F.levenshtein("text", "name", MOST)).where("distance >= 0")
    near = near.select("text", "name", "distance").distinct()
    best = near.withColumn("place", F.rank().over(Window.partitionBy("text").orderBy("distance"))).where("place = 1")
    found = best.join(titles, "name").select("text", "title", "distance")
    return typed.join(found, "text", "left").select("typed", "title", "distance")
