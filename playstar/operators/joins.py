"""The four joins of the star: title lookups, latest rows per key, and key deletion.

None forces a join algorithm.  The catalogue grows with the data, so it is never
broadcast by hand; adaptive execution broadcasts it when its runtime size is
under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise runs a
sort-merge join whose skewed (hot-title) partitions it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_by_title(plays: DataFrame, songs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Left outer join of plays to catalogue rows on ``song = title`` exactly.

    Unmatched plays keep one row with NULL ``song_id``/``artist_id``; shared
    titles and repeated catalogue rows multiply a play.  Adds ``song_id``,
    ``artist_id`` and the catalogue's ``carry`` columns to the play columns.
    """
    cat = songs.select(
        F.col("title").alias("_title"), F.col("song_id"), F.col("artist_id"), *carry
    ).where(F.col("_title").isNotNull())
    return plays.join(cat, plays["song"] == cat["_title"], "left").drop("_title")


def join_by_title_artist_duration(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left outer join on title, artist name and exact duration; adds ``song_id``, ``artist_id``."""
    cat = songs.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist"),
        F.col("duration").alias("_duration"),
        F.col("song_id"),
        F.col("artist_id"),
    ).where(F.col("_title").isNotNull() & F.col("_artist").isNotNull() & F.col("_duration").isNotNull())
    cond = (
        (plays["song"] == cat["_title"])
        & (plays["artist"] == cat["_artist"])
        & (plays["length"] == cat["_duration"])
    )
    return plays.join(cat, cond, "left").drop("_title", "_artist", "_duration")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals their key's maximum; ties and repeats all stay.

    Rows with a NULL key or order value never qualify.  Written as a ``rank() = 1``
    filter, which Spark plans as a partial ``WindowGroupLimit`` before the shuffle:
    each map task forwards only its locally top-ranked rows per key, so a hot key
    (one account with a third of all rows) sends a handful of rows, not all of them.
    """
    cond = F.col(order_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (
        df.where(cond)
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def delete_matching(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], insert: bool = False, together: Sequence[str] = (), parts: int = 1
) -> DataFrame:
    """Target rows with no key match in the batch (NULL keys never match), with ``insert`` followed by the batch's rows.

    With ``insert`` the rows of both move once.  ``together`` names columns that the key decides: rows
    equal in them then lie in one of ``parts`` partitions, in the order of these columns and the key.
    """
    if not insert:
        return target.join(batch.select(*keys).dropna().distinct(), list(keys), "left_anti")
    both = target.withColumn("_new", F.lit(False)).unionByName(batch.select(*target.columns, F.lit(True).alias("_new")))
    if together:
        both = both.repartition(parts, *together)
    same_key = Window.partitionBy(*together, *[k for k in keys if k not in together])
    no_key = F.concat(*[F.col(k).cast("string") for k in keys]).isNull()
    both = both.withColumn("_replaced", F.max("_new").over(same_key))
    return both.where(F.col("_new") | ~F.col("_replaced") | no_key).drop("_new", "_replaced")
