"""Captures judged by the URL lists that were in force when they were fetched.

A list is a history of dated entries: at a date a domain was put on a category
(``added``) or taken off it.  Entries become validity intervals, and each capture is
joined with the intervals that hold at its fetch time and name its host or one of the
host's parent domains.  The longest such domain decides, then the first category in
order.

The lists are matched with the distinct hosts first.  A host's intervals, as many as its
domains' changes, then meet its captures in one join, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The URL's host in lower case, without user, port and a final dot; empty if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, category, valid_from, valid_to) from entries (domain, category, dated, added).

    ``valid_from`` is included, ``valid_to`` is not and is NULL while the entry stands.  Of
    entries for one domain, category and date, one that adds wins.  Repeated entries
    change nothing.  Entries without a domain, category or date are ignored.
    """
    domain = F.translate(F.regexp_replace("domain", r"^\.+|\.+$", ""), _UPPER, _LOWER)
    states = (
        entries.select(domain.alias("domain"), "category", "dated", F.coalesce("added", F.lit(False)).alias("added"))
        .where((F.col("domain") != "") & F.col("category").isNotNull() & F.col("dated").isNotNull())
        .groupBy("domain", "category", "dated").agg(F.max("added").alias("added"))
    )
    history = Window.partitionBy("domain", "category").orderBy("dated")
    changes = states.withColumn("before", F.coalesce(F.lag("added").over(history), F.lit(False))).where("added != before")
    return changes.withColumn("valid_to", F.lead("dated").over(history)).where("added").select("domain", "category", F.col("dated").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with listed, list_domain, list_category and listed_since as of the fetch time.

    Captures without a host or fetch time are not listed.  Columns of these names are replaced.
    """
    new = ("listed", "list_domain", "list_category", "listed_since")
    rows = captures.select(*[c for c in captures.columns if c not in new], url_host(F.col(url)).alias("_host"))
    labels = F.split("_host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = rows.select("_host").where("_host != ''").distinct().select("_host", F.explode(parents).alias("domain"))
    rule = F.struct((-F.length("domain")).alias("rank"), "category", "valid_from", "valid_to", "domain")
    rules = hosts.join(validity_intervals(entries), "domain").groupBy("_host").agg(F.sort_array(F.collect_list(rule)).alias("_rules"))
    at = F.col(fetched_at)
    in_force = F.filter("_rules", lambda r: (r["valid_from"] <= at) & (r["valid_to"].isNull() | (at < r["valid_to"])))
    found = rows.join(rules, "_host", "left").withColumn("_rule", F.get(in_force, F.lit(0)))
    return found.select(
        *[c for c in rows.columns if c != "_host"],
        F.col("_rule").isNotNull().alias("listed"),
        F.col("_rule.domain").alias("list_domain"),
        F.col("_rule.category").alias("list_category"),
        F.col("_rule.valid_from").alias("listed_since"),
    )
