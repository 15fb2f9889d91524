"""Quality rules for documents: fixed limits, and robust outliers among each source's documents.

A document's statistics become a vector (log of the mean word length, symbols per word,
share of repeated lines, share of words in repeated five-word windows).  For every
language and source the minimum-covariance-determinant estimate finds the centre and
spread of the tightest three quarters of the documents; a document whose Mahalanobis
distance from them is beyond ``MAX_DISTANCE`` is rejected.  Each concentration step
keeps the three quarters that are nearest to the last estimate and estimates anew; of
two starts the one that ends with the smaller determinant counts.

A source's estimate is averaged with its language's, and that with the one of all
documents, as if ``PRIOR`` documents of the wider group were among its own.  So a
source of three documents is judged nearly like its language, and a large one by itself.

Words are separated by space, \\t, \\n, \\v, \\f and \\r.  NULL text counts as empty and
fails the fixed limits; NULL languages and sources are groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.tables import written

MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5
CORE_SHARE = 0.75
#: Makes the spread of the nearest three quarters of a 4-dimensional normal sample that of the whole.
CORE_TO_ALL = 1.485
STEPS = 4
#: Squared distance that one in 100,000 documents of a 4-dimensional normal sample exceeds.
MAX_DISTANCE = 28.5
#: Documents of the wider group that each estimate counts besides its own.
PRIOR = 100
#: Statistics with the standard deviation that is added to each, the differences that never matter.
RESOLUTION = {"length": 0.12, "symbols": 0.05, "lines": 0.15, "repeats": 0.05}
_DIM = range(len(RESOLUTION))
_PAIRS = [(i, j) for i in _DIM for j in range(i + 1)]
_MOMENTS = [*[f"m{i}" for i in _DIM], *[f"c{i}{j}" for i, j in _PAIRS]]
_GROUP = ["lang_key", "source_key"]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text but with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words."""
    space = r"[\x20\x09-\x0D]"
    rest = [c for c in docs.columns if c != text]
    full = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(*rest, F.array_remove(F.split(full, space + "+"), "").alias("_words"), lines.alias("_lines"))
    # each select's columns are evaluated once and then read by the next one's lambdas
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    last = F.size("_words") - WINDOW
    rows = rows.select(
        *rest,
        F.size("_words").cast("long").alias("n_words"),
        F.array_join("_words", "").alias("_joined"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    numbered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn(
        "_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), numbered).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    ).drop("_windows")
    twice = F.filter("_sorted", lambda w, k: (w["h"] == F.get("_sorted", k - 1)["h"]) | (w["h"] == F.get("_sorted", k + 1)["h"]))
    rows = rows.withColumn("_starts", F.sort_array(F.transform(twice, lambda w: w["i"]))).drop("_sorted")
    covered = F.transform("_starts", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - i, F.lit(WINDOW))))
    return rows.select(
        *rest,
        "n_words",
        F.length("_joined").cast("long").alias("word_chars"),
        (F.length("_joined") - F.length(F.regexp_replace("_joined", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        "n_lines",
        "n_dup_lines",
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)


def _distance() -> Column:
    """Squared Mahalanobis distance of x0.. from the group's centre m0.., by its Cholesky factor l00.."""
    z: list[Column] = []
    for i in _DIM:
        z.append((F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * z[k] for k in range(i)), F.lit(0.0))) / F.col(f"l{i}{i}"))
    return sum((x * x for x in z), F.lit(0.0))


def _factored(groups: DataFrame) -> DataFrame:
    """Adds the Cholesky factor l00, l10, l11.. of the covariances c00, c10, c11.."""
    added = list(RESOLUTION.values())
    for i in _DIM:
        for j in range(i + 1):
            left = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            # rounding can't take a variance below the resolution that was added to it
            value = F.sqrt(F.greatest(left, F.lit(0.0)) + added[i] ** 2) if i == j else left / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", value)
    return groups


def core_estimates(vectors: DataFrame) -> DataFrame:
    """Centre m0.. and covariances c00.. of each group's densest ``CORE_SHARE``, and its number of documents n."""
    plain = [F.avg(f"x{i}").alias(f"m{i}") for i in _DIM]
    plain += [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in _PAIRS]
    quartiles = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in _DIM]
    first = written(vectors.groupBy(*_GROUP).agg(*plain, *quartiles), "starts")
    middle = [F.col(f"q{i}")[1].alias(f"m{i}") for i in _DIM]
    middle += [(((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PAIRS]
    means = first.select(*_GROUP, F.lit("means").alias("start"), *[c for c in first.columns if c[0] in "mc"])
    model = written(_factored(means.union(first.select(*_GROUP, F.lit("medians"), *middle))), "estimates")
    for _ in range(STEPS):
        # the estimates and limits are written, so that Spark knows their size and joins small ones without moving a large source to one task
        near = vectors.join(model, _GROUP).select(*_GROUP, "start", *[f"x{i}" for i in _DIM], _distance().alias("distance"))
        limits = near.groupBy(*_GROUP, "start").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"), F.count("*").alias("n"))
        core = near.join(written(limits, "limits"), [*_GROUP, "start"]).where("distance <= limit").groupBy(*_GROUP, "start")
        moments = [F.avg(f"x{i}").alias(f"m{i}") for i in _DIM]
        moments += [(F.covar_pop(f"x{i}", f"x{j}") * CORE_TO_ALL).alias(f"c{i}{j}") for i, j in _PAIRS]
        model = written(_factored(core.agg(*moments, F.max("n").alias("n"))), "estimates")
    determinant = sum((F.log(f"l{i}{i}") for i in _DIM), F.lit(0.0))
    values = ["n", *_MOMENTS]
    return model.groupBy(*_GROUP).agg(F.min_by(F.struct(*values), F.struct(determinant, "start")).alias("best")).select(*_GROUP, "best.*")


def _averaged(groups: DataFrame, wider: DataFrame, key: str) -> DataFrame:
    """Estimates of ``groups`` with ``PRIOR`` documents of the wider group of the same ``key`` counted in."""
    both = groups.join(wider.select(key, F.struct(*_MOMENTS).alias("wider")), key)
    return both.select(*_GROUP, "n", *[((F.col("n") * F.col(c) + PRIOR * F.col(f"wider.{c}")) / (F.col("n") + PRIOR)).alias(c) for c in _MOMENTS])


def group_models(vectors: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the spread by which each language's and source's documents are judged."""
    of_all, of_lang = F.struct(F.lit("").alias("lang_key"), F.lit("").alias("source_key")), F.struct("lang_key", F.lit("").alias("source_key"))
    every = vectors.select(F.explode(F.array(of_all, of_lang, F.struct(*_GROUP))).alias("group"), *[f"x{i}" for i in _DIM])
    found = written(core_estimates(every.select("group.*", *[f"x{i}" for i in _DIM])), "cores")
    languages = _averaged(found.where("lang_key != '' and source_key = ''"), found.where("lang_key = ''"), "source_key")
    return written(_factored(_averaged(found.where("source_key != ''"), languages, "lang_key")), "models")


def judged(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` without the text but with its statistics, base_failed, distance (NULL if base_failed) and kept.

    Columns of ``docs`` that have the name of a result column are left out.
    """
    made = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"}
    rest = [c for c in docs.columns if c != text and c not in made]
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_row"), F.to_json(F.struct(F.col(lang).alias("k"))).alias("lang_key"),
                       F.to_json(F.struct(F.col(source).alias("k"))).alias("source_key"), F.col(text).alias("text"))
    n = F.greatest("n_words", F.lit(1))
    vector = [F.log(F.greatest("word_chars", F.lit(1)) / n), F.col("n_symbols") / n, F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_repeat_words") / n]
    rows = text_statistics(docs).select("*", base_failed().alias("base_failed"), *[v.alias(f"x{i}") for i, v in enumerate(vector)])
    rows = written(rows, "statistics")
    models = group_models(rows.where(~F.col("base_failed")).select(*_GROUP, *[f"x{i}" for i in _DIM]))
    measured = rows.join(models.drop("n"), _GROUP, "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    names = [c for c in rows.columns if c not in ("_row", *_GROUP, *[f"x{i}" for i in _DIM])]
    return measured.select("_row.*", *names, "distance", (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged."""
    key = F.xxhash64(F.struct("*")), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    marked = docs.select(F.struct("*").alias("row"), F.struct(*key).alias("key"))
    light = docs.select(F.struct(*key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    good = judged(light).where("kept").select("key").distinct()
    return marked.join(good, "key", "left_semi").select("row.*")
