"""Personal data in texts: patterns of known form, and what their contexts lead to.

Mail addresses, IP addresses, card numbers and phone numbers of regular form are found
by rule.  They then seed a search for identifiers in irregular form ("call 555 01 99"):

* an occurrence is a known entity or another token with a digit or ``@``, where
  neighbouring groups of digits are one token; its pattern is the two words before it;
* patterns and the tokens they precede form a weighted graph.  A pattern is as reliable
  as the tokens it was seen with, a token as the patterns it was seen behind.  The known
  entities start as certain, and the scores are passed to and fro a few times.  What
  has become certain leads to new patterns in the next pass;
* tokens behind reliable patterns are reported with the pattern's kind.

Spans count characters, ends excluded.  NULL text counts as empty.

Texts are searched in pieces of about ``PIECE`` characters, cut where nothing can be
found across the cut, so the time for a text grows with its length only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and the conditions before a match change no result; they keep long runs from being read again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Neighbouring groups of digits are one token.
_TOKEN = r"(?<!\S)(?:\+[0-9][\x20().0-9-]+[0-9]\S*+|\(?[0-9][().0-9-]*+(?:\x20\(?[0-9][().0-9-]*+(?=[\s,;:!?]|$))++|[^\s0-9@]*+[0-9@]\S*+)"
SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Characters of a piece, and how much of the text before a piece its first patterns may need.
PIECE, AHEAD = 2000, 60
#: White space ends a piece; a space that digits, brackets, dots or hyphens precede may be within a number.
_PIECES = r"(?s).{%d,}?(?:[\t\n\x0B\f\r]|(?<=[^\x20().0-9-])\x20)|.+" % PIECE
ROUNDS, MIN_SEEDS, MIN_SCORE, MIN_LENGTH = 3, 3, 0.8, 6


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if that has two digits; the sum ends in 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
    "card": lambda m: F.when(F.length(_digits(m)).between(12, 19), _passes_luhn(_digits(m))).otherwise(False),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def _located(text: Column, pattern: str) -> Column:
    """(start, match) of every match: the matches alternate with the pieces that splitting at them leaves."""
    both = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,match:string>>").alias("found"))

    def step(done: Column, piece: Column) -> Column:
        here = done["at"] + F.length(piece["gap"])
        found = F.when(piece["match"].isNull(), done["found"]).otherwise(
            F.concat(done["found"], F.array(F.struct(here.alias("start"), piece["match"].alias("match"))))
        )
        return F.struct((here + F.coalesce(F.length(piece["match"]), F.lit(0))).alias("at"), found.alias("found"))

    return F.aggregate(both, start, step, lambda done: done["found"])


def regular_spans(text: Column) -> Column:
    """Spans (start, kind, end) of the entities of regular form, in order; kind indexes ``KINDS``."""
    present = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}

    def of(k: int, kind: str) -> Column:
        valid = F.filter(_located(text, PATTERNS[kind]), lambda m: VALID[kind](m["match"]))
        spans = F.transform(
            valid, lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("kind"), (m["start"] + F.length(m["match"])).alias("end"))
        )
        return F.when(present.get(kind, text.rlike("[0-9]")), spans).otherwise(F.array().cast(SPANS))

    found = [of(k, kind) for k, kind in enumerate(KINDS)]
    return F.sort_array(F.concat(*found))


def _pieces(text: Column) -> Column:
    """(at, text) of the text's pieces in order; at is where a piece starts."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,text:string>>").alias("done"))

    def step(state: Column, piece: Column) -> Column:
        done = F.concat(state["done"], F.array(F.struct(state["at"].alias("at"), piece.alias("text"))))
        return F.struct((state["at"] + F.length(piece)).alias("at"), done.alias("done"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0)), start, step, lambda state: state["done"])


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end")))


def _occurrences(text: Column, regular: Column, at: Column, earlier: Column) -> Column:
    """(start, match, before, kind) of every regular entity and every other token of a piece; before are the two words in front of it.

    The piece starts ``at`` this place of the whole text, and ``earlier`` is the text before it.
    """
    def occurrence(start: Column, match: Column, kind: Column) -> Column:
        ahead = F.substring(text, F.greatest(start - AHEAD + 1, F.lit(1)), F.least(start, F.lit(AHEAD)))
        ahead = F.when(start < AHEAD, F.concat(F.right(earlier, AHEAD - start), ahead)).otherwise(ahead)
        return F.struct((start + at).alias("start"), match.alias("match"), F.regexp_extract(ahead, r"(\S+\s+\S+)\s*$", 1).alias("before"), kind.alias("kind"))

    known = F.transform(regular, lambda s: occurrence(s["start"], F.substring(text, s["start"] + 1, s["end"] - s["start"]), s["kind"]))
    apart = F.filter(_located(text, _TOKEN), lambda m: ~F.exists(regular, lambda s: (s["start"] < m["start"] + F.length(m["match"])) & (m["start"] < s["end"])))
    others = F.transform(apart, lambda m: occurrence(m["start"], F.regexp_replace(m["match"], r"[^\p{L}\p{N})]+$", ""), F.lit(None).cast("int")))
    return F.when(text.rlike("[0-9@]"), F.concat(known, others)).otherwise(F.array().cast("array<struct<start:int,match:string,before:string,kind:int>>"))


def reliable_patterns(occurrences: DataFrame) -> DataFrame:
    """(before, kind) of the patterns that lead to personal data.

    ``occurrences`` has (before, match, kind), kind NULL where the match is not known.
    """
    grouped = occurrences.where("before != '' and match != ''").groupBy("before", "match").agg(F.count("*").alias("n"), F.max("kind").alias("known"))
    edges = written(grouped, "contexts")
    sizes = edges.groupBy("before").agg(F.count("*").alias("matches")).where(F.col("matches") >= MIN_SEEDS)
    seeds = edges.where("known is not null").select("match", F.col("known").alias("kind")).distinct().withColumn("score", F.lit(1.0))
    scores = seeds
    for k in range(ROUNDS + 1):
        # a match that is certain by now induces patterns like a known one, unless it is so short that it stands for anything
        certain = (F.col("score") >= MIN_SCORE) & (F.length("match") >= MIN_LENGTH)
        behind = edges.join(scores, "match").groupBy("before", "kind").agg(F.sum("score").alias("sum"), F.count_if(certain).alias("certain"))
        trust = (F.col("sum") / F.col("matches")).alias("trust")
        patterns = written(behind.where(F.col("certain") >= MIN_SEEDS).join(sizes, "before").select("before", "kind", trust), "patterns")
        if k < ROUNDS:
            learned = edges.where("known is null").join(patterns, "before").groupBy("match", "kind")
            means = learned.agg((F.sum(F.col("n") * F.col("trust")) / F.sum("n")).alias("score"))
            scores = written(seeds.union(means.join(seeds, ["match", "kind"], "left_anti")), "matches")
    return patterns.where(F.col("trust") >= MIN_SCORE).groupBy("before").agg(F.max_by("kind", "trust").alias("kind"))


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text but with ``regular`` and ``spans``, arrays of (start, kind, end).

    ``regular`` are the entities of regular form; ``spans`` has them and what was found by context.
    """
    rest = [c for c in docs.columns if c not in (text, "regular", "spans")]
    full = F.coalesce(F.col(text), F.lit(""))
    row = F.md5(F.concat_ws("\n", F.to_json(F.struct(*rest)), full))
    found = docs.select(*rest, row.alias("_row"), _pieces(full).alias("_pieces"))
    found = found.withColumn("_found", F.transform("_pieces", lambda p: regular_spans(p["text"])))
    part = lambda p, i: _occurrences(p["text"], F.get("_found", i), p["at"], F.coalesce(F.get("_pieces", i - 1)["text"], F.lit("")))
    regular = F.flatten(F.transform("_pieces", lambda p, i: _moved(F.get("_found", i), p["at"])))
    found = found.select(*rest, "_row", regular.alias("regular"), F.flatten(F.transform("_pieces", part)).alias("_tokens"))
    found = written(found, "entities")
    tokens = found.select("_row", F.explode("_tokens").alias("t")).select("_row", "t.*").withColumn("end", F.col("start") + F.length("match"))
    patterns = reliable_patterns(tokens.select("before", "match", "kind"))
    new = tokens.where("kind is null").drop("kind").join(patterns, "before")
    more = new.distinct().groupBy("_row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("_more"))
    spans = F.sort_array(F.concat("regular", F.coalesce("_more", F.array().cast(SPANS))))
    return found.drop("_tokens").join(more, "_row", "left").select(*rest, "regular", spans.alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _redacted_piece(text: Column, spans: Column) -> Column:
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        fresh = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"]))
        parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], fresh)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    end = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(spans, start, step, end)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of spans that overlap the first names the kind."""
    def piece(p: Column) -> Column:
        here = F.filter(spans, lambda s: (s["start"] >= p["at"]) & (s["start"] < p["at"] + F.length(p["text"])))
        return _redacted_piece(p["text"], _moved(here, -p["at"]))

    return F.when(F.size(spans) > 0, F.array_join(F.transform(_pieces(text), piece), "")).otherwise(text)


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` and ``[PHONE]``."""
    row = F.md5(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    marked = docs.select(F.struct("*").alias("row"), row.alias("key"))
    spans = personal_data(docs.select(row.alias("key"), F.col(text).alias("text"))).where(F.size("spans") > 0).select("key", "spans")
    joined = marked.join(spans.dropDuplicates(["key"]), "key", "left")
    clean = redacted(F.col(f"row.`{text}`"), F.coalesce("spans", F.array().cast(SPANS)))
    return joined.select(*[(clean if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
