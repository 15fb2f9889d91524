"""Secrets in texts: credentials of known form, and strings that look random.

Three kinds are found by form: values assigned to names such as ``password``, access keys
and long hexadecimal strings.  Others, kind ``random``, are found by their entropy: a window
slides over every long string of token characters, separately for each class of
characters that random strings are written in.  The counts of the characters inside change by
one out and one in at each step, and with them the window's entropy.  Windows that reach
the bits of their class are joined to a span.

Random strings that are no secrets are left out by an allow-list of patterns: identifiers in
UUID form, labelled checksums, embedded images and placeholders.  It never hides what was found by form.

Spans count characters, ends excluded.  NULL text counts as empty.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Words of which a text with an assignment has one, in lower case.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS, _HEX = re.compile("AKIA[A-Z0-9]{16,}"), re.compile("[0-9a-f]{24,}")
#: Strings long enough for a window.  Access keys and hexadecimal strings are parts of such.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20


class Alphabet(NamedTuple):
    """Characters that random strings are written in; a window counts if it reaches ``bits`` and holds all ``parts``."""

    runs: re.Pattern
    bits: float
    parts: tuple[re.Pattern, ...]


_DIGIT, _UPPER, _LOWER = re.compile("[0-9]"), re.compile("[A-Z]"), re.compile("[a-z]")
#: 20 random characters of 16 have about 3.4 bits, of 32 about 3.9, of 64 about 4.1; names made of words stay below or lack digits.
ALPHABETS = (
    Alphabet(re.compile("[0-9a-f]{20,}|[0-9A-F]{20,}"), 3.0, (_DIGIT, re.compile("[A-Fa-f]"))),
    Alphabet(re.compile("[0-9a-z]{20,}|[0-9A-Z]{20,}"), 3.6, (_DIGIT, re.compile("[G-Zg-z]"))),
    Alphabet(re.compile("[A-Za-z0-9+/_-]{20,}"), 3.75, (_DIGIT, _UPPER, _LOWER)),
)
#: Random strings that are public by nature.  A match hides the windows that it overlaps.
ALLOWED = (
    r"\b[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\b",
    r"(?i:\b(md5|sha-?(1|224|256|384|512))[:=-]\x20?[A-Za-z0-9+/=]+)",
    r"data:[a-z]+/[a-z0-9.+-]+;base64,[A-Za-z0-9+/=]+",
    r"(?i:[A-Za-z0-9+/_=-]*(example|placeholder|changeme|xxxx)[A-Za-z0-9+/_=-]*)",
)
_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def dense_windows(token: str, alphabet: Alphabet) -> list[tuple[int, int]]:
    """(start, end) of the joined windows of ``token`` that look random in this alphabet."""
    found: list[tuple[int, int]] = []
    # entropy = log2(W) - sum(n * log2(n)) / W over the counts n of a window of W characters
    most = (math.log2(WINDOW) - alphabet.bits) * WINDOW
    for run in alphabet.runs.finditer(token):
        counts: dict[str, int] = {}
        total = 0.0
        for i in range(run.start(), run.end()):
            n = counts.get(token[i], 0)
            total += _PLOGP[n + 1] - _PLOGP[n]
            counts[token[i]] = n + 1
            first = i - WINDOW + 1
            if first < run.start():
                continue
            if total <= most + 1e-9 and all(p.search(token, first, i + 1) for p in alphabet.parts):
                if found and first <= found[-1][1]:
                    found[-1] = found[-1][0], i + 1
                else:
                    found.append((first, i + 1))
            n = counts[token[first]]
            total += _PLOGP[n - 1] - _PLOGP[n]
            counts[token[first]] = n - 1
    return found


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _apart(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of the ordered ``spans`` those that overlap none of the ordered ``others``, which are apart from each other."""
    out, k = [], 0
    for start, end in spans:
        while k < len(others) and others[k][1] <= start:
            k += 1
        if k == len(others) or others[k][0] >= end:
            out.append((start, end))
    return out


def secret_spans(text: str, allowed: Sequence[re.Pattern]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, kind, end) found by form, and all spans, both in order."""
    regular: list[tuple[int, int, int]] = []
    folded = text.lower() if ":" in text or "=" in text else ""
    if any(name in folded for name in _NAMES):
        regular += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    dense: list[tuple[int, int]] = []
    for m in _TOKEN.finditer(text):
        token, at = m[0], m.start()
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            regular += [(at + x.start(), kind, at + x.end()) for x in pattern.finditer(token)]
        for alphabet in ALPHABETS:
            dense += [(at + a, at + b) for a, b in dense_windows(token, alphabet)]
    regular.sort()
    random = _apart(_joined(dense), _joined([(a, b) for a, _, b in regular]))
    if random:
        random = _apart(random, _joined([m.span() for p in allowed for m in p.finditer(text)]))
    return regular, sorted(regular + [(a, 3, b) for a, b in random])


def secrets(text: str | Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """(regular, spans) of a text: arrays of (start, kind, end), kind an index of ``KINDS``.

    ``regular`` has what was found by form; ``spans`` also has the strings that look random,
    unless they overlap a match of a pattern in ``allowed``.
    """
    patterns = [re.compile(p) for p in allowed]

    @F.arrow_udf(f"regular {SPANS}, spans {SPANS}")
    def find(texts: pa.Array) -> pa.Array:
        sides: tuple[list, list] = ([], [])
        for t in texts:
            for side, spans in zip(sides, secret_spans(t.as_py() or "", patterns)):
                side.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(side, kind) for side in sides], names=["regular", "spans"])

    return find(text)


def span_list(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
