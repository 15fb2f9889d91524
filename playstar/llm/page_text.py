"""Main text of raw web pages, with each site's template removed.

Every element of a page is a subtree whose tag and text are hashed.  A subtree that
stands on many pages of one host, beside different articles, belongs to the site's
template and is deleted.  Subtrees are counted per host in Spark; counting the
articles they stand beside, not the pages, keeps an article that was published many
times from looking like a template.

A page's article is what its ``article`` elements hold, or else ``main``, or else the
body.  Navigation, footers, forms, scripts, adverts, notices, reader comments and the
like are left out by tag, role, class or id, so that hosts with few pages are clean
too.  A form that holds half of a page's text is around the page and stays.  Inside an article only whole names in class and role count, since ids are often
made from headings; what they leave open the counts decide.

A subtree must stand beside a share of the host's articles, so that a quotation on a
few pages of a large host stays.  Running text must stand beside half of them.  It
stays on pages of which it is the larger part: that is an article in several versions.

Pages are parsed once into a table in the shared folder.  NULL and empty pages, and
pages without an article, have an empty text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.tables import written

#: A subtree is template when it stands beside so many different articles of its host, and this share of them.
MIN_ARTICLES, MIN_SHARE = 5, 0.1
#: The share for running text: paragraphs, headings and whatever an article holds besides lists of links.
MIN_PROSE_SHARE = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre article main body html li dd dt td th tr tbody figcaption".split())
NOT_TEXT = frozenset(
    "script style noscript template head title nav menu footer aside button select textarea iframe object svg canvas audio video dialog".split()
)
#: Words of class, id and role that mark what is not article text.
NOT_ARTICLE = frozenset(
    """ad ads advert adverts advertisement banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs
    sidebar footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup share sharing social
    related recommended comment comments disqus replies pagination pager widget complementary contentinfo search""".split()
)
COMMENTS = frozenset("comment comments disqus replies".split())
#: Words that say where or how big something is, not what: ``site-footer`` is a footer, ``social-science`` is not social.
NEUTRAL = frozenset("site page main top bottom left right header box bar area block wrapper wrap container content inner outer list links item items global".split())
#: What may stand in a head; anything else ends it.
HEAD = frozenset("title meta link script style base noscript template".split())
#: Elements whose end tag may be left out, by the tags that end them, and what these are looked for within.
ENDED_BY = {
    "li": (("li",), "ul ol menu"),
    "td": (("td", "th"), "table"), "th": (("td", "th"), "table"), "tr": (("tr",), "table"), "tbody": (("thead", "tbody"), "table"),
    "dt": (("dt", "dd"), "dl"), "dd": (("dt", "dd"), "dl"),
}


def marks(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> set[str]:
    """Words of an element's class, id and role that may mark it as no article text."""
    found: set[str] = set()
    for name, value in attrs:
        if not value or name not in ("class", "id", "role") or name == "id" and (tag in PROSE or tag == "section"):
            continue
        whole, parts = value.lower().split(), re.split(r"[^a-z]+", value.lower())
        if not in_article:
            found.update(whole)
            for token in whole:
                named = [p for p in re.split(r"[^a-z]+", token) if p and p not in NEUTRAL]
                if NOT_ARTICLE.issuperset(named):
                    found.update(named)
        elif name == "id":
            found.update(COMMENTS.intersection(whole))
        else:
            found.update(whole, COMMENTS.intersection(parts))
    return found


class PageParser(HTMLParser):
    """Blocks of a page and the subtrees that may be template.

    ``blocks`` holds (scope, text) with scope 2 in an article, 1 in ``main``, 0 elsewhere, -1 in forms;
    ``subtrees`` holds (hash, first block, end block, whether it is running text).
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.subtrees: list[tuple[int, int, int, bool]] = []
        self.forms: list[tuple[int, int]] = []
        self.pieces: list[str] = []
        # open elements: tag, left out, scope, in comments, first block, digest of its text, letters, letters in links
        self.open: list[list] = [["", False, 0, False, 0, hashlib.blake2b(digest_size=8), 0, 0]]
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._pop()
        self._end_block()
        letters = sum(len(text) for _, text in self.blocks)
        for first, end in self.forms:
            if 2 * sum(len(text) for _, text in self.blocks[first:end]) < letters:  # else the form is around the page
                self.blocks[first:end] = [(-1, text) for _, text in self.blocks[first:end]]

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            self.blocks.append((self.open[-1][2], text))

    def _pop(self) -> None:
        tag, left_out, scope, _, first, digest, letters, linked = self.open[-1]
        if tag not in INLINE:
            self._end_block()
            if tag == "form":
                self.forms.append((first, len(self.blocks)))
            if letters and tag not in ("article", "main", "body", "html"):
                prose = tag in PROSE or scope == 2 and linked * 2 < letters
                self.subtrees.append((int.from_bytes(digest.digest(), "little", signed=True), first, len(self.blocks), prose))
        self.open.pop()
        above = self.open[-1]
        above[5].update(tag.encode() + digest.digest())
        above[6] += letters
        above[7] += letters if tag == "a" else linked

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD and any(e[0] == "head" for e in self.open[1:4]):
            self._close("head")
        if tag in VOID:
            if tag in ("br", "hr"):
                self.pieces.append(" ")
            return
        if tag not in INLINE:
            self._close("p", within="article main body div section td li blockquote")
            for ended in ENDED_BY.get(tag, ((), ""))[0]:
                self._close(ended, within=ENDED_BY[tag][1])
            self._end_block()
        _, left_out, scope, comments, *_ = self.open[-1]
        marked = marks(tag, attrs, scope == 2)
        comments = comments or bool(marked & COMMENTS)
        if tag in ("article", "main") and not comments:
            left_out, scope = False, 2 if tag == "article" else max(scope, 1)
        elif tag in NOT_TEXT or marked & NOT_ARTICLE and tag not in ("html", "body") or tag == "header" and scope < 2:
            left_out = True
        self.open.append([tag, left_out, scope, comments, len(self.blocks), hashlib.blake2b(digest_size=8), 0, 0])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def _close(self, tag: str, within: str = "") -> None:
        """Ends the innermost open ``tag`` and what is open inside it, if none of ``within`` lies between."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                while len(self.open) > k:
                    self._pop()
                return
            if self.open[k][0] in within.split():
                return

    def handle_data(self, data: str) -> None:
        here = self.open[-1]
        here[5].update(" ".join(data.split()).encode("utf-8", "replace"))
        here[6] += len(data.strip())
        if not here[1]:
            self.pieces.append(data)


def article_blocks(html: str | None) -> tuple[list[str], list[tuple[int, int, int, bool]]]:
    """Text blocks of the page's article, and the subtrees that hold some with the range they cover."""
    page = PageParser(html or "")
    scope = max((s for s, _ in page.blocks if s >= 0), default=0)
    before = [0]
    for s, _ in page.blocks:
        before.append(before[-1] + (s == scope))
    return [t for s, t in page.blocks if s == scope], [(h, before[a], before[b], prose) for h, a, b, prose in page.subtrees if before[a] < before[b]]


_PARSED = "article bigint, blocks array<string>, subtrees array<struct<hash:bigint,first:bigint,end:bigint,prose:boolean>>"


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(page, host, row, html) to (page, host, row, article, blocks, subtrees)."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            blocks, subtrees, articles = [], [], []
            for html in part.column("html"):
                texts, found = article_blocks(html.as_py())
                blocks.append(texts)
                subtrees.append([{"hash": h, "first": a, "end": b, "prose": prose} for h, a, b, prose in dict.fromkeys(found)])
                digest = hashlib.blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8)
                articles.append(int.from_bytes(digest.digest(), "little", signed=True))
            parts = pa.struct([("hash", pa.int64()), ("first", pa.int64()), ("end", pa.int64()), ("prose", pa.bool_())])
            new = [pa.array(articles, pa.int64()), pa.array(blocks, pa.list_(pa.string())), pa.array(subtrees, pa.list_(parts))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=[*part.schema.names[:-1], "article", "blocks", "subtrees"])


def main_text(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(id, url, text) of every page; the text's blocks are joined by newlines."""
    rows = pages.select(
        F.col(id_column),
        F.col(url),
        F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")).alias("host"),
        F.md5(F.concat_ws("\n", F.col(id_column).cast("string"), url, html)).alias("row"),
        F.col(html).alias("html"),
    )
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    parsed = written(rows.mapInArrow(_parse_batches, f"{kinds}, {_PARSED}"), "pages")
    seen = parsed.select("host", "article", F.explode("subtrees.hash").alias("hash")).distinct()
    often = seen.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_ARTICLES)
    hosts = parsed.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    # both written first, so that a few templates and deletions do not move all pages
    template = written(often.join(hosts, "host").where(F.col("n") >= F.col("articles") * MIN_SHARE), "template")
    parts = parsed.select("row", "host", F.explode("subtrees").alias("s")).select("row", "host", "s.*")
    met = parts.join(template, ["host", "hash"]).where(~F.col("prose") | (F.col("n") >= F.col("articles") * MIN_PROSE_SHARE))
    deleted = written(met.groupBy("row").agg(F.collect_set(F.struct("first", "end", "prose")).alias("deleted")), "deletions")

    def without(ranges: Column) -> Column:
        return F.array_join(F.filter("blocks", lambda _, k: ~F.exists(ranges, lambda d: (d["first"] <= k) & (k < d["end"]))), "\n")

    ranges = F.coalesce("deleted", F.array())
    clean, cautious = without(ranges), without(F.filter(ranges, lambda d: ~d["prose"]))
    text = F.when(F.col("deleted").isNull(), F.array_join("blocks", "\n")).when(F.length(clean) * 2 >= F.length(cautious), clean).otherwise(cautious)
    return parsed.join(deleted, "row", "left").select(id_column, url, text.alias("text"))
