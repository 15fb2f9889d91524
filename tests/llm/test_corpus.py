"""The corpus operators against brute force on small tables. All texts are made up for the tests."""

from __future__ import annotations

import datetime
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstar.llm import decontamination, near_duplicates, packing, page_text, pii, quality, sharding, toxicity, url_lists, warc
from playstar.llm.queries import tokenizer_json
from playstar.llm.words import mix

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    base = words(rng, 300)
    near = base[:]
    near[150] = "changed"
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(words(rng, 300)), "", None, "one two", " \n ", "é " * 3000]
    rows = [(i, t, "en", None if i % 2 else "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id at all", None, None, None)], DOCS)


def test_near_duplicates(spark, docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.with_class(docs).collect()}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[3] == 3
    assert classes[4] == classes[5] == 4  # NULL text is empty text
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 3, 4, 6, 7, 8, None]
    assert near_duplicates.with_class(docs.limit(0)).count() == 0


def test_near_duplicates_among_documents_that_share_a_passage(spark):
    rng = random.Random(11)
    passage, texts = words(rng, 300), []
    for _ in range(150):  # unlike each other at about 0.6; two in a row are similar
        own = words(rng, 95)
        texts += [passage + own, passage + own[:80] + words(rng, 15)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.with_class(docs).collect()}
    assert all(found[i] == i - i % 2 for i in found)


def test_near_duplicates_among_documents_that_are_mostly_one_passage(spark):
    rng = random.Random(12)
    passage, texts = words(rng, 352), []
    for _ in range(150):  # 88 % passage; two in a row are just similar by a few words of their own
        own = words(rng, 12)
        texts += [passage + own + words(rng, 36), passage + own + words(rng, 36)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.with_class(docs).collect()}
    assert all(found[i] == i - i % 2 for i in found)


def test_near_duplicates_among_documents_put_together_from_common_passages(spark):
    rng = random.Random(13)
    frame, cities, services = words(rng, 200), [words(rng, 60) for _ in range(20)], [words(rng, 60) for _ in range(20)]
    # no passage has fewer than 40 holders; only documents of the same city and service are similar
    texts = [frame + city + service + words(rng, 25) for city in cities for service in services for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.with_class(docs).collect()}
    assert all(found[i] == i - i % 2 for i in found)


def test_near_duplicates_among_many_edited_copies_of_one_text(spark):
    rng = random.Random(14)
    base = words(rng, 300)
    texts = [base]
    for i in range(300):  # each similar to the base at 0.83 or more, but to most others at less than 0.8
        copy, new = list(base), words(rng, 5)
        for at, word in zip(rng.sample(range(0, 300, 6), 5), new):
            copy[at] = word
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    assert {r.class_id for r in near_duplicates.with_class(docs).collect()} == {0}


def test_signature_estimates_weighted_similarity():
    items = mix(np.arange(200, dtype=np.uint64))
    a, b = np.full(200, 3), np.where(np.arange(200) < 100, 3, 7)
    s = near_duplicates.weighted_minhash(np.repeat([0, 1], 200), np.tile(items, 2), np.concatenate([a, b]), 2, 4000)
    assert abs((s[0] == s[1]).mean() - 600 / 1000) < 0.04


def test_benchmark_passages(spark):
    rng = random.Random(5)
    item, short = words(rng, 14), ["tiny", "item", "here"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Tiny, item: here!"), (3, None), (None, "")], "item_id bigint, text string")
    texts = [words(rng, 700) + item[2:13] + words(rng, 40), item[:9], short * 2, words(rng, 9), []]
    docs = spark.createDataFrame([(i, " ".join(t), "mine") for i, t in enumerate(texts)] + [(9, None, "mine")], "doc_id int, text string, hits string")
    found = {r.doc_id: r for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert [(h.start, h.end) for h in found[0].hits] == [(700, 711)] and found[0].item_ids == ["1"]
    assert [(h.start, h.end) for h in found[2].hits] == [(0, 6)] and found[2].item_ids == ["2"]
    assert not found[1].hits and not found[3].hits and found[9].n_words == 0
    assert {r.doc_id for r in decontamination.without_benchmark_passages(docs, benchmark).collect()} == {1, 3, 4, 9}
    common = spark.createDataFrame([(7, "a few words, then tiny item here and a few more")], "doc_id int, text string")
    assert decontamination.without_benchmark_passages(common, benchmark).count() == 1


def test_personal_data(spark):
    seeds = [f"please write to a{i}@mail.example for help" for i in range(12)]
    texts = [*seeds, "please write to bob2 for help", "on 1.2.3.4.5.6.7.8 or 1.2.3.256", "call +1 (017) 555-7713, pay 4111 1111-1111 1111", "", None, "7" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.s for r in pii.personal_data(docs).select("doc_id", pii.span_list("spans").alias("s")).collect()}
    assert found[12] == "email:16:20"  # learned from what stands behind "write to"
    assert found[13] == "ip:3:10,ip:11:18"
    assert found[14] == "phone:5:22,card:28:47"
    assert found[15] == found[16] == found[17] == ""
    clean = {r.doc_id: r.text for r in pii.without_personal_data(docs).collect()}
    assert clean[14] == "call [PHONE], pay [CARD]" and clean[16] is None


def plain_spans(text):
    """Entities of regular form by one plain search per kind."""
    def luhn(m):
        d = [int(c) for c in m if c.isdigit()][::-1]
        return 12 <= len(d) <= 19 and sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d)) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", luhn),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m.group()))


def test_personal_data_of_regular_form_in_texts_of_many_pieces(spark):
    rng = random.Random(8)
    # made-up numbers and addresses between words, spaces, line ends and characters beyond the basic plane
    bits = ["4111 1111 1111 1111", "+1 (017) 555-7713", "10.0.0.7", "a.b@c.example", "x", "é", "\U0001F600", "12", "-", ".", "+", "@", " ", " ", "\n", ", ", "word "]
    texts = ["".join(rng.choices(bits, k=n)) for n in [5, 50, 500] * 30 + [9000] * 4] + ["4111 1111 1111 1111 " * 400, "7 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in pii.personal_data(docs).select("doc_id", "regular").collect():
        assert [tuple(s) for s in r.regular] == plain_spans(texts[r.doc_id])


def test_personal_data_in_groups_of_digits_and_in_contexts_without_regular_forms(spark):
    # all numbers are made up
    texts = [f"please phone +1 017 555 77{i} today" for i in range(10, 40)]
    texts += [f"please phone 555 01 9{i} today" for i in range(5)] + [f"reach me 555 01 9{i}, thanks" for i in range(5)]
    texts += ["now reach me 444 02 77", "we counted 12 15 birds"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = {r.doc_id: r.text for r in pii.without_personal_data(docs).collect()}
    assert {clean[i] for i in range(35)} == {"please phone [PHONE] today"}
    assert {clean[i] for i in range(35, 40)} == {"reach me [PHONE], thanks"}
    assert clean[40] == "now reach me [PHONE]" and clean[41] == texts[41]


def test_packing_is_an_exact_round_trip(spark):
    tokenizer = tokenizer_json()
    rng = random.Random(1)
    texts = ["It's Über-fine, isn't it?!", None, "a\x1cb <|endoftext|> c", " ".join(rng.choice(["Sun.", "rain", "Don't", "12,5", "été"]) for _ in range(9000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    pieces = sorted(packing.pack_documents(docs, tokenizer).collect(), key=lambda r: (r.doc_id, r.start))
    encode = packing.WordIds(tokenizer).tokenizer.encode
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces if r.doc_id == i]).tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 2]
    lengths = Counter()
    for r in pieces:
        lengths[r.sequence_id] += r.length
    assert max(lengths.values()) <= 4096


def test_word_ids_equal_the_tokenizer():
    ids = packing.WordIds(tokenizer_json())
    rng = random.Random(14)
    letters = "aZ\u0130\u0131\u00df\u1e9e\u00e9\u01c5\u03a3k\u0307.,'!-9 \n"
    for text in ["\u0130. Y\u0131lmaz", "HALKEVLER\u0130."] + ["".join(rng.choice(letters) for _ in range(rng.randrange(12))) for _ in range(4000)]:
        assert np.frombuffer(ids.of_text(text), "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(50):
        p = [0, *np.cumsum([rng.randint(1, 6) for _ in range(9)]).tolist()]
        c = [0] + [rng.randint(0, 5) for _ in range(9)]
        cost = lambda cuts: sum(c[b] + 8 - (p[b] - p[a]) for a, b in zip(cuts, cuts[1:]))
        choices = [[0, *(k for k in range(1, 9) if m >> k & 1), 9] for m in range(0, 512, 2)]
        least = min(cost(x) for x in choices if all(p[b] - p[a] <= 8 for a, b in zip(x, x[1:])))
        assert cost(packing.cut_points(np.array(p), np.array(c), 8)) == least


def test_shards_differ_by_one_row(spark):
    rows = spark.range(1003).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("slot"))
    found = sharding.assign_shards(rows, "doc_id", 40).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 1003 and {len(s) for s in slots.values()} == {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 80)), "en", "a", 0) for i in range(300)]
    rows += [(1000, " ".join(w + "$$$" for w in words(rng, 80)), "en", "a", 0), (1001, "too short", None, None, 0), (1002, None, "en", "a", 0)]
    rows += [(1003, "a b c d e f " * 10 + "\nx\nx\n\n\n", "en", "a", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in quality.judged(docs).collect()}
    assert not any(found[i].kept for i in range(1000, 1004)) and sum(found[i].kept for i in range(300)) >= 298
    assert (found[1003].n_dup_lines, found[1003].n_repeat_words, found[1003].n_words) == (1, 60, 62)
    assert quality.keep_good(docs).columns == docs.columns


def test_quality_of_small_sources(spark):
    rng = random.Random(5)
    junk = lambda n: " ".join(w + "$$$" for w in words(rng, n))
    rows = [(i, " ".join(words(rng, 80)), "en", f"s{i % 40}", 0) for i in range(400)]
    rows += [(1000, junk(80), "en", "own", 0), (1001, junk(80), "xx", None, 0), (1002, " ".join(words(rng, 80)), None, "own", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit("other")).withColumn("n_words", F.lit(None))
    found = {r.doc_id: r.kept for r in quality.judged(docs).collect()}
    assert not found[1000] and not found[1001] and found[1002] and sum(found[i] for i in range(400)) >= 397
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(found.values())
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_page_text(spark):
    menu = '<div class="x"><a href="/">Start</a> and more</div>'
    page = "<body>{}<p>Text &amp; number {}\n<b>bold<p>Second</p><script>var a='</p>'</script></body>"
    rows = [(i, "http://h.example/", page.format(menu, i)) for i in range(8)]
    rows += [(10, "http://o.example/", "<nav>Menu</nav><article><h1>Head</h1><p>Body</p><div class='comments'>No</div></article><footer>F</footer>"), (11, None, None)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[3] == "Text & number 3 bold"  # "Second" is on every page of the host, like the menu
    assert found[10] == "Head\nBody" and found[11] == ""


def test_article_text_under_headings_with_common_words_stays():
    html = "<article><h2 id='related-work'>Head</h2><section id='search-and-rescue'><p>Body</p></section><div class='comment-list'>No</div></article>"
    assert page_text.article_blocks(html)[0] == ["Head", "Body"]


def test_pages_of_ordinary_html_keep_their_text():
    text = lambda html: page_text.article_blocks(html)[0]
    assert text("<head><title>T</title><body><p>Hello</p>") == ["Hello"]
    assert text("<table><tr><td class=sidebar>Menu<td>Main content</table>") == ["Main content"]
    assert text("<body><form action=/><h1>Head</h1><p>All of the page</p><form><input></form></form>") == ["Head", "All of the page"]
    assert text("<body><div class='social-science'>Text</div><div class='site-footer'>No</div>") == ["Text"]
    assert text("<body><p>Enough text to read</p><form><p>Your name</p><button>Send</button></form>") == ["Enough text to read"]
    assert text("<dl><dt>Word<dd class=ad>No<dd>Meaning</dl>") == ["Word", "Meaning"]


def test_template_inside_articles(spark):
    rng = random.Random(9)
    article = "<article><h2 id='related-work'>Related work {0}</h2><section id='search-and-rescue'><p>{1}</p></section>{2}<div>Read our app {3}</div></article>"
    rows, texts = [], []
    for i in range(60):
        own, quoted = " ".join(words(rng, 30)), "<p>A quotation</p>" if i < 6 else ""
        rows.append((i, "http://h.example/", article.format(i, own, quoted, "now")))
        texts.append(f"Related work {i}\n{own}" + "\nA quotation" * (i < 6))
    long = [" ".join(words(rng, 40)) for _ in range(3)]
    for i in range(60, 68):  # one article in several versions
        rows.append((i, "http://v.example/", "<article>" + "".join(f"<p>{t}</p>" for t in [*long, f"version {i}"]) + "</article>"))
        texts.append("\n".join([*long, f"version {i}"]))
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [found[i] for i in range(68)] == texts


def test_quotation_on_a_few_pages_of_a_large_host_stays(spark):
    rows = [(i, "http://h.example/", f"<body><div>Menu</div><p>Text number {i}</p>" + "<div>A quotation</div>" * (i < 5)) for i in range(100)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[3] == "Text number 3\nA quotation" and found[50] == "Text number 50"


def test_archives_are_an_exact_round_trip(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(3, "http://b.example/x", big), (1, "http://a.example/", big), (2, "http://a.example/", "small"), (4, "http://a.example/ y", "small"), (5, None, None)]
    path = os.path.join(tmp_path, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path, F.lit("2024-01-01T00:00:00Z"))
    found = warc.capture_history(spark, path).collect()
    assert [r.page_id for r in found] == [5, 1, 2, 4, 3]
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {3: 1}
    assert {r.page_id: r.payload_bytes for r in found} == {i: len((h or "").encode()) for i, _, h in rows}


def test_benchmark_in_many_blocks_gives_the_same_hits(spark, monkeypatch):
    rng = random.Random(14)
    items = [(f"i{k}", " ".join(words(rng, 15))) for k in range(6)] + [("none", None), ("empty", "")]
    docs = [(k, " ".join(words(rng, 30) + items[k % 6][1].split()[k % 4 :] + words(rng, 9))) for k in range(24)] + [(24, None), (25, "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    table = spark.createDataFrame(docs, "doc_id int, text string")
    whole = {r.doc_id: r for r in decontamination.benchmark_hits(table, benchmark).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 2 * max(len(t or "") for _, t in items))
    assert len(list(decontamination.benchmark_blocks(benchmark))) >= 3
    assert {r.doc_id: r for r in decontamination.benchmark_hits(table, benchmark).collect()} == whole
    assert all(f"i{k % 6}" in whole[k].item_ids for k in range(24))
    assert not whole[24].hits and not whole[25].hits


def test_capture_history_is_in_order_of_time(spark, tmp_path, monkeypatch):
    """Captures of few URLs at many times, a third of one URL, in many small archives: read back as a plain sort orders them."""
    monkeypatch.setattr(warc, "FILE_RECORDS", 20)
    monkeypatch.setattr(warc, "RANGE_RECORDS", 40)  # more ranges than Spark's own number
    monkeypatch.setattr(warc, "READ_RECORDS", 7)
    monkeypatch.setattr(warc, "BATCH_RECORDS", 11)
    rng = random.Random(12)
    rows = []
    for i in range(600):
        url = "http://a.example/" if i % 3 == 0 else f"http://{rng.choice('abc')}.example/{rng.randrange(4)}"
        rows.append((i if i % 50 else None, url, f"<p>{i % 40}</p>", None if i % 90 == 7 else f"2024-01-{rng.randrange(1, 29):02d}T00:00:00Z"))
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, fetched string")
    path = os.path.join(tmp_path, "archives")
    warc.write_archives(pages, path, F.col("fetched"))
    history = warc.capture_history(spark, path)
    assert history.rdd.getNumPartitions() >= 15
    key = lambda url: f"example,{url[7]}){url[16:]}" if url[7:8] else ""
    expected = sorted((key(url), at or "", -1 if i is None else i) for i, url, _, at in rows)
    assert [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in history.collect()] == expected


def test_captures_of_an_empty_table(spark, tmp_path):
    path = os.path.join(tmp_path, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path, F.lit("2024-01-01T00:00:00Z"))
    assert warc.capture_history(spark, path).collect() == []


def test_loser_tree_merges():
    rng = random.Random(6)
    for k in range(1, 9):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(9))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_lists_as_of_the_fetch_time(spark):
    day = lambda d: datetime.datetime(2024, 1, d)
    entries = spark.createDataFrame(
        [("bad.example", "spam", day(5), True), ("bad.example", "spam", day(9), False), ("Example", "adult", day(7), True), (None, "spam", day(1), True)],
        "domain string, category string, dated timestamp, added boolean",
    )
    captures = spark.createDataFrame([(d, "http://www.Bad.example:80/x", day(d)) for d in (4, 5, 8, 9)] + [(0, None, day(8))], "id int, url string, fetched_at timestamp")
    found = {r.id: r.list_domain for r in url_lists.judge_captures(captures, entries).collect()}
    assert found == {4: None, 5: "bad.example", 8: "bad.example", 9: "example", 0: None}


def test_toxicity_of_a_word_that_is_neutral_alone(spark):
    rng = random.Random(10)
    rows = []
    for i in range(2400):  # toxic only where both words meet; "groupname" alone says nothing
        own = [["ambiguous", "groupname"], ["ambiguous"], ["ambiguous"]][i % 12] if i % 12 < 3 else ["groupname"]
        rows.append((i, " ".join(words(rng, 20) + own), int(i % 12 == 0)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 1800").select("doc_id", "toxic"))
    found = table.where("doc_id >= 1800").select("toxic", toxicity.toxicity_score(model, spark)("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in found) >= 0.98 * len(found)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, 50) + (["nastyword"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = table.union(spark.createDataFrame([(999, None, 0)], table.schema)).where("doc_id >= 400")
    found = scored.select("toxic", toxicity.toxicity_score(model, spark)("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in found) >= 0.97 * len(found)
