"""Language, toxicity, page text and archive records on rows made up for these tests."""

from __future__ import annotations

import glob
import gzip
import random

import numpy as np
from pyspark.sql import functions as F

from marketscope.llm import html_text, language_id, toxicity, warc

#: Made-up words of made-up languages.
SOUNDS = {"aa": ["tha", "ing", "ere", "wo"], "bb": ["sch", "ung", "keit", "ü"], "cc": ["eau", "que", "é", "tion"]}


def text_of(draw, language, n):
    return " ".join("".join(draw.choices(SOUNDS[language], k=draw.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(k, text_of(draw, lang, draw.randrange(5, 80)), lang) for k, lang in enumerate(draw.choices(list(SOUNDS), [8, 1, 1], k=600))]
    rows += [(1000, None, "aa"), (1001, "", None), (1002, "12 +++", "bb"), (None, "thaing erewo tha", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in language_id.identify(table, model).collect()}
    held_out = [(k, lang) for k, _, lang in rows[:600] if k % 2]
    assert sum(found[k].lang_pred == lang for k, lang in held_out) >= 0.97 * len(held_out)
    assert [found[k].lang_pred for k in (1000, 1001, 1002, None)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_of_copied_texts_and_without_examples(spark):
    draw = random.Random(7)
    few = [text_of(draw, "aa", 30) for _ in range(3)]
    rows = [(k, few[k % 3], "aa") for k in range(3000)] + [(k, text_of(draw, "bb", 30), "bb") for k in range(3000, 3050)]
    table = spark.createDataFrame([*rows, (5000, "12", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(table, per_language=2)
    assert model.languages == ["aa", "bb"]
    assert {r.lang_pred for r in language_id.identify(table.where("doc_id < 3000"), model).collect()} == {"aa"}
    none = language_id.fit_languages(table.where("lang is null"))
    found = language_id.identify(table.where("doc_id in (0, 5000)"), none).collect()
    assert {(r.doc_id, r.lang_pred, r.score) for r in found} == {(0, None, 0.0), (5000, "und", 1.0)}


def test_copied_examples_leave_room_for_others(spark):
    """The insults are made up: any word with the stem ``grunk`` is one."""
    draw = random.Random(8)
    rows = [(k, text_of(draw, "aa", 30) + " grunk" * (k % 5 == 0), int(k % 5 == 0)) for k in range(200)]
    rows += [(k, rows[1][1], 0) for k in range(1000, 9000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(table.where("doc_id < 200"), toxicity.fit_toxicity(table, table, most_examples=200)).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in found)


def test_toxic_documents_are_found_and_clean_ones_kept(spark):
    """The insults are made up: any word with the stem ``grunk`` is one."""
    draw = random.Random(2)
    rows = []
    for k in range(900):
        toxic = k % 9 == 0
        words = text_of(draw, "aa", draw.randrange(20, 90)).split()
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), "grunk" + draw.choice(["", "er", "ing", "tha"]))
        rows.append((k, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (1000, None, None), (None, "grunk grunker", None)], "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(table, toxicity.fit_toxicity(table, table.where("doc_id % 2 = 0"))).collect()}
    held_out = [(k, toxic) for k, _, toxic in rows if k % 2]
    assert all((found[k].score >= 0.3) == bool(toxic) for k, toxic in held_out)
    assert found[1000].score < 0.3 <= found[None].score and found[None].evidence
    empty = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, table.where("toxic = 0"))).agg(F.max("score").alias("top")).first()
    assert empty.top < 0.3


def test_scores_tell_how_often_such_texts_are_toxic(spark):
    """Of the texts with the made-up stem ``grunk`` only 85 in 100 are labelled toxic."""
    draw = random.Random(9)
    rows = []
    for k in range(3000):
        marked = k % 3 == 0
        text = text_of(draw, "aa", 30) + " grunk" * marked
        rows.append((k, text, int(marked and draw.random() < 0.85)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("score", F.lit("clash"))
    scored = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, table.where("doc_id % 2 = 0"))).where("doc_id % 2 = 1").collect()
    for kind in (0, 1):
        scores, toxic = zip(*((r.score, r.toxic) for r in scored if ("grunk" in r.text) == bool(kind)))
        assert abs(sum(scores) / len(scores) - sum(toxic) / len(toxic)) < 0.05


def test_toxicity_without_rows(spark):
    table = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.score_toxicity(table, toxicity.fit_toxicity(table, table)).count() == 0


def test_block_search_finds_the_exact_nearest_examples():
    draw = np.random.default_rng(4)
    vectors, dense = [], np.zeros((900, 40))
    for k in range(900):
        terms = sorted(draw.choice(40, draw.integers(0, 6), replace=False).tolist())
        weights = draw.random(len(terms)) + 0.1
        weights /= max(1e-9, np.linalg.norm(weights))
        vectors.append((terms, weights.tolist()))
        dense[k, terms] = weights
    index = toxicity.ExampleIndex(vectors, draw.integers(0, 2, 900).tolist(), list(range(900)), 40)
    for k in range(0, 900, 30):
        if vectors[k][0]:
            _, cosines = index.nearest(*vectors[k], 10)
            exact = np.sort(dense @ dense[k])[::-1]
            assert np.allclose(cosines, exact[exact > 0][:10])


PAGE = (
    "<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>{advert}"
    "<article><header><h1>Title {n}</h1></header><p>First&nbsp;&amp; <b>bold</b> {n}.<br><p>Second\n  part<script>var x='</p>'</script></p>{extra}"
    "<div class='comments'><p>Nice!</p></div></article><aside>More</aside><footer>&copy; host</footer>")


def test_main_text_of_pages(spark):
    pages = [(k, "http://one.example/" + str(k), PAGE.format(n=k, advert="<div class='ad-box'>Buy</div>" if k % 2 else "", extra="<p>Third</p>" * (k % 3))) for k in range(12)]
    plain = "<body><div id=top><a href=/>Start page</a></div><div class=text><p>Long text number {} of this page.<p>And more {} of it.</div><div><a href=/x>Next</a></div>"
    pages += [(100 + k, "http://two.example/", plain.format(k, k)) for k in range(5)]
    pages += [(200, None, None), (201, "odd url", ""), (None, "http://one.example/x", PAGE.format(n="x", advert="", extra=""))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    found = {r.page_id: r for r in html_text.extract_text(table).collect()}
    for k in range(12):
        assert found[k].text == "\n\n".join([f"Title {k}", f"First & bold {k}.", "Second part", *["Third"] * (k % 3)])
        assert found[k].n_chars == len(found[k].text)
    assert found[103].text == "Long text number 3 of this page.\n\nAnd more 3 of it."
    assert found[200].text == found[201].text == "" and found[None].text.startswith("Title x")


def test_article_after_adverts_of_different_elements(spark):
    kinds = ["<div class=ad>Buy</div>", "<div class=promo>Join</div>", "<section class=sponsor>Try</section>", ""]
    page = "<body>{0}<article><p>First {1}.</p>{0}<p>Second {1}.</p></article><footer>Host</footer>"
    rows = [(k, "http://one.example/", page.format(kinds[k % 4], k)) for k in range(12)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"First {k}.\n\nSecond {k}." for k in range(12)}


def test_names_of_several_words_only_hint_at_asides(spark):
    page = "<body><nav><a href=/>Start</a></nav><article><h1>Title {0}</h1><div class='share-price'>It cost {0} crowns.</div><div class='search-results'>Found {0} times.</div>"
    page += "<section id=login-guide><p>Sign in with key {0}.</section><div class='share-buttons-row'><a href=/s>Share</a></div><div class='ad-box'>Buy {0}</div><p>End {0}.</article>"
    rows = [(k, "http://one.example/", page.format(k)) for k in range(8)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n\n") for r in found} == {
        k: [f"Title {k}", f"It cost {k} crowns.", f"Found {k} times.", f"Sign in with key {k}.", f"End {k}."] for k in range(8)}


def test_elements_around_an_article_are_no_asides(spark):
    article = "<article><h1>Title {0}</h1><p>The text of page {0} is here.<p class=notice>Read our terms<p>More of {0}."
    article += "<table><tr><td class=advert>Buy<td>Cell {0}</table></article>"
    aside = "<div class=sidebar><article>Teaser {0}</article></div>"
    comments = "<section class=comments><article>A long answer to {0}, " + "word " * 90 + "</article></section>"
    pages = {
        "plain": article + aside + comments, "layout": "<div class='layout with-sidebar'>" + article + aside + "</div>" + comments,
        "form": "<form id=all><nav><a href=/>Start</a></nav>" + article + "</form>",
        "bare": "<form><div class=content><p>The text of page {0} is here.</div><div class=widget>Clock</div></form>"}
    rows = [(f"{name}{k}", f"http://{name}.example/", page.format(k)) for name, page in pages.items() for k in range(3)]
    rows += [(f"mixed{k}", "http://mixed.example/", pages["layout" if k == 5 else "plain"].format(k)) for k in range(9)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()
    for r in found:
        k, text = r.page_id[-1], f"The text of page {r.page_id[-1]} is here."
        assert r.text == (text if r.page_id.startswith("bare") else f"Title {k}\n\n{text}\n\nMore of {k}.\n\nCell {k}"), r.page_id


def test_wrapper_has_optional_and_repeated_groups():
    first, _ = html_text.fold(["ul", "li", "#", "li", "#", "/ul", "p", "#"])
    second, _ = html_text.fold(["ul", "li", "#", "/ul", "div", "#", "/div", "p", "#"])
    wrapper, mine, other = html_text.align(first, second)
    assert wrapper == ["ul", ["+", "li", "#"], "/ul", ["?", "div"], ["?", "#"], ["?", "/div"], "p", "#"]
    assert (mine, other) == ([0, 2], [0, 1, 2])


def response(body: bytes, media: str, more: str = "") -> bytes:
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: {media}\r\n{more}\r\n".encode() + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{len(body)}>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: {warc.digest(body)}\r\nContent-Length: {len(reply)}\r\n\r\n"
    return head.encode() + reply + b"\r\n\r\n"


def test_archive_records_refer_to_their_response(spark, tmp_path):
    page = "<title>Größe</title><p>One &lt; two</p><a href='/x'>Link</a>".encode("latin-1")
    packed = gzip.compress(b"plain text")
    raw = [response(page, "text/html; charset=latin-1"), response(packed, "text/plain", "Content-Encoding: gzip\r\n"), response(b"\x89PNG", "image/png"), b"WARC/1.1\r\nWARC-Type: request\r\n\r\n", b"", None]
    records = warc.derive_records(spark.createDataFrame([(x,) for x in raw], "record binary"))
    found = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert len(found) == 5 and all(r.digest_valid for r in found.values())
    assert found[f"<urn:uuid:{len(page)}>", "conversion"].content == "One < two\n\nLink"
    assert "title: Größe\r\noutlink: /x\r\n" in found[f"<urn:uuid:{len(page)}>", "metadata"].content
    assert found[f"<urn:uuid:{len(packed)}>", "conversion"].content == "plain text"
    warc.write_records(records, str(tmp_path / "out"))
    written = b"".join(gzip.open(path).read() for path in sorted(glob.glob(str(tmp_path / "out" / "*.gz"))))
    for row in found.values():
        assert (row.record + "\r\n\r\n").encode() in written and warc.digest(row.content.encode()) == row.block_digest
