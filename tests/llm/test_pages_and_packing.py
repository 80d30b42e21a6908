"""Page extraction on small pages, and packing as an exact round trip."""

import os
import time
import zlib

import numpy as np
from tokenizers import Tokenizer

from starmart.llm import html_extraction, packing


def test_main_text_of_an_article():
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
        "<header>Site</header><div class='ad'>Buy</div><article><header><h1>Title &amp; more</h1></header>"
        "<p>One  <b>bold</b>\n word.<br>Next<p>Two&nbsp;x<script>var a='</p>';</script><div class='share'>Tweet</div>"
        "<section id=comments><p>Nice!</p></section></article><footer>&copy; x</footer>"
    )
    assert html_extraction.main_text(page) == "Title & more\n\nOne bold word. Next\n\nTwo x"
    assert html_extraction.main_text(page[: page.index("word.") + 3]) == "Title & more\n\nOne bold wor"
    assert html_extraction.main_text(None) == html_extraction.main_text("") == html_extraction.main_text("<!-- x") == ""
    assert html_extraction.main_text("plain <b>text</b> &lt;3") == "plain text <3"


def test_elements_that_a_site_repeats_are_removed(spark):
    def page(i):
        return f"<body><div>Our partners</div><div><p>Story {i} of the day</p></div><div>Call us</div></body>"

    rows = [(i, "http://A.example/x", page(i), 1) for i in range(12)] + [(99, "https://b.example", page(99), 1), (100, None, None, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    found = html_extraction.extract_text(pages)
    assert found.columns == [*pages.columns, "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {i: f"Story {i} of the day" for i in range(12)} | {99: "Our partners\n\nStory 99 of the day\n\nCall us", 100: ""}


def test_repeated_articles_are_kept(spark):
    rows = [(i, "http://a.example/", "<article><p>The same article</p></article>") for i in range(30)]
    found = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {"The same article"}


def _texts(spark, sources):
    rows = [(i, "http://a.example/", source) for i, source in enumerate(sources)]
    found = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_copies_and_small_shares_make_no_template(spark):
    copies = ["<html><body><p>One page</p></body></html>"] * 12
    others = [f"<p>Story {i}</p>{'<p>Often quoted</p>' if i < 10 else ''}" for i in range(50)]
    texts = _texts(spark, copies + others)
    assert texts[:12] == ["One page"] * 12
    assert texts[12:] == [f"Story {i}" + "\n\nOften quoted" * (i < 10) for i in range(50)]


def test_notices_repeated_inside_articles_are_removed(spark):
    article = "<article><h2>Summary</h2><p>Story {}</p><div class='x7'><p>Join our club</p></div></article>"
    assert _texts(spark, [article.format(i) for i in range(12)]) == [f"Summary\n\nStory {i}" for i in range(12)]


def test_parts_of_an_article_named_like_asides_are_kept():
    page = (
        "<article><header class='entry-header'><h1>Title</h1></header><div class='section-header'>Part</div>"
        "<section id='social'><p>Social life</p></section><section id='notice-period'><p>A month</p></section>"
        "<div class='box share'>Tweet</div></article>"
    )
    assert html_extraction.main_text(page) == "Title\n\nPart\n\nSocial life\n\nA month"


def test_compound_names_of_asides():
    def kept(page):
        return html_extraction.main_text(page) == "Text\n\nMore"

    inside = "<{0}><p>Text</p><div {1}><p>More</p></div></{0}>"
    for name in ("share-buttons", "ad-slot", "newsletter-signup", "comments-area", "related-posts", "cookie-banner", "notice"):
        for tag in ("article", "main", "div"):
            assert html_extraction.main_text(inside.format(tag, f"class='{name}'")) == "Text"
    for name in ("social-policy", "cookie-recipes", "notice-period", "commentary"):
        for tag in ("article", "main", "div"):
            assert kept(inside.format(tag, f"class='{name}'")) and kept(inside.format(tag, f"id={name}"))
    assert kept(inside.format("article", "class='entry-header'")) and kept(inside.format("main", "id='social'"))
    comment = "<article class='comment'><p>Nice</p></article>"
    assert kept(f"<article><p>Text</p><p>More</p></article>{comment}") and kept(f"<main><p>Text</p><p>More</p>{comment}</main>")


def test_unbalanced_tags_take_time_in_proportion():
    start = time.process_time()
    assert html_extraction.main_text("<div>" * 40_000 + "x" + "</b>" * 40_000) == "x"
    assert time.process_time() - start < 5


def test_packing_round_trip(spark):
    texts = {1: "words and words " * 900, 2: None, 3: "", 4: "a short text", 5: "<|endoftext|> é 字 " * 40, 6: "x" * 50_000, 7: " " * 5000}
    texts |= {8: f"a{' ' * 3_000_000}b", 9: f"a{' ' * 2000}<|endoftext|>{'\n' * 1500}<|endoftext", 10: "\t " * 900 + "\u3000 c"}
    documents = spark.createDataFrame([*texts.items(), (4, "a short text")], "doc_id long, text string")
    pieces = packing.pack(documents, packing.read_vocabulary()).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, rows in pieces.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        for row in rows.itertuples():
            assert row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
        assert rows["length"].sum() == len(ids) * (2 if doc_id == 4 else 1)
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 2048
    assert packing.pack(documents.limit(0), packing.read_vocabulary()).count() == 0


def test_plan_comes_close_to_the_least_possible():
    histogram = {s: int(5000 * np.exp(-s / 90)) + s % 7 for s in range(1, 257)}
    plan = packing.plan_sequences(histogram, 256)
    assert dict(plan.ranks) == histogram
    assert plan.sequences <= 1.005 * sum(s * n for s, n in histogram.items()) / 256
    filled = np.zeros(plan.sequences, int)
    for size, n in histogram.items():
        np.add.at(filled, plan.places(np.full(n, size), np.arange(n))["sequence_id"].to_numpy(), size)
    assert filled.max() <= 256
