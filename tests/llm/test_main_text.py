"""Page extraction: unseen labelled pages, malformed markup, and the articles of the page table."""

from __future__ import annotations

import html as html_lib
import itertools
import os
import re

from voltframe.llm.labelled_pages import labelled_pages
from voltframe.llm.main_text import extract_text, labelled_chain, main_text, trained_field


def test_unseen_labelled_pages():
    field = trained_field()
    found = [a == b for f, y in map(labelled_chain, labelled_pages(200, seed=77)) for a, b in zip(field.decode(f), y)]
    assert sum(found) >= 0.99 * len(found)


def test_blocks_of_a_page():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <article><h1>A  title</h1><p>First &amp; <b>bold<br>words of a longer sentence here.<p>Second one, which
    is also long enough.</p><div class="comment"><p>I liked this text a lot.</p></div></article><footer>&copy; x</footer>"""
    want = "A title\nFirst & bold words of a longer sentence here.\nSecond one, which is also long enough."
    assert main_text(page, trained_field()) == want


def test_articles_of_the_page_table(spark, sf001):
    pages = extract_text(spark.read.parquet(os.path.join(sf001, "pages.parquet"))).collect()
    for row in pages:
        article = re.search("<article>(.*?)(</article>|$)", row["html"], re.S)[1]
        parts = [html_lib.unescape(re.sub("<[^>]*>", " ", b)) for b in re.split("</?(?:p|h1)>", article)]
        assert row["text"] == "\n".join(" ".join(p.split()) for p in parts if p.strip())


def test_odd_pages(spark):
    rows = [(1, None, "t"), (2, "", "t"), (None, "<p>plain text without any layout around it.", "t"), (3, "</div></p><<>", None)]
    rows.append((4, "<div>" * 3_000 + "deep" + "<p>long text goes on. " * 3_000, "t"))
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert got[1] == got[2] == "" and got[None].startswith("plain text") and len(got[4]) > 50_000
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_malformed_markup_costs_no_text():
    body = "<article><p>A first sentence that is long enough.{}<p>And a second one, which is long as well.</p></article>"
    want = "A first sentence that is long enough.\nAnd a second one, which is long as well."
    hidden = ["<![foo[ x ]]>", "<![endif]-->", "<object data=x>", "<template>", "<textarea>typed text</textarea>", "<![CDATA[ y ]]>", "<svg><text>no</text></svg>"]
    for markup in hidden:
        assert main_text(body.format(markup), trained_field()) == want, markup
    assert main_text(body.format("") + "<![if", trained_field()).startswith(want)


def test_decoding_finds_the_best_of_all_labellings():
    field = trained_field()
    for page in labelled_pages(20, seed=5):
        features, _ = labelled_chain(page)
        for start in range(0, len(features) - 6, 6):
            part = features[start : start + 6]
            votes = [sum(field.weights.get(f, 0.0) for f in block) for block in part]
            score = lambda y: sum(v for v, inside in zip(votes, y) if inside) + sum(field.steps[a][b] for a, b in zip(y, y[1:]))
            best = max(map(score, itertools.product((0, 1), repeat=6)))
            assert abs(score([int(y) for y in field.decode(part)]) - best) < 1e-9
