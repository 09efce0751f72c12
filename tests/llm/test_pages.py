import os
import time

import pytest
from pyspark.sql import functions as F

from eventflow.llm import pages
from eventflow.sources.tables import read_table


@pytest.fixture(scope="module")
def stored_pages(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "pages")


@pytest.fixture(scope="module")
def model(stored_pages):
    return pages.train(pages.made_up_pages() + pages.pages_at_hand(stored_pages.where("page_id % 2 = 0")))


def test_labels_of_held_out_pages(model):
    right = total = 0
    for html, labels in pages.made_up_pages(150, seed=99):
        found = model.label(pages.leaf_blocks(html))
        right += sum(a == b for a, b in zip(found, labels, strict=True))
        total += len(labels)
    assert right / total > 0.97


@pytest.mark.parametrize("tag", ["article", "div", "section", "main"])
def test_finds_articles_whatever_their_tag(model, stored_pages, tag):
    right = total = 0
    for row in stored_pages.where("page_id % 2 = 1").collect():
        html, labels = pages.without_article_tag(row.html or "", tag)
        right += model.label(pages.leaf_blocks(html)) == labels
        total += 1
    assert total > 50 and right / total > 0.97


def test_unclosed_tags_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert len(pages.leaf_blocks("<div class=x>word " * n)) == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 20 * max(seconds(4000), 0.01)


# The pages below are made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
<div class="cookie-notice"><p>We use cookies.</p></div><header><h2>Site</h2></header><nav><ul><li><a href="/a">One</a></li>
<li><a href="/b">Two</a></li></ul></nav><!-- <p>hidden</p> --><article><h1>A &amp; B</h1><p><b>First&nbsp;line<br>goes
 on.<br><p>x &lt; y &eacute;.</p><div class="ad">Buy now</div><p>Last.</p></article><aside class="sidebar"><p>Read more.</p></aside>
<form><label>Mail</label><button>Send</button></form><section class="comments"><p>Nice article, I liked it.</p></section>
<footer>&copy; 2024 Site</footer></body></html>"""


def test_extracts_the_article_only(model):
    assert model.main_text(PAGE) == "A & B\nFirst line goes on.\nx < y é.\nLast."


def test_odd_pages(spark, model):
    rows = [(1, "u", None), (1, "u", None), (2, None, ""), (3, "u", "<article><p>cut off &am"), (4, "u", "<script>x"),
            (5, "u", "<article>" + "<p>word " * 30000), (None, "u", "<div class='x><p>a</p>")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit(1))
    found = {r.page_id: r for r in pages.extract_text(table, model).collect()}
    assert found[1].text == found[2].text == found[4].text == "" and found[3].text == "cut off &am"
    assert found[5].n_chars == 30000 * 5 - 1
    assert pages.extract_text(table.limit(0), model).count() == 0
