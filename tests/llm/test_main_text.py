"""Blocks and main text of made-up pages whose article is known."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import main_text
from tillroll.llm.html_blocks import blocks
from tillroll.llm.training_pages import labelled_pages

# Made-up pages in layouts of different kinds.
PAGES = {
    '<html><head><title>T</title><style>p{margin:0}</style></head><body><header><h1><a href="/">The Daily Post</a></h1></header>'
    '<nav class="main-nav"><ul><li><a href="/">Home</a></li><li><a href="/s">Sport</a></li></ul></nav>'
    '<div class="cookie-banner"><p>We use cookies to give you the best experience.</p><button>Accept</button></div>'
    "<main><h1>River rises\n again</h1><p>The river rose by two metres on Monday, the council&nbsp;said.</p><p>Nobody was <b>hurt</b>."
    '<aside class="related"><h3>Related</h3><ul><li><a href="/1">Old floods</a></li></ul></aside><p>More rain &amp; wind is expected.</p></main>'
    '<section id="comments"><h2>Comments</h2><div class="comment"><p>I saw it from my window and it was quite a sight to see.</p></div>'
    "<form><label>Your comment</label><textarea>x</textarea></form></section><footer>&copy; 2024 The Daily Post</footer></body></html>": [
        "River rises again",
        "The river rose by two metres on Monday, the council said.",
        "Nobody was hurt.",
        "More rain & wind is expected.",
    ],
    '<body><div id="header"><div id="logo">Acme</div></div><div id="menu"><a href="/a">A</a> <a href="/b">B</a></div><div id="content"><div class="post">'
    '<h2>Title here</h2><p>First paragraph of the text that is reasonably long.<p>Short.</div></div><div id="sidebar"><div class="widget"><h3>Archive</h3>'
    '<ul><li><a href="/2020">2020</a></li></ul></div></div><div id="footer"><p>Powered by Acme</p></div>': [
        "Title here",
        "First paragraph of the text that is reasonably long.",
        "Short.",
    ],
    '<div class="ad">Buy our lamps today.</div><article><h1>A</h1><p>One two three four.</p><p>Five six.</p></article>'
    '<div class="comments"><p>Nice article, thank you for writing it down for us all.</p></div>': ["A", "One two three four.", "Five six."],
}
SETTINGS = main_text.LabellerSettings(composed_pages=3000)


def test_blocks_of_odd_markup():
    texts = lambda page: [b.text for b in blocks(page)]
    assert texts(None) == texts("") == texts("<p> \n</p><!-- x") == []
    assert texts("<P title='a>b'>a &lt; b <3 c<DIV>d</P>e<script>f</scr") == ["a < b <3 c", "d", "e"]
    assert texts("a<br>b<p class=it's>c</li>d<td>e<svg/>f") == ["a b", "c", "d", "e", "f"]
    for hostile in ('<a x="' * 50_000, "<div>" * 50_000 + "x", "</p>" * 50_000, "<!--" * 50_000):
        assert len(blocks(hostile)) <= 1
    assert blocks('<nav><a href="/">a</a> b</nav>')[0].linked == pytest.approx(1 / 3)


def test_slopes_match_small_steps():
    settings = main_text.LabellerSettings(path_size=3, word_size=2, hidden=3)
    weights = {name: w.astype(np.float64) for name, w in main_text.new_weights(settings).items()}
    pages, labels = zip(*labelled_pages([], 3, seed=2))
    features, labels = main_text.page_features(list(pages)), np.concatenate(labels)

    def loss() -> float:
        chances = main_text.Pass(weights, features).chances
        return -np.mean(np.log(np.where(labels == 1, chances, 1 - chances)))

    slopes = main_text.Pass(weights, features).slopes(labels)
    for name, table in weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), table.shape)
        table[at] += 0.01
        above = loss()
        table[at] -= 0.02
        below = loss()
        table[at] += 0.01
        assert (above - below) / 0.02 == pytest.approx(slopes[name][at], rel=0.02)


def test_articles_of_known_pages(spark):
    rows = [(i, html, "mine") for i, html in enumerate([*PAGES, *PAGES, None, "", "<p>" + "word " * 30_000])]
    pages = spark.createDataFrame(rows, "page_id long, html string, path string")
    weights = main_text.train(pages, settings=SETTINGS)
    found = main_text.extract_main_text(pages, weights)
    texts = {r.page_id: r.text for r in found.collect()}
    assert found.columns == ["page_id", "path", "text"]
    assert [texts[i] for i in range(2 * len(PAGES))] == ["\n\n".join(parts) for parts in PAGES.values()] * 2
    assert texts[6] == texts[7] == ""
    assert main_text.extract_main_text(pages.limit(0), weights).count() == 0
    # Pages of other layouts and words.
    held_out = labelled_pages([], 200, seed=77)
    judged = main_text.main_blocks([page for page, _ in held_out], weights)
    right = sum(texts == [b.text for b, main in zip(page, labels) if main] for texts, (page, labels) in zip(judged, held_out))
    assert right >= 0.8 * len(held_out)


def test_training_without_pages(spark):
    none = spark.createDataFrame([], "html string")
    weights = main_text.train(none, settings=main_text.LabellerSettings(composed_pages=20))
    assert main_text.extract_main_text(none.withColumn("id", F.lit(1)), weights).count() == 0
