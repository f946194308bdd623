from itertools import product

import numpy as np
import pytest

from termlens.llm import html_text as ht
from termlens.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return ht.fit(labelled_pages())


def test_messages_give_exact_marginals():
    rng = np.random.default_rng(1)
    for _ in range(5):
        n = 9
        forest = ht.Forest(parent=[-1], depth=[0], inline=[False])
        for i in range(1, n):
            up = int(rng.integers(-1, i))
            forest.parent.append(up)
            forest.depth.append(forest.depth[up] + 1 if up >= 0 else 0)
            forest.inline.append(bool(rng.integers(2)))
        own, links = rng.normal(0, 2, n), rng.normal(0, 2, (2, 2, 2))
        total = np.zeros(n + 1)
        for state in product((0, 1), repeat=n):
            weight = np.exp(np.dot(own, state) + sum(links[int(forest.inline[i]), state[p], state[i]] for i, p in enumerate(forest.parent) if p >= 0))
            total += weight * np.array([*state, 1])
        assert np.allclose(ht.marginals(forest, own, links)[0], total[:-1] / total[-1])


def test_held_out_elements(model):
    forest = ht.Forest(labelled=True)
    for page in labelled_pages(200, seed=9):
        ht.read_page(page, forest)
    keep = ht.marginals(forest, model.own(forest), model.links)[0] > 0.5
    assert np.mean(keep == np.array(forest.labels)) > 0.98


def test_page(model):
    # A made-up page with unclosed tags, references, a script that holds a tag, and everything that is to go.
    html = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
    <header class="site-header"><a href="/">No</a></header><nav><ul><li><a href="/a">No</a><li>no</ul></nav><div class="cookie notice">No</div>
    <article><h1>A &amp; B&eacute;</h1><p>First
       line<br>goes <b>on</b>.<p>Second&nbsp;&lt;one&gt;<div class="ad">No</div><ul><li>x<li>y</ul></article>
    <aside class="sidebar"><p>No</p></aside><form><label>No</label></form><section class="comments"><p>No, a reader says.</p></section><footer>&copy; no</footer>"""
    assert ht.main_texts([html], model) == ["A & Bé\nFirst line goes on.\nSecond <one>\nx\ny"]


def test_odd_pages(spark, model):
    rows = [(1, None, "x"), (None, "", "x"), (3, "<", "x"), (4, "<div " * 300 + "</p></p>&#0;", "x"), (5, "<article><p>" + "word " * 90000 + "</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r.text for r in ht.with_main_text(pages, model).collect()}
    assert found.keys() == {1, None, 3, 4, 5} and found[1] == found[None] == ""
    assert len(found[5]) == 5 * 90000 - 1
    assert ht.with_main_text(pages.limit(0), model).count() == 0


def test_pages_as_sites_write_them(model):
    # Invented pages in the markup of a script loader, a blog and a news site.
    loader = """<!DOCTYPE html><html><head><script data-main="scripts/main" src="require.js"></script></head>
    <body data-main><div id="content" data-main="x"><h2>Tides</h2><p>The sea rises twice a day.</p></div></body></html>"""
    blog = """<body class="home"><div class="navbar"><a href="/">Home</a></div><div class="post-content"><p>Bread needs time &mdash; and heat.</p>
    <blockquote>Wait.</blockquote></div><div id="comments"><p>Great post!</p></div><div class="footer">All rights reserved</div></body>"""
    news = """<body><header>The Daily</header><main><article><h1>Bridge opens</h1><p>It took <a href="/y">ten years</a>.</p></article></main>
    <aside class="related"><a href="/z">More bridges</a></aside><div class="cookie-consent">We use cookies</div></body>"""
    assert ht.main_texts([loader, blog, news], model) == ["Tides\nThe sea rises twice a day.", "Bread needs time — and heat.\nWait.", "Bridge opens\nIt took ten years."]
