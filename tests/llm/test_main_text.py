"""The page reader finds articles and leaves everything around them."""

from random import Random

import numpy as np
import pytest

from starforge.llm.layouts import made_up_page
from starforge.llm.main_text import decode, describe, extract_main_text, parse_pages, train_reader

PAGE = """<!DOCTYPE html><html><head><title>Title &amp; more</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- a comment --><div class="ad">Buy now.</div>
<article><h1>Fish &amp; chips</h1><p><b>First   one<br>goes on.<p>Second &lt;b&gt;\n one.</p><div class="advert"><p>Buy more.</p></div><p>Ti.</article>
<aside class="sidebar"><h3>Related</h3><p>Other news.</p></aside><section class="comments"><p>Nice read, thanks for it.</p></section>
<form><label>Mail</label><button>Send</button></form><footer>&copy; all rights</footer>"""


@pytest.fixture(scope="module")
def reader():
    return train_reader()


def test_reads_only_the_article(spark, reader):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<nav><a href='#'>Menu</a></nav>", "x"), (1, "u", PAGE, "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), reader).collect()
    text = "Fish & chips\nFirst one goes on.\nSecond <b> one.\nTi."
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0), (4, "", 0)]


def test_deep_and_broken_pages(reader):
    deep = "<div>" * 3000 + "text"
    assert len(reader.read([deep, "</p></div><", "<p", "<article><p>" + "word " * 200_000])) == 4


def test_unseen_layouts(reader):
    random = Random(99)
    forest = parse_pages([made_up_page(random) for _ in range(200)])
    kept = decode(forest, reader.trees.log_odds(describe(forest, reader.evidence)))
    main = np.zeros(len(kept), dtype=bool)
    for node, (above, label) in enumerate(zip(forest.parent, forest.main)):
        main[node] = label == "1" if label is not None else main[above]
    assert (forest.chars * (kept == main)).sum() > 0.95 * forest.chars.sum()
    above = forest.parent[kept]
    assert kept[above].all()


def test_formulas_stay_in_their_line(reader):
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow><annotation>E=mc^2</annotation></semantics></math>"
    page = PAGE.replace("<p>Ti.", f"<p>Energy is {formula} at rest.<p>Ti.")
    assert reader.read([page]) == ["Fish & chips\nFirst one goes on.\nSecond <b> one.\nEnergy is E=mc2 at rest.\nTi."]


def test_drawings_pictures_and_custom_elements_stay_in_their_line(reader):
    icon = "<svg><title>icon</title><g><path d='x'/><text>label</text></g></svg>"
    line = f"See {icon}the <picture><source srcset='a'><img src='b'></picture><ruby>word<rt>reading</rt></ruby> of <x-name>Ann</x-name> here."
    page = PAGE.replace("<p>Ti.", f"<p>{line}<p>An open <svg><path>drawing ends.<p>Ti.")
    assert reader.read([page]) == ["Fish & chips\nFirst one goes on.\nSecond <b> one.\nSee the wordreading of Ann here.\nAn open\nTi."]
