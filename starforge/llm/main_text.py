"""Extract the main text of web pages.

Boosted trees judge every node of a page's element tree by its names, its
depth, how densely its subtree holds text and links, and how it compares with
its siblings. The judgements of one page can contradict each other, so they are
decoded together: a node is kept only if all nodes above it are, and of all
choices that respect this the likeliest is taken.

The trees learn from made-up pages (see ``layouts``), which takes a few seconds
and needs no labelled data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.boosting import BoostedTrees, fit_trees
from starforge.llm.layouts import made_up_page
from starforge.llm.text import chunks

TRAINING_PAGES = 800
SEED = 11

# Elements of formulas, and those among them that repeat the formula in another notation and are not shown.
MATH = frozenset(
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover none semantics annotation annotation-xml".split()
)
ANNOTATIONS = frozenset(("annotation", "annotation-xml"))
# Elements that are part of a line of text, as are custom elements, whose names have a dash; all others begin and end a block.
INLINE = MATH | frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr output picture q rb rp rt rtc ruby s samp slot small source "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements of a page that cannot lie in a drawing, so that one without an end tag ends where they begin.
AFTER_DRAWING = frozenset("article blockquote body div dl h1 h2 h3 h4 h5 h6 hr li main ol p pre section table ul".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text of the page.
SILENT = frozenset("head title script style noscript template svg iframe object canvas audio video button select option textarea datalist".split())
# Elements that end when another of their kind begins in the same parent.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
LISTS = frozenset("ul ol dl table select".split())

_NAMES = re.compile(r"[a-z]+")
_NAMED_BY = frozenset(("class", "id", "role", "itemprop"))


def _in_line(tag: str) -> bool:
    return tag in INLINE and tag != "ins" or "-" in tag


class _Tree(HTMLParser):
    """Block elements and runs of text of one page, in page order; a run of text is a leaf."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.names: list[tuple[str, ...]] = []
        self.texts: list[str] = []
        self.linked: list[int] = []
        self.main: list[str | None] = []
        self.silent: list[bool] = []
        self._open: list[tuple[str, int]] = []
        self._run: list[str] = []
        self._links = 0
        self._in_link = False
        self._in_annotation = False
        self._drawings = 0

    def _add(self, names: tuple[str, ...], text: str = "", linked: int = 0, main: str | None = None, silent: bool = False) -> None:
        self.parents.append(self._open[-1][1] if self._open else -1)
        self.ends.append(len(self.parents))
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(linked)
        self.main.append(main)
        self.silent.append(silent)

    def _flush(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            if text:
                self._add((), text, min(self._links, len(text)))
            self._run, self._links = [], 0

    def _close(self, count: int) -> None:
        for _ in range(count):
            self.ends[self._open.pop()[1]] = len(self.parents)

    def _end_open(self, tags: tuple[str, ...] | list[str], inside: frozenset[str]) -> None:
        """End the nearest open element of the given kinds, unless one of ``inside`` lies between."""
        for back, (tag, _) in enumerate(reversed(self._open), 1):
            if tag in tags:
                return self._close(back)
            if tag in inside:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "svg":
            self._drawings += 1
        elif tag in AFTER_DRAWING:
            self._drawings = 0
        if self._drawings:
            return
        if _in_line(tag):
            if tag == "br":
                self._run.append(" ")
            elif tag == "a":
                self._in_link = True
            elif tag in ANNOTATIONS:
                self._in_annotation = True
            return
        self._flush()
        self._in_link = self._in_annotation = False
        if self._open and self._open[-1][0] == "p":
            self._close(1)
        if tag in SIBLINGS:
            self._end_open(SIBLINGS[tag].split(), LISTS)
        names, main = [f"<{tag}"], None
        for name, value in attrs:
            if name in _NAMED_BY and value:
                names += _NAMES.findall(value.lower())
            elif name == "data-main":
                main = value
        at = len(self.parents)
        self._add(tuple(names), main=main, silent=tag in SILENT)
        if tag not in VOID:
            self._open.append((tag, at))

    def handle_endtag(self, tag: str) -> None:
        if self._drawings:
            self._drawings -= tag == "svg"
            return
        if tag == "a":
            self._in_link = False
        elif tag in ANNOTATIONS or tag == "math":
            self._in_annotation = False
        if _in_line(tag):
            return
        self._flush()
        self._end_open((tag,), frozenset())

    def handle_data(self, data: str) -> None:
        if self._drawings or self._in_annotation or self._open and self._open[-1][0] in ("script", "style"):
            return
        self._run.append(data)
        if self._in_link:
            self._links += len(data)

    def finish(self) -> None:
        self.close()
        self._flush()
        self._close(len(self._open))


@dataclass
class Forest:
    """The trees of many pages as arrays; node 0 of each page is its root."""

    page: np.ndarray
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    levels: list[np.ndarray]
    chars: np.ndarray
    linked: np.ndarray
    silent: np.ndarray
    names: list[tuple[str, ...]]
    texts: list[str]
    main: list[str | None]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum over each node's subtree, itself included."""
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[self.end] - sums[: len(values)]


def parse_pages(pages: list[str | None]) -> Forest:
    page, parent, end, chars, linked, silent = [], [], [], [], [], []
    names: list[tuple[str, ...]] = []
    texts: list[str] = []
    main: list[str | None] = []
    for number, html in enumerate(pages):
        tree = _Tree()
        tree.feed(html or "")
        tree.finish()
        root = len(page)
        size = len(tree.parents) + 1
        page += [number] * size
        parent += [root, *(p + root + 1 for p in tree.parents)]
        end += [root + size, *(e + root + 1 for e in tree.ends)]
        chars += [0, *map(len, tree.texts)]
        linked += [0, *tree.linked]
        silent += [False, *tree.silent]
        names += [(), *tree.names]
        texts += ["", *tree.texts]
        main += [None, *tree.main]
    up = np.array(parent, dtype=np.int64)
    depth = [0] * len(up)
    for node, above in enumerate(parent):
        if node != above:
            depth[node] = depth[above] + 1
    deep = np.array(depth, dtype=np.int64)
    order = np.argsort(deep, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(deep))[:-1]) if len(deep) else []
    counts = (np.array(x, dtype=np.int64) for x in (page, end, chars, linked))
    page_, end_, chars_, linked_ = counts
    return Forest(page_, up, end_, deep, levels, chars_, linked_, np.array(silent, dtype=bool), names, texts, main)


def describe(forest: Forest, evidence: dict[str, float]) -> np.ndarray:
    """One row of features for each node; ``evidence`` weighs element and attribute names."""
    known = {names: sum(evidence.get(n, 0.0) for n in names) for names in set(forest.names)}
    own = np.array([known[n] for n in forest.names])
    least, most, nearest = own.copy(), own.copy(), own.copy()
    for level in forest.levels[1:]:
        above = forest.parent[level]
        least[level] = np.minimum(own[level], least[above])
        most[level] = np.maximum(own[level], most[above])
        nearest[level] = np.where(np.abs(own[level]) > 1, own[level], nearest[above])
    size = forest.end - np.arange(len(own))
    chars, linked = forest.below(forest.chars), forest.below(forest.linked)
    roots = forest.levels[0]
    whole = chars[roots][forest.page] + 1
    child = forest.parent != np.arange(len(own))
    siblings = np.bincount(forest.parent[child], minlength=len(own))[forest.parent]
    beside = chars[forest.parent] + 1
    return np.stack(
        [
            own, least, most, nearest, forest.depth, np.log1p(chars), chars / size, linked / (chars + 1), chars / whole,
            siblings, chars / beside, linked[forest.parent] / beside, (np.arange(len(own)) - forest.parent) / size[forest.parent],
        ],
        axis=1,
    )


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """The likeliest set of kept nodes in which every kept node's parent is kept."""
    gain = np.where(forest.silent, -1e9, log_odds)
    best = gain.copy()
    for level in reversed(forest.levels[1:]):
        np.add.at(best, forest.parent[level], np.maximum(best[level], 0))
    kept = best > 0
    for level in forest.levels[1:]:
        kept[level] &= kept[forest.parent[level]]
    return kept


@dataclass
class PageReader:
    evidence: dict[str, float]
    trees: BoostedTrees

    def read(self, pages: list[str | None]) -> list[str]:
        """The main text of each page, one line for each block."""
        forest = parse_pages(pages)
        found: list[list[str]] = [[] for _ in pages]
        if len(forest.page):
            kept = decode(forest, self.trees.log_odds(describe(forest, self.evidence)))
            for node in np.flatnonzero(kept & (forest.chars > 0)).tolist():
                found[forest.page[node]].append(forest.texts[node])
        return ["\n".join(blocks) for blocks in found]


def train_reader(pages: int = TRAINING_PAGES, seed: int = SEED) -> PageReader:
    """Learn from made-up pages; the same arguments give the same reader."""
    random = Random(seed)
    forest = parse_pages([made_up_page(random) for _ in range(pages)])
    inside = np.zeros(len(forest.page), dtype=bool)
    for node, (above, main) in enumerate(zip(forest.parent.tolist(), forest.main)):
        inside[node] = main == "1" if main is not None else inside[above]
    labels = forest.below(inside & (forest.chars > 0)) > 0
    counts = Counter((name, bool(label)) for names, label in zip(forest.names, labels) for name in names)
    evidence = {name: float(np.log((counts[name, True] + 1) / (counts[name, False] + 1))) for name, _ in counts}
    return PageReader(evidence, fit_trees(describe(forest, evidence), labels.astype(float)))


def extract_main_text(pages: DataFrame, reader: PageReader) -> DataFrame:
    """(page_id, url, text, n_chars) of every page.

    Character references are decoded and white space inside a block becomes
    one space. A formula gives the text of its elements, as part of its line.
    A NULL or empty html, and a page without an article, give an empty text;
    repeated rows are read one by one; no rows give no rows; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = pa.array(reader.read(batch.column("html").to_pylist()), type=pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")]
    found = pages.select(*columns).mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"), train_reader())
