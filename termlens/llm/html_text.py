"""Extract the main text of web pages with a graphical model on the element tree.

Every element is a variable: main text or not. What its tag, names and text say
is its own potential; a potential between parent and child says how readily the
one passes its state on. Messages go up the tree and down again, which gives the
exact probability of each element, with all of the page taken into account. The
potentials are learnt from labelled pages.

All pages of a batch are one forest, and messages of one depth are sent at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.labelled_pages import labelled_pages

BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html "
    "li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = {"script", "style", "template"}

#: An element of the first kind ends when one of the second begins inside it.
ENDS_AT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}
#: Such an end is not looked for beyond these.
SCOPES = set("table ul ol dl div section article aside nav header footer main form blockquote body html figure".split())


@dataclass
class Forest:
    """Elements of many pages, parents before children. Only pages to learn from are read for labels."""

    labelled: bool = False
    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    inline: list[bool] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)


class _Page(HTMLParser):
    """Adds a page's elements to a forest and keeps its text, each piece with its element; None stands for a break."""

    def __init__(self, forest: Forest):
        super().__init__(convert_charrefs=True)
        self.forest, self.text = forest, []
        self.open: list[tuple[str, int]] = []
        self._add("page", [])

    def _add(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        forest, up = self.forest, self.open[-1][1] if self.open else -1
        label = forest.labels[up] if up >= 0 else 0
        if forest.labelled:
            label = next((int(v) for k, v in attributes if k == "data-main"), label)
        forest.parent.append(up)
        forest.depth.append(forest.depth[up] + 1 if up >= 0 else 0)
        forest.inline.append(tag not in BLOCKS)
        forest.features.append(list(_names(tag, " ".join(v or "" for k, v in attributes if k in ("class", "id", "role", "itemprop")))))
        forest.labels.append(label)
        self.open.append((tag, len(forest.parent) - 1))

    def _end(self, stop: set[str], tags: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``stop`` lies within."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for inner, ends in ENDS_AT.items():
            if tag in ends:
                self._end(SCOPES, {inner})
        if tag in BLOCKS:
            self.text.append(None)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self._add(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.text.append(None)
        self._end({"body"} if tag not in ("body", "html") else set(), {tag})

    def handle_data(self, data: str) -> None:
        tag, node = self.open[-1]
        if tag not in NOT_TEXT:
            self.text.append((node, data))
            if not data.isspace():
                self.forest.features[node].append("long" if len(data) > 100 else "short")


@lru_cache(maxsize=1 << 16)
def _names(tag: str, names: str) -> tuple[str, ...]:
    """Features from an element's tag and from the names that the page gives it."""
    whole = {w.lower() for w in names.split()}
    return (f"<{tag}>", *sorted(whole | {p for w in whole for p in re.split(r"[^a-z]+", w) if p}), *(["named"] if whole else []))


def read_page(html: str | None, forest: Forest) -> list[tuple[int, str] | None]:
    """Add a page to ``forest`` and return its text pieces and breaks in order."""
    page = _Page(forest)
    page.feed(html or "")
    page.close()
    return page.text


def _either(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logaddexp(a, b)


@dataclass
class PageModel:
    """``weights`` speak for main text by feature; ``links[inline][parent state][child state]`` join parent and child."""

    weights: dict[str, float]
    links: np.ndarray

    def own(self, forest: Forest) -> np.ndarray:
        get = self.weights.get
        return np.array([sum(get(f, 0.0) for f in features) for features in forest.features])


def marginals(forest: Forest, own: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of main text for each element, and of each pair of states of parent and child."""
    parent, depth = np.array(forest.parent), np.array(forest.depth)
    links = links[np.array(forest.inline, np.int64)]
    belief = np.stack([np.zeros(len(own)), own], axis=1)
    up, levels = np.zeros_like(belief), [np.flatnonzero(depth == d) for d in range(depth.max(initial=0) + 1)]
    for level in reversed(levels[1:]):
        up[level] = _either(links[level, :, 0] + belief[level, None, 0], links[level, :, 1] + belief[level, None, 1])
        np.add.at(belief, parent[level], up[level])
    pairs = np.zeros((len(own), 2, 2))
    for level in levels[1:]:
        above = belief[parent[level]] - up[level]  # what the parent knows from elsewhere
        pairs[level] = above[:, :, None] + links[level] + belief[level, None, :]
        belief[level] = belief[level] + _either(above[:, 0, None] + links[level, 0], above[:, 1, None] + links[level, 1])
        pairs[level] -= pairs[level].max(axis=(1, 2), keepdims=True)
        pairs[level] = np.exp(pairs[level]) / np.exp(pairs[level]).sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), pairs


def fit(pages: list[str], steps: int = 300, penalty: float = 0.02) -> PageModel:
    """Learn the potentials from labelled pages by gradient ascent on their likelihood."""
    forest = Forest(labelled=True)
    for page in pages:
        read_page(page, forest)
    names = {f: i for i, f in enumerate(sorted({f for features in forest.features for f in features}))}
    node = np.repeat(np.arange(len(forest.parent)), [len(f) for f in forest.features])
    name = np.array([names[f] for features in forest.features for f in features])
    labels, parent, inline = np.array(forest.labels), np.array(forest.parent), np.array(forest.inline, np.int64)
    child = np.flatnonzero(parent >= 0)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (inline[child], labels[parent[child]], labels[child]), 1)
    weights, links = np.zeros(len(names)), np.zeros((2, 2, 2))
    pace = [np.full_like(weights, 1e-6), np.full_like(links, 1e-6)]
    for _ in range(steps):
        chance, pairs = marginals(forest, np.bincount(node, weights[name], len(labels)), links)
        expected = np.zeros((2, 2, 2))
        np.add.at(expected, inline[child], pairs[child])
        for value, speed, slope in (
            (weights, pace[0], np.bincount(name, (labels - chance)[node], len(names)) - penalty * weights), (links, pace[1], seen - expected - penalty * links)
        ):
            speed += slope**2
            value += 0.5 * slope / np.sqrt(speed)
    return PageModel(dict(zip(names, weights.tolist(), strict=True)), links)


def main_texts(pages: list[str | None], model: PageModel) -> list[str]:
    """The main text of each page: its blocks in order, one to a line."""
    forest = Forest()
    texts = [read_page(page, forest) for page in pages]
    keep = marginals(forest, model.own(forest), model.links)[0] > 0.5 if pages else []
    out = []
    for pieces in texts:
        blocks, block = [], []
        for piece in [*pieces, None]:
            if piece is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif keep[piece[0]]:
                block.append(piece[1])
        out.append("\n".join(b for b in blocks if b))
    return out


def with_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, which is dropped.

    Character references are decoded. White space within a block becomes one
    space, line breaks included; blocks are joined by line feeds. A page that is
    null, empty or without main text has an empty text. Other columns stay; one
    named ``text`` is replaced.
    """
    names = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = pa.array(main_texts(part["html"].to_pylist(), model), pa.string())
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), texts], [*names, "text"])

    return pages.select("html", *names).mapInArrow(extract, pages.select(*names).withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages, fit(labelled_pages())).withColumn("n_chars", F.char_length("text").cast("long"))
