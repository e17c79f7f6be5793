"""Extraction of a web page's main text by a graphical model over its elements.

The block elements of a page form a tree. Each is main text or not; potentials
between parent and child weigh the child's features by the parent's state. Messages
passed up from the leaves and down from the root give each element's marginal
probability, for all pages of a batch at once. The weights are learned by maximum
likelihood from labelled pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.llm.labelled_pages import labelled_pages
from crashlens.llm.words import text_slices

#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no markup; they are left out whole.
RAW = {name: re.compile(f"</{name}[^>]*>", re.I) for name in "iframe script style textarea title xmp".split()}
#: Other elements whose text isn't part of a page's text.
HIDDEN = set("button canvas datalist noscript object option select svg template".split())
#: Comments and tags, an unfinished one at the end included. A quote opens a value right after ``=`` only.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[a-z/!?][^>]*(?:>|\Z)""",
    re.I | re.S,
)
#: An attribute that names an element or marks it in labelled pages.
ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that end when one of the listed begins, unless one of the third kind lies between. A paragraph ends at any block.
ENDED_BY = [
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    ({"tr"}, {"tr", "tbody", "tfoot"}, {"table"}),
]


@dataclass
class Page:
    """Block elements in page order: parent, level and features; and the blocks of text, each with its element.

    The first element is the page's body, whether or not it has a tag.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    levels: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["body"])
    features: list[set[str]] = field(default_factory=lambda: [{"any", "tag body"}])
    labels: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


class OpenElement(NamedTuple):
    """An element whose end is still to come; the flags take in the elements around it up to the next block."""

    tag: str
    node: int
    hidden: bool = False
    linked: bool = False


class PageReader:
    """Builds a ``Page``; missing and surplus end tags are tolerated.

    The places of the open elements are kept by tag, so that the time a page takes
    grows with its length however deep its elements lie.
    """

    def __init__(self) -> None:
        self.page = Page()
        self.open = [OpenElement("body", 0)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks = [0]
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            node = self.open[-1].node
            self.page.blocks.append((node, text))
            features = self.page.features[node]
            features.add(f"length {min(len(text) // 40, 4)}")
            if text[-1] in ".!?:;\"')»”":
                features.add("sentence")
            if 2 * self.linked > len(text):
                features.add("links")
        self.pieces, self.linked = [], 0

    def last(self, tags: set[str]) -> int:
        """The place of the innermost open element of ``tags``, 0 if there is none."""
        return max(self.places[tag][-1] if self.places[tag] else 0 for tag in tags)

    def cut(self, place: int) -> None:
        """Ends the open elements from ``place`` on."""
        if self.blocks[-1] >= place:
            self.end_block()
        while len(self.open) > place:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if self.blocks[-1] == len(self.open):
                self.blocks.pop()

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS and self.open[self.blocks[-1]].tag == "p":
            self.cut(self.blocks[-1])
        for ended, by, between in ENDED_BY:
            if tag in by and self.last(ended) > self.last(between):
                self.cut(self.last(ended))
        if tag in VOID:
            self.pieces.append(" ")
            return
        if tag in ("html", "head", "body"):
            self.page.labels[0] |= "data-main=1" in attributes
            return
        around = self.open[-1]
        self.places[tag].append(len(self.open))
        if tag not in BLOCKS:
            self.open.append(OpenElement(tag, around.node, around.hidden or tag in HIDDEN, around.linked or tag == "a"))
            return
        self.end_block()
        page, label = self.page, self.page.labels[around.node]
        features = {"any", f"tag {tag}", f"{page.tags[around.node]} > {tag}"}
        for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
            value = "".join(values).lower()
            if name.lower() == "data-main":
                label = int(value == "1")
            else:
                features.update(f"name {x}" for x in re.findall("[a-z]+", value))
        page.parents.append(around.node)
        page.tags.append(tag)
        page.levels.append(page.levels[around.node] + 1)
        page.features.append(features)
        page.labels.append(label)
        self.blocks.append(len(self.open))
        self.open.append(OpenElement(tag, len(page.parents) - 1))

    def end(self, tag: str) -> None:
        if self.places[tag]:
            self.cut(self.places[tag][-1])

    def text(self, text: str) -> None:
        if not self.open[-1].hidden:
            self.pieces.append(unescape(text) if "&" in text else text)
            self.linked += len(text) if self.open[-1].linked else 0


def read_page(html: str | None) -> Page:
    html, reader, at = html or "", PageReader(), 0
    while found := MARKUP.search(html, at):
        if found.start() > at:
            reader.text(html[at : found.start()])
        at, name = found.end(), (found["name"] or "").lower()
        if name in RAW and not found["end"]:
            end = RAW[name].search(html, at)
            at = end.end() if end else len(html)
        elif found["end"]:
            reader.end(name)
        elif name:
            reader.start(name, found["rest"])
    reader.text(html[at:])
    reader.cut(1)
    reader.end_block()
    return reader.page


@dataclass
class Forest:
    """The elements of several pages; ``uses`` pairs elements with the numbers of their features."""

    parents: np.ndarray
    levels: np.ndarray
    uses: tuple[np.ndarray, np.ndarray]
    firsts: np.ndarray

    @classmethod
    def of(cls, pages: list[Page], features: dict[str, int]) -> Forest:
        sizes = np.array([len(page.parents) for page in pages], np.int64)
        firsts = np.cumsum(sizes) - sizes
        parents = np.concatenate([np.array(page.parents) + first for page, first in zip(pages, firsts)])
        levels = np.concatenate([page.levels for page in pages])
        known = [(node, features[x]) for node, own in enumerate(x for page in pages for x in page.features) for x in own if x in features]
        return cls(parents, levels, tuple(np.array(known, np.int64).reshape(-1, 2).T), firsts)


@dataclass
class Model:
    """Weights of the features of main text: a row for elements whose parent is not main text, and one for those in it."""

    features: dict[str, int]
    weights: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """The joint probability of the states of each element's parent and its own; a page's root has no parent."""
        count = len(forest.parents)
        ties = np.zeros((count, 2, 2))
        for state in (0, 1):
            ties[:, state, 1] = np.bincount(forest.uses[0], self.weights[state][forest.uses[1]], count)
        ties[forest.levels == 0, 1] = -np.inf
        by_level = np.split(np.argsort(forest.levels, kind="stable"), np.cumsum(np.bincount(forest.levels))[:-1])
        upward, below = np.zeros((count, 2)), np.zeros((count, 2))
        for nodes in by_level[:0:-1]:
            upward[nodes] = np.logaddexp.reduce(ties[nodes] + below[nodes, None, :], axis=2)
            np.add.at(below, forest.parents[nodes], upward[nodes])
        joint, belief = ties + below[:, None, :], np.zeros((count, 2))
        for level, nodes in enumerate(by_level):
            if level:
                joint[nodes] += (belief[forest.parents[nodes]] - upward[nodes])[:, :, None]
            belief[nodes] = np.logaddexp.reduce(joint[nodes], axis=1)
        return np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True))


def fit(pages: list[str], rounds: int = 200, rate: float = 0.1, decay: float = 0.1) -> Model:
    """The model under which the labels of ``pages`` (see ``labelled_pages``) are likeliest, with ``decay`` on large weights."""
    read = [read_page(html) for html in pages]
    names = sorted({x for page in read for own in page.features for x in own})
    model = Model({name: i for i, name in enumerate(names)}, np.zeros((2, len(names))))
    forest = Forest.of(read, model.features)
    labels = np.concatenate([page.labels for page in read])
    above = np.where(forest.levels > 0, labels[forest.parents], 0)
    seen = np.stack([(above == state) & (labels == 1) for state in (0, 1)], axis=1)
    mean, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, rounds + 1):
        missing = seen - model.marginals(forest)[:, :, 1]
        slope = np.stack([np.bincount(forest.uses[1], x[forest.uses[0]], len(names)) for x in missing.T]) - decay * model.weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        model.weights = model.weights + rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str | None], model: Model) -> list[str]:
    """The main text of each page: blocks with single spaces, two line breaks between them."""
    if not pages:
        return []
    read = [read_page(html) for html in pages]
    forest = Forest.of(read, model.features)
    wanted = model.marginals(forest)[:, :, 1].sum(axis=1) > 0.5
    return ["\n\n".join(text for node, text in page.blocks if wanted[first + node]) for page, first in zip(read, forest.firsts)]


def extract_main_text(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages``.

    A page that is null or empty, or has no main text, has an empty text.
    """
    schema = T.StructType(
        [pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    )
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", 2 << 20):
            texts = main_texts(batch.column("html").to_pylist(), shared.value)
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``extract_main_text`` of the table ``pages``."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"), fit(labelled_pages()))
