"""The main text of web pages, by a graphical model over the tree of each page.

Every node of a page is main text or not. Its own look speaks for one or the other (tag, the names it
is given, length of text, share of links), and a potential on every edge says how likely a child is
to be like its parent. Messages passed from the leaves to the root and back (sum-product) give each
node's probability given the whole page. All weights are learned by raising the likelihood of labelled
pages. The nodes of many pages are worked on together, level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from harmonia.llm.gru import Adam
from harmonia.llm.page_layouts import labelled_pages
from harmonia.llm.page_trees import OTHER_TAG, PART_WORDS, PARTS, TEXT_RUN, Forest

# Pages are read in groups of about so many characters; a longer page is a group of its own.
GROUP_CHARS = 2_000_000
_TAGS, _NAMED = TEXT_RUN + 1, len(PART_WORDS)
# Texts of 1,024 characters or more are alike in size.
_SIZES, _LINKS, _SHARES = 6, 4, 4
# Tag; names; for runs of text their size, links and last character; for elements their share of the page and links.
_AT_NAMES = _TAGS
_AT_RUNS = _AT_NAMES + _NAMED
_AT_PARTS = _AT_RUNS + _SIZES * _LINKS * 2
FEATURES = _AT_PARTS + _SHARES * _LINKS
# Kinds of edges, by the child: a part of the page, another element, a run of text.
EDGES = 3


class _Graph:
    """Features and levels of a forest's nodes."""

    def __init__(self, forest: Forest) -> None:
        self.parent = np.array(forest.parent, np.int64)
        tag, names = np.array(forest.tag), np.array(forest.names)
        count = len(self.parent)
        depth = [0] * count
        for node, above in enumerate(forest.parent):
            if above >= 0:
                depth[node] = depth[above] + 1
        order = np.argsort(depth, kind="stable")
        ends = np.cumsum(np.bincount(depth))
        # The nodes of every level below the roots, from the top.
        self.levels = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.runs = np.flatnonzero(tag == TEXT_RUN)
        self.edge = np.where(tag == TEXT_RUN, 2, np.where((tag < len(PARTS)) | (tag == OTHER_TAG), 0, 1))

        own = np.zeros(count)
        own[self.runs] = [len(forest.text[k]) for k in self.runs]
        linked = np.minimum(np.array(forest.linked, float), own)
        held, held_links = own.copy(), linked.copy()
        for level in reversed(self.levels):
            for total in (held, held_links):
                np.add.at(total, self.parent[level], total[level])
        page = np.array(forest.page)
        roots = np.flatnonzero(self.parent < 0)
        whole = np.maximum(held[roots][np.searchsorted(page[roots], page)], 1)
        links = np.digitize(held_links / np.maximum(held, 1), [0.01, 0.3, 0.8])
        size = np.minimum(np.log2(np.maximum(own, 1)).astype(int), 2 * _SIZES - 1) // 2
        last = np.zeros(count, int)
        last[self.runs] = [forest.text[k][-1] in ".!?…。！？:\"”»" for k in self.runs]
        look = np.where(tag == TEXT_RUN, _AT_RUNS + (size * _LINKS + links) * 2 + last,
                        _AT_PARTS + np.digitize(held / whole, [0.1, 0.4, 0.8]) * _LINKS + links)
        bits = [np.flatnonzero(names >> k & 1) for k in range(_NAMED)]
        self.of = np.concatenate([np.arange(count), np.arange(count), *bits])
        self.feature = np.concatenate([tag, look, *[np.full(len(b), _AT_NAMES + k) for k, b in enumerate(bits)]])


class PageModel:
    """Weights of the features, and of the edges for each kind, label of the parent and label of the child."""

    def __init__(self) -> None:
        self.values = {"features": np.zeros(FEATURES), "edges": np.zeros((EDGES, 2, 2))}

    def _pass(self, graph: _Graph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of every node given the page, given what is below it, and of its parent without it."""
        parent, weights = graph.parent, self.values["edges"][graph.edge]
        below = np.bincount(graph.of, self.values["features"][graph.feature], len(parent))
        up = np.zeros(len(parent))
        for level in reversed(graph.levels):
            odds, w = below[level], weights[level]
            up[level] = np.logaddexp(w[:, 1, 0], w[:, 1, 1] + odds) - np.logaddexp(w[:, 0, 0], w[:, 0, 1] + odds)
            np.add.at(below, parent[level], up[level])
        odds, others = below.copy(), np.zeros(len(parent))
        for level in graph.levels:
            above, w = odds[parent[level]] - up[level], weights[level]
            others[level] = above
            odds[level] += np.logaddexp(w[:, 0, 1], w[:, 1, 1] + above) - np.logaddexp(w[:, 0, 0], w[:, 1, 0] + above)
        return odds, below, others

    def probabilities(self, graph: _Graph) -> np.ndarray:
        """The probability of every node to be main text."""
        return 1 / (1 + np.exp(-np.clip(self._pass(graph)[0], -50, 50)))

    def slopes(self, graph: _Graph, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss of all nodes' labels: expected less seen counts, with a small decay."""
        odds, below, others = self._pass(graph)
        excess = 1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels
        child = np.flatnonzero(graph.parent >= 0)
        joint = self.values["edges"][graph.edge[child]].copy()
        joint[:, 1, :] += others[child, None]
        joint[:, :, 1] += below[child, None]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        joint[np.arange(len(child)), labels[graph.parent[child]], labels[child]] -= 1
        edges = np.zeros((EDGES, 2, 2))
        np.add.at(edges, graph.edge[child], joint)
        out = {"features": np.bincount(graph.feature, excess[graph.of], FEATURES), "edges": edges}
        return {name: slope / len(labels) + 1e-5 * self.values[name] for name, slope in out.items()}

    def train(self, pages: list[str], steps: int = 200) -> None:
        """Fit to pages whose main text is marked by ``data-main`` attributes."""
        forest = Forest()
        for k, html in enumerate(pages):
            forest.add_page(k, html)
        graph, labels = _Graph(forest), np.maximum(forest.label, 0)
        adam = Adam(self.values, 0.1)
        for step in range(steps):
            adam.update(self.slopes(graph, labels), 1 - 0.9 * step / steps)

    def texts(self, pages: list[str | None]) -> list[str]:
        """The main text of every page: its blocks in page order, joined by spaces."""
        forest, out = Forest(), [[] for _ in pages]
        for k, html in enumerate(pages):
            if html:
                forest.add_page(k, html)
        if forest.parent:
            graph = _Graph(forest)
            chances = self.probabilities(graph)
            for node in graph.runs[chances[graph.runs] > 0.5]:
                out[forest.page[node]].append(forest.text[node])
        return [" ".join(blocks) for blocks in out]


@cache
def trained_page_model(pages: int = 600) -> PageModel:
    """A model of pages in general, learned from ``pages`` labelled ones of many layouts."""
    model = PageModel()
    model.train(labelled_pages(pages))
    return model


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "main_text", model: PageModel | None = None) -> DataFrame:
    """Add the main text of every page: its article without menus, adverts, notices, forms and comments.

    Each page is read whole. Character references are decoded, white space within a block becomes one space,
    and blocks are joined in page order by one space. A NULL or empty page, or one without main text, gives an
    empty text. Equal pages give equal texts. A column that is already named ``output`` is replaced.
    """
    model = model or trained_page_model()
    frame = pages.drop(output) if output != html else pages.withColumnRenamed(html, f"__{html}")
    source = html if output != html else f"__{html}"
    schema = T.StructType([*frame.schema.fields, T.StructField(output, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, texts, group, size = batch.column(source), [], [], 0
            for value in column:
                page = value.as_py()
                group.append(page)
                size += len(page or "")
                if size >= GROUP_CHARS:
                    texts += model.texts(group)
                    group, size = [], 0
            texts += model.texts(group)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, output])

    out = frame.mapInArrow(run, schema)
    return out.drop(source) if source != html else out
