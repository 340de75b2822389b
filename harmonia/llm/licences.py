"""Licence scans: texts compared with licence templates by their word bigrams.

Texts are read as lower-case words, so comment marks, line ends and punctuation don't count. A window as
long as a template slides over the whole text, from one bigram to the next that the template has; it
matches if the Dice coefficient of distinct bigrams is high enough. A template of which a text or a
window has too few bigrams for that is never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm import textarrays as ta
from harmonia.llm.licence_texts import default_templates


class Templates:
    """Distinct bigrams of each template, numbered, and which template has which."""

    def __init__(self, templates: list[tuple[str, str]], least: float) -> None:
        self.least, self.names = least, [name for name, _ in templates]
        found = ta.words(*ta.text_bytes(pa.array([text for _, text in templates], pa.string())), ta.ALPHANUMERIC)
        hashes, bounds = ta.shingles(found, 2)
        #: Bigrams that a window has, repeated ones counted, and distinct ones of the template.
        self.lengths = np.diff(bounds)
        self.all, ids = np.unique(hashes, return_inverse=True)
        self.has = np.zeros((len(templates), len(self.all)), bool)
        self.has[np.repeat(np.arange(len(templates)), self.lengths), ids] = True
        self.sizes = self.has.sum(axis=1)
        # A window has at least the bigrams that it shares: fewer than this can't reach the coefficient.
        self.needed = np.maximum(np.ceil(least * self.sizes / (2 - least) - 1e-9), 1).astype(int)
        self.table = np.zeros(1 << 20, bool)
        self.table[self.all >> np.uint64(44)] = True

    def windows(self, template: int, at: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """(score, Dice coefficient, first bigram, end) of windows of a text that match one template.

        ``hashes`` are the text's bigrams, and ``at`` and ``ids`` those that any template has.
        """
        own = self.has[template, ids]
        at, length = at[own], int(self.lengths[template])
        inside = np.searchsorted(at, at + length) - np.arange(len(at))
        for k in np.flatnonzero(inside >= self.needed[template]):
            # The window ends with the last bigram that the template has.
            end = int(at[k + inside[k] - 1]) + 1
            window = np.unique(hashes[at[k]:end])
            common = int(np.isin(window, self.all[self.has[template]], assume_unique=True).sum())
            both = len(window) + int(self.sizes[template])
            if 2 * common >= self.least * both:
                yield 2 * common - both / 2, 2 * common / both, int(at[k]), end

    def matches(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, str, float]]:
        """(text, first byte, end, licence, Dice coefficient) of the best passages, none within another."""
        words = ta.words(data, bounds, ta.ALPHANUMERIC)
        hashes, limits = ta.shingles(words, 2)
        known = np.flatnonzero(self.table[hashes >> np.uint64(44)])
        ids = np.minimum(np.searchsorted(self.all, hashes[known]), len(self.all) - 1)
        real = self.all[ids] == hashes[known]
        known, ids = known[real], ids[real]
        edges = np.searchsorted(known, limits)
        for text in np.flatnonzero(np.diff(edges) >= self.needed.min(initial=1)):
            of = slice(edges[text], edges[text + 1])
            at, own, first = known[of] - limits[text], ids[of], words.bounds[text]
            enough = np.flatnonzero(self.has[:, np.unique(own)].sum(axis=1) >= self.needed)
            found = [(score, -t, dice, a, b) for t in enough for score, dice, a, b in self.windows(t, at, own, hashes[limits[text]:limits[text + 1]])]
            taken: list[tuple[int, int]] = []
            for _, t, dice, a, b in sorted(found, reverse=True):
                if all(b < x or y < a for x, y in taken):
                    taken.append((a, b))
                    last = min(first + b, words.bounds[text + 1] - 1)
                    end = int(words.starts[last])
                    while end < bounds[text + 1] and ta.ALPHANUMERIC[data[end]]:
                        end += 1
                    yield int(text), int(words.starts[first + a] - bounds[text]), int(end - bounds[text]), self.names[-t], dice


def scan_licences(documents: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Add ``licences`` to every document: the passages that are close to a licence template.

    Each has the licence, its Dice coefficient (at least ``least``), and first byte and length within the
    UTF-8 text, in order of place. Of overlapping passages the one with most bigrams in common, less half of those that
    differ, is reported; of equal ones that of the earlier template. Repeated rows are each scanned; NULL
    and empty texts have no passages; a column named ``licences`` is replaced.
    """
    chosen = default_templates() if templates is None else templates
    frame = documents.drop("licences")
    passage = T.StructType().add("licence", "string").add("dice", "double").add("start", "long").add("length", "long")
    schema = T.StructType([*frame.schema.fields, T.StructField("licences", T.ArrayType(passage))])
    kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("length", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(chosen, least)
        for batch in ta.small_batches(batches):
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for text, start, end, name, dice in known.matches(*ta.text_bytes(batch.column("text"))):
                found[text].append({"licence": name, "dice": dice, "start": start, "length": end - start})
            ordered = [sorted(x, key=lambda p: p["start"]) for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ordered, kind)], names=[*batch.schema.names, "licences"])

    return frame.mapInArrow(run, schema)


def document_licences(documents: DataFrame) -> DataFrame:
    """One row per document: its licences in order of appearance, and the closest match."""
    return scan_licences(documents.select("doc_id", "text")).select(
        "doc_id", F.size("licences").cast("long").alias("n_passages"),
        F.array_distinct(F.transform("licences", lambda p: p["licence"])).alias("licences"),
        F.array_max(F.transform("licences", lambda p: p["dice"])).alias("best_dice"), F.col("licences").alias("passages"))
