"""Near-duplicate documents: an exact Jaccard join of word shingles with adaptive prefixes.

If all sets are sorted alike, rare shingles first, two similar sets share a shingle early on: within
the first ``n - ceil(0.8 n) + 1`` of each. With a prefix that is longer by ``m - 1`` they share ``m``.
Every document picks the ``m`` with the lowest estimated cost, so that texts full of common
passages need many shared shingles before anything is compared.

Documents with the same set are one node. Nodes that have the smallest of their shingles in common, in any
of a few orders, are first compared with the least edited of them; only nodes that this leaves in
different components are then joined pair by pair. So large groups of copies cost links, not pairs, and no
link that matters is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.llm import textarrays as ta
from harmonia.llm.components import component_labels
from harmonia.llm.staging import ROW, discard, numbered, stored

SHINGLE, PERCENT = 5, 80
MOST_MATCHES = 8
# Comparing two sets costs about as much as reading so many entries of a shingle's list.
COMPARISON = 8
# Counters for how common shingles are: 2**18 of them at any size of the corpus.
_COUNTER_BITS, _PARTS = 18, 64
# A node is first compared with one other for each of so many orders of its shingles.
ORDERS = 8
_ORDER = np.random.default_rng(8).integers(0, 2**64, ORDERS, np.uint64)
# 64-bit words of the bits that tell which sets can't be similar.
_WORDS = 8
_BITS = [f"b{k}" for k in range(_WORDS)]
# Bits of the table that tells which sets will be compared.
_WANTED_BITS = 22


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a batch."""
    data, bounds = ta.text_bytes(batch.column("text"))
    for i, j in ta.blocks(bounds):
        found, limits = ta.shingles(ta.words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], ta.NOT_SPACE), SHINGLE)
        for a, b in zip(limits, limits[1:]):
            yield np.unique(found[a:b])


def _node(shingles: np.ndarray) -> int | None:
    """What identifies a set: equal sets are one node."""
    if not len(shingles):
        return None
    return int(ta.mixed(np.add.reduce(shingles, keepdims=True) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)[0])


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each counter occur: a fixed number of counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for one in _sets(batch):
                np.add.at(total, one >> np.uint64(64 - _COUNTER_BITS), 1)
        parts = [part.tobytes() for part in np.split(total, _PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"][:1], "counts": [sum(np.frombuffer(x, np.int64) for x in rows["counts"]).tobytes()]})

    kind = "part int, counts binary"
    summed = documents.select("text").mapInArrow(count, kind).groupBy("part").applyInPandas(add, kind).collect()
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["counts"], np.int64) for r in sorted(summed))])


def adaptive_prefix(shingles: np.ndarray, counts: np.ndarray, usual: float) -> tuple[np.ndarray, int]:
    """The shingles to look up for a set, and how many of them a similar set must share.

    A shingle's list is as long as its counter says beyond what any counter holds. At most the length of
    all lists, divided by the matches asked for, is left to compare.
    """
    n = len(shingles)
    extra = np.maximum(counts[shingles >> np.uint64(64 - _COUNTER_BITS)] - 2 * usual, 0)
    level = np.ceil(np.log2(1 + extra / (1 + usual))).astype(np.uint64)
    order = np.argsort((level << np.uint64(58)) | (shingles >> np.uint64(6)), kind="stable")
    least = -(-PERCENT * n // 100)
    first, most = n - least + 1, min(MOST_MATCHES, least)
    read = np.cumsum(extra[order])[first - 1:first - 1 + most]
    matches = int((read * (1 + COMPARISON / np.arange(1, most + 1))).argmin()) + 1
    return shingles[order[:first - 1 + matches]], matches


def _prefixes(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """A row per document: its set's node, size, prefix, matches needed, smallest shingle in each order and bits (see ``_near``)."""
    usual = float(counts.mean()) if len(counts) else 0.0
    doc_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, prefixes, needs, bits, smallest = [], [], [], [], [], []
            for one in _sets(batch):
                nodes.append(_node(one))
                sizes.append(len(one))
                prefix, need = adaptive_prefix(one, counts, usual) if len(one) else (one, 0)
                prefixes.append(prefix.view(np.int64))
                needs.append(need)
                odd = np.bincount((one & np.uint64(64 * _WORDS - 1)).astype(np.int64), minlength=64 * _WORDS) & 1
                bits.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                smallest.append([(one ^ order).min(initial=2**64 - 1) for order in _ORDER])
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *prefixes])
            table = np.array(bits, np.int64).reshape(-1, _WORDS)
            first = pa.FixedSizeListArray.from_arrays(pa.array(np.array(smallest, np.uint64).view(np.int64).ravel()), ORDERS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                 pa.array(needs, pa.int32()), first.cast(pa.list_(pa.int64())), *(pa.array(np.ascontiguousarray(table[:, k])) for k in range(_WORDS))],
                names=["doc_id", "node", "n", "prefix", "need", "smallest", *_BITS])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_type}, node long, n long, prefix array<long>, need int, smallest array<long>, " + ", ".join(f"{b} long" for b in _BITS))


def _near() -> Column:
    """Whether sets ``x`` and ``y`` can be similar: bits that differ show shingles that only one has."""
    apart = sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in _BITS), F.lit(0))
    return (apart * (100 + PERCENT) <= (F.col("x.n") + F.col("y.n")) * (100 - PERCENT)) & (
        100 * F.least("x.n", "y.n") >= PERCENT * F.greatest("x.n", "y.n"))


def _least_common() -> Column:
    """How many shingles the prefixes of similar sets ``x`` and ``y`` share at least.

    All that they share, less what can lie behind the prefix that ends first.
    """
    common = F.ceil((F.col("x.n") + F.col("y.n")) * PERCENT / (100 + PERCENT))
    return F.greatest(F.least("x.need", "y.need"), common - F.greatest(F.col("x.n") - F.col("x.p"), F.col("y.n") - F.col("y.p")))


def _wanted_sets(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the given nodes, made from the texts again; only a table of fixed size is sent out."""
    slot = F.shiftrightunsigned("node", 64 - _WANTED_BITS)
    words = nodes.groupBy((slot / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(node, {64 - _WANTED_BITS}) % 64))")).alias("bits"))
    table = np.zeros(1 << (_WANTED_BITS - 6), np.int64)
    for word, bits in words.collect():
        table[word] = bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for one in _sets(batch):
                node = _node(one)
                at = 0 if node is None else (node % 2**64) >> (64 - _WANTED_BITS)
                if node is not None and int(table[at // 64]) >> (at % 64) & 1:
                    found[node] = one.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], names=["node", "shingles"])

    made = documents.select("text").mapInArrow(run, "node long, shingles binary")
    return stored(made.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "sets")


def _verified(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets really are similar."""
    pairs = stored(pairs, "pairs")
    sets = _wanted_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(y, x)
                common = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                kept.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    of = lambda node, name: sets.select(F.col("node").alias(node), F.col("shingles").alias(name))
    links = stored(pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long"), "links")
    discard(pairs, sets)
    return links


def _hubs(facts: DataFrame) -> DataFrame:
    """Pairs (node, hub): for each order, the hub among the nodes with the same smallest shingle.

    The hub is the node of which most of the prefix occurs elsewhere. In a group of edited copies that is the one
    with the fewest edits, to which the others are most similar.
    """
    alike = facts.select("node", (F.col("listed") / F.col("p")).alias("common"), F.posexplode("smallest").alias("order", "smallest"))
    hubs = alike.groupBy("order", "smallest").agg(F.max_by("node", F.struct("common", "node")).alias("hub"), F.count("*").alias("size"))
    return alike.join(hubs.where("size > 1"), ["order", "smallest"]).where("hub != node").select("node", "hub").distinct()


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Shingles are ``SHINGLE`` words (runs without white space, ASCII letters in lower case), or a shorter text's
    whole sequence. Documents are linked at a Jaccard similarity of ``PERCENT`` and belong to the component of
    the smallest doc_id that links lead to. A text without words is linked with nothing. Repeated rows share
    their component.
    """
    documents = documents.select("doc_id", "text")
    prefixes = stored(_prefixes(documents, shingle_counts(documents)), "prefixes")
    entries = prefixes.select("node", F.explode("prefix").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b").select("shingle")
    shared = stored(shared, "shared")
    lists = stored(entries.join(shared, "shingle").dropDuplicates(["shingle", "node"]), "lists")
    discard(shared)
    listed = lists.groupBy("node").agg(F.count("*").alias("listed"))
    facts = prefixes.select("node", "n", F.size("prefix").alias("p"), "need", "smallest", *_BITS)
    facts = stored(facts.dropDuplicates(["node"]).join(listed, "node"), "facts")

    hubs = _hubs(facts)
    facts = facts.drop("smallest", "listed")
    near = (hubs.alias("h").join(facts.alias("x"), F.col("h.node") == F.col("x.node")).join(facts.alias("y"), F.col("h.hub") == F.col("y.node"))
            .where(_near()).select(F.col("h.hub").alias("a"), F.col("h.node").alias("b")))
    links = _verified(documents, near)

    labels = component_labels(links)
    labelled = lists.select("shingle", "node").join(labels, "node", "left").select("shingle", "node", F.coalesce("component", "node").alias("component"))
    open_ = labelled.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("shingle")
    rows = stored(labelled.join(open_, "shingle", "left_semi").join(facts, "node"), "open")
    discard(lists, facts)
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
    pairs = (rows.alias("x").join(rows.alias("y"), apart & _near())
             .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(F.count("*").alias("n"), F.min(_least_common()).alias("least"))
             .where("n >= least").select("a", "b"))
    more = _verified(documents, pairs)
    discard(rows)
    if not more.isEmpty():
        labels = component_labels(links.unionByName(more))

    of_node = prefixes.select("doc_id", F.col("n").alias("n_shingles"), "node").join(labels, "node", "left")
    # A text without words is a component of its own, as is each of its repeated rows.
    placed = of_node.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each component, and all without words.

    Rows are told apart by their texts alone: those without a doc_id, or with the same one, stay if their texts differ.
    """
    rows = numbered(documents)
    # Rows without a doc_id come last.
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    groups = near_duplicate_components(rows.select(place.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col(f"doc_id.{ROW}").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(*documents.columns)
