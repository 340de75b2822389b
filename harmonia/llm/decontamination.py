"""Benchmark decontamination with suffix arrays over the words of the training documents.

Every block of documents inside a task is a shard with its own suffix array: the word positions
at which a benchmark passage could begin, sorted by the words that follow. Every suffix of
every benchmark item is looked up in it by binary search; neighbouring hits are joined
into the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm import textarrays as ta
from harmonia.llm.staging import privately_named

# Benchmark text that is sent to the tasks at a time; a larger benchmark takes more passes.
BENCHMARK_BLOCK_BYTES = 2_000_000
# Words by which positions are picked that can begin a match.
_LEAD = 4

_MATCH = pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
_ADDED = ("n_words", "matches")


class BenchmarkSuffixes:
    """All suffixes of benchmark items that have ``window`` words, or whole shorter items."""

    def __init__(self, items: list[str], texts: list[str], window: int) -> None:
        self.items, self.window = items, window
        found = ta.words(*ta.text_bytes(pa.array(texts, pa.string())), ta.ALPHANUMERIC)
        left = found.bounds[1:][found.text] - np.arange(len(found.text))
        self.position = np.arange(len(found.text)) - found.bounds[:-1][found.text]
        at = np.flatnonzero((left >= window) | (self.position == 0))
        self.item, self.position, self.size = found.text[at], self.position[at], np.minimum(left[at], window)
        self.low = _keys(found.hashes, at, self.size, window)
        self.high = _keys(found.hashes, at, self.size, window, np.uint64(2**64 - 1))
        self.leads = {}
        for size in range(1, _LEAD + 1):
            of = at[(self.size == size) if size < _LEAD else (self.size >= size)]
            if len(of):
                self.leads[size] = np.unique(_lead_hashes(found.hashes, size)[of])

    def shard(self, found: ta.Words) -> np.ndarray:
        """The suffix array's positions, in no order: words at which a match could begin."""
        left = found.bounds[1:][found.text] - np.arange(len(found.text))
        picked = np.zeros(len(found.text), bool)
        for size, known in self.leads.items():
            hashes = _lead_hashes(found.hashes, size)
            table = np.zeros(1 << 20, bool)
            table[known >> np.uint64(44)] = True
            maybe = np.flatnonzero(table[hashes >> np.uint64(44)] & (left[:len(hashes)] >= size))
            picked[maybe[np.isin(hashes[maybe], known)]] = True
        return np.flatnonzero(picked)

    def matches(self, found: ta.Words) -> tuple[np.ndarray, ...]:
        """Longest verbatim matches in a block: text, item, first word in the text and length."""
        at = self.shard(found)
        left = found.bounds[1:][found.text[at]] - at
        keys = _keys(found.hashes, at, np.minimum(left, self.window), self.window)
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        first = np.searchsorted(keys, self.low, "left")
        count = np.searchsorted(keys, self.high, "right") - first
        suffix = np.repeat(np.arange(len(count)), count)
        hit = at[np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count) + first[suffix]]
        item, shift = self.item[suffix], hit - self.position[suffix]
        order = np.lexsort((hit, shift, item, found.text[hit]))
        hit, item, shift, size = hit[order], item[order], shift[order], self.size[suffix][order]
        text = found.text[hit]
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0) | (np.diff(text) != 0)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(hit))[:len(begin)] - 1
        return text[begin], item[begin], hit[begin] - found.bounds[text[begin]], hit[end] + size[end] - hit[begin]


def _keys(hashes: np.ndarray, at: np.ndarray, size: np.ndarray, window: int, fill: np.uint64 = np.uint64(0)) -> np.ndarray:
    """The words from each position on as one byte string that sorts like the sequence."""
    keys = np.full((len(at), window), fill, ">u8")
    for k in range(window):
        has = size > k
        keys[has, k] = hashes[at[has] + k]
    return keys.view(f"S{8 * window}").ravel()


def _lead_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    total = hashes[:max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        total = ta.mixed(total) + hashes[k:len(total) + k]
    return ta.mixed(total)


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10, item: str = "item_id") -> DataFrame:
    """Add ``n_words`` and ``matches`` (item, start, length; in words) to every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared in lower case. A match
    is the longest run of at least ``window`` words that a document shares with an item, or a
    whole shorter item. NULL and empty texts have no words; items without words match nothing;
    repeated rows are each reported; an item without an id counts as item ``""``. Columns of
    the documents that are named like an added one are replaced.
    """
    texts = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = int(size // BENCHMARK_BLOCK_BYTES) + 1
    match = T.StructType().add("item", "string").add("start", "long").add("length", "long")
    added = T.StructType().add("n_words", "long").add("matches", T.ArrayType(match))
    frame = documents.drop(*_ADDED)
    schema = T.StructType([*frame.schema.fields, *added.fields])
    for k in range(passes):
        part = texts if passes == 1 else texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        rows = part.collect()
        frame = frame.mapInArrow(_matcher([r["item"] for r in rows], [r["text"] for r in rows], window), schema)
    return frame


def _matcher(items: list[str], texts: list[str], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = BenchmarkSuffixes(items, texts, window)
        names = pa.array(items, pa.string())
        for batch in batches:
            data, bounds = ta.text_bytes(batch.column("text"))
            n_words, found = [np.zeros(0, np.int64)], [np.zeros((4, 0), np.int64)]
            for i, j in ta.blocks(bounds):
                block = ta.words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], ta.ALPHANUMERIC)
                n_words.append(np.diff(block.bounds))
                text, *rest = suffixes.matches(block)
                found.append(np.array([text + i, *rest], np.int64))
            text, item, start, length = np.concatenate(found, axis=1)
            values = pa.StructArray.from_arrays([names.take(pa.array(item)), pa.array(start), pa.array(length)], fields=list(_MATCH))
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            matches = pa.ListArray.from_arrays(pa.array(ends), values)
            columns = {f.name: batch.column(k) for k, f in enumerate(batch.schema)}
            if "matches" in columns:
                matches = pa.array([a + b for a, b in zip(columns["matches"].to_pylist(), matches.to_pylist())], pa.list_(_MATCH))
            columns |= {"n_words": pa.array(np.concatenate(n_words)), "matches": matches}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def words_hit(matches: str = "matches") -> Column:
    """How many words of a document lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, none, lambda done, s: F.struct(
        F.greatest(done["end"], s["b"]).alias("end"),
        (done["total"] + F.greatest(F.lit(0), s["b"] - F.greatest(done["end"], s["a"]))).alias("total")),
        lambda done: done["total"])


def without_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no run of ``window`` words, and no whole shorter item, with the benchmark."""
    frame, columns = privately_named(documents, "text")
    return find_leaks(frame, benchmark, window).where(F.size("matches") == 0).select(*columns)


def leak_digests(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many of its words and which items leaked, as counts and a checksum."""
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return (find_leaks(documents.select("doc_id", "text"), benchmark).select("doc_id", "n_words", words_hit().alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
