"""Removal of byte strings that occurred before, by merging Burrows-Wheeler transforms of shards.

Equal strings of ``LENGTH`` bytes have the same anchor: the 32 bytes within them with the smallest
hash. So only the surroundings of anchors that occur repeatedly can hold repeats, and one
task can look at an anchor's surroundings without the rest of the corpus. There, every
shard's transform tells which block of bytes stands before each suffix; refining how the
shards interleave, block by block, ends in intervals of suffixes with a common
prefix of ``LENGTH`` bytes. Suffixes are sorted within shards only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import textarrays as ta
from harmonia.llm.staging import ROW, discard, numbered, stored

LENGTH, GRAM, BLOCK = 100, 32, 50
# Surroundings merged by one task at a time, and of one shard; bytes.
GROUP_BYTES, SHARD_BYTES = 4_000_000, 500_000
# An anchor with more different surroundings has its strings grouped one by one instead.
MOST_SURROUNDINGS = 10_000
_TABLE_BITS, _PLACE_BITS = 25, 30


def anchors(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of all strings of ``LENGTH`` bytes that lie within one text.

    For each: its text, the first of the consecutive strings that share it and their number, a hash
    of its bytes (gram) and one of all bytes of those strings (around).
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return {"text": none, "first": none, "count": none, "gram": none.view(np.uint64), "around": none.view(np.uint64)}
    hashed = ta.span_hasher(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = hashed(places, places + GRAM)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (grams & ~low) | places.view(np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[wanted - width:wanted - width + n])
    place = (least & low).astype(np.int64)
    for end in bounds[1:]:
        place[max(0, end - LENGTH + 1):end] = -1
    edge = np.flatnonzero(np.diff(place, prepend=-2, append=-2))
    first, end = edge[:-1], edge[1:]
    real = place[first] >= 0
    first, end = first[real], end[real]
    return {"text": np.searchsorted(bounds, first, "right") - 1, "first": first, "count": end - first,
            "gram": grams[place[first]], "around": hashed(first, end + LENGTH - 1)}


class Transform:
    """The Burrows-Wheeler transform of a shard of strings, over blocks of ``BLOCK`` bytes.

    Every string is closed by a byte that belongs to no block. For each suffix in sorted order: the block
    before it, the rank of the suffix that begins there, and its own place.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        place = np.arange(len(data))
        left = np.repeat(bounds[1:], np.diff(bounds)) - 1 - place
        whole = np.flatnonzero(left >= BLOCK)
        blocks = np.zeros(len(data) + LENGTH, np.uint64)
        blocks[whole] = ta.span_hasher(data)(whole, whole + BLOCK) | np.uint64(1)
        keys = [np.where(left > k, blocks[k:k + len(data)], np.uint64(0)) for k in range(LENGTH - BLOCK, -1, -BLOCK)]
        self.place = np.lexsort(keys)
        rank = np.empty(len(data), np.int64)
        rank[self.place] = place
        behind = (place - np.repeat(bounds[:-1], np.diff(bounds)))[self.place] >= BLOCK
        before = np.where(behind, self.place - BLOCK, 0)
        self.block, self.longer = np.where(behind, blocks[before], np.uint64(0)), np.where(behind, rank[before], -1)
        self.short = rank[left < BLOCK]


def merge(shards: list[Transform]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all shards in merged order, as shard offset plus rank, and the interval of each.

    Suffixes are in one interval if they share their first ``LENGTH`` bytes. The interleave starts as
    one shard after the other and is refined by the block before each suffix.
    """
    base = np.cumsum([0, *(len(s.place) for s in shards)])
    block = np.concatenate([s.block for s in shards])
    longer = np.concatenate([np.where(s.longer >= 0, s.longer + b, -1) for s, b in zip(shards, base)])
    short = np.concatenate([s.short + b for s, b in zip(shards, base)])
    merged, interval = np.arange(base[-1]), np.zeros(base[-1], np.int64)
    for _ in range(LENGTH // BLOCK):
        kept = longer[merged] >= 0
        merged, interval = merged[kept], interval[kept]
        order = np.argsort(block[merged], kind="stable")
        merged, interval = merged[order], interval[order]
        new = np.ones(len(merged), bool)
        new[1:] = (np.diff(block[merged]) != 0) | (np.diff(interval) != 0)
        # Suffixes shorter than a block stand alone.
        merged = np.concatenate([short, longer[merged]])
        interval = np.concatenate([np.arange(len(short)), len(short) - 1 + np.cumsum(new)])
    return merged, interval


def later_strings(surroundings: list[bytes], doc: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(surroundings, place) of the strings that also begin earlier: in a smaller document, or before."""
    data = np.frombuffer(b"".join([s + b"\0" for s in surroundings]), np.uint8)
    bounds = np.cumsum([0, *(len(s) + 1 for s in surroundings)])
    shards = [(i, j, Transform(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])) for i, j in ta.blocks(bounds, SHARD_BYTES)]
    merged, interval = merge([s for *_, s in shards])
    place = np.concatenate([s.place + bounds[i] for i, _, s in shards])[merged]
    repeated = np.bincount(interval, minlength=1)[interval] > 1
    place, interval = place[repeated], interval[repeated]
    of = np.searchsorted(bounds, place, "right") - 1
    within = place - bounds[of]
    order = np.lexsort((first[of] + within, doc[of], interval))
    of, within, interval = of[order], within[order], interval[order]
    start, own = first[of] + within, np.zeros(len(of), bool)
    own[:1] = True
    own[1:] = np.diff(interval) != 0
    lead = np.flatnonzero(own)[np.cumsum(own) - 1] if len(of) else of
    later = (doc[of] != doc[of[lead]]) | (start != start[lead])
    return of[later], within[later]


def _bit_table(hashes: DataFrame) -> np.ndarray:
    """Bits by the leading bits of 64-bit ``hashes`` (h): set for each that occurs. The table has a fixed size."""
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned(h, {64 - _TABLE_BITS}) % 64))")
    word = (F.shiftrightunsigned("h", 64 - _TABLE_BITS) / 64).cast("int")
    words = hashes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (_TABLE_BITS - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def _repeated_grams(documents: DataFrame) -> DataFrame:
    """Hashes (h) of the grams that are an anchor more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = ta.text_bytes(batch.column("text"))
            for i, j in ta.blocks(bounds):
                grams, counts = np.unique(anchors(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])["gram"], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts > 1)], names=["h", "again"])

    found = documents.select("text").mapInArrow(run, "h long, again boolean")
    return found.groupBy("h").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again")


def _surroundings(documents: DataFrame, wanted: np.ndarray, by: str) -> DataFrame:
    """Anchors whose ``by`` (gram or place) is in the bit table ``wanted``.

    Columns: doc, row, first, count, gram, around and place, a hash that tells all anchors apart; if picked by
    place, also the bytes of the strings that share the anchor.
    """
    names = ["doc", "row", "first", "count", "gram", "around", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(wanted, bitorder="little").view(bool)
        for batch in batches:
            data, bounds = ta.text_bytes(batch.column("text"))
            doc, row = batch.column("doc").to_numpy(), batch.column("row").to_numpy()
            for i, j in ta.blocks(bounds):
                block, edges = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
                found = anchors(block, edges)
                start, own = found["first"] - edges[found["text"]], row[i:j][found["text"]]
                found["place"] = ta.mixed(ta.mixed(own.view(np.uint64)) + start.view(np.uint64))
                kept = table[found[by] >> np.uint64(64 - _TABLE_BITS)]
                columns = [doc[i:j][found["text"]][kept], own[kept], start[kept], *(found[k][kept].view(np.int64) for k in names[3:])]
                arrays = [pa.array(c) for c in columns]
                if by == "place":
                    size = found["count"][kept] + LENGTH - 1
                    ends = np.concatenate([[0], np.cumsum(size)])
                    inside = np.repeat(found["first"][kept] - ends[:-1], size) + np.arange(ends[-1])
                    arrays.append(pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(block[inside])]))
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, "bytes"][:len(arrays)])

    return documents.mapInArrow(run, ", ".join(f"{k} long" for k in names) + ", bytes binary" * (by == "place"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(row, first, end): bytes of ``documents`` (doc, row, text) in strings of ``LENGTH`` bytes that began earlier.

    Spans may overlap. ``doc`` gives the documents' order, and ``row``, which no two share, that of equal ones.
    """
    found = stored(_surroundings(documents, _bit_table(_repeated_grams(documents)), "gram"), "anchors")
    # Of equal surroundings, all but the first are repeats from end to end.
    firsts = found.groupBy("around").agg(F.min(F.struct("doc", "row", "first", "place")).alias("lead"), F.min("gram").alias("gram"), F.count("*").alias("n"))
    firsts = stored(firsts, "firsts")
    copies = found.select("row", "first", "count", "around", "place").join(firsts.where("n > 1").select("around", F.col("lead.place").alias("lead")), "around")
    copies = copies.where("place != lead")
    spans = stored(copies.select("row", "first", (F.col("first") + F.col("count") + (LENGTH - 1)).alias("end")), "copies")
    discard(found)
    # The first ones are compared with the different surroundings of the same anchor.
    groups = stored(firsts.groupBy("gram").agg(F.count("*").alias("size")).where("size > 1"), "groups")
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    leads = stored(firsts.join(groups, "gram").select("lead.place", "size"), "leads")
    discard(firsts, groups)
    opened = _surroundings(documents, _bit_table(leads.select(F.col("place").alias("h"))), "place").drop("around")
    opened = stored(opened.join(leads, "place"), "opened")
    discard(leads)
    tasks = int(total * 1.5 * LENGTH // GROUP_BYTES) + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        row, first = rows["row"].to_numpy(), rows["first"].to_numpy()
        doc = rows.groupby(["doc", "row"]).ngroup().to_numpy()
        of, within = later_strings(list(rows["bytes"]), doc, first)
        order = np.lexsort((within, of))
        of, start = of[order], (first[of] + within)[order]
        new = np.ones(len(of), bool)
        new[1:] = (np.diff(of) != 0) | (np.diff(start) != 1)
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(of))[:len(begin)] - 1
        return pd.DataFrame({"row": row[of[begin]], "first": start[begin], "end": start[last] + LENGTH})

    usual = opened.where(F.col("size") <= MOST_SURROUNDINGS).select("doc", "row", "first", "bytes", F.pmod("gram", F.lit(tasks)).alias("task"))
    spans = spans.unionByName(usual.groupBy("task").applyInPandas(compare, "row long, first long, end long"))
    strings = opened.where(F.col("size") > MOST_SURROUNDINGS).select("doc", "row", "first", "bytes", F.explode(F.sequence(F.lit(0), (F.col("count") - 1).cast("int"))).alias("at"))
    strings = strings.select("doc", "row", (F.col("first") + F.col("at")).alias("first"), F.xxhash64(F.substring("bytes", F.col("at") + 1, F.lit(LENGTH))).alias("string"))
    leads = strings.groupBy("string").agg(F.min(F.struct("doc", "row", "first")).alias("lead"), F.count("*").alias("n")).where("n > 1")
    again = strings.join(leads, "string").where(F.struct("doc", "row", "first") > F.col("lead"))
    return spans.unionByName(again.select("row", "first", (F.col("first") + LENGTH).alias("end")))


def without_repeated_bytes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, and kept, the bytes that are left.

    A byte goes if any string of ``LENGTH`` bytes around it also begins earlier: in a document of smaller
    doc_id, or before it in the same one. NULL texts are empty. Rows that share a doc_id are documents of
    their own, one after the other; those without one come first.
    """
    rows = numbered(documents.select("doc_id", "text")).withColumnRenamed(ROW, "row")
    placed = rows.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"), "row", "text")
    spans = repeated_spans(placed).groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    joined = rows.join(spans, "row", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = ta.text_bytes(batch.column("text"))
            spans, rows = batch.column("spans"), []
            for k in range(batch.num_rows):
                text = data[bounds[k]:bounds[k + 1]]
                if not spans[k].is_valid:
                    rows.append((len(text), 0, 0, text.tobytes()))
                    continue
                first, end = (spans[k].values.field(f).to_numpy() for f in ("first", "end"))
                depth = np.bincount(first, minlength=len(text) + 1) - np.bincount(end, minlength=len(text) + 1)[:len(text) + 1]
                gone = np.cumsum(depth[:-1]) > 0
                rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), text[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "spans").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
