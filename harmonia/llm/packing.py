"""Packing token sequences: a cutting-stock plan by column generation.

Documents are cut into full sequences, a piece of whole quarters of one, a piece of whole ``UNIT``s, and a
rest. Under a hundred lengths remain, and they are planned by their histogram: a linear program chooses
how often to use each pattern of lengths, and a knapsack over the program's prices proposes
better patterns until none helps. Rounded patterns are then handed to the pieces by their
rank within each length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from harmonia.llm.staging import stored

SEQUENCE, END = 2048, 1
# Shorter pieces than a sequence have a multiple of this length, or less than it.
UNIT = 64
# The tokenizer never joins two words across a single space, so texts are taken apart and every distinct word is
# encoded once. Longer runs of white space are one token or several; texts with them are encoded whole.
_RUN = r" (?:[\s\pZ\pC]|$)"
# Texts are taken apart together, up to so many bytes at a time; a longer text is taken apart alone.
_TOGETHER = 8_000_000
# How byte-level tokenizers split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Token ids of many texts at once."""

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = merge_ranks(json.loads(vocabulary)["model"])
        self.quick = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}) if ranks else None
        if ranks:
            self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
            self.widths[list(ranks.values())] = [*map(len, ranks)]

    def of_text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words with a space before each, and how many each word has."""
        if not len(words):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        line = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type))[0].as_py()
        ids = self.quick.encode_to_numpy(" " + line, disallowed_special=()).astype("<u4")
        stops = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        return ids, np.diff(np.searchsorted(np.cumsum(self.widths[ids]), stops) + 1, prepend=0)

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        whole = pc.match_substring_regex(texts, _RUN) if self.quick else pa.array(np.ones(len(texts), bool))
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        begins, stops = parts.offsets.to_numpy()[:-1], parts.offsets.to_numpy()[1:]
        # A text's first word has no space before it, and a text encoded whole counts as its own first word.
        firsts = [*map(self.of_text, pc.if_else(whole, texts, parts.values.take(pa.array(begins))).to_pylist())]
        later = np.ones(len(parts.values), bool)
        later[begins] = False
        words = pc.if_else(pa.array(later), parts.values, None).dictionary_encode()
        ids, sizes = self.of_words(words.dictionary)
        chosen = words.indices.fill_null(0).to_numpy().astype(np.int64)
        chosen[begins] = len(sizes) + np.arange(len(texts))
        ids, sizes = np.concatenate([ids, *firsts]), np.concatenate([sizes, [*map(len, firsts)]]).astype(np.int64)
        taken = sizes[chosen]
        ends = np.cumsum(taken)
        return ids[np.repeat((np.cumsum(sizes) - sizes)[chosen] - ends + taken, taken) + np.arange(taken.sum())], ends[stops - 1]


def together(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of neighbouring texts of up to ``_TOGETHER`` bytes, or single longer ones, and where they begin."""
    reached, first = 0, 0
    for k, size in enumerate(pc.binary_length(texts).to_pylist()):
        if reached + size > _TOGETHER and k > first:
            yield first, texts.slice(first, k - first)
            reached, first = 0, k
        reached += size
    if first < len(texts):
        yield first, texts.slice(first)


def merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Each token's bytes and id, if merges apply in the order of ids; a faster encoder then gives the same ids."""
    vocabulary = model["vocab"]
    merged = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    if not merged or None in merged or any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    # Byte-level vocabularies write a byte as its Latin-1 character if that is visible, the others as U+0100 and on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    last = max(merged)
    return {bytes(byte[c] for c in token): k for token, k in vocabulary.items() if set(token) <= byte.keys() and k <= last}


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> Encoder:
    """The encoder that the tasks of this process share while one of them runs."""
    return Encoder(vocabulary)


def cuts(n: int, size: int) -> list[int]:
    """Where the pieces of a document of ``n`` tokens begin, and its end."""
    return sorted({*range(0, n, size), n - n % (size // 4), n - n % UNIT, n})


def cut_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Tokenize whole texts, each closed by ``END``, into pieces.

    Returns a row per piece: doc_id, start, length, ids, doc_tokens, and the piece's ``task``
    and ``nth`` among the task's pieces of its length. NULL texts are empty.
    """
    vocabulary = open(tokenizer, encoding="utf-8").read()
    doc_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            # Tokens go out with each run of texts, so that no more than those of one run are held.
            for row, texts in together(pc.fill_null(batch.column("text"), "").cast(pa.large_string())):
                ids, ends = encoder.of_texts(texts)
                ids = np.insert(ids, ends, END).view(np.int32)
                rows, starts, lengths, totals = [], [], [], []
                for k, n in enumerate((np.diff(ends, prepend=0) + 1).tolist(), row):
                    at = cuts(n, size)
                    for start, stop in zip(at, at[1:]):
                        rows.append(k)
                        starts.append(start)
                        lengths.append(stop - start)
                        totals.append(n)
                order = pd.Series(lengths, dtype="int64")
                nth = order.groupby(order).cumcount().to_numpy() + seen[order]
                np.add.at(seen, order.to_numpy(), 1)
                # Pieces follow one another without gaps.
                pieces = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pieces,
                     pa.array(totals, pa.int64()), pa.array(np.full(len(rows), task), pa.int64()), pa.array(nth, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "task", "nth"])
        # Later tasks of this process may need the room for other work.
        shared_encoder.cache_clear()

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_type}, start long, length long, ids array<int>, doc_tokens long, task long, nth long")


def best_pattern(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The dearest multiset of lengths that fits in ``size``, by dynamic programming over the room."""
    value, last = np.zeros(size + 1), np.full(size + 1, -1)
    paid = np.flatnonzero(prices > 1e-12)
    lengths_paid, prices_paid = lengths[paid], prices[paid]
    fits = np.searchsorted(lengths_paid, np.arange(size + 1), "right")
    for room in range(1, size + 1):
        value[room] = value[room - 1]
        if fits[room]:
            offers = value[room - lengths_paid[:fits[room]]] + prices_paid[:fits[room]]
            k = offers.argmax()
            if offers[k] > value[room] + 1e-12:
                value[room], last[room] = offers[k], paid[k]
    pattern, room = np.zeros(len(lengths), np.int64), size
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= lengths[last[room]]
    return value[size], pattern


def fullest_pattern(lengths: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The choice among the pieces that are left that leaves least room in ``size``; longer ones come first."""
    # Bit n of a sum's number says that pieces so far can make up n tokens together.
    within, sums, bundles = (1 << size + 1) - 1, [1], []
    for k, (length, count) in reversed([*enumerate(zip(lengths.tolist(), counts.tolist(), strict=True))]):
        left, copies = min(count, size // length), 1
        while left:
            copies = min(copies, left)
            bundles.append((k, copies, copies * length))
            sums.append(sums[-1] | sums[-1] << copies * length & within)
            left, copies = left - copies, 2 * copies
    pattern, total = np.zeros_like(counts), sums.pop().bit_length() - 1
    while bundles:
        (k, copies, tokens), before = bundles.pop(), sums.pop()
        if not before >> total & 1:
            pattern[k] += copies
            total -= tokens
    return pattern


def fill_greedily(lengths: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """Patterns that use up ``counts``: the fullest that is left first, each as often as counts allow."""
    counts, plan = counts.copy(), []
    while counts.any():
        pattern = fullest_pattern(lengths, counts, size)
        used = pattern > 0
        times = int((counts[used] // pattern[used]).min())
        counts -= times * pattern
        plan.append((pattern, times))
    return plan


def plan_patterns(lengths: np.ndarray, counts: np.ndarray, size: int, gap: float = 0.001, rounds: int = 600) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every length is served exactly ``counts`` times.

    Column generation: the simplex basis starts with one pattern for each length; the knapsack
    prices new ones until the program is within ``gap`` of its bound or of no padding at all, or has had
    ``rounds``. Whole uses are taken first and the few remaining pieces are filled in greedily.
    """
    used = np.flatnonzero(counts)
    if not len(used):
        return []
    # Slightly uneven counts keep the simplex from turning in circles between equal choices.
    item, need = lengths[used], counts[used] + 1e-4 * np.random.default_rng(1).random(len(used))
    basis = np.diag((size // item).astype(float))
    inverse, amounts = np.diag(1 / np.diag(basis)), need / np.diag(basis)
    for _ in range(rounds):
        if amounts.sum() <= (1 + gap) * (need @ item) / size:
            break
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(item, np.maximum(prices, 0), size)
        if worth <= 1 + gap:
            break
        column = inverse @ pattern
        able = column > 1e-9
        steps = np.where(able, amounts / np.where(able, column, 1), np.inf)
        out = int(steps.argmin())
        amounts -= steps[out] * column
        amounts[out] = steps[out]
        np.maximum(amounts, 0, out=amounts)
        basis[:, out] = pattern
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
    plan, left = [], counts.astype(np.int64).copy()
    for k in np.argsort(-amounts):
        pattern = np.zeros(len(lengths), np.int64)
        pattern[used] = np.rint(basis[:, k])
        inside = pattern > 0
        times = int(min(np.floor(amounts[k]), (left[inside] // pattern[inside]).min()))
        if times:
            plan.append((pattern, times))
            left -= times * pattern
    plan += fill_greedily(lengths, left, size)
    # With few pieces of each length, much is left by rounding; filling up alone can then need fewer sequences.
    return min(plan, fill_greedily(lengths, counts, size), key=lambda p: sum(times for _, times in p))


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens with little padding.

    Returns a row per piece: length, doc_id, start (the document's tokens before it), ids (its tokens),
    doc_tokens, sequence_id and offset; ``whole_sequences`` joins them. Every document, empty ones
    included, ends with token ``END``; repeated rows are packed each; an empty table gives no rows.
    What reaches the Spark driver is one count for each length.
    """
    pieces = stored(cut_documents(documents, tokenizer, size), "pieces")
    parts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    lengths = np.flatnonzero(counts[:size])
    plan = [(np.array([size]), np.array([1]), int(counts[size]))] * bool(counts[size])
    plan += [(lengths[p > 0], p[p > 0], times) for p, times in plan_patterns(lengths, counts[lengths], size)]
    # A hundred short rows a task at most; without the broadcast, all tokens would be shuffled.
    ranked = pieces.join(F.broadcast(before), ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth")).drop("before", "task", "nth")
    return _placed(ranked, plan)


def _placed(ranked: DataFrame, plan: list[tuple[np.ndarray, np.ndarray, int]]) -> DataFrame:
    """Give every piece its place in the plan, by its rank among the pieces of its length."""
    served, sequence, shares = {}, 0, {}
    for lengths, each, times in plan:
        offsets = np.cumsum(lengths * each) - lengths * each
        for length, n, offset in zip(lengths.tolist(), each.tolist(), offsets.tolist(), strict=True):
            first = served.get(length, 0)
            shares.setdefault(length, []).append((first, n, sequence, offset))
            served[length] = first + n * times
        sequence += times
    shares = {length: np.array(rows).T for length, rows in shares.items()}

    # Only lengths and ranks go through Python, not the tokens.
    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        place = np.zeros((2, len(lengths)), np.int64)
        for length, at in lengths.groupby(lengths).indices.items():
            first, each, base, offset = shares[length]
            rank = ranks.to_numpy()[at]
            share = np.searchsorted(first, rank, "right") - 1
            copy, slot = np.divmod(rank - first[share], each[share])
            place[:, at] = base[share] + copy, offset[share] + slot * length
        return pd.DataFrame({"sequence_id": place[0], "offset": place[1]})

    found = ranked.withColumn("place", placed("length", "rank"))
    return found.select(*ranked.drop("rank").columns, "place.sequence_id", "place.offset")


def whole_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids) of packed ``pieces``: the tokens of every training sequence, without padding."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda piece: piece["ids"])).alias("ids"))


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
