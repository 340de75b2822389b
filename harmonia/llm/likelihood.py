"""Log-likelihood of whole documents under a gated recurrent language model, and a unigram base line.

The model reads words. Frequent words have outputs of their own, factored into classes: a word's
probability is that of its class times that of the word within the class. All other words
share one output and are told apart by how often they occur. Training and scoring lay the
documents end to end in parallel lanes and go through them window by window; the state is
carried from window to window and starts afresh with each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import gru
from harmonia.llm import textarrays as ta
from harmonia.llm.staging import stored

HIDDEN, CLASSES, CLASS_WORDS = 16, 32, 32
WINDOW, LANES = 32, 256
# Text read in parallel lanes at a time. With less, the lanes are short and uneven, and much work is done for few of them.
GROUP_BYTES = 10_000_000
# Documents for the first steps, taken by the Spark driver, and steps; all training documents follow.
FIRST_DOCUMENTS, FIRST_STEPS = 1_500, 500
# Words that make up at least this share of all tokens are sent to every task: at most 2**18 words.
FREQUENT_SHARE = 2.0**-18
END = np.uint64(0x5851F42D4C957F2D)
_PARTS = 16


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text, each followed by ``END``, and the bounds of the texts among them."""
    data, bounds = ta.text_bytes(column)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, j in ta.blocks(bounds):
        found = ta.words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], ta.NOT_SPACE)
        hashes.append(np.insert(found.hashes, found.bounds[1:], END))
        counts.append(np.diff(found.bounds) + 1)
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


class Lexicon(NamedTuple):
    """Counts of the training tokens: frequent ones by hash, and totals over all."""

    hashes: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Positions of hashes among the frequent words, or -1."""
        if not len(self.hashes):
            return np.full(len(wanted), -1)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return np.where(self.hashes[at] == wanted, at, -1)

    def outputs(self) -> np.ndarray:
        """The model's output for each frequent word: by rank from 1 on, and 0 for the words without one."""
        outputs = np.zeros(len(self.hashes) + 1, np.int64)
        ranked = np.lexsort((self.hashes, -self.counts))[:CLASSES * CLASS_WORDS - 1]
        outputs[ranked] = np.arange(1, len(ranked) + 1)
        return outputs


class Lanes:
    """Documents laid end to end in at most ``LANES`` lanes of about equal length, longest lane first."""

    def __init__(self, bounds: np.ndarray, lanes: int = LANES) -> None:
        sizes = np.diff(bounds)
        lanes = max(1, min(lanes, len(sizes)))
        order, length = np.argsort(-sizes, kind="stable"), np.zeros(lanes, np.int64)
        lane = np.empty(len(sizes), np.int64)
        for k in range(0, len(order), lanes):
            part = order[k:k + lanes]
            lane[part] = np.argsort(length, kind="stable")[:len(part)]
            length[lane[part]] += sizes[part]
        rank = np.empty(lanes, np.int64)
        rank[np.argsort(-length, kind="stable")] = np.arange(lanes)
        lane = rank[lane]
        order = np.lexsort((np.arange(len(sizes)), lane))
        self.length = np.sort(length)[::-1]
        #: Positions of the tokens, lane after lane, and whether each continues a document.
        self.at = np.repeat(bounds[:-1][order] - np.concatenate([[0], np.cumsum(sizes[order])[:-1]]), sizes[order]) + np.arange(sizes.sum())
        self.goes_on = np.ones(len(self.at) + 1, np.float32)
        self.goes_on[np.cumsum(sizes[order]) - sizes[order]] = 0
        self.first = np.cumsum(self.length) - self.length

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(time, lane) places of the tokens of each window, and whether they are real; ended lanes go."""
        for start in range(0, int(self.length[0]), WINDOW):
            alive = int(np.searchsorted(-self.length, -start, "left"))
            steps = np.arange(start, min(start + WINDOW, int(self.length[0])))[:, None]
            real = steps < self.length[:alive]
            yield np.where(real, self.first[:alive] + steps, len(self.at)), real


class WordModel:
    """Weights of the language model, with log-probabilities and slopes for windows of outputs."""

    def __init__(self, values: dict[str, np.ndarray] | None = None) -> None:
        rng = np.random.default_rng(11)
        make = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)
        self.values = values or {
            "embed": make(CLASSES * CLASS_WORDS, HIDDEN), "in": make(3 * HIDDEN, HIDDEN), "bias": np.zeros((3 * HIDDEN, 1), np.float32),
            "loop": make(3 * HIDDEN, HIDDEN), "class": make(CLASSES, HIDDEN), "class_bias": np.zeros((CLASSES, 1), np.float32),
            "word": make(CLASSES, CLASS_WORDS, HIDDEN), "word_bias": np.zeros((CLASSES, CLASS_WORDS, 1), np.float32)}

    def window(self, before: np.ndarray, words: np.ndarray, goes_on: np.ndarray, real: np.ndarray, state: np.ndarray, learn: bool = False):
        """Natural log-probabilities of ``words`` (time, lane) after the words ``before``; last state; slopes."""
        v, shape = self.values, words.shape
        # Before a document's first word stands nothing: its input is zero as its state is.
        fed = (np.take(v["embed"], before.ravel(), axis=0) * goes_on.reshape(-1, 1)).T
        inputs = (v["in"] @ fed + v["bias"]).reshape(3 * HIDDEN, *shape).transpose(1, 0, 2)
        states, steps = gru.forward(v["loop"], inputs, state, learn, goes_on)
        flat = states.transpose(1, 0, 2).reshape(HIDDEN, -1)
        of, within = np.divmod(words.ravel(), CLASS_WORDS)
        every = np.arange(len(of))
        scores = v["class"] @ flat + v["class_bias"]
        scores -= scores.max(axis=0)
        logs = scores[of, every]
        np.exp(scores, out=scores)
        total = scores.sum(axis=0)
        logs -= np.log(total)
        slopes = {}
        if learn:
            weight = (real.ravel() / max(1, real.sum())).astype(np.float32)
            scores *= weight / total
            scores[of, every] -= weight
            back = v["class"].T @ scores
            slopes = {"class": scores @ flat.T, "class_bias": scores.sum(axis=1, keepdims=True), "word": np.zeros_like(v["word"]), "word_bias": np.zeros_like(v["word_bias"])}
        order = np.argsort(of.astype(np.int16), kind="stable")
        ends = np.searchsorted(of[order], np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(ends)):
            at = order[ends[k]:ends[k + 1]]
            own, mine, target = flat[:, at], np.arange(len(at)), within[at]
            inner = v["word"][k] @ own + v["word_bias"][k]
            inner -= inner.max(axis=0)
            picked = inner[target, mine]
            np.exp(inner, out=inner)
            total = inner.sum(axis=0)
            logs[at] += picked - np.log(total)
            if learn:
                inner *= weight[at] / total
                inner[target, mine] -= weight[at]
                back[:, at] += v["word"][k].T @ inner
                slopes["word"][k], slopes["word_bias"][k] = inner @ own.T, inner.sum(axis=1, keepdims=True)
        if learn:
            back, slopes["loop"] = gru.backward(v["loop"], back.reshape(HIDDEN, *shape).transpose(1, 0, 2), steps, goes_on)
            back = back.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)
            slopes["in"], slopes["bias"] = back @ fed.T, back.sum(axis=1, keepdims=True)
            of_embed = (v["in"].T @ back) * goes_on.ravel()
            slopes["embed"] = np.stack([np.bincount(before.ravel(), row, len(v["embed"])) for row in of_embed], axis=1).astype(np.float32)
        return logs.reshape(shape), states[-1], slopes

    def read(self, words: np.ndarray, bounds: np.ndarray, adam: gru.Adam | None = None, lanes: int = LANES) -> np.ndarray:
        """Go through whole documents once: log-probabilities of all words, learning on the way with ``adam``."""
        out, laid = np.zeros(len(words) + 1), Lanes(bounds, lanes)
        ordered, back = np.append(words[laid.at], 0), np.append(laid.at, len(words))
        previous = np.append(0, ordered[:-1])
        state = np.zeros((HIDDEN, len(laid.length)), np.float32)
        for at, real in laid.windows():
            logs, state, slopes = self.window(previous[at], ordered[at], laid.goes_on[at], real, state[:, :at.shape[1]], adam is not None)
            out[back[at]] = logs
            if adam is not None:
                adam.update(slopes)
        return out[:-1]


def count_tokens(documents: DataFrame) -> DataFrame:
    """(token, count) over all texts; tokens are word hashes as signed numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], names=["token", "count"])

    return documents.select("text").mapInArrow(run, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


def read_lexicon(counts: DataFrame) -> Lexicon:
    """Totals, and the words frequent enough that only a bounded number can be."""
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    rows = counts.where(F.col("count") >= F.lit(total * FREQUENT_SHARE)).toPandas()
    hashes = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], rows["count"].to_numpy(np.int64)[order], total, distinct)


def train_word_model(documents: DataFrame, lexicon: Lexicon) -> WordModel:
    """Fit on a few documents first, then on all: each task learns from its own, and the weights are averaged.

    The few are picked by a hash among texts of up to 20,000 characters, so that one long text does not make
    up the first steps; longer ones are learned from with all others.
    """
    outputs, model = lexicon.outputs(), WordModel()
    ids = lambda column: (lambda found: (outputs[lexicon.find(found[0])], found[1]))(tokens(column))
    known = documents.where("length(text) between 1 and 20000").select("text")
    share = FIRST_DOCUMENTS / max(1, known.count())
    few = sorted(r[0] for r in known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).collect())
    if not few:
        return model
    adam = gru.Adam(model.values, 0.01)
    first = ids(pa.array(few, pa.string()))
    while adam.step < FIRST_STEPS:
        model.read(*first, adam, lanes=64)
    names, values = list(model.values), model.values

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WordModel({k: v.copy() for k, v in values.items()})
        adam, seen = gru.Adam(own.values, 0.004), 0
        for batch in ta.small_batches(batches, most=GROUP_BYTES):
            words, bounds = ids(batch.column("text"))
            if len(words):
                own.read(words, bounds, adam)
                seen += len(words)
        flat = np.array_split(np.concatenate([own.values[k].ravel() for k in names]), _PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([seen] * _PARTS, pa.int64()), pa.array([x.tobytes() for x in flat], pa.binary())], names=["part", "seen", "weights"])

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        mean = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in zip(rows["seen"], rows["weights"], strict=True)) / max(1, rows["seen"].sum())
        return pd.DataFrame({"part": rows["part"][:1], "seen": [rows["seen"].sum()], "weights": [mean.astype(np.float32).tobytes()]})

    kind = "part int, seen long, weights binary"
    parts = sorted(documents.select("text").mapInArrow(learn, kind).groupBy("part").applyInPandas(average, kind).collect())
    if not parts or not parts[0]["seen"]:
        return model
    flat, at = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in parts]), 0
    for name, value in values.items():
        value[...] = flat[at:at + value.size].reshape(value.shape)
        at += value.size
    return model


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Add to every document n_tokens, n_known, train_tokens, base_score and score, from its whole text.

    ``base_score`` is the log10 probability under add-one smoothed word frequencies, ``score`` under the recurrent
    model; both count the end of the text as a token. Words are runs without white space with ASCII letters in
    lower case. NULL texts are empty; repeated rows are each scored; columns of these names are replaced.
    """
    counts = stored(count_tokens(training), "counts")
    lexicon = read_lexicon(counts)
    model = train_word_model(training, lexicon)
    outputs, logs = lexicon.outputs(), np.append(np.log10(lexicon.counts + 1.0), 0)
    own = outputs[:-1] > 0
    other_total, other_distinct = lexicon.total - int(lexicon.counts[own].sum()), lexicon.distinct - int(own.sum())
    frame = documents.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    added = {"row": pa.int64(), "n_tokens": pa.int64(), "known": pa.int64(), "common": pa.float64(), "model": pa.float64(), "rare": pa.list_(pa.int64())}
    renamed = frame.toDF(*[f"c{k}" for k in range(len(frame.columns))])
    text = f"c{[c.lower() for c in frame.columns].index('text')}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in ta.small_batches(batches, text, GROUP_BYTES):
            hashes, bounds = tokens(batch.column(text))
            at = lexicon.find(hashes)
            words, starts = outputs[at], bounds[:-1]
            scores = model.read(words, bounds) / np.log(10)
            # Words without an output share what the model gives to them all by their smoothed frequency.
            scores += np.where(words == 0, logs[at] - np.log10(other_total + other_distinct + 1), 0)
            rare = at < 0
            ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int32), starts))]).astype(np.int32)
            values = [np.arange(row, row + batch.num_rows), np.diff(bounds), np.add.reduceat((~rare).astype(np.int64), starts), np.add.reduceat(logs[at], starts), np.add.reduceat(scores, starts)]
            row += batch.num_rows
            kept = [c for k, c in enumerate(batch.columns) if batch.schema.names[k] != text]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, values), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64)))],
                                             names=[*(n for n in batch.schema.names if n != text), *added])

    kept = renamed.drop(text)
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema), "row long, n_tokens long, known long, common double, model double, rare array<long>"])
    scored = stored(renamed.mapInArrow(run, schema), "scored")
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_log"))
    extra = F.coalesce("rare_log", F.lit(0.0))
    names = {f"c{k}": c for k, c in enumerate(frame.columns)}
    return scored.join(rare, "row", "left").select(
        *[F.col(c).alias(names[c]) for c in kept.columns], "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (F.col("common") + extra - F.col("n_tokens") * float(np.log10(lexicon.total + lexicon.distinct + 1))).alias("base_score"),
        (F.col("model") + extra).alias("score"))
