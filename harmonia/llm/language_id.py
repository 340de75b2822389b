"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte position of a text; a document's probabilities are the mean over
all of its positions. It is trained in numpy by backpropagation through time on windows of a
bounded sample of labelled documents, and reads whole texts, window by window. One more label, learned
from scrambled windows, stands for text in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm import gru
from harmonia.llm import textarrays as ta

WINDOW, HIDDEN, EMBEDDED = 64, 8, 8
# The training sample: documents of each language, and windows spread over each document.
DOCUMENTS_PER_LANGUAGE, WINDOWS_PER_DOCUMENT = 400, 16
UNKNOWN = "und"
# A corpus in the learned languages drops texts whose probability of being in any of them is lower. Of 4,189 labelled documents that the
# network had not seen, the lowest had 0.41; dumps, random letters and other scripts have up to 0.05.
LEAST_KNOWN = 0.4


def scrambled(windows: np.ndarray, seed: int = 7) -> np.ndarray:
    """Text in no language, made of byte ``windows`` (window, position).

    By turns, letters are exchanged by an alphabet of each window's own, drawn at random, replaced by digits and a few letters
    as in dumps, or by characters of another script.
    """
    rng, out = np.random.default_rng(seed), windows.copy()
    small = out | 32
    letter, kind = (small >= 97) & (small <= 122), np.arange(len(out)) % 5
    alphabets = rng.permuted(np.tile(np.arange(97, 123, dtype=np.uint8), (len(out), 1)), axis=1)
    swapped = np.take_along_axis(alphabets, np.where(letter, small - 97, 0).astype(np.intp), axis=1)
    drawn = rng.integers(97, 123, out.shape).astype(np.uint8)
    dump = np.frombuffer(b"0123456789abcdef", np.uint8)[rng.integers(0, 16, out.shape)]
    # Two-byte characters: a lead byte of one script in each window, and any byte that can follow.
    lead = np.broadcast_to(rng.integers(0xC6, 0xF0, (len(out), 1)), out.shape)
    script = np.where(np.arange(out.shape[1]) % 2, rng.integers(0x80, 0xC0, out.shape), lead).astype(np.uint8)
    high = rng.integers(0x80, 0xC0, out.shape).astype(np.uint8)
    for k, new in enumerate((swapped, drawn, dump, script)):
        out = np.where((kind == k)[:, None] & letter, new, out)
    out = np.where((kind == 0)[:, None] & (out >= 0x80), high, out)
    mixed = np.where(letter, np.where(rng.random(out.shape) < 0.5, drawn ^ np.uint8(32), drawn), dump)
    return np.where((kind == 4)[:, None], mixed, out)


class LanguageModel:
    """The network's weights; ``languages`` are its labels in the order of its outputs."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)
        self.languages = languages
        self.values = {"embed": make(EMBEDDED, 256), "bias": np.zeros((len(languages), 1), np.float32)}
        self.values["embed"] *= 16
        for way in "fb":
            self.values |= {f"in_{way}": make(3 * HIDDEN, EMBEDDED), f"bias_{way}": np.zeros((3 * HIDDEN, 1), np.float32),
                            f"loop_{way}": make(3 * HIDDEN, HIDDEN), f"out_{way}": make(len(languages), HIDDEN)}

    def positions(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Probabilities (position, language, window) for byte ``windows`` (position, window)."""
        v, scores, kept = self.values, self.values["bias"], {}
        for way in "fb":
            seen = windows if way == "f" else windows[::-1]
            # Codes are always in range; with mode="clip", numpy gathers them without a copy.
            embedded = np.take(v["embed"], seen.astype(np.intp), axis=1, mode="clip")
            inputs = v[f"in_{way}"] @ embedded.reshape(EMBEDDED, -1)
            inputs += v[f"bias_{way}"]
            inputs = inputs.reshape(3 * HIDDEN, *windows.shape).transpose(1, 0, 2)
            states, steps = gru.forward(v[f"loop_{way}"], inputs, np.zeros((HIDDEN, windows.shape[1]), np.float32), keep)
            states = states if way == "f" else states[::-1]
            scores = scores + v[f"out_{way}"] @ states
            if keep:
                kept[way] = seen, states, steps
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, kept

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss over all positions."""
        v = self.values
        error, kept = self.positions(windows, keep=True)
        error[:, labels, np.arange(len(labels))] -= 1
        error /= windows.size
        out = {"bias": error.sum(axis=(0, 2))[:, None], "embed": np.zeros_like(v["embed"])}
        for way, (seen, states, steps) in kept.items():
            out[f"out_{way}"] = np.einsum("tlb,thb->lh", error, states, optimize=True)
            slopes = v[f"out_{way}"].T @ error
            slopes, out[f"loop_{way}"] = gru.backward(v[f"loop_{way}"], slopes if way == "f" else slopes[::-1], steps)
            flat = seen.ravel()
            of_table = np.stack([np.bincount(flat, row, 256) for row in slopes.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)]).astype(np.float32)
            out[f"in_{way}"] = of_table @ v["embed"].T
            out[f"bias_{way}"] = of_table.sum(axis=1, keepdims=True)
            out["embed"] += v[f"in_{way}"].T @ of_table
        return out

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 256, seed: int = 7) -> None:
        """Fit to byte ``windows`` (window, position), each language drawn equally often."""
        rng, adam = np.random.default_rng(seed), gru.Adam(self.values, 0.02)
        groups = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        for step in range(steps):
            of = rng.integers(0, len(groups), batch)
            picked = np.array([groups[k][int(u * len(groups[k]))] for k, u in zip(of, rng.random(batch), strict=True)])
            adam.update(self.slopes(np.ascontiguousarray(windows[picked].T), of), 1 - 0.9 * step / steps)

    def texts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean probabilities over all positions of each text: (text, language)."""
        sizes = np.diff(bounds)
        per_text = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), per_text)
        start = bounds[:-1][text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
        length = np.minimum(WINDOW, bounds[1:][text] - start)
        total = np.zeros((len(sizes), len(self.languages)))
        steps, padded = np.arange(WINDOW)[:, None], np.append(data, np.full(WINDOW, 32, np.uint8))
        for k in range(0, len(text), 1024):
            part = slice(k, k + 1024)
            inside = steps < length[part]
            windows = np.where(inside, padded[start[part] + steps], np.uint8(32))
            pooled = np.einsum("tlb,tb->bl", self.positions(windows)[0], inside.astype(np.float32), optimize=True)
            np.add.at(total, text[part], pooled)
        return total / np.maximum(sizes, 1)[:, None]


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Train on rows with ``text`` and ``lang``; None if no row has both.

    Uses about ``DOCUMENTS_PER_LANGUAGE`` documents of every language, picked by a hash, and
    ``WINDOWS_PER_DOCUMENT`` windows from all over each: a bounded amount at any input size.
    """
    usable = labelled.where("lang is not null and length(text) > 0").select("lang", "text")
    counts = sorted(usable.groupBy("lang").count().collect())
    if not counts:
        return None
    rate = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, DOCUMENTS_PER_LANGUAGE / n)]), F.col("lang"))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    spot = lambda k: (F.pmod(F.xxhash64("text", k), F.lit(1 << 30)) / (1 << 30) * F.greatest(F.length("text") - WINDOW + 1, F.lit(1))).cast("int")
    windows = F.transform(F.sequence(F.lit(1), F.lit(WINDOWS_PER_DOCUMENT)), lambda k: F.substring("text", spot(k) + 1, F.lit(WINDOW)))
    rows = sorted(usable.where(share < rate).select("lang", F.explode(windows)).collect())
    model = LanguageModel([*(lang for lang, _ in counts), UNKNOWN])
    if rows:
        order = {lang: k for k, lang in enumerate(sorted({lang for lang, _ in rows}))}
        model = LanguageModel([*order, UNKNOWN])
        data = np.frombuffer(b"".join(text.encode()[:WINDOW].ljust(WINDOW) for _, text in rows), np.uint8).reshape(-1, WINDOW)
        labels = np.array([order[lang] for lang, _ in rows])
        model.train(np.concatenate([data, scrambled(data)]), np.concatenate([labels, np.full(len(data), len(order))]))
    return model


def predict_languages(documents: DataFrame, model: LanguageModel | None, least_known: float = 0.0) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every document, from its whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text without a model. With
    ``least_known`` so is one whose probability of being in any of the languages is lower.
    Columns of the documents that are named like an added one are replaced.
    """
    frame = documents.drop("lang_pred", "lang_score")
    schema = T.StructType([*frame.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small_batches(batches):
            column = batch.column("text")
            data, bounds = ta.text_bytes(column)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if model is not None and len(data):
                letter = ((data | 32) >= 97) & ((data | 32) <= 122)
                has = np.diff(np.searchsorted(np.flatnonzero(letter), bounds)) > 0
                for k in np.flatnonzero(~has & (np.diff(bounds) > 0)):
                    has[k] = any(map(str.isalpha, column[int(k)].as_py()))
                # The last label stands for no language.
                chances = model.texts(data, bounds)[:, :-1]
                has &= chances.sum(axis=1) >= least_known
                names[has] = np.array(model.languages, object)[chances.argmax(axis=1)][has]
                scores[has] = np.clip(chances.max(axis=1), 0, 1)[has]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*batch.schema.names, "lang_pred", "lang_score"])

    return frame.mapInArrow(run, schema)


def fold(key: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its key as text; rows without a key are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def held_out_languages(documents: DataFrame, folds: int = 5) -> DataFrame:
    """Predict every document's language, learning from all folds but the first."""
    model = train_language_model(documents.where(fold("doc_id", folds) != 0))
    return predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", folds) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
