"""Models, packing, search and sharding, checked by round trips, slopes and exhaustive search."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from harmonia.llm import language_id, likelihood, packing, queries, sharding, vector_search
from harmonia.llm.staging import stored

ODD = [(9001, None), (9002, ""), (9003, "it's   <|endoftext|>\n \n x "), (9004, "12 34")]


def slope_errors(values, slopes, loss):
    """How far each array's steepest slope is from a difference quotient."""
    for name, value in values.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        here = value[at]
        value[at] = here + 0.01
        above = loss()
        value[at] = here - 0.01
        yield name, abs((above - loss()) / 0.02 - slopes[name][at])
        value[at] = here


def test_language_model_slopes():
    model, labels = language_id.LanguageModel(["a", "b", "c"]), np.array([0, 1, 2, 1])
    windows = np.random.default_rng(0).integers(0, 256, (12, 4)).astype(np.uint8)
    loss = lambda: -np.log(model.positions(windows)[0][:, labels, np.arange(4)].astype(float)).mean()
    assert all(error < 1e-3 for _, error in slope_errors(model.values, model.slopes(windows, labels), loss))


def test_languages_are_told_apart_on_held_out_documents(spark):
    pick, letters = random.Random(5), {"xx": "abcde ", "yy": "defgh ", "zz": "éèàab "}
    docs = [(k, "".join(pick.choice(letters[lang]) for _ in range(pick.randint(60, 400))), lang) for k in range(240) for lang in [pick.choice(sorted(letters))]]
    other = [(9100, "Съешь же ещё этих мягких французских булок.", None), (9101, "12 \u4e2d", None)]
    frame = spark.createDataFrame(docs + [(i, t, None) for i, t in ODD] + other, "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in language_id.held_out_languages(frame).collect()}
    assert {rows[k].lang_pred for k in (9003, 9100, 9101)} <= set(letters) and all(0 < rows[k].score <= 1 for k in (9100, 9101))
    held = [(rows[d].lang_pred, lang) for d, _, lang in docs if rows[d].held_out]
    assert all(rows[d].held_out == (zlib.crc32(str(d).encode()) % 5 == 0) for d in rows)
    assert held and sum(a == b for a, b in held) >= 0.95 * len(held)
    assert [rows[k].lang_pred for k in (9001, 9002, 9004)] == ["und"] * 3
    assert language_id.held_out_languages(frame.withColumn("lang", F.lit(None).cast("string"))).where("lang_pred != 'und'").count() == 0


def test_word_model_slopes():
    model, rng = likelihood.WordModel(), np.random.default_rng(0)
    n = likelihood.CLASSES * likelihood.CLASS_WORDS
    before, words, goes_on, real = rng.integers(0, n, (5, 4)), rng.integers(0, n, (5, 4)), np.ones((5, 4), np.float32), np.ones((5, 4), bool)
    goes_on[0], goes_on[3, 1], real[4, 2] = 0, 0, False
    state = np.zeros((likelihood.HIDDEN, 4), np.float32)
    slopes = model.window(before, words, goes_on, real, state, learn=True)[2]
    loss = lambda: -(model.window(before, words, goes_on, real, state)[0].astype(float) * real).sum() / real.sum()
    assert all(error < 1e-3 for _, error in slope_errors(model.values, slopes, loss))


def test_likelihoods_beat_the_base_line_and_count_exactly(spark):
    pick = random.Random(6)
    docs = [(k, " ".join(f"W{(j + s) % 40}" for j in range(pick.randint(5, 60)))) for k in range(400) for s in [pick.randrange(40)]] + ODD
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    training = frame.where("doc_id % 7 != 2")
    rows = {r.doc_id: r for r in likelihood.score_documents(frame, training).collect()}
    words = {d: [*(t or "").lower().split(), None] for d, t in docs}
    counts = Counter(w for d in words if d % 7 != 2 for w in words[d])
    total = sum(counts.values())
    for doc, found in words.items():
        row, base = rows[doc], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(w in counts for w in found), total)
        assert row.base_score == pytest.approx(base)
    held = [rows[d] for d in words if d % 7 == 2]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_texts_encoded_together_have_the_tokenizers_ids():
    """Random texts, made up of letters, marks and all kinds of white space."""
    encoder = packing.Encoder(Path(packing.default_tokenizer()).read_text(encoding="utf-8"))
    signs = ["a", "b", " ", " ", " ", "\n", "\t", "\x1c", "\x85", "\u3000", "\u200b", "é", "世", "1", ".", "'s", "😀"]
    chance = random.Random(5)
    texts = ["", " ", "a ", " a", "a<|endoftext|> b", *("".join(chance.choices(signs, k=chance.randint(1, 12))) for _ in range(5000))]
    ids, ends = encoder.of_texts(pa.array(texts, pa.large_string()))
    for text, found in zip(texts, np.split(ids, ends), strict=False):
        assert found.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_pieces_hold_every_token_once(spark, scratch):
    pick = random.Random(7)
    docs = [(k, " ".join(pick.choice(["the", "house", "Straße", "x1,", "\n"]) for _ in range(pick.choice([1, 40, 400, 4000])))) for k in range(60)] + ODD
    path = packing.default_tokenizer()
    model = Tokenizer.from_file(path)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    packed = stored(packing.pack_documents(frame, path), "packed")
    rows, whole = packed.toPandas(), {r.sequence_id: r.ids for r in packing.whole_sequences(packed).collect()}
    assert set(rows["doc_id"]) == {d for d, _ in docs}
    texts = dict(docs)
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids, at = np.array([*model.encode(texts[doc] or "", add_special_tokens=False).ids, packing.END], "<u4"), 0
        for piece in pieces.itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids.tolist() == ids[at:at + piece.length].tolist()
            at += piece.length
        assert at == len(ids)
    for sequence, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert whole[sequence] == np.concatenate([*pieces["ids"]]).tolist()
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 2048
    assert rows["length"].sum() > 0.97 * 2048 * (rows["sequence_id"].nunique() - 1)
    frame.write.parquet(f"{scratch}/documents.parquet")
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in queries.packed_sequences(spark, scratch).collect()}
    assert sums == {(p.doc_id, p.start): zlib.crc32(p.ids.astype("<u4").tobytes()) for p in rows.itertuples()}
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


@pytest.mark.parametrize("shard_rows", [32_768, 100])
def test_top_k_equals_exhaustive_search(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    vectors = np.random.default_rng(8).normal(0, 0.3, (400, 16)).astype(np.float32)
    vectors[7], vectors[8] = vectors[9], vectors[9]
    odd = [(900, None), (920, [None] + [0.1] * 15), (940, [float("nan")] * 16), (960, [float("inf")] * 16)]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    numbers, expected = np.floor(64 * vectors.astype(float)).astype(int), []
    for query in range(0, 400, 20):
        scores = numbers @ numbers[query]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != query][:20]
        expected += [(query, rank + 1, k, scores[k]) for rank, k in enumerate(best)]
    assert sorted(map(tuple, vector_search.top_k(rows, F.col("vec_id") % 20 == 0).collect())) == sorted(expected)


def test_shards_are_even_and_stable(spark):
    before, after = (np.array(sharding.lookup_table([f"s{k}" for k in range(n)])) for n in (20, 21))
    assert np.bincount(before).max() - np.bincount(before).min() <= 1
    assert (before != after).mean() < 0.12
    rows = sharding.assign_shards(spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, shard string"), "doc_id", ["a", "b"]).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.doc_id == 1}) == 1
