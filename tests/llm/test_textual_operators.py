"""Corpus operators against plain Python versions, over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from harmonia.llm import decontamination, fuzzy_lines, licences, near_duplicates, repeated_bytes
from harmonia.llm.components import component_labels
from harmonia.llm.licence_texts import TEXTS
from harmonia.llm.staging import stored

DOCS = "doc_id long, text string, extra string"
ODD = [(9001, None, None), (9002, "", "x"), (9003, " \n\t ", None), (9004, "a " * 3000, None)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(7000, 7000)]
    labels = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(labels) == 61 + 51
    assert len({labels[i] for i in range(61)}) == 1
    assert len({labels[i] for i in (100, *range(200, 250))}) == 1
    assert labels[0] != labels[100]
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block_bytes", [2_000_000, 150])
def test_leaks_equal_a_search_for_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    pick, names = random.Random(2), ["a", "B", "c", "é9", "dd"]
    text = lambda sizes, sep: sep.join(pick.choice(names) for _ in range(pick.choice(sizes)))
    docs = [(k, text([0, 1, 3, 12, 60, 300], " "), None) for k in range(80)] + ODD
    items = [(k, text([0, 3, 5, 9, 10, 14], ", ")) for k in range(12)] + [(50, None), (3, "dd c dd c")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[k:k + 10])].add(str(item))
    expected = []
    for doc, t, _ in docs:
        w, hit, found = words(t), set(), set()
        for k, size in itertools.product(range(len(w)), {len(x) for x in windows}):
            if k + size <= len(w) and tuple(w[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found |= windows[tuple(w[k:k + size])]
        expected.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    frame, bench = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, decontamination.leak_digests(frame, bench).collect())) == sorted(expected)
    clean = decontamination.without_leaks(frame, bench)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {x[0] for x in expected if not x[5]}
    assert decontamination.leak_digests(frame.limit(0), bench).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(1)
    words = [f"W{k}" for k in range(300)]
    common = [pick.choice(words) for _ in range(25)]
    bases = [[pick.choice(words) for _ in range(pick.choice([1, 3, 5, 8, 30, 90, 200]))] for _ in range(15)]

    def copy():
        text = list(pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 2, 6])):
            text[pick.randrange(len(text))] = pick.choice(words)
        return " ".join(text + common * (pick.random() < 0.4))

    docs = [(k, copy(), None) for k in range(300)] + ODD
    sets = {}
    for doc, text, _ in docs:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", lower(text)) if x]
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = groups(sets, links)
    frame = spark.createDataFrame(docs, DOCS)
    got = near_duplicates.near_duplicate_components(frame).collect()
    assert sorted(map(tuple, got)) == sorted((d, len(sets[d]), component[d]) for d in sets)
    kept = near_duplicates.one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


@pytest.mark.parametrize("most", [10_000, 3])
def test_repeated_bytes_equal_a_search_for_every_string(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_bytes, "MOST_SURROUNDINGS", most)
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 5000)
    pick = random.Random(3)
    text = lambda n: "".join(pick.choice("abé de") for _ in range(n))
    passages = [text(pick.choice([60, 99, 100, 101, 130, 300, 900])) for _ in range(20)]
    docs = [(k, "".join(pick.choice(passages) if pick.random() < 0.5 else text(pick.choice([1, 30, 120])) for _ in range(pick.randint(0, 9))), None) for k in range(150)]
    docs += ODD + [(9010, "a" * 99, None), (9011, "ab" * 200, None)]
    seen, expected = set(), []
    for doc, t, _ in docs:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        expected.append((doc, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    got = repeated_bytes.without_repeated_bytes(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == sorted(expected)


def test_fuzzy_lines_find_copies_and_leave_other_lines(spark):
    pick = random.Random(4)
    words = ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 9))) for _ in range(800)]
    lines = [" ".join(pick.choice(words) for _ in range(40)) for _ in range(40)]
    near = [line.replace(line.split()[20], "changed") for line in lines]
    docs = [(k, f"{lines[k]}\n\n{lines[(k + 1) % 40]}", 0) for k in range(40)] + [(100 + k, near[k], 0) for k in range(40)]
    docs += [(200, None, 0), (201, "", 0), (202, "new\nnew", 0), (203, "alone", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_chars int")
    removed = {r.doc_id: r.removed for r in fuzzy_lines.line_report(frame).collect()}
    assert len(removed) == len(docs)
    assert removed[0] == [] and removed[39] == [0, 2] and removed[202] == [1]
    shingles = lambda line: {line[i:i + 5] for i in range(len(line) - 4)}
    similar = {k for k in range(40) if 10 * len(shingles(lines[k]) & shingles(near[k])) >= 8 * len(shingles(lines[k]) | shingles(near[k]))}
    found = {k for k in range(40) if removed[100 + k] == [0]}
    assert found <= similar and len(found) >= 0.95 * len(similar)
    assert removed[200] == removed[201] == removed[203] == []
    kept = {r.doc_id: (r.text, r.n_chars) for r in fuzzy_lines.without_repeated_lines(frame).collect()}
    assert 39 not in kept and kept[202] == ("new", 3) and kept[200] == (None, 0) and kept[201] == ("", 0)


def test_short_lines_with_one_edit_are_found(spark):
    """One changed letter, or one changed word, in lines of 30 to 120 characters."""
    pick = random.Random(10)
    word = lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randint(2, 9)))
    lines, edited = [], []
    for k in range(300):
        line, size = word(), pick.randint(30, 120)
        while len(line) < size:
            line += " " + word()
        line = line[:size - 1] + "x"
        at, words = pick.randrange(size), line.split(" ")
        words[pick.randrange(len(words))] = word()
        lines.append(line)
        edited.append(line[:at] + "#" + line[at + 1:] if k % 2 else " ".join(words))
    frame = spark.createDataFrame([(k, line, None) for k, line in enumerate(lines + edited)], DOCS)
    removed = {r.doc_id for r in fuzzy_lines.line_report(frame).where("n_removed > 0").collect()}
    shingles = lambda line: {line[i:i + 5] for i in range(len(line) - 4)}
    similar = {300 + k for k in range(300) if 10 * len(shingles(lines[k]) & shingles(edited[k])) >= 8 * len(shingles(lines[k]) | shingles(edited[k]))}
    assert removed <= similar and len(removed) >= 0.95 * len(similar) > 100


@pytest.mark.parametrize("most", [10_000, 1])
def test_repeated_bytes_of_rows_without_an_id_or_with_the_same_one(spark, monkeypatch, most):
    """Ids are missing or repeated, and the texts differ in length."""
    monkeypatch.setattr(repeated_bytes, "MOST_SURROUNDINGS", most)
    pick = random.Random(13)
    a, b, c, d = ("".join(pick.choice("abcdefgh") for _ in range(n)) for n in (150, 700, 200, 120))
    docs = [(None, a, None), (None, b + a, None), (5, c, None), (5, d + c, None), (6, "short", None), (6, b, None)]
    rows = repeated_bytes.without_repeated_bytes(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in rows) == sorted([(150, 0), (850, 150), (200, 0), (320, 200), (5, 0), (700, 700)])


@pytest.mark.parametrize("crowd", [100, 3])
def test_similar_lines_are_found_among_many_of_one_template(spark, monkeypatch, crowd):
    """Every line has one similar partner, and shares much of its text with all others."""
    monkeypatch.setattr(fuzzy_lines, "CROWD", crowd)
    pick = random.Random(9)
    text = lambda n: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n)).replace(" ", "-")
    template, n = text(300), 200
    lines = [template + text(90) for _ in range(n)]
    frame = spark.createDataFrame([(k, line, None) for k, line in enumerate(lines)] + [(n + k, line + "!", None) for k, line in enumerate(lines)], DOCS)
    removed = {r.doc_id: r.removed for r in fuzzy_lines.line_report(frame).collect()}
    assert [k for k in range(2 * n) if removed[k]] == list(range(n, 2 * n))


def test_rows_without_an_id_or_with_the_same_one_keep_texts_of_their_own(spark):
    """Ids are missing or repeated; only the copies of a text or line go."""
    pick = random.Random(12)
    text = lambda: " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(30))
    a, b, c, d = (text() for _ in range(4))
    docs = [(None, a, "1"), (None, b, "2"), (7, c, "3"), (7, d, "4"), (None, a, "5"), (8, c, "6")]
    frame = spark.createDataFrame(docs, DOCS)
    assert sorted(r.text for r in near_duplicates.one_of_each(frame).collect()) == sorted([a, b, c, d])
    lines = spark.createDataFrame([(None, f"{a}\n{b}", None), (None, f"{c}\n{a}", None), (7, f"{d}\n{b}", None), (7, f"{d}!\nnew", None)], DOCS)
    kept = sorted(r.text for r in fuzzy_lines.without_repeated_lines(lines).collect())
    assert len(kept) in (3, 4) and sorted("\n".join(kept).replace("!", "").split("\n")) == sorted([a, b, c, d, "new"])


def test_licences_are_found_in_comments_sentences_and_whole(spark):
    lines = lambda t, mark: "\r\n".join(mark + " ".join(t.split()[k:k + 7]) for k in range(0, len(t.split()), 7))
    docs = [(k, lines(" ".join(parts), mark), None) for k, parts in enumerate(TEXTS.values()) for mark in [(" * ", "# ", "")[k % 3]]]
    docs += [(50, "Copyright 2020 Jane Doe. Released under the MIT License.\nMore prose.", None),
             (51, "A licence to write prose, under the stars.", None), (52, docs[0][1] + "\n\n" + docs[5][1], None)] + ODD
    rows = {r.doc_id: r for r in licences.document_licences(spark.createDataFrame(docs + docs[:1], DOCS)).collect()}
    assert [rows[k].licences for k in range(len(TEXTS))] == [[name] for name in TEXTS]
    assert rows[50].licences == ["MIT"] and rows[50].best_dice == 1 and (rows[50].passages[0].start, rows[50].passages[0].length) == (25, 30)
    assert rows[52].licences == [list(TEXTS)[0], list(TEXTS)[5]]
    assert all(rows[k].n_passages == 0 for k in (51, 9001, 9002, 9003, 9004))


def test_licence_windows_equal_a_plain_search(spark):
    pick = random.Random(8)
    text = lambda n: " ".join(pick.choice("abcdefgh") for _ in range(n))
    templates = [(f"L{k}", text(n)) for k, n in enumerate([3, 6, 10, 10, 25])]
    docs = []
    for k in range(300):
        words = pick.choice(templates)[1].split()
        for _ in range(pick.choice([0, 1, 2, 5])):
            words[pick.randrange(len(words))] = pick.choice("abcxyz")
        docs.append((k, f"{text(pick.randint(0, 30))} {' '.join(words)} {text(pick.randint(0, 30))}", None))
    pairs = lambda words: list(zip(words, words[1:]))
    best = {}
    for k, whole, _ in docs:
        own = pairs(whole.split())
        for _, template in templates:
            wanted = pairs(template.split())
            for start in (i for i, pair in enumerate(own) if pair in wanted):
                window = own[start:start + len(wanted)]
                while window[-1] not in wanted:
                    window.pop()
                dice = 2 * len(set(window) & set(wanted)) / (len(set(window)) + len(set(wanted)))
                best[k] = max(best.get(k, 0), dice if dice >= 0.8 else 0)
    found = licences.scan_licences(spark.createDataFrame(docs, DOCS), templates).collect()
    assert {r.doc_id for r in found if r.licences} == {k for k, dice in best.items() if dice}
    assert all(0.8 <= p.dice <= best[r.doc_id] + 1e-9 for r in found for p in r.licences)


def test_documents_without_leaks_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", 777, "mine"), (2, "four five", 888, None)], "doc_id long, text string, n_words int, matches string")
    benchmark = spark.createDataFrame([("a", "four five")], "item_id string, text string")
    assert [tuple(r) for r in decontamination.without_leaks(docs, benchmark).collect()] == [(1, "one two three", 777, "mine")]


def test_stored_tables_leave_no_shuffled_files(spark, scratch):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {path for disk in disks for path in Path(disk).rglob("shuffle_*.data")}
    before = shuffled()
    table = stored(spark.range(0, 1000, 1, 4).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
    assert table.count() == 10
