"""Chain resolution and vendor clusters against plain-Python walks over the same rows."""

import os
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from harmonia.operators.graph import connected_labels, resolve_successors
from harmonia.plans import queries


def test_successor_cases(spark):
    succ = spark.createDataFrame([("A", "B"), ("B", "C"), ("L1", "L2"), ("L2", "L1"), ("S", "S"),
                                  ("D", "GONE"), ("T", "L1")], "node string, succ string")
    nodes = spark.createDataFrame([(n,) for n in ["A", "B", "C", "L1", "L2", "S", "D", "T"]],
                                  "node string")
    got = {r.node: (r.final, r.hops, r.status) for r in resolve_successors(succ, nodes).collect()}
    assert got == {"A": ("C", 2, "resolved"), "B": ("C", 1, "resolved"),
                   "L1": (None, None, "loop"), "L2": (None, None, "loop"), "S": (None, None, "loop"),
                   "D": ("GONE", 1, "dangling"), "T": (None, None, "loop")}


def test_long_chain_needs_few_rounds(spark):
    n = 300
    succ = spark.createDataFrame([(f"p{i}", f"p{i + 1}") for i in range(n)], "node string, succ string")
    nodes = spark.createDataFrame([(f"p{i}",) for i in range(n + 1)], "node string")
    got = {r.node: (r.final, r.hops) for r in resolve_successors(succ, nodes).collect()}
    assert got["p0"] == (f"p{n}", n)
    assert got[f"p{n - 1}"] == (f"p{n}", 1)


def python_chains(rows):
    latest = {}
    for part, src, repl in rows:
        if part is None:
            continue
        tag = re.search(r"(\d{8})", src).group(1)
        latest.setdefault(part, []).append((tag, repl))
    succ = {}
    for part, items in latest.items():
        top = max(t for t, _ in items)
        vals = [r for t, r in items if t == top and r is not None]
        if vals:
            succ[part] = min(vals)
    out = {}
    for start in succ:
        seen, cur, hops = {start}, succ[start], 1
        while True:
            if cur in seen:
                out[start] = (None, None, "loop")
                break
            if cur not in latest:
                out[start] = (cur, hops, "dangling")
                break
            if cur not in succ:
                out[start] = (cur, hops, "resolved")
                break
            seen.add(cur)
            cur, hops = succ[cur], hops + 1
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replacement_resolution_matches_python_walk(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    m = spark.read.parquet(f"{tables}/material_snapshot.parquet")
    rows = [tuple(r) for r in m.select("O8_PART_NO", "source_file", "O8_REPLACEMENT_PART").collect()]
    got = {r.O8_PART_NO: (r.final_part, r.hops, r.status)
           for r in queries.replacement_part_resolution(spark, tables).collect()}
    assert got == python_chains(rows)


def norm_name(s):
    if s is None:
        return ""
    return "".join(ch for ch in s.lower() if unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd")


def norm_postal(s):
    if s is None:
        return ""
    return "".join(ch for ch in s.upper() if not ch.isspace())


def python_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for acct, name, postal in rows:
        if acct is None:
            continue
        find(("a", acct))
        n, p = norm_name(name), norm_postal(postal)
        if n and p:
            union(("a", acct), ("k", n + "\u0001" + p))
    groups = {}
    for node in list(parent):
        if node[0] == "a":
            groups.setdefault(find(node), []).append(node[1])
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_vendor_clusters_match_union_find(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    v = spark.read.parquet(f"{tables}/vendor_extract.parquet")
    rows = [tuple(r) for r in v.select("VENDOR_OR_CREDITOR_ACCOUNT_NO", "VENDOR_NAME_1",
                                       "VENDOR_POSTAL_CODE").collect()]
    got = {r[0]: (r[1], r[2]) for r in queries.vendor_duplicate_clusters(spark, tables).collect()}
    assert got == python_clusters(rows)


def test_label_propagation_on_a_long_path(spark):
    pairs = [(f"m{i:03d}", f"l{i}") for i in range(60)] + [(f"m{i + 1:03d}", f"l{i}") for i in range(60)]
    labels = connected_labels(spark.createDataFrame(pairs, "member string, link string"))
    assert {r.label for r in labels.collect()} == {"m000"}
    assert labels.where(F.col("label") != "m000").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_golden_records_match_python(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    v = spark.read.parquet(f"{tables}/vendor_extract.parquet")
    cols = ["VENDOR_OR_CREDITOR_ACCOUNT_NO", "VENDOR_NAME_1", "VENDOR_ADDRESS", "VENDOR_CITY_NAME",
            "VENDOR_POSTAL_CODE", "VENDOR_RECORD_CREATE_BY"]
    rows = [r.asDict() for r in v.collect()]
    clusters = python_clusters([(r[cols[0]], r["VENDOR_NAME_1"], r["VENDOR_POSTAL_CODE"]) for r in rows])
    best = {}
    for r in rows:
        if any(r[c] is None for c in cols):
            continue
        cid, size = clusters[r[cols[0]]]
        m = re.search(r"(\d{8})", r["source_file"])
        rank = (m.group(1) if m else "", r["source_file"])
        entry = best.setdefault(cid, {"n": 0, "size": size, "best": None})
        entry["n"] += 1
        key = (rank, tuple(r[c] for c in cols))
        cur = entry["best"]
        if cur is None or key[0] > cur[0] or (key[0] == cur[0] and key[1] < cur[1]):
            entry["best"] = key
    expected = {cid: (e["size"], e["best"][1], e["best"][0][1], e["n"]) for cid, e in best.items()}
    got = {r.cluster_id: (r.cluster_size, tuple(r[c] for c in cols), r.source_file, r.complete_rows)
           for r in queries.vendor_golden_records(spark, tables).collect()}
    assert got == expected
