"""Hash proofs, repaired conversations and page texts, against plain versions of each; all texts are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from harmonia.llm import conversation_repair, main_text, merkle
from harmonia.llm.page_layouts import labelled_pages
from harmonia.llm.page_trees import Forest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("block", [4, 1024])
def test_every_leaf_is_proved_and_no_changed_one(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    pick = random.Random(4)
    rows = [(k, pick.choice(["a", "é", "b", None, "b"]), pick.choice(["x", "", None])) for k in range(90)]
    rows += [(200, "lone", "x"), (None, "b", "x"), (None, "b", "x"), (None, None, None)]
    table = spark.createDataFrame(rows, "id long, kind string, proof string")
    leaf = merkle.field_digest(["id", "kind", "proof"])
    found = merkle.table_proofs(table, "kind", "id", leaf, again=leaf)
    found = found.withColumn("folded", merkle.folded("leaf", "proof")).withColumn(
        "false", merkle.folded(F.sha2("leaf", 256), "proof")).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for row in rows:
        leaves.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row))))
    roots = {kind: root_of([leaf for *_, leaf in sorted(of)]) for kind, of in leaves.items()}
    top = root_of([roots[kind] for kind in sorted(roots, key=lambda v: (v is not None, (v or "").encode()))])
    assert len(found) == len(rows)
    assert {r.root for r in found} == {r.folded for r in found} == {top}
    assert {r.subroot for r in found} == set(roots.values())
    assert sorted(r.leaf for r in found) == sorted(r.again for r in found) == sorted(leaf for of in leaves.values() for *_, leaf in of)
    assert top not in {r.false for r in found}
    assert merkle.table_proofs(table.limit(0), "kind", "id", leaf).collect() == []


STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def cheapest(rows):
    """The least (cost, letters) of (role, fault) rows, keeping the best way to every state."""
    def added(best):
        for _ in range(4):
            for state, (cost, letters) in list(best.items()):
                for role in "ua":
                    after = STEPS[role].get(state)
                    if after and (after not in best or (cost + 5, letters + "I") < best[after]):
                        best[after] = cost + 5, letters + "I"
        return best

    best = added({0: (0, "")})
    for role, fault in rows:
        ways = [(state, (cost + 2, letters + "D")) for state, (cost, letters) in best.items()]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            for state, (cost, letters) in best.items():
                ways += [(STEPS.get(role[:1], {}).get(state), (cost + extra, letters + "K"))]
                ways += [(STEPS[new].get(state), (cost + extra + 1, letters + "R")) for new in "ua"]
        best = {state: min(w for s, w in ways if s == state) for state in {s for s, _ in ways if s is not None}}
        best = added(best)
    return min(best[s] for s in (0, 3) if s in best)


@pytest.mark.parametrize("block", [3, 1024])
def test_repairs_cost_least_and_leave_sound_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    pick, rows = random.Random(6), []
    for conversation in range(150):
        for turn in range(pick.choice([1, 2, 3, 7, 20])):
            row = (conversation, pick.choice([turn, turn, turn, None, turn // 2]), pick.choice(["user", "assistant", "system", "user", "assistant", "tool", None]),
                   pick.choice([f"Yes {turn}.", f"Yes {turn}.", f"Why {turn}", "Ok!", " \n", None, "Ok! "]), 1)
            rows += [row] * pick.choice([1, 1, 1, 2])
    rows.append((None, None, "user", "Hi.", 1))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit int")
    repaired = conversation_repair.repair_conversations(table)
    whole, report = {}, {r.conv_id: r for r in conversation_repair.repair_report(repaired).collect()}
    for r in repaired.collect():
        whole.setdefault(r.conv_id, []).append(r)
    assert set(whole) == set(report) == {r[0] for r in rows}
    for conversation, of in whole.items():
        old = [r for r in of if r.edit != "I"]
        assert sorted((r.turn is not None, r.turn or 0, r.old_role, r.text) for r in old) == sorted(
            (t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conversation)
        seen, faults = set(), []
        for r in old:
            text = r.text.strip()
            faults.append("blank" if not text else "duplicate" if (r.old_role, r.text) in seen else "truncated" if text[-1] not in ".!?" else None)
            seen.add((r.old_role, r.text))
        assert [r.fault for r in old] == faults
        cost, letters = cheapest(zip([r.old_role for r in old], faults, strict=True))
        assert (report[conversation].cost, report[conversation].audit) == (cost, letters) == (cost, "".join(r.edit for r in of))
        left = "".join(r.role[0] for r in of if r.edit != "D")
        assert left.removeprefix("s").replace("ua", "") == "" and left != "s"
        assert report[conversation].repaired_sha256 == digest("\n".join(f"{r.role}:{r.text}" for r in of if r.edit != "D"))
        turns = {r.turn for r in old} - {None}
        assert report[conversation].gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    assert conversation_repair.repair_report(conversation_repair.repair_conversations(table.limit(0))).collect() == []


PAGE = """<!DOCTYPE html><title>No</title><body><nav class=menu><a href="/">Home</a> <a href="/b">News</a></nav>
<div class="ad" title="a > b">Buy now!</div><article><h1>Fish &amp; chips&nbsp;&lt;3</h1>
<p>They cost  5 < 7
euros, and <b>every</b>body<br>likes them. <!-- <p>no</p> --> <a href='x'>A long</a> walk to the shore ends there.
<p>Nobody knows who made them first, but many say they did, and argue.<script>var t="</p><p>no";</script>
<div class="newsletter"><form><label>Mail</label><button>Send</button></form></div>
<section id="comments"><h3>Comments</h3><p>I had some yesterday, and they were very good, thank you.</p></section>
</article><footer>&copy; 2026 &middot; All rights reserved.</footer>"""
TEXT = ("Fish & chips <3 They cost 5 < 7 euros, and everybody likes them. A long walk to the shore ends there. "
        "Nobody knows who made them first, but many say they did, and argue.")


def test_main_text_of_odd_pages(spark):
    pages = [(1, PAGE, "x"), (2, None, None), (3, "", None), (4, "<", None), (5, PAGE, None), (6, "<p>" * 3000 + "<div>" * 3000, None),
             (7, "<article><p>" + "A sentence of some words. " * 40_000, None)]
    frame = spark.createDataFrame(pages, "page_id long, html string, main_text string")
    found = {r.page_id: r.main_text for r in main_text.extract_main_text(frame).collect()}
    assert found.pop(7) == ("A sentence of some words. " * 40_000).strip()
    assert found == {1: TEXT, 2: "", 3: "", 4: found[4], 5: TEXT, 6: ""}
    assert main_text.extract_main_text(frame.limit(0)).collect() == []


def test_main_text_on_layouts_not_learned_from():
    forest = Forest()
    for k, html in enumerate(labelled_pages(200, seed=77)):
        forest.add_page(k, html)
    graph, labels = main_text._Graph(forest), np.array(forest.label)
    right = (main_text.trained_page_model().probabilities(graph) > 0.5) == (labels == 1)
    assert right[graph.runs].mean() > 0.99


def test_messages_give_exact_probabilities():
    forest = Forest()
    forest.add_page(0, "<div class=post><p>One. Two three.</p><ul><li>a</li></ul></div><nav>b</nav>")
    graph, model = main_text._Graph(forest), main_text.PageModel()
    pick = np.random.default_rng(1)
    for value in model.values.values():
        value += pick.normal(size=value.shape)
    own = np.bincount(graph.of, model.values["features"][graph.feature], len(graph.parent))
    total, main = 0.0, np.zeros(len(own))
    for bits in range(1 << len(own)):
        label = bits >> np.arange(len(own)) & 1
        below = graph.parent >= 0
        weight = np.exp(own @ label + model.values["edges"][graph.edge[below], label[graph.parent[below]], label[below]].sum())
        total, main = total + weight, main + weight * label
    assert np.allclose(model.probabilities(graph), main / total)
