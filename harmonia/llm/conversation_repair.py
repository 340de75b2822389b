"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Rows are kept, given another role, deleted, or joined by new empty turns, so that the
whole costs least; blank and repeated rows must go.

The cheapest edits are found by dynamic programming over the rows, from the last to the first: a
vector holds the least cost of the rest for each state that the text before may have left. Only the
vectors at every ``BLOCK``-th row are stored. A second pass walks forward, works out the vectors of
one block again from the stored one at its end, and emits the edits. Both passes stream through
sorted rows, so a task holds one block's codes and no texts, however long a conversation is.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5

# States: nothing yet, after a system turn, after a user's turn, after an assistant's. A conversation may end in the
# first and the last.
_NEVER = 1 << 50
_DONE = (0, _NEVER, _NEVER, 0)
# The state after the turn that can follow, and its role.
_NEXT, _ROLE = (2, 2, 3, 2), ("user", "user", "assistant", "user")
# The state after keeping a row, by the first letter of its role; others can't be kept.
_KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_FAULTS = (None, "blank", "duplicate", "truncated")
_WHITE = " \t\n\x0b\x0c\r"

Costs = tuple[int, int, int, int]


def _with_inserts(costs: Costs) -> Costs:
    """The costs if new turns may come first."""
    user = min(costs[2], INSERT + costs[3])
    return min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, min(costs[3], INSERT + costs[2])


def _options(fault: int, role: str, state: int, after: Costs) -> tuple[int, int, int]:
    """The costs of deleting a row, keeping it and changing its role, from a state on."""
    deleted = DELETE + after[state]
    if fault in (1, 2):
        return deleted, _NEVER, _NEVER
    extra = TRUNCATED if fault == 3 else 0
    kept = _KEPT[role][state] if role in _KEPT else None
    return deleted, (_NEVER if kept is None else extra + after[kept]), extra + REROLE + after[_NEXT[state]]


def _before(code: str, after: Costs) -> Costs:
    """The least costs from a row on, given those from the next row on."""
    fault, role = int(code[0]), code[1]
    return _with_inserts(tuple(min(_options(fault, role, state, after)) for state in range(4)))


def _edits(codes: list[str], end: Costs, state: int) -> tuple[list[tuple[str, str | None]], int]:
    """The edits of one block from ``state`` on, each with the new role if there is one, and the state after it.

    Of equally cheap edits the first by letter is taken at every row: Delete, Insert, Keep, Rerole.
    """
    costs = [end]
    for code in reversed(codes):
        costs.append(_before(code, costs[-1]))
    costs.reverse()
    out: list[tuple[str, str | None]] = []
    for k, code in enumerate(codes):
        while True:
            deleted, kept, _ = _options(int(code[0]), code[1], state, costs[k + 1])
            least = costs[k][state]
            if deleted == least:
                out.append(("D", None))
            elif INSERT + costs[k][_NEXT[state]] == least:
                out.append(("I", _ROLE[state]))
                state = _NEXT[state]
                continue
            elif kept == least:
                out.append(("K", None))
                state = _KEPT[code[1]][state]
            else:
                out.append(("R", _ROLE[state]))
                state = _NEXT[state]
            break
    return out, state


def _coded(rows: DataFrame, conversation: str, turn: str) -> DataFrame:
    """Rows in a fixed form, with a digest of role and text by which equal turns are put in order."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    return rows.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), role.alias("role"), text.alias("text"),
                       F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"))


def _own_fault(text: str) -> Column:
    """The fault that a text shows by itself, as its place in ``_FAULTS``."""
    seen = F.rtrim(F.col(text), F.lit(_WHITE))
    return F.when(seen == "", 1).when(~F.substring(seen, -1, 1).isin(".", "!", "?"), 3).otherwise(0)


def _checkpoints(rows: DataFrame) -> DataFrame:
    """The codes of every block of rows and the costs from its end on, by one pass from the last row to the first."""
    copies = Window.partitionBy("conversation", "digest").orderBy("turn")
    slim = rows.repartition("conversation").select(
        "conversation", "turn", "digest", F.substring("role", 1, 1).alias("initial"), _own_fault("text").alias("fault"))
    counted = slim.withColumn("copy", F.row_number().over(copies))
    fault = F.when((F.col("copy") > 1) & (F.col("fault") != 1), 2).otherwise(F.col("fault"))
    # Copies in the same turn are equal but for their number, so the first of them comes first.
    backwards = counted.sortWithinPartitions(*[F.col(c).desc_nulls_last() for c in ["conversation", "turn", "digest", "copy"]])
    coded = backwards.select("conversation", "turn", "digest", F.concat(fault.cast("string"), F.rpad("initial", 1, " ")).alias("code"))
    kinds = {f.name: f.dataType.simpleString() for f in coded.schema}
    names = ["conversation", "turn", "digest", "rows_left", "codes", "costs"]
    schema = (f"conversation {kinds['conversation']}, turn {kinds['turn']}, digest binary, rows_left long, codes array<string>, costs array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, count, codes, end, costs = None, None, 0, [], None, None
        for batch in batches:
            out = []
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if first is None or row[0] != current or len(codes) == BLOCK:
                    if first is not None:
                        out.append((*first, count, codes[::-1], end))
                    if first is None or row[0] != current:
                        costs, count = _with_inserts(_DONE), 0
                    current, codes, end = row[0], [], costs
                first = row[:3]
                codes.append(row[3])
                count += 1
                costs = _before(row[3], costs)
            if out:
                yield _batch(out, names, types)
        if first is not None:
            yield _batch([(*first, count, codes[::-1], end)], names, types)

    types = {"conversation": _arrow(kinds["conversation"]), "turn": _arrow(kinds["turn"]), "digest": pa.binary(), "rows_left": pa.int64(),
             "codes": pa.list_(pa.string()), "costs": pa.list_(pa.int64())}
    return coded.mapInArrow(run, schema)


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def _batch(rows: list[tuple], names: list[str], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, types[name]) for name, column in zip(names, zip(*rows, strict=True), strict=True)], names=names)


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Every row of every conversation with its edit, and the turns that were added.

    ``rows`` has a conversation, a turn (whole numbers or text), a role and a text; other columns are left out.
    Rows are taken by turn, NULL first, equal turns in a fixed order. A NULL role or text counts as empty.

    Returns conversation, turn (NULL for new turns), edit, role (as repaired), old_role, text and fault. Edits are
    Keep, Rerole (to user or assistant), Delete and Insert, by their first letters; the result of the
    rows not deleted is sound, at the least cost, and of equally cheap lists of edits the first in order of letters. Faults are
    blank (no text), duplicate (role and text seen before) and truncated (no closing mark), the first of them per row.
    The rows of a conversation follow each other in order, in one task.
    """
    coded = _coded(rows, conversation, turn)
    blocks = _checkpoints(coded)
    both = coded.withColumn("rows_left", F.lit(None).cast("long")).unionByName(blocks, allowMissingColumns=True)
    forward = both.repartition("conversation").sortWithinPartitions(
        "conversation", F.col("turn").asc_nulls_first(), "digest", F.col("rows_left").desc_nulls_last())
    kinds = {f.name: f.dataType.simpleString() for f in coded.schema}
    names = [conversation, turn, "edit", "role", "old_role", "text", "fault"]
    types = dict.fromkeys(names, pa.string()) | {conversation: _arrow(kinds["conversation"]), turn: _arrow(kinds["turn"])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, started, edits = None, 0, False, deque()

        def added() -> Iterator[tuple]:
            """New turns before the next row."""
            while edits and edits[0][0] == "I":
                yield current, None, "I", edits.popleft()[1], None, "", None

        def ending() -> Iterator[tuple]:
            nonlocal state
            while started and state in (1, 2):
                yield current, None, "I", _ROLE[state], None, "", None
                state = _NEXT[state]

        for batch in batches:
            out, columns = [], {name: batch.column(name).to_pylist() for name in batch.schema.names}
            for k, key in enumerate(columns["conversation"]):
                if not started or key != current:
                    out += ending()
                    current, state, started = key, 0, True
                if columns["rows_left"][k] is not None:
                    codes = columns["codes"][k]
                    found, state = _edits(codes, tuple(columns["costs"][k]), state)
                    faults = iter(codes)
                    edits += [(edit, role, None if edit == "I" else _FAULTS[int(next(faults)[0])]) for edit, role in found]
                    continue
                out += added()
                edit, role, fault = edits.popleft()
                old = columns["role"][k]
                out.append((key, columns["turn"][k], edit, role or old, old, columns["text"][k], fault))
            if out:
                yield _batch(out, names, types)
        last = list(ending())
        if last:
            yield _batch(last, names, types)

    return forward.mapInArrow(run, f"`{conversation}` {kinds['conversation']}, `{turn}` {kinds['turn']}, edit string, role string, "
                                   "old_role string, text string, fault string")


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``repair_conversations``, read as they come.

    gaps: missing numbers between its first and last turn. blank, duplicate, truncated: rows with that fault.
    illegal: neighbouring rows whose roles can't follow each other. cost and audit: of the edits, and their letters.
    repaired_sha256: of the repaired turns as ``role:text`` lines.
    """
    conversation, turn = repaired.columns[:2]
    kind = repaired.schema[0].dataType.simpleString()
    faults = ["blank", "duplicate", "truncated"]
    names = [conversation, "gaps", *faults, "illegal", "cost", "audit", "repaired_sha256"]
    types = {name: pa.int64() for name in names} | {conversation: _arrow(kind), "audit": pa.string(), "repaired_sha256": pa.string()}
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    class Report:
        def __init__(self, key) -> None:
            self.key, self.low, self.high, self.turns = key, None, None, 0
            self.counts, self.illegal, self.cost, self.audit = dict.fromkeys(faults, 0), 0, 0, []
            self.before, self.kept, self.digest = None, 0, sha256()

        def add(self, number, edit, role, old, text, fault) -> None:
            self.audit.append(edit)
            self.cost += price[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                if fault:
                    self.counts[fault] += 1
                if number is not None and number != self.high:
                    self.low, self.high, self.turns = number if self.low is None else self.low, number, self.turns + 1
                self.illegal += self.before is not None and self.before + old[:1] not in ("su", "ua", "au")
                self.before = old[:1]
            if edit != "D":
                self.digest.update((("\n" if self.kept else "") + f"{role}:{text}").encode())
                self.kept += 1

        def row(self) -> tuple:
            gaps = self.high - self.low + 1 - self.turns if self.turns else 0
            return (self.key, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            out = []
            for key, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if report is None or key != report.key:
                    if report is not None:
                        out.append(report.row())
                    report = Report(key)
                report.add(*row)
            if out:
                yield _batch(out, names, types)
        if report is not None:
            yield _batch([report.row()], names, types)

    return repaired.mapInArrow(run, f"`{conversation}` {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                    "cost long, audit string, repaired_sha256 string")
