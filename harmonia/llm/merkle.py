"""A hash tree over a whole table, with the proof that each row belongs to it.

Rows are leaves, in order within their groups. While a group has several nodes, every two neighbours
become the hash of both (a last one alone, of itself), until one is left: the group's root. The roots
of all groups are hashed the same way into the table's root.

Leaves are appended block by block, each block in one task. A witness is the list of siblings needed
to get from a leaf to the root. Appending a leaf opens a subtree with a partial witness; when its
sibling subtree is complete, both are closed and the witnesses of all their leaves are extended. The
roots of the blocks are then appended in the same way, and so on until each group has a single root, so
no task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm.staging import stored

# Leaves appended in one task; a power of two, so that blocks are whole subtrees.
BLOCK = 1024

# One step of a proof: the sibling on the left or on the right; neither where a node was hashed alone.
STEP = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])
_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def field_digest(columns: list[str | Column]) -> Column:
    """The SHA-256 of a row's values: each as its length in bytes, a colon and the value, or ``-`` if NULL."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


class _Block:
    """Leaves appended one by one, with the open subtrees and the witnesses so far."""

    def __init__(self, size: int) -> None:
        self.count, self.top = 0, size.bit_length() - 1
        self.open: list[tuple[int, int, bytes]] = []        # height, first leaf, digest
        self.sibling = np.zeros((self.top, size), "S64")
        self.on_left = np.zeros((self.top, size), bool)

    def _join(self) -> None:
        """Close the last two subtrees, each the sibling of the other."""
        height, middle, right = self.open.pop()
        _, first, left = self.open.pop()
        self.sibling[height, first:middle], self.sibling[height, middle:self.count] = right, left
        self.on_left[height, middle:self.count] = True
        self.open.append((height + 1, first, sha256(left + right).hexdigest().encode()))

    def _join_equals(self) -> None:
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()

    def append(self, digest: bytes) -> None:
        self.open.append((0, self.count, digest))
        self.count += 1
        self._join_equals()

    def finish(self, whole_group: bool) -> tuple[str, int]:
        """Complete the last subtrees: the block's root and its height.

        A block that is not its group's only one grows to full height, like its neighbours.
        """
        while len(self.open) > 1 or (not whole_group and self.open[-1][0] < self.top):
            height, first, digest = self.open.pop()
            self.open.append((height + 1, first, sha256(digest).hexdigest().encode()))
            self._join_equals()
        height, _, digest = self.open[0]
        return digest.decode(), height

    def proofs(self, height: int) -> pa.Array:
        """The witness of every leaf, from the bottom up."""
        siblings = self.sibling[:height, :self.count].T.ravel().astype("U64")
        left = self.on_left[:height, :self.count].T.ravel()
        none = siblings == ""
        steps = pa.StructArray.from_arrays([pa.array(siblings, pa.string(), mask=none | ~left), pa.array(siblings, pa.string(), mask=none | left)],
                                           fields=list(_PROOF.value_type))
        return pa.ListArray.from_arrays(pa.array(np.arange(self.count + 1) * height, pa.int32()), steps).cast(_PROOF)


def _append_blocks(nodes: DataFrame) -> DataFrame:
    """Append the nodes (tree, size, place, digest) of every block; adds its root and each node's proof up to there."""
    whole = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    dealt = whole.repartition("tree", "block").sortWithinPartitions("tree", "place")
    schema = T.StructType([*dealt.schema.fields, T.StructField("block_root", T.StringType()), T.StructField("proof", T.ArrayType(STEP))])

    def closed(rows: list[pa.RecordBatch], block: _Block) -> pa.RecordBatch:
        root, height = block.finish(rows[0].column("size")[0].as_py() <= BLOCK)
        table = pa.Table.from_batches(rows).combine_chunks()
        table = table.append_column("block_root", pa.array([root] * block.count)).append_column("proof", block.proofs(height))
        return table.to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, block, current = [], _Block(BLOCK), None
        for batch in batches:
            keys = list(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist(), strict=True))
            digests, start = batch.column("digest").to_pylist(), 0
            for k, (key, digest) in enumerate(zip(keys, digests, strict=True)):
                if key != current:
                    if k > start:
                        rows.append(batch.slice(start, k - start))
                    if rows:
                        yield closed(rows, block)
                    rows, block, current, start = [], _Block(BLOCK), key, k
                block.append(digest.encode())
            if batch.num_rows > start:
                rows.append(batch.slice(start))
        if rows:
            yield closed(rows, block)

    return dealt.mapInArrow(run, schema)


def _roots(nodes: DataFrame) -> DataFrame:
    """Append all nodes (tree, size, place, digest); adds the root of their tree and their whole proof."""
    done = stored(_append_blocks(nodes), "merkle-blocks")
    blocks = done.groupBy("tree", "block").agg(F.first("block_root").alias("digest"), F.first("size").alias("leaves"))
    unfinished = blocks.where(F.col("leaves") > BLOCK).select(
        "tree", F.expr(f"(leaves + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("block").alias("place"), "digest")
    if unfinished.isEmpty():
        return done.select(*nodes.columns, F.col("block_root").alias("root"), "proof")
    above = _roots(unfinished).select("tree", F.col("place").alias("block"), "root", F.col("proof").alias("above"))
    return done.join(above, ["tree", "block"], "left").select(
        *nodes.columns, F.coalesce("root", "block_root").alias("root"),
        F.concat("proof", F.coalesce("above", F.array().cast(T.ArrayType(STEP)))).alias("proof"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves (tree, order, digest) of every tree in order.

    Rows are sorted across tasks; a leaf's place is its place in its task and the number of the tree's
    leaves in earlier tasks, of which there is one count for each tree and task.
    """
    order = ["tree", "order", "digest"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    counts = rows.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("count"), F.min("row").alias("first"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "task", (F.coalesce(F.sum("count").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("count").over(Window.partitionBy("tree")).alias("size"))
    return rows.join(starts, ["tree", "task"]).select(*leaves.columns, "size", (F.col("row") + F.col("shift")).alias("place"))


def table_proofs(rows: DataFrame, group: str, order: str, digest: Column, **kept: Column) -> DataFrame:
    """Every row with its leaf, the roots of its group and of the table, and the proof of its place.

    ``digest`` is the leaf of a row. Groups are the values of ``group`` as text, NULL first; their leaves are
    ordered by ``order``, NULL first, and equal ones by digest, so repeated rows are leaves of their own.
    Returns ``order``, leaf, subroot, root, proof (from the leaf up) and the ``kept`` columns; an empty table
    gives no rows. See ``folded`` for how to check a proof.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept_columns = F.struct(F.lit(None).cast("string").alias("none"), *[value.alias(name) for name, value in kept.items()])
    within = _roots(_placed(rows.select(tree.alias("tree"), F.col(order).alias("order"), digest.alias("digest"), kept_columns.alias("kept"))))
    # One leaf for each group.
    groups = within.groupBy("tree").agg(F.first("root").alias("digest")).select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest")
    above = _roots(_placed(groups)).select(F.col("order").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("above"))
    return within.join(above, "tree").select(
        F.col("order").alias(order), F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "above").alias("proof"), *[F.col("kept")[name].alias(name) for name in kept])


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to by its proof; a changed row or a false proof leads to another."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    empty = F.lit("")
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(
        F.coalesce(step["left"], empty), node, F.coalesce(step["right"], empty)), 256))
