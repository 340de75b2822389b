"""Distributed graph walks over key tables: successor chains and connected groups.

Both algorithms are rounds of joins and aggregations over edge tables. Each
round's result is checkpointed to the shared folder so lineage stays short and
a lost executor costs one round, and the only values reaching the Spark driver are
per-round counts used to detect convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.session import materialize


def resolve_successors(successors: DataFrame, nodes: DataFrame) -> DataFrame:
    """Follow every node's successor chain to its end by pointer jumping.

    ``successors``: (node, succ) with one row per node that has a successor.
    ``nodes``: (node) every known node. Returns (node, final, hops, status) for
    each node with a successor: 'resolved' when the chain reaches a known node
    without successor (final = that node), 'dangling' when it reaches a value
    that is not a known node (final = that value), 'loop' when the chain
    revisits a node (final and hops NULL). After round k every pointer is 2^k
    steps ahead, so chains of length L finish in about log2(L) rounds; a round
    that finishes no node proves the rest lead into cycles.
    """
    step = successors.select(F.col("node"), F.col("succ").alias("ptr"), F.lit(1).alias("hops"))
    state = materialize(step)
    pending = state.join(successors.select(F.col("node").alias("ptr")), "ptr", "left_semi").count()
    while pending:
        ahead = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("ptr2"),
                             F.col("hops").alias("hops2"))
        jumped = state.join(ahead, "ptr", "left").select(
            "node",
            F.coalesce(F.col("ptr2"), F.col("ptr")).alias("ptr"),
            (F.col("hops") + F.coalesce(F.col("hops2"), F.lit(0))).alias("hops"))
        state = materialize(jumped)
        now = state.join(successors.select(F.col("node").alias("ptr")), "ptr",
                         "left_semi").count()
        if now == pending:
            break
        pending = now
    has_succ = successors.select(F.col("node").alias("ptr"), F.lit(True).alias("__open"))
    known = nodes.select(F.col("node").alias("ptr"), F.lit(True).alias("__known")).distinct()
    ends = state.join(has_succ, "ptr", "left").join(known, "ptr", "left")
    open_ = F.col("__open").isNotNull()
    return ends.select(
        "node",
        F.when(open_, F.lit(None).cast("string")).otherwise(F.col("ptr")).alias("final"),
        F.when(open_, F.lit(None).cast("int")).otherwise(F.col("hops").cast("int")).alias("hops"),
        F.when(open_, F.lit("loop"))
        .when(F.col("__known").isNotNull(), F.lit("resolved"))
        .otherwise(F.lit("dangling")).alias("status"))


def connected_labels(memberships: DataFrame) -> DataFrame:
    """Connected groups of members linked through shared link keys.

    ``memberships``: (member, link) pairs; ``link`` may be NULL for a member
    with no link. Two members are connected when they share a link, taken
    transitively. Returns (member, label) where label is the smallest member
    of the group. Each round moves the smallest label across links and then
    jumps every label to its own label (label of the label), which shortens
    long paths; rounds stop when no label changes.
    """
    members = memberships.select("member").distinct()
    edges = materialize(memberships.where(F.col("link").isNotNull())
                        .select("member", "link").distinct())
    labels = materialize(members.select("member", F.col("member").alias("label")))
    while True:
        link_min = edges.join(labels, "member").groupBy("link").agg(F.min("label").alias("lm"))
        via_links = edges.join(link_min, "link").groupBy("member").agg(F.min("lm").alias("nl"))
        moved = labels.join(via_links, "member", "left").select(
            "member", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label")))
            .alias("label"))
        parent = moved.select(F.col("member").alias("label"), F.col("label").alias("pl"))
        jumped = moved.join(parent, "label", "left").select(
            "member", F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label")))
            .alias("label"))
        new_labels = materialize(jumped)
        changed = (new_labels.alias("n").join(labels.alias("o"), "member")
                   .where(F.col("n.label") != F.col("o.label")).count())
        labels = new_labels
        if changed == 0:
            break
    return labels
