"""Connected components of link tables too large for one machine: union-find by random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm.staging import discard, stored


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); ``component`` is one of its nodes.

    In each round every node is merged into the neighbour, or itself, that comes first in an order
    drawn anew, which removes a constant share of the nodes on average: long chains take
    few rounds, and a node with very many links is only ever aggregated. Each round's table is
    written to the shared folder; nothing but "any links left" reaches the Spark driver.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    left = stored(links.select("a", "b").unionByName(turned).where("a != b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        place = lambda node, k=len(rounds): F.xxhash64(F.lit(k), F.col(node))
        first = F.min_by("b", place("b"))
        parents = left.groupBy("a").agg(first.alias("b")).select(
            F.col("a").alias("node"), F.when(place("a") < place("b"), F.col("a")).otherwise(F.col("b")).alias("parent"))
        rounds.append(stored(parents, "parents"))
        of_a = rounds[-1].select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        of_b = rounds[-1].select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        before, left = left, stored(left.join(of_a, "a").join(of_b, "b").where("pa != pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "links")
        discard(before)
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds[-1].select("node", F.col("parent").alias("component"))
    for parents in reversed(rounds[:-1]):
        above = labels.select(F.col("node").alias("parent"), "component")
        labels = parents.join(above, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    whole = stored(labels, "components")
    discard(*rounds)
    return whole
