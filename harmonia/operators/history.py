"""Snapshot history: latest-wins upserts, snapshot-to-snapshot diffs and version conflicts.

Keys here are (part, plant) pairs; a key holds at most a few rows per
snapshot, so per-key windows and set aggregates stay small. The only
whole-table shuffles are on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.files import snapshot_tag
from harmonia.sinks.sizing import broadcast_if_small


def with_snapshot_tag(df: DataFrame, file_column: str = "source_file",
                      name: str = "snapshot_tag") -> DataFrame:
    """Add the eight-digit snapshot tag read from the file name."""
    return df.withColumn(name, snapshot_tag(file_column))


def together_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Shuffle rows by their key before anything sorts them.

    A window that keeps the first rows would otherwise sort all that a task has read before it is shuffled. Wide
    rows take many times the room in memory that they take in a columnar file, so that sort spills.
    """
    return df.repartition(*[F.col(k) for k in key])


def latest_per_key(df: DataFrame, key: list[str], order: list[Column],
                   rank_name: str = "__rank") -> DataFrame:
    """Keep, per key, the first row under ``order`` (a list of sort expressions).

    NULL keys are grouped like values. The window sorts only within a key, and
    the shuffle is hashed on the key.
    """
    w = Window.partitionBy(*[F.col(k) for k in key]).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) == 1) \
        .drop(rank_name)


def current_rows(rows: DataFrame, key: list[str], columns: list[str],
                 tag: str = "snapshot_tag", modified: str = "file_modified") -> DataFrame:
    """Per key, the row of the latest tag, then latest file time, then the smallest row.

    Equivalent to merging the tags in ascending order into a table where a
    present key is inserted or replaced and an absent key stays. Adds
    ``first_tag`` and ``last_tag``, the smallest and largest tags holding the key.
    """
    order = [F.col(tag).desc(), F.col(modified).desc()] + [F.col(c).asc_nulls_first()
                                                          for c in columns]
    w_all = Window.partitionBy(*[F.col(k) for k in key])
    spans = together_by_key(rows, key).withColumn("first_tag", F.min(tag).over(w_all)) \
        .withColumn("last_tag", F.max(tag).over(w_all))
    return latest_per_key(spans, key, order)


def merge_current(current: DataFrame, incoming: DataFrame, key: list[str], columns: list[str],
                  tag: str = "snapshot_tag", modified: str = "file_modified") -> DataFrame:
    """Merge one or more snapshots' rows into a current table, latest tag winning per key.

    ``current`` holds ``columns``, ``first_tag``, ``last_tag`` and ``modified`` of
    its winning row; ``incoming`` holds ``columns``, ``tag`` and ``modified``.
    Keys absent from ``incoming`` stay. Merging the same snapshot twice gives
    the same table, since its rows compete with identical ones.
    """
    cur = current.select(*columns, F.col("last_tag").alias(tag), modified,
                         F.col("first_tag").alias("__first"))
    inc = incoming.select(*columns, tag, modified, F.col(tag).alias("__first"))
    both = cur.unionByName(inc)
    w_all = Window.partitionBy(*[F.col(k) for k in key])
    spans = both.withColumn("first_tag", F.min("__first").over(w_all)) \
        .withColumn("last_tag", F.max(tag).over(w_all))
    order = [F.col(tag).desc(), F.col(modified).desc()] + [F.col(c).asc_nulls_first()
                                                          for c in columns]
    return latest_per_key(spans, key, order).select(*columns, "first_tag", "last_tag", modified)


def _value_set(c: str) -> Column:
    """The sorted set of a column's values in a group, NULL counted as a value."""
    return F.array_sort(F.collect_set(F.struct(F.col(c).alias("v"))))


def snapshot_diff(rows: DataFrame, key: list[str], columns: list[str],
                  tag: str = "snapshot_tag") -> DataFrame:
    """Keys added, removed or changed between each snapshot tag and the one before it.

    A key's content in a tag is its set of distinct rows over ``columns``.
    Rows are shuffled once, hashed on the key; in each task the rows of a key
    and tag are gathered into one sorted array, and ``lag``/``lead`` over the
    key's tags find what it held in the neighbouring snapshots, so no join of
    the history with itself is needed. ``changed_columns`` names the columns
    whose value sets differ (empty for added and removed keys). Tags order as text.
    """
    row = F.struct(*[F.col(c) for c in columns])
    per_key = (rows.repartition(*[F.col(k) for k in key])
               .groupBy(*key, tag)
               .agg(F.array_sort(F.array_distinct(F.collect_list(row))).alias("rows")))
    by_key = Window.partitionBy(*[F.col(k) for k in key]).orderBy(tag)
    walked = (per_key.withColumn("lag_tag", F.lag(tag).over(by_key))
              .withColumn("lag_rows", F.lag("rows").over(by_key))
              .withColumn("lead_tag", F.lead(tag).over(by_key)))

    # One row per snapshot tag (as many as there are snapshots), broadcast after a bounded count.
    tags = rows.select(tag).distinct()
    order = Window.orderBy(tag)
    tag_pairs = tags.select(F.col(tag).alias("__t"), F.lag(tag).over(order).alias("__p"),
                            F.lead(tag).over(order).alias("__n"))
    linked = walked.join(broadcast_if_small(tag_pairs, 1_000_000), walked[tag] == tag_pairs["__t"])

    def values(side: str, c: str) -> Column:
        return F.array_sort(F.array_distinct(F.transform(
            F.col(side), lambda r: F.struct(r[c].alias("v")))))

    held_before = F.col("lag_tag").isNotNull() & (F.col("lag_tag") == F.col("__p"))
    differs = F.col("rows") != F.col("lag_rows")
    changed_cols = F.filter(
        F.array(*[F.when(values("rows", c) != values("lag_rows", c), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull())
    none = F.array().cast("array<string>")
    here = F.when(F.col("__p").isNotNull(), F.struct(
        F.col(tag).alias("snapshot_tag"), F.col("__p").alias("previous_tag"),
        F.when(~held_before, F.lit("added")).when(differs, F.lit("changed")).alias("change_type"),
        F.when(held_before & differs, changed_cols).otherwise(none).alias("changed_columns")))
    gone = F.when(F.col("__n").isNotNull()
                  & (F.col("lead_tag").isNull() | (F.col("lead_tag") != F.col("__n"))), F.struct(
        F.col("__n").alias("snapshot_tag"), F.col(tag).alias("previous_tag"),
        F.lit("removed").alias("change_type"), none.alias("changed_columns")))
    events = linked.select(*key, F.explode(F.array(here, gone)).alias("e"))
    return (events.where(F.col("e").isNotNull() & F.col("e.change_type").isNotNull())
            .select("e.snapshot_tag", "e.previous_tag", *key, "e.change_type", "e.changed_columns"))


def version_conflicts(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Keys with more than one distinct row, naming the other columns that differ.

    ``versions`` counts distinct rows over ``columns`` (NULL equal to NULL);
    a column differs when it holds more than one distinct value in the key's
    rows, NULL counting as a value. One shuffle on the key: each task keeps a
    partial set of distinct rows per key, and the sets are merged.
    """
    others = [c for c in columns if c not in key]
    grouped = df.groupBy(*key).agg(
        F.collect_set(F.struct(*[F.col(c) for c in others])).alias("__rows"))

    def distinct_values(c: str) -> Column:
        return F.size(F.array_distinct(F.transform("__rows", lambda r: F.struct(r[c].alias("v")))))

    differing = F.filter(F.array(*[F.when(distinct_values(c) > 1, F.lit(c)) for c in others]),
                         lambda x: x.isNotNull())
    return grouped.where(F.size("__rows") > 1).select(
        *key, F.size("__rows").cast("bigint").alias("versions"),
        differing.alias("differing_columns"))
