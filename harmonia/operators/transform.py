"""Row-preserving transforms, set operations and the published joins.

Each function is lazy and returns a new DataFrame; rules (column maps,
patterns, keys) are arguments, so the same operator serves every object.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.text import null_if_contains, null_if_matches


def union_all(frames: Iterable[DataFrame], by_name: bool = False,
              allow_missing_columns: bool = False) -> DataFrame:
    """Concatenate frames keeping duplicates.

    Positional mode puts column i of every frame under the first frame's i-th
    name and fails when column counts differ; by-name mode aligns on names.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing_columns),
                      frames)
    width = len(frames[0].columns)
    for f in frames[1:]:
        if len(f.columns) != width:
            raise ValueError(
                f"positional union needs equal column counts, got {width} and {len(f.columns)}")
    return reduce(lambda a, b: a.union(b), frames)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) are kept once.

    One shuffle hashed on all columns, with map-side partial aggregation, so a
    repeated row costs one entry per task rather than one per occurrence.
    """
    return df.dropDuplicates()


def merge_snapshots(frames: Iterable[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """SQL UNION of snapshots: aligned by name, then each distinct row once."""
    frames = list(frames)
    if columns is not None:
        frames = [f.select(*columns) for f in frames]
    return distinct_rows(union_all(frames, by_name=True))


def null_out_matches(df: DataFrame, needle: str = "?", columns: list[str] | None = None,
                     regex: bool = False) -> DataFrame:
    """Set a whole cell to NULL when it contains ``needle`` (or matches it as a regex).

    String columns are checked (all of them unless ``columns`` is given); other
    columns pass through. Every row is kept, and one projection does all columns.
    """
    targets = set(columns) if columns is not None else None
    exprs: list[Column] = []
    for field in df.schema.fields:
        name = field.name
        is_text = field.dataType.simpleString() == "string"
        if is_text and (targets is None or name in targets):
            cleaned = null_if_matches(name, needle) if regex else null_if_contains(name, needle)
            exprs.append(cleaned.alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply business names; a source name the frame lacks is ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns in order; a missing name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*columns)


def rename_and_select(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapped source columns, in mapping order, under their business names."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def constant_enrich(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns; a name already present is replaced in place."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})
