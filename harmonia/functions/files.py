"""Values carried in landed file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snapshot_tag(col: str | Column = "source_file") -> Column:
    """The eight-digit yyyyMMdd snapshot tag in a material file name, or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, r"(\d{8})", 1), F.lit(""))


def file_tag(col: str | Column, pattern: str, group: int = 1) -> Column:
    """A regular-expression group of a file name, NULL when it does not match."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def base_name(col: str | Column) -> Column:
    """The last path element of a path or URI."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([^/]+)$", 1)


def decoded_name(name: Column) -> Column:
    """A file's name as it is on the store, from a part of ``_metadata``.

    File sources give names as in a URL, where only a plus sign stands for itself.
    """
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
