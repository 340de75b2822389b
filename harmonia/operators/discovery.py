"""Finding columns of different tables that hold the same keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions.text import WHITESPACE_CLASS

_KINDS = ("string", "tinyint", "smallint", "int", "bigint")


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(column, value): the distinct values of all text and integer columns, as keys compare.

    White space around a value and leading zeros of a number don't count; empty values are left out. ``column``
    is a struct of table_name and column_name.
    """
    edge = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
    frames = []
    for table, frame in tables.items():
        names = [f.name for f in frame.schema.fields if f.dataType.simpleString() in _KINDS]
        # Cells are compared with a column's number, which is shorter than its names.
        cells = frame.select(F.posexplode(F.array(*[F.col(c).cast("string") for c in names])).alias("number", "value"))
        columns = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name")) for c in names])
        # Every cell passes this test. One of the trimmed value would trim all cells instead of the distinct ones.
        filled = cells.where(F.col("value").rlike(f"[^{WHITESPACE_CLASS}]")).distinct()
        frames.append(filled.select(columns[F.col("number")].alias("column"), "value"))
    trimmed = reduce(DataFrame.unionByName, frames).select("column", F.regexp_replace("value", edge, "").alias("value"))
    plain = F.when(F.col("value").rlike("^[0-9]+$"), F.regexp_replace("value", "^0+(?=[0-9])", "")).otherwise(F.col("value"))
    return trimmed.select("column", plain.alias("value")).distinct()


def joinable_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ordered pairs of columns from different tables that have values in common, and how many.

    Each value is reduced to the list of columns that hold it, and equal lists are counted before any pairs are
    made, so pairs grow with the ways in which columns overlap and not with their values.
    """
    holders = column_values(tables).groupBy("value").agg(F.array_sort(F.collect_set("column")).alias("columns"))
    lists = holders.groupBy("columns").agg(F.count(F.lit(1)).alias("values"))
    one = lists.select("columns", "values", F.explode("columns").alias("a"))
    sizes = one.groupBy("a").agg(F.sum("values").alias("column_values"))
    pairs = (one.select("a", "values", F.explode("columns").alias("b")).where("a.table_name != b.table_name")
             .groupBy("a", "b").agg(F.sum("values").alias("shared_values")))
    return pairs.join(sizes, "a").select(
        "a.table_name", "a.column_name", F.col("b.table_name").alias("other_table"), F.col("b.column_name").alias("other_column"),
        "column_values", "shared_values", (F.col("shared_values") / F.col("column_values")).alias("share"))
