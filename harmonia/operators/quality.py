"""Completeness rules, special-character flags and column profiles.

Every profile is a single global aggregate: one pass over the input with a
``count_if`` (or sketch) per column, partially aggregated on each task, then
turned into one row per column by exploding an array of structs. Nothing
runs per column as its own job, and nothing calls into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from harmonia.functions.text import contains_question_mark, has_special_char, is_blank


def all_present(columns: list[str]) -> Column:
    """True when every named column is non-NULL (empty or blank text counts as present)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def completeness_flag(df: DataFrame, required: list[str], flag: str = "isValid") -> DataFrame:
    """Add an int flag: 1 when all required columns are non-NULL, else 0."""
    return df.withColumn(flag, F.when(all_present(required), F.lit(1)).otherwise(F.lit(0)))


def completeness_filter(df: DataFrame, flag: str = "isValid") -> DataFrame:
    """Keep rows whose completeness flag is 1; the flag stays in the output."""
    return df.where(F.col(flag) == 1)


def missing_columns(required: list[str]) -> Column:
    """The names of the NULL required columns, in the order given."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def reject_incomplete(df: DataFrame, required: list[str],
                      name: str = "missing_columns") -> DataFrame:
    """Rows failing the completeness rule, with the missing required columns named."""
    return df.where(~all_present(required)).withColumn(name, missing_columns(required))


def any_special_char(columns: list[str]) -> Column:
    """True when some listed column holds a special character."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | has_special_char(c)
    return cond


def special_char_flag(df: DataFrame, columns: list[str],
                      flag: str = "has_non_english") -> DataFrame:
    """Add a boolean flag: some listed column holds a special character."""
    return df.withColumn(flag, any_special_char(columns))


def special_char_columns(columns: list[str]) -> Column:
    """The names of the listed columns that hold a special character, in the order given."""
    names = [F.when(has_special_char(c), F.lit(c)) for c in columns]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def pattern_filter(df: DataFrame, columns: list[str], pattern: str) -> DataFrame:
    """Keep rows where some listed column matches the regular expression; NULL never matches."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).rlike(pattern), F.lit(False))
    return df.where(cond)


def flag_rate(df: DataFrame, flag: Column) -> DataFrame:
    """One row: total_rows, flagged_rows and their unrounded percentage (NULL when empty)."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(flag).alias("flagged_rows"))
    return agg.select(
        "total_rows", "flagged_rows",
        (F.try_divide(F.col("flagged_rows").cast("double"), F.col("total_rows")) * 100)
        .alias("pct"))


def _text_columns(df: DataFrame, columns: list[str] | None) -> list[str]:
    if columns is not None:
        return columns
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def row_count(df: DataFrame) -> DataFrame:
    """One row: total_rows."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def pattern_profile(df: DataFrame, pattern: str, columns: list[str] | None = None,
                    regex: bool = True) -> DataFrame:
    """Per column with a match: column_name, matched_rows, total_rows, pct.

    A cell matches when the regular expression ``pattern`` finds a match in it
    (or, with ``regex=False``, when it contains ``pattern``); NULL cells count
    in the total only. One aggregate pass computes every column.
    """
    cols = _text_columns(df, columns)

    def matches(c: str) -> Column:
        hit = F.col(c).rlike(pattern) if regex else F.col(c).contains(pattern)
        return F.coalesce(hit, F.lit(False))

    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(matches(c)).alias(f"m{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    exploded = one.select("total_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("matched_rows"))
        for i, c in enumerate(cols)])).alias("p"))
    return (exploded.where(F.col("p.matched_rows") > 0)
            .select("p.column_name", "p.matched_rows", "total_rows",
                    (F.try_divide(F.col("p.matched_rows").cast("double"), F.col("total_rows"))
                     * 100).alias("pct")))


def pattern_columns(df: DataFrame, pattern: str, columns: list[str] | None = None,
                    regex: bool = True) -> DataFrame:
    """The columns having at least one cell that matches ``pattern``."""
    return pattern_profile(df, pattern, columns, regex).select("column_name")


def question_mark_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column with a cell containing '?': column_name, matched_rows, total_rows, pct."""
    return pattern_profile(df, "?", columns, regex=False)


def question_mark_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The columns having at least one cell that contains '?'."""
    return question_mark_profile(df, columns).select("column_name")


def post_clean_check(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column with a match before cleaning: matched_before and matched_after.

    Both counts come from one aggregate over the raw rows: the cleaned value of
    a cell is the cell or NULL, computed inline, so the input is read once.
    """
    cols = _text_columns(raw, columns)
    aggs = []
    for i, c in enumerate(cols):
        cleaned = F.when(F.col(c).contains("?"), F.lit(None).cast("string")).otherwise(F.col(c))
        aggs.append(F.count_if(contains_question_mark(c)).alias(f"b{i}"))
        aggs.append(F.count_if(contains_question_mark(cleaned)).alias(f"a{i}"))
    one = raw.agg(*aggs)
    exploded = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").alias("matched_before"),
                 F.col(f"a{i}").alias("matched_after"))
        for i, c in enumerate(cols)])).alias("p"))
    return exploded.where(F.col("p.matched_before") > 0).select("p.*")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: total_rows, null_rows, blank_rows (text only) and the NULL share."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(is_blank(f.name)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    one = df.agg(*aggs)
    exploded = one.select("total_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_rows"),
                 F.col(f"b{i}").alias("blank_rows"))
        for i, f in enumerate(fields)])).alias("p"))
    return exploded.select(
        F.lit(table_name).alias("table_name"), "p.column_name", "total_rows", "p.null_rows",
        "p.blank_rows",
        (F.try_divide(F.col("p.null_rows").cast("double"), F.col("total_rows")) * 100)
        .alias("null_pct"))


def approx_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact NULL count and a HyperLogLog estimate of distinct non-NULL values.

    Values compare as exact text. Each column gets a DataSketches HLL sketch in
    one aggregate pass; sketches have a fixed size set by ``rsd`` (relative
    standard error) and merge across tasks, so memory per task does not grow
    with the data. The column profile is exploded from that single row.
    """
    lg_k = max(4, min(21, math.ceil(math.log2((1.04 / rsd) ** 2))))
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(f.name).cast("string"), lg_k))
                    .alias(f"d{i}"))
    one = df.agg(*aggs)
    exploded = one.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("exact_nulls"),
                 F.col(f"d{i}").cast("bigint").alias("approx_distinct"))
        for i, f in enumerate(fields)])).alias("p"))
    return exploded.select("p.*")
