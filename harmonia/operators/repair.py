"""Restoring text whose characters were replaced by question marks.

A damaged value is repaired from sound values of the same part, plant and column. Every sound
value is masked once for each distinct pattern of question marks of its group and length, and the
masked text is looked up by equality, so values are never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.schema import MATERIAL_COLUMNS
from harmonia.session import materialize

_MARK = "?"
_KEY = ["O8_PART_NO", "PLANT_CODE"]
_CELL_KEY = ["O8_PART_NO", "plant", "column_name"]


def _cells(columns: list[str], keep) -> Column:
    """The row's (column_name, value) pairs whose value passes ``keep``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return F.filter(cells, lambda x: keep(x))


def _damaged(cell: Column) -> Column:
    return cell["value"].contains(_MARK)


def _known_lengths(value: Column) -> Column:
    """The lengths of the known stretches between question marks, which identify the pattern."""
    return F.transform(F.split(value, r"\?", -1), lambda part: F.length(part))


def _masked(value: Column, lengths: Column) -> Column:
    """``value`` with a question mark wherever the pattern has one."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))

    def step(done: Column, length: Column) -> Column:
        return F.struct((done["at"] + length + 1).alias("at"), F.concat(
            done["text"], F.substring(value, done["at"], length),
            F.when(done["at"] + length <= F.length(value), _MARK).otherwise("")).alias("text"))

    return F.aggregate(lengths, start, step)["text"]


def damaged_text_repairs(materials: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct damaged value of a part and plant, with what it can be restored to.

    Its candidates are the distinct values without a question mark that the same column holds in
    any row of the same part and plant (NULL plants are one plant), with the same number of
    characters and equal in every known one. ``restored_value`` is the only candidate, or NULL when there
    is none or more than one. Rows without a part number take no part.
    """
    columns = columns or MATERIAL_COLUMNS
    # A struct compares NULL plants as equal in joins as well as in groups.
    rows = materials.where("O8_PART_NO IS NOT NULL").withColumn("plant", F.struct("PLANT_CODE"))
    # Stored, as all steps below start from it and would each search the material rows for it again.
    damaged = materialize(rows.select("O8_PART_NO", "plant", F.explode(_cells(columns, _damaged)).alias("c"))
                          .groupBy("O8_PART_NO", "plant", "c.column_name", F.col("c.value").alias("damaged_value"))
                          .agg(F.count(F.lit(1)).alias("cells"))
                          .withColumn("length", F.length("damaged_value"))
                          .withColumn("pattern", _known_lengths(F.col("damaged_value"))))
    patterns = damaged.select(*_CELL_KEY, "length", "pattern").distinct()
    # At most one entry per column, so the list that a part's rows are joined to stays short.
    wanted = damaged.groupBy("O8_PART_NO", "plant").agg(F.collect_set("column_name").alias("wanted"))
    sound = (rows.join(wanted, ["O8_PART_NO", "plant"])
             .select("O8_PART_NO", "plant", F.explode(_cells(columns, lambda x: x["value"].isNotNull() & ~_damaged(x)
                                                             & F.array_contains("wanted", x["column_name"]))).alias("c"))
             .select("O8_PART_NO", "plant", "c.column_name", "c.value").distinct()
             .withColumn("length", F.length("value")))
    masked = (sound.join(patterns, [*_CELL_KEY, "length"])
              .withColumn("damaged_value", _masked(F.col("value"), F.col("pattern")))
              .groupBy(*_CELL_KEY, "damaged_value")
              .agg(F.count(F.lit(1)).alias("candidates"), F.min("value").alias("value")))
    found = damaged.join(masked, [*_CELL_KEY, "damaged_value"], "left")
    return found.select("O8_PART_NO", "plant.PLANT_CODE", "column_name", "damaged_value", "cells",
                        F.coalesce("candidates", F.lit(0)).alias("candidates"),
                        F.when(F.col("candidates") == 1, F.col("value")).alias("restored_value"))


def restore_cells(materials: DataFrame, repairs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """All material rows, with each cell that has a repair replaced and everything else unchanged.

    Rows without damage are passed on as they are. Equal damaged rows are repaired once and repeated
    afterwards; a row gathers at most one repair for each of its columns.
    """
    columns = columns or MATERIAL_COLUMNS
    names = materials.columns
    hurt = F.size(_cells(columns, _damaged)) > 0
    row = F.struct(*names)
    broken = materials.where(hurt).groupBy(row.alias("row")).agg(F.count(F.lit(1)).alias("times"))
    cells = broken.select("row", "times", F.explode(F.filter(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"row.{c}").alias("value")) for c in columns]),
        _damaged)).alias("c")).select(
            "row", "times", F.struct(*[F.col(f"row.{k}") for k in _KEY], "c.column_name",
                                     F.col("c.value").alias("damaged_value")).alias("cell"))
    known = repairs.where("restored_value IS NOT NULL").select(
        F.struct(*_KEY, "column_name", "damaged_value").alias("cell"), "restored_value")
    fixes = F.map_from_entries(F.collect_list(F.when(F.col("restored_value").isNotNull(), F.struct(
        F.col("cell.column_name"), "restored_value"))))
    fixed = cells.join(known, "cell", "left").groupBy("row", "times").agg(fixes.alias("fixes"))
    whole = fixed.select(
        *[(F.coalesce(F.element_at("fixes", F.lit(c)), F.col(f"row.{c}")) if c in columns else F.col(f"row.{c}"))
          .alias(c) for c in names],
        F.explode(F.sequence(F.lit(1), F.col("times"))).alias("__time")).drop("__time")
    return materials.where(~hurt).unionByName(whole)
