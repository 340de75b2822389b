"""Holding back truncated or damaged snapshots before they are curated."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions.text import contains_question_mark, is_blank
from harmonia.schema import MATERIAL_COLUMNS
from harmonia.session import materialize
from harmonia.sinks.tables import safe_overwrite

_KEY = ["O8_PART_NO", "PLANT_CODE"]


def check_snapshots(tagged: DataFrame, most_missing: float = 0.05, most_worse: float = 0.05) -> DataFrame:
    """Compare every snapshot with the last good one before it; one row per snapshot tag.

    A snapshot is held if more than ``most_missing`` of the good one's parts and plants are missing, or if in any
    column the share of NULL, blank or damaged cells is more than ``most_worse`` higher. The first snapshot is good.
    Counts per snapshot are made in one pass; then each snapshot's keys are compared with those of one
    other. Only counts reach the Spark driver. Rows without a part number are left out.
    """
    spark = tagged.sparkSession
    rows = tagged.where("O8_PART_NO IS NOT NULL")
    bad = [F.count_if(F.col(c).isNull() | is_blank(c) | contains_question_mark(c)).alias(c) for c in MATERIAL_COLUMNS]
    counted = {r["snapshot_tag"]: r.asDict() for r in rows.groupBy("snapshot_tag").agg(F.count(F.lit(1)).alias("__rows"), *bad).collect()}
    # Structs compare NULL plants as equal.
    keys = materialize(rows.select("snapshot_tag", F.struct(*_KEY).alias("key")).distinct())
    of = lambda tag: keys.where(F.col("snapshot_tag") == tag)
    sizes = {r[0]: r[1] for r in keys.groupBy("snapshot_tag").count().collect()}
    limit, worse_by = Fraction(str(most_missing)), Fraction(str(most_worse))
    tags = sorted(r[0] for r in tagged.where("snapshot_tag IS NOT NULL").select("snapshot_tag").distinct().collect())
    out, good = [], None
    for tag in tags:
        here = counted.get(tag) or dict.fromkeys(["__rows", *MATERIAL_COLUMNS], 0)
        missing, worse = 0, []
        if good is not None:
            missing = of(good).join(of(tag), "key", "left_anti").count()
            share = lambda counts, c: Fraction(counts[c], max(counts["__rows"], 1))
            worse = [c for c in MATERIAL_COLUMNS if share(here, c) - share(counted[good], c) > worse_by]
        released = missing <= limit * sizes.get(good, 0) and not worse
        out.append((tag, good, here["__rows"], missing, worse, released))
        good = tag if released and here["__rows"] else good
    return spark.createDataFrame(out, "snapshot_tag string, compared_tag string, rows bigint, missing_keys bigint, "
                                      "worse_columns array<string>, released boolean")


def store_released(tagged: DataFrame, checked: DataFrame, path: str) -> None:
    """Write all material rows, those of released and of held snapshots apart.

    ``<path>/status=released`` can be curated; ``<path>/status=held`` is the quarantine. Rows without a
    snapshot tag are held.
    """
    released = [r[0] for r in checked.where("released").select("snapshot_tag").collect()]
    status = F.when(F.col("snapshot_tag").isin(released), "released").otherwise("held")
    safe_overwrite(tagged.withColumn("status", status), path, partition_by=["status"])
