"""A stored table of every version of a key, with the dates between which it was valid.

The table has two parts below its folder:

* ``open/as_of=<tag>``: the versions still valid after merging that snapshot;
* ``closed/closed_by=<tag>``: the versions which that snapshot ended.

Merging a snapshot reads the open versions of the snapshot before it and writes the two folders of
its own tag, so closed versions are never read or written again, and a merge that failed or is
repeated simply replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harmonia.operators.history import latest_per_key
from harmonia.operators.transform import null_out_matches, rename_and_select
from harmonia.schema import MATERIAL_BUSINESS_NAMES, MATERIAL_COLUMNS
from harmonia.sinks import fs
from harmonia.sinks.tables import safe_overwrite

MATERIAL_KEY = ["PartNumber", "PlantCode"]


def _merged_tags(spark: SparkSession, history: str) -> list[str]:
    folder = f"{history.rstrip('/')}/open"
    if not fs.exists(spark, folder):
        return []
    return sorted(fs.partition_value(d.rsplit("/", 1)[1]) for d in fs.list_dirs(spark, folder)
                  if d.rsplit("/", 1)[1].startswith("as_of="))


def merge_versions(history: str, snapshot: DataFrame, tag: str, key: list[str]) -> None:
    """Merge the snapshot of one yyyyMMdd tag into the table of versions at ``history``.

    ``snapshot`` has one row per key. A key whose columns all equal its open version (NULL equals
    NULL) keeps it; a changed or missing key closes it on the tag's date, and a new or changed one
    opens a version from that date. Tags must come in ascending order; the last one may be repeated.
    """
    spark = snapshot.sparkSession
    history = history.rstrip("/")
    tags = _merged_tags(spark, history)
    if tags and tag < tags[-1]:
        raise ValueError(f"snapshot {tag} is older than {tags[-1]}, which is already merged")
    earlier = [t for t in tags if t < tag]
    day = F.try_to_date(F.lit(tag), "yyyyMMdd")
    columns = snapshot.columns
    if earlier:
        schema = StructType(snapshot.schema.fields).add("valid_from", "date")
        before = spark.read.schema(schema).parquet(f"{history}/open/as_of={earlier[-1]}")
    else:
        before = snapshot.limit(0).withColumn("valid_from", day)
    old = before.select(F.struct(*columns).alias("old"), "valid_from")
    new = snapshot.select(F.struct(*columns).alias("new"))
    same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in key]
    merged = old.join(new, same_key, "full").withColumn("kept", F.col("old").eqNullSafe(F.col("new")))
    now_open = merged.where("new IS NOT NULL").select(
        "new.*", F.when(F.col("kept"), F.col("valid_from")).otherwise(day).alias("valid_from"))
    closed = merged.where("old IS NOT NULL AND NOT kept").select("old.*", "valid_from", day.alias("valid_to"))
    safe_overwrite(closed, f"{history}/closed/closed_by={tag}")
    safe_overwrite(now_open, f"{history}/open/as_of={tag}")


def read_versions(spark: SparkSession, history: str, columns: StructType) -> DataFrame:
    """All versions: ``columns``, valid_from and valid_to (exclusive; NULL while still valid)."""
    history = history.rstrip("/")
    last = _merged_tags(spark, history)[-1]
    full = StructType(columns.fields).add("valid_from", "date").add("valid_to", "date")
    closed = spark.read.schema(full).option("recursiveFileLookup", "true").parquet(
        *[d for d in fs.list_dirs(spark, f"{history}/closed") if "/closed_by=" in d])
    still = spark.read.schema(StructType(full.fields[:-1])).parquet(f"{history}/open/as_of={last}")
    return closed.unionByName(still.withColumn("valid_to", F.lit(None).cast("date")))


def tagged_material_versions(tagged: DataFrame) -> DataFrame:
    """One row per snapshot tag, part and plant, under business names and without damaged cells.

    ``tagged`` holds raw material rows with their snapshot tag. A part and plant takes the row that
    landed last, then the smallest; cells with a question mark become NULL, except in the key.
    """
    order = [F.col("file_modified").desc()] + [F.col(c).asc_nulls_first() for c in MATERIAL_COLUMNS]
    rows = latest_per_key(tagged.where("O8_PART_NO IS NOT NULL AND snapshot_tag IS NOT NULL"),
                          ["O8_PART_NO", "PLANT_CODE", "snapshot_tag"], order)
    business = rename_and_select(rows, dict(MATERIAL_BUSINESS_NAMES, snapshot_tag="snapshot_tag"))
    values = [c for c in business.columns if c not in MATERIAL_KEY]
    return null_out_matches(business, "?", values)


def merge_material_snapshots(tagged: DataFrame, history: str, staging: str) -> DataFrame:
    """Merge all snapshots of a material table into the stored history; returns every version.

    The rows are first written to ``staging`` by tag, so each merge reads its own snapshot only.
    """
    spark = tagged.sparkSession
    rows = tagged_material_versions(tagged)
    safe_overwrite(rows, staging, partition_by=["snapshot_tag"])
    columns = StructType([f for f in rows.schema.fields if f.name != "snapshot_tag"])
    for folder in fs.list_dirs(spark, staging):
        tag = fs.partition_value(folder.rsplit("/", 1)[1])
        merge_versions(history, spark.read.schema(columns).parquet(folder), tag, MATERIAL_KEY)
    return read_versions(spark, history, columns)
