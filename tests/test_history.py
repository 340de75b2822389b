import datetime as dt

from pyspark.sql import functions as F

from harmonia.operators import history
from harmonia.plans import queries
from harmonia.schema import MATERIAL_COLUMNS

KEY = ["O8_PART_NO", "PLANT_CODE"]


def tagged(spark, tables_dir):
    return history.with_snapshot_tag(
        spark.read.parquet(f"{tables_dir}/material_snapshot.parquet")).where(
            F.col("O8_PART_NO").isNotNull())


def test_merging_tags_one_by_one_equals_one_pass(spark, tables_dir):
    rows = tagged(spark, tables_dir)
    tags = sorted(r[0] for r in rows.select("snapshot_tag").distinct().collect())
    empty = rows.limit(0).select(*MATERIAL_COLUMNS, F.col("snapshot_tag").alias("first_tag"),
                                 F.col("snapshot_tag").alias("last_tag"), "file_modified")
    current = empty
    for t in tags:
        current = history.merge_current(current, rows.where(F.col("snapshot_tag") == t), KEY,
                                        MATERIAL_COLUMNS)
        current = current.cache()
    folded = current.select(*MATERIAL_COLUMNS, "first_tag", "last_tag")
    one_pass = history.current_rows(rows, KEY, MATERIAL_COLUMNS).select(
        *MATERIAL_COLUMNS, "first_tag", "last_tag")
    assert sorted(folded.collect(), key=repr) == sorted(one_pass.collect(), key=repr)
    again = history.merge_current(current, rows.where(F.col("snapshot_tag") == tags[-1]), KEY,
                                  MATERIAL_COLUMNS).select(*MATERIAL_COLUMNS, "first_tag", "last_tag")
    assert sorted(again.collect(), key=repr) == sorted(folded.collect(), key=repr)


def test_current_table_has_one_row_per_key(spark, tables_dir):
    cur = queries.material_current(spark, tables_dir)
    assert cur.count() == cur.select(*KEY).distinct().count()


def test_snapshot_diff_on_small_snapshots(spark):
    cols = ["O8_PART_NO", "PLANT_CODE", "MATERIAL_DESC"]
    ddl = "snapshot_tag string, O8_PART_NO string, PLANT_CODE string, MATERIAL_DESC string"
    rows = spark.createDataFrame([
        ("20260113", "A", "0010", "old"), ("20260113", "B", None, "same"), ("20260113", "C", "0010", "x"),
        ("20260213", "A", "0010", "new"), ("20260213", "B", None, "same"), ("20260213", "D", "0010", "y"),
    ], ddl)
    got = {(r.snapshot_tag, r.O8_PART_NO): (r.previous_tag, r.change_type, r.changed_columns)
           for r in history.snapshot_diff(rows, ["O8_PART_NO", "PLANT_CODE"], cols).collect()}
    assert got == {("20260213", "A"): ("20260113", "changed", ["MATERIAL_DESC"]),
                   ("20260213", "C"): ("20260113", "removed", []),
                   ("20260213", "D"): ("20260113", "added", [])}


def test_version_conflicts_name_differing_columns(spark):
    df = spark.createDataFrame([("P", "1", "a", "x"), ("P", "1", "b", "x"), ("P", "1", "b", "x"),
                                ("Q", None, "a", None), ("Q", None, "a", "y")],
                               "PartNumber string, PlantCode string, D string, E string")
    got = {(r.PartNumber, r.PlantCode): (r.versions, r.differing_columns)
           for r in history.version_conflicts(df, ["PartNumber", "PlantCode"], df.columns).collect()}
    assert got == {("P", "1"): (2, ["D"]), ("Q", None): (2, ["E"])}
