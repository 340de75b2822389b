from pyspark.sql import functions as F
from harmonia.operators.transform import union_all
from harmonia.plans import curation
from harmonia.schema import (
    HARMONISED_COLUMNS, MATERIAL_BUSINESS_NAMES, MATERIAL_COLUMNS, VENDOR_COLUMNS,
)

MAT_DDL = ", ".join(["source_file string"] + [f"{c} string" for c in MATERIAL_COLUMNS])
VEN_DDL = ", ".join(f"{c} string" for c in VENDOR_COLUMNS)


def material(part, supplier="0000000042", desc="PART", plant="0010", sent="X", **extra):
    values = {c: "X" for c in MATERIAL_COLUMNS}
    values.update(O8_PART_NO=part, O8_SUPPLIER_CODE=supplier, MATERIAL_DESC=desc, PLANT_CODE=plant,
                  O8_FILE_SENT_DATE=sent, **extra)
    return tuple(values[c] for c in MATERIAL_COLUMNS)


def frame(spark, rows, source="o8_master_data_20260113.csv"):
    return spark.createDataFrame([(source,) + r for r in rows], MAT_DDL)


def test_dedupe_before_cleaning_keeps_repeated_output_rows(spark):
    rows = [material("P1", sent="A"), material("P1", sent="B"),  # differ only in a dropped column
            material("P2", desc="a?"), material("P2", desc="b?"),  # differ only in '?' cells
            material("P3"), material("P3")]  # exact repeat
    out = curation.curate_materials(frame(spark, rows))
    assert out.columns == list(MATERIAL_BUSINESS_NAMES.values())
    counts = {r.PartNumber: r["count"] for r in out.groupBy("PartNumber").count().collect()}
    assert counts == {"P1": 2, "P2": 2, "P3": 1}
    assert out.where(F.col("PartNumber") == "P2").where(F.col("MaterialDescription").isNull()).count() == 2


def test_merge_with_nulls_in_both_snapshots_keeps_one(spark):
    row = material("P9", supplier=None, desc=None)
    a = frame(spark, [row], "o8_master_data_20260113.csv")
    b = frame(spark, [row], "o8_master_data_20260213.csv")
    merged = curation.distinct_materials(a.unionByName(b))
    assert merged.count() == 1


def test_positional_union_requires_equal_width(spark):
    a = spark.createDataFrame([("1", "2")], "x string, y string")
    b = spark.createDataFrame([("3", "4")], "y string, x string")
    c = spark.createDataFrame([("5",)], "x string")
    assert union_all([a, b]).collect()[1].asDict() == {"x": "3", "y": "4"}
    assert union_all([a, b], by_name=True).collect()[1].asDict() == {"x": "4", "y": "3"}
    try:
        union_all([a, c])
        raise AssertionError("expected a width error")
    except ValueError:
        pass


def vendor(key, name="V", address="A"):
    return (key, name, address, "City", "00001", "USER1")


def test_harmonise_join_semantics(spark):
    mats = frame(spark, [material("P1", supplier=None), material("P2", supplier="42"),
                         material("P3", supplier="0000000042"), material("P4", supplier="0000000007"),
                         material("P5", supplier="???")])
    vens = spark.createDataFrame([vendor("0000000042", "First"), vendor("0000000042", "Second"),
                                  vendor("0000000007", address=None)], VEN_DDL)
    out = curation.harmonise(curation.curate_materials(mats), curation.curate_vendors(vens))
    assert out.columns == HARMONISED_COLUMNS
    by_part = {}
    for r in out.collect():
        by_part.setdefault(r.PartNumber, []).append(r.VendorName)
    assert by_part["P1"] == [None]
    assert by_part["P2"] == [None]
    assert sorted(by_part["P3"]) == ["First", "Second"]
    assert by_part["P4"] == [None]  # its vendor was dropped as incomplete
    assert by_part["P5"] == [None]  # '???' became NULL
