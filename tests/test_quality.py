import pytest
from pyspark.sql import functions as F

from harmonia.operators import quality
from harmonia.operators.transform import null_out_matches
from harmonia.schema import VENDOR_COLUMNS

VENDOR_DDL = ", ".join(f"{c} string" for c in VENDOR_COLUMNS)


def vendors(spark, rows):
    return spark.createDataFrame(rows, VENDOR_DDL)


def test_completeness_flag_null_and_blank(spark):
    df = vendors(spark, [("1", "A", None, "C", "1", "U"), ("2", "A", " ", "C", "1", "U"),
                         ("3", "", "x", "C", "1", "U")])
    flags = {r[0]: r[1] for r in quality.completeness_flag(df, VENDOR_COLUMNS)
             .select(VENDOR_COLUMNS[0], "isValid").collect()}
    assert flags == {"1": 0, "2": 1, "3": 1}
    assert dict(quality.completeness_flag(df, VENDOR_COLUMNS).dtypes)["isValid"] == "int"


def test_reject_names_missing_columns_in_order(spark):
    df = vendors(spark, [(None, "A", None, "C", "1", None), ("2", "A", "b", "C", "1", "U")])
    rows = quality.reject_incomplete(df, VENDOR_COLUMNS).collect()
    assert len(rows) == 1
    assert rows[0]["missing_columns"] == [VENDOR_COLUMNS[0], VENDOR_COLUMNS[2], VENDOR_COLUMNS[5]]


def test_rejects_and_kept_partition_the_input(spark, tables_dir):
    v = spark.read.parquet(f"{tables_dir}/vendor_extract.parquet")
    kept = quality.completeness_filter(quality.completeness_flag(v, VENDOR_COLUMNS)).count()
    rejected = quality.reject_incomplete(v, VENDOR_COLUMNS).count()
    assert kept + rejected == v.count()


def test_flag_rate_on_empty_input(spark):
    df = spark.createDataFrame([], "v string")
    row = quality.flag_rate(df, quality.any_special_char(["v"])).first()
    assert (row["total_rows"], row["flagged_rows"], row["pct"]) == (0, 0, None)


def test_question_mark_profile_example(spark):
    df = spark.createDataFrame([("a?", "x"), ("??", "y"), ("b", "z"), (None, "w")], "c string, d string")
    rows = quality.question_mark_profile(df).collect()
    assert [(r.column_name, r.matched_rows, r.total_rows, r.pct) for r in rows] == [("c", 2, 4, 50.0)]


def test_post_clean_check_reports_zero_after(spark):
    df = spark.createDataFrame([("a?", "x?"), ("b", None)], "c string, d string")
    rows = {r.column_name: (r.matched_before, r.matched_after)
            for r in quality.post_clean_check(df).collect()}
    assert rows == {"c": (1, 0), "d": (1, 0)}


def test_null_out_is_idempotent_and_keeps_rows(spark):
    df = spark.createDataFrame([("a?", 1), ("ok", 2), ("？", 3), (None, 4)], "c string, n int")
    once = null_out_matches(df, "?")
    twice = null_out_matches(once, "?")
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    assert once.count() == 4
    assert once.where(F.col("c").contains("?")).count() == 0
    assert {r.c for r in once.collect()} == {None, "ok", "？"}


def test_null_profile_counts_blanks_for_text_only(spark):
    df = spark.createDataFrame([(" ", 1), (None, None), ("a", 2)], "t string, n int")
    rows = {r.column_name: (r.total_rows, r.null_rows, r.blank_rows, r.null_pct)
            for r in quality.null_profile(df, "x").collect()}
    assert rows["t"] == (3, 1, 1, 1 / 3 * 100)
    assert rows["n"] == (3, 1, 0, 1 / 3 * 100)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_cardinality_within_bounds(spark, data_root, scale):
    import os
    m = spark.read.parquet(os.path.join(data_root, scale, "material_snapshot.parquet"))
    approx = {r.column_name: (r.exact_nulls, r.approx_distinct)
              for r in quality.approx_cardinality(m).collect()}
    for c in m.columns:
        exact = m.select(F.col(c).cast("string")).where(F.col(c).isNotNull()).distinct().count()
        nulls = m.where(F.col(c).isNull()).count()
        assert approx[c][0] == nulls
        allowed = 2 if exact < 40 else 0.05 * exact
        assert abs(approx[c][1] - exact) <= allowed, c
