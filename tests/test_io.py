"""Round trips through files and tables, on small rows built here (including awkward values)."""

import glob
import hashlib
import io
import os
import time
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from harmonia.plans import stages
from harmonia.sinks import fs, tables
from harmonia.sources import csv as csvsrc
from harmonia.sources.excel import excel_scan
from harmonia.sources.tables import parquet_folder_scan, snapshot_rows

AWKWARD = ["0010", "  padded  ", "a,b", 'say "hi"', "back\\slash", "Köln ✓", "?", "", None,
           'end\\"', "tab\there"]


def test_quoted_csv_round_trip_keeps_values(spark, scratch):
    rows = [("f1.csv", v, str(i)) for i, v in enumerate(AWKWARD)] + [("f2.csv", "x", "y")]
    df = spark.createDataFrame(rows, "source_file string, a string, b string")
    written = tables.write_files_by_name(df, f"{scratch}/raw", "source_file", "csv",
                                         csvsrc.RAW_DIALECT.write_options(quote_all=True))
    assert sorted(p.rsplit("/", 1)[1] for p in written) == ["f1.csv", "f2.csv"]
    back = csvsrc.csv_scan(spark, written, ["a", "b"], csvsrc.RAW_DIALECT)
    expected = {(f, None if v == "" else v, b) for f, v, b in rows}
    assert {tuple(r) for r in back.collect()} == expected


def test_source_dialect_backslash_escape(spark, scratch):
    path = os.path.join(scratch, "v.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b\n"say \\"hi\\"","0042"\n" lead",\n')
    got = [tuple(r) for r in csvsrc.csv_scan(spark, path, ["a", "b"], file_column=None).collect()]
    assert got == [('say "hi"', "0042"), (" lead", None)]


def test_wrong_field_count_fails(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        csvsrc.csv_scan(spark, path, ["a", "b"]).collect()
    with pytest.raises(Exception):
        csvsrc.headerless_csv_scan(spark, path, 2).collect()


def test_header_mismatch_fails_instead_of_shifting(spark, scratch):
    p = os.path.join(scratch, "swapped.csv")
    with open(p, "w") as fh:
        fh.write("b,a\n1,2\n")
    with pytest.raises(Exception):
        csvsrc.csv_scan(spark, p, ["a", "b"]).collect()


def test_drift_scan_aligns_by_name(spark, scratch):
    with open(os.path.join(scratch, "one.csv"), "w") as fh:
        fh.write("a,b\n1,2\n")
    with open(os.path.join(scratch, "two.csv"), "w") as fh:
        fh.write("b,a,c\n3,4,5\n")
    files = csvsrc.matching_files(spark, scratch, "*.csv")
    got = {r.source_file: (r.a, r.b, r.c, r.z)
           for r in csvsrc.csv_drift_scan(spark, files, ["a", "b", "z"]).collect()}
    assert got == {"one.csv": ("1", "2", None, None), "two.csv": ("4", "3", "5", None)}


def test_safe_overwrite_in_place_and_on_failure(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([("a?",), ("b",)], "v string").write.parquet(path)
    current = spark.read.parquet(path)
    tables.table_overwrite(current.select(F.when(F.col("v").contains("?"), None).otherwise(F.col("v")).alias("v")), path)
    assert sorted(r.v or "" for r in spark.read.parquet(path).collect()) == ["", "b"]
    boom = spark.read.parquet(path).select(F.raise_error(F.lit("write fails")).cast("string").alias("v"))
    with pytest.raises(Exception):
        tables.safe_overwrite(boom, path)
    assert spark.read.parquet(path).count() == 2


def test_merge_schema_appends_new_columns(spark, scratch):
    path = f"{scratch}/m"
    spark.createDataFrame([("1", "old")], "a string, b string").write.parquet(path)
    tables.overwrite_merge_schema(spark.createDataFrame([("2", "new")], "a string, c string"), path)
    back = spark.read.parquet(path)
    assert back.columns == ["a", "b", "c"]
    assert [tuple(r) for r in back.collect()] == [("2", None, "new")]


def test_partitioned_write_keeps_text_codes(spark, scratch):
    rows = [("x", "0010"), ("y", None), ("z", "0010"), ("e", ""), ("t", "~"), ("u", "~~a b"), ("b", " ")]
    df = spark.createDataFrame(rows, "v string, PlantCode string")
    tables.partitioned_overwrite(df, f"{scratch}/p", ["PlantCode"])
    tables.partitioned_overwrite(df.where(F.col("v") != "z"), f"{scratch}/p", ["PlantCode"])
    back = tables.read_partitioned(spark, f"{scratch}/p", df.schema, ["PlantCode"])
    assert sorted(back.collect(), key=repr) == sorted([r for r in rows if r[0] != "z"], key=repr)


def test_register_twice_and_refresh(spark, scratch):
    path = f"{scratch}/h"
    tables.safe_overwrite(spark.createDataFrame([("a",)], "v string"), path)
    tables.register_external_table(spark, "reg_test_table", path)
    tables.register_external_table(spark, "reg_test_table", path)
    assert [r.v for r in spark.table("reg_test_table").collect()] == ["a"]
    tables.table_overwrite(spark.createDataFrame([("b",), ("c",)], "v string"), path, table_name="reg_test_table")
    assert sorted(r.v for r in spark.table("reg_test_table").collect()) == ["b", "c"]


def test_parquet_folder_scan_reads_direct_children_only(spark, scratch):
    df = spark.createDataFrame([("a",)], "v string")
    tables.write_files_by_name(df.withColumn("f", F.lit("one.parquet")), scratch, "f", "parquet")
    df.write.parquet(f"{scratch}/sub/two.parquet")
    with open(os.path.join(scratch, "notes.txt"), "w") as fh:
        fh.write("not data")
    assert [r.v for r in parquet_folder_scan(spark, scratch).collect()] == ["a"]
    with pytest.raises(FileNotFoundError):
        parquet_folder_scan(spark, f"{scratch}/missing")
    empty = parquet_folder_scan(spark, f"{scratch}/missing", optional=True, schema=df.schema)
    assert empty.count() == 0


def _workbook(path, rows, shared):
    """A minimal workbook with shared strings, sparse cells and a second sheet (made up for the test)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    body = "".join(f'<row r="{i}">{cells}</row>' for i, cells in enumerate(rows, start=1))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="Other" sheetId="2" r:id="rId2"/><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ignore</t></is></c></row></sheetData></worksheet>')


def test_excel_scan_shared_inline_and_sparse_cells(spark, scratch):
    rows = ['<c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>',
            '<c r="A2" t="s"><v>3</v></c><c r="C2" t="inlineStr"><is><t>0042</t></is></c>',
            '',
            '<c r="B4"><v>7</v></c>']
    _workbook(os.path.join(scratch, "book1.xlsx"), rows, ["code", "name", "zip", "C-1"])
    got = [tuple(r) for r in excel_scan(spark, scratch, ["code", "name", "zip", "missing"]).collect()]
    assert got == [("book1.xlsx", "C-1", None, "0042", None), ("book1.xlsx", None, "7", None, None)]


def test_snapshot_rows_unknown_tag_raises(spark):
    df = spark.createDataFrame([("o8_master_data_20260113.csv",)], "source_file string")
    assert snapshot_rows(df, "20260113").count() == 1
    with pytest.raises(ValueError):
        snapshot_rows(df, "19990101")


def test_control_binding_fails_before_writing(spark):
    control = spark.createDataFrame(
        [(1, " o8_master_data ", "/s/", "/r/ ", "/a/", "/u/", "/h/", None, None)],
        "ObjectID long, ObjectName string, SourcePath string, RawPath string, AcquisitionPath string, "
        "EnrichedUnharmonisedPath string, EnrichedHarmonisedPath string, ApprovalStatus string, Comments string")
    paths = stages.object_paths(control, ["o8_master_data"], "/root")
    assert paths["o8_master_data"].raw == "/root/r/"
    with pytest.raises(ValueError):
        stages.object_paths(control, ["vendor_master_data"])
    with pytest.raises(ValueError):
        stages.object_paths(control, ["o8_master_data_archive"])


def test_single_named_file(spark, scratch):
    df = spark.range(0, 50, numPartitions=4).selectExpr("cast(id as string) as v")
    for rows in (df, df.limit(0), df):
        path = tables.single_file_parquet(rows, f"{scratch}/acq", "vendors.parquet")
        assert os.path.isfile(path.replace("file:", ""))
        assert spark.read.parquet(path).count() == rows.count()


def test_landing_keeps_names_line_breaks_and_files_without_rows(spark, scratch):
    src, names = f"{scratch}/source", ["o8_master_data_20260113.csv", "o8_master_data_a b+c%20d%.csv"]
    rows = [(names[0], str(i), f"v{i}") for i in range(40)] + [(names[1], "two\nlines", "\r\n")]
    df = spark.createDataFrame(rows, "source_file string, a string, b string").repartition(4)
    tables.write_files_by_name(df, src, "source_file", "csv", csvsrc.SOURCE_DIALECT.write_options(quote_all=False),
                               empty_names=["o8_master_data_none.csv"])
    assert stages.land_files(spark, src, f"{scratch}/raw", "o8_master_data_*.csv") == 41
    landed = csvsrc.matching_files(spark, f"{scratch}/raw", "o8_master_data_*.csv")
    assert all(os.path.isfile(p.replace("file:", "")) for p in landed)
    counts = {r.file_name: r.row_count for r in stages.landed_file_counts(
        spark, "o8_master_data", f"{scratch}/raw", "o8_master_data_*.csv").collect()}
    assert counts == {names[0]: 40, names[1]: 1, "o8_master_data_none.csv": 0}
    back = csvsrc.csv_glob_scan(spark, f"{scratch}/raw", "*.csv", csvsrc.RAW_DIALECT)
    assert back.columns == ["source_file", "a", "b"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_part_files_of_one_source_land_as_one_file(spark, scratch):
    folder = f"{scratch}/source/o8_master_data_20260113.csv"
    spark.range(0, 40, numPartitions=4).selectExpr("cast(id as string) as a").write.option("header", True).csv(folder)
    assert stages.land_files(spark, f"{scratch}/source", f"{scratch}/raw", "o8_master_data_*.csv") == 40
    assert os.path.isfile(f"{scratch}/raw/o8_master_data_20260113.csv")


def test_headers_of_any_length_and_with_line_breaks(spark, scratch):
    wide = [f"column_{k}_{'x' * 200}" for k in range(8000)]
    for name, text in {"wide.csv": ",".join(wide) + "\n1\n", "quoted.csv": '"a\nb","say \\"c\\""\n1,2\n', "none.csv": ""}.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    found = csvsrc.file_headers(spark, [f"{scratch}/{n}.csv" for n in ("wide", "quoted", "none")], csvsrc.SOURCE_DIALECT)
    assert found == [wide, ["a\nb", 'say "c"'], []]


def test_vendor_validation_quarantines_rejects(spark, scratch):
    raw = f"{scratch}/raw"
    os.makedirs(raw)
    with open(f"{raw}/vendor_master_data_01.csv", "w") as fh:
        fh.write('"VENDOR_OR_CREDITOR_ACCOUNT_NO","VENDOR_NAME_1","VENDOR_ADDRESS","VENDOR_CITY_NAME","VENDOR_POSTAL_CODE","VENDOR_RECORD_CREATE_BY"\n')
        fh.write('"0000000001","A"," ","C","1","U"\n"0000000002","B","","C","1","U"\n')
    kept = stages.validate_vendors(spark, raw, f"{scratch}/acq", quarantine=f"{scratch}/q")
    rejects = spark.read.parquet(f"{scratch}/q").collect()
    assert kept == 1
    assert [(r.VENDOR_OR_CREDITOR_ACCOUNT_NO, r.missing_columns) for r in rejects] == [
        ("0000000002", ["VENDOR_ADDRESS"])]


def test_short_record_fails_even_under_projection(spark, scratch):
    path = os.path.join(scratch, "short.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,2,3\n4,5\n")
    with pytest.raises(Exception):
        csvsrc.csv_scan(spark, path, ["a", "b", "c"]).select("a").collect()


def test_landing_twice_counts_each_file_once(spark, scratch):
    src = f"{scratch}/source"
    rows = [("o8_master_data_20260113.csv", str(i), "v") for i in range(5)]
    df = spark.createDataFrame(rows, "source_file string, a string, b string")
    tables.write_files_by_name(df, src, "source_file", "csv",
                               csvsrc.SOURCE_DIALECT.write_options(quote_all=False))
    for _ in range(2):
        stages.land_files(spark, src, f"{scratch}/raw", "o8_master_data_*.csv")
    counts = [(r.file_name, r.row_count) for r in stages.landed_file_counts(
        spark, "o8_master_data", f"{scratch}/raw", "o8_master_data_*.csv").collect()]
    assert counts == [("o8_master_data_20260113.csv", 5)]
    assert os.path.isdir(f"{scratch}/raw/_previous")


def test_many_small_files_are_written_by_several_tasks(spark, scratch):
    from harmonia.sinks.tables import write_files_by_name

    rows = spark.range(40).selectExpr("concat('a file+%20_', id, '.csv') as name", "id")
    tracker = spark.sparkContext.statusTracker()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.sparkContext.setJobGroup("files", "")
    try:
        write_files_by_name(rows, f"{scratch}/files", "name", options={"header": "true"})
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("files") for s in tracker.getJobInfo(job).stageIds]
    assert 7 in {s.numTasks for s in stages if s}
    for k in range(40):
        with open(f"{scratch}/files/a file+%20_{k}.csv") as file:
            assert file.read() == f"id\n{k}\n"


def test_every_large_file_is_written_by_a_task_of_its_own(spark, scratch, monkeypatch):
    moved, rename_all = [], fs.rename_all
    monkeypatch.setattr(fs, "rename_all", lambda session, moves: (moved.extend(moves), rename_all(session, moves)))
    monkeypatch.setattr(tables, "_FEW_NAMES", 3)
    few = spark.range(0, 40, numPartitions=4).selectExpr("concat('f', id % 3, '.csv') as f", "cast(id as string) as a")
    many = spark.range(0, 40, numPartitions=4).selectExpr("concat('f', id % 4, '.csv') as f", "cast(id as string) as a")
    for df, folder in ((few, "few"), (many, "many")):
        moved.clear()
        written = tables.write_files_by_name(df, f"{scratch}/{folder}", "f", "csv", csvsrc.SOURCE_DIALECT.write_options())
        back = csvsrc.csv_scan(spark, written, ["a"], file_column="f")
        assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
        # A task gives all of its files the same name.
        assert folder == "many" or len({source.rsplit("/", 1)[1] for source, _ in moved}) == 3
    assert not [name for name in os.listdir(f"{scratch}/few") if "by-name" in name]


def test_rows_go_to_their_folders_without_being_gathered_first(spark, scratch):
    def with_a_look_at_the_files(batches):
        for batch in batches:
            yield batch
        written, end = [], time.monotonic() + 10
        while not written and time.monotonic() < end:
            time.sleep(0.1)
            written = glob.glob(f"{scratch}/**/part-*", recursive=True, include_hidden=True)
        yield pa.RecordBatch.from_pydict({"a": [str(bool(written))], "f": ["last"]}, schema=batch.schema)

    rows = spark.range(0, 100_000, numPartitions=1).selectExpr("cast(id as string) as a", "concat('f', id % 3) as f")
    tables.safe_overwrite(rows.mapInArrow(with_a_look_at_the_files, "a string, f string"), f"{scratch}/table", partition_by=["f"])
    stored = spark.read.parquet(f"{scratch}/table")
    assert stored.count() == 100_001
    assert [r.a for r in stored.where("f = 'last'").collect()] == ["True"]
