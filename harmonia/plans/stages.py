"""The four monthly stages, driven by the control table.

1. Landing: each listed object's source CSV extracts are copied into its raw
   folder as fully quoted CSV, one file per source file, names kept.
2. Acquisition: raw material files become Parquet partitioned by their file
   name (so snapshot selection prunes whole folders); raw vendor files, whose
   headers drift, are aligned by name, checked for completeness and written as
   one Parquet file.
3. Curation: materials and vendors are curated into the enriched
   unharmonised tables.
4. Harmonisation: the published join is written and registered in the catalog.

Objects bind to control rows by trimmed name, never by position; paths are
trimmed and may be placed under a storage root. Every stage appends one audit
row, failures included, and a failed stage stops the later ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from harmonia.functions.text import WHITESPACE_CLASS
from harmonia.operators.joins import find_hot_keys
from harmonia.operators.quality import completeness_filter, completeness_flag, reject_incomplete
from harmonia.plans import curation
from harmonia.schema import (
    MATERIAL_COLUMNS, MATERIAL_OBJECT, VENDOR_COLUMNS, VENDOR_OBJECT, VENDOR_OPTIONAL_COLUMNS,
)
from harmonia.sinks import fs
from harmonia.sinks.audit import RunInfo, audited, observed_overwrite
from harmonia.sinks.tables import (
    read_partitioned, register_external_table, safe_overwrite, single_file_parquet,
    write_files_by_name,
)
from harmonia.sources.csv import (
    RAW_DIALECT, SOURCE_DIALECT, CsvDialect, csv_drift_scan, csv_scan, file_headers,
    landed_file_name, matching_files,
)


@dataclass(frozen=True)
class ObjectRule:
    """How an object's files are found and handled."""

    glob: str
    kind: str


# Handling per control object: which source files belong to it and which acquisition step it takes.
OBJECT_RULES: dict[str, ObjectRule] = {
    MATERIAL_OBJECT: ObjectRule("o8_master_data_*.csv", "materials"),
    VENDOR_OBJECT: ObjectRule("vendor_master_data*.csv", "vendors"),
}

VENDOR_ACQUISITION_FILE = "vendor_master_data.parquet"
HARMONISED_TABLE = "enriched_harmonised_master"

MATERIAL_ACQUISITION_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in MATERIAL_COLUMNS]
    + [StructField("source_file", StringType(), True)])


@dataclass(frozen=True)
class ObjectPaths:
    """The trimmed control-table paths of one object."""

    object_name: str
    source: str
    raw: str
    acquisition: str
    enriched_unharmonised: str
    enriched_harmonised: str | None


def strip_white_space(col: str):
    """The text without leading and trailing white space (any kind); NULL stays NULL."""
    edge = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
    return F.regexp_replace(F.col(col), edge, "")


def read_control_table(control: DataFrame) -> DataFrame:
    """One row per control row with trimmed names and paths; nothing filtered."""
    return control.select(
        F.col("ObjectID").cast("bigint").alias("object_id"),
        strip_white_space("ObjectName").alias("object_name"),
        strip_white_space("SourcePath").alias("source_path"),
        strip_white_space("RawPath").alias("raw_path"),
        strip_white_space("AcquisitionPath").alias("acquisition_path"),
        strip_white_space("EnrichedUnharmonisedPath").alias("enriched_unharmonised_path"),
        strip_white_space("EnrichedHarmonisedPath").alias("enriched_harmonised_path"),
        F.col("ApprovalStatus").alias("approval_status"),
        F.col("Comments").alias("comments"))


def _under(root: str, path: str | None) -> str | None:
    if path is None:
        return None
    if not root:
        return path
    return root.rstrip("/") + "/" + path.lstrip("/")


def object_paths(control: DataFrame, names: list[str], root: str = "") -> dict[str, ObjectPaths]:
    """Bind each listed object to its control row by trimmed name.

    Raises before anything is written when a name is missing from the control
    table, listed twice there, or has no handling rule. Only the listed
    objects' rows (one each) reach the Spark driver.
    """
    unknown = [n for n in names if n not in OBJECT_RULES]
    if unknown:
        raise ValueError(f"no handling rule for objects {unknown}")
    rows = read_control_table(control).where(F.col("object_name").isin(list(names))).collect()
    found: dict[str, ObjectPaths] = {}
    for r in rows:
        if r["object_name"] in found:
            raise ValueError(f"object {r['object_name']!r} is listed twice in the control table")
        found[r["object_name"]] = ObjectPaths(
            r["object_name"], _under(root, r["source_path"]), _under(root, r["raw_path"]),
            _under(root, r["acquisition_path"]), _under(root, r["enriched_unharmonised_path"]),
            _under(root, r["enriched_harmonised_path"]))
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(f"objects missing from the control table: {missing}")
    return found


# --- stage 1: landing -------------------------------------------------------------------------

def land_files(spark: SparkSession, source: str, raw: str, glob: str,
               dialect: CsvDialect = SOURCE_DIALECT) -> int:
    """Copy every matching source CSV file under ``source`` into ``raw`` as fully quoted CSV.

    Files are grouped by header so each keeps its own columns; within a group
    one Spark job copies many files at once, each in the task that reads it. Files
    without rows land too. Returns the rows landed.
    """
    paths = matching_files(spark, source, glob)
    if not paths:
        raise FileNotFoundError(f"no file matches {glob!r} under {source}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in zip(paths, file_headers(spark, paths, dialect), strict=True):
        groups.setdefault(tuple(header), []).append(path)
    total = 0
    for header, of in groups.items():
        obs = Observation("landed")
        rows = csv_scan(spark, of, list(header), dialect).observe(
            obs, F.count(F.lit(1)).alias("rows"))
        names = landed_names(of)
        # A source that consists of several part files is read by several tasks.
        write_files_by_name(rows, raw, "source_file", "csv", RAW_DIALECT.write_options(),
                            gathered=len(set(names)) == len(names), empty_names=names)
        total += int(obs.get["rows"])
    return total


def landed_names(paths: list[str]) -> list[str]:
    """The name of the landed file that each path belongs to; part files belong to their folder's."""
    parts = [path.rsplit("/", 2) for path in paths]
    return [folder if name.startswith("part-") and "." in folder else name for _, folder, name in parts]


def landed_file_counts(spark: SparkSession, object_name: str, raw: str, glob: str) -> DataFrame:
    """(object_name, file_name, row_count) for the files in a raw folder, counted by Spark."""
    files = matching_files(spark, raw, glob)
    if not files:
        raise FileNotFoundError(f"no file matches {glob!r} under {raw}")
    lines = (spark.read.options(**RAW_DIALECT.read_options()).option("header", "true")
             .schema("__first string").option("mode", "PERMISSIVE").csv(files)
             .select(landed_file_name().alias("file_name")))
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(name,) for name in sorted(set(landed_names(files)))], "file_name string")
    return names.join(counts, "file_name", "left").select(
        F.lit(object_name).alias("object_name"), "file_name", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def land_objects(spark: SparkSession, paths: dict[str, ObjectPaths], names: list[str]) -> int:
    """Stage 1 over the listed objects; returns rows landed."""
    return sum(land_files(spark, paths[n].source, paths[n].raw, OBJECT_RULES[n].glob)
               for n in names)


# --- stage 2: acquisition ---------------------------------------------------------------------

def read_raw_materials(spark: SparkSession, raw: str) -> DataFrame:
    """Raw material files as text, bound by header name; a differing header fails the read."""
    files = matching_files(spark, raw, OBJECT_RULES[MATERIAL_OBJECT].glob)
    if not files:
        raise FileNotFoundError(f"no material file under {raw}")
    return csv_scan(spark, files, MATERIAL_COLUMNS, RAW_DIALECT)


def convert_materials(spark: SparkSession, raw: str, acquisition: str) -> int:
    """Write raw material files as Parquet partitioned by file name; returns rows written."""
    return observed_overwrite(read_raw_materials(spark, raw), acquisition,
                              partition_by=["source_file"])


def read_acquired_materials(spark: SparkSession, acquisition: str) -> DataFrame:
    """Acquired material rows: source_file then the 58 columns, partition values kept as text."""
    df = read_partitioned(spark, acquisition, MATERIAL_ACQUISITION_SCHEMA)
    return df.select("source_file", *MATERIAL_COLUMNS)


def validated_vendor_rows(spark: SparkSession, raw: str) -> DataFrame:
    """Raw vendor files aligned by column name, with the completeness flag and file name."""
    files = matching_files(spark, raw, OBJECT_RULES[VENDOR_OBJECT].glob)
    if not files:
        raise FileNotFoundError(f"no vendor file under {raw}")
    rows = csv_drift_scan(spark, files, VENDOR_COLUMNS, RAW_DIALECT)
    for c in VENDOR_OPTIONAL_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    return completeness_flag(rows.select("source_file", *VENDOR_COLUMNS, *VENDOR_OPTIONAL_COLUMNS),
                             VENDOR_COLUMNS)


def validate_vendors(spark: SparkSession, raw: str, acquisition: str,
                     file_name: str = VENDOR_ACQUISITION_FILE,
                     quarantine: str | None = None) -> int:
    """Keep complete vendor rows and write them as one named Parquet file; returns rows written.

    With ``quarantine`` the incomplete rows are stored there too, with their
    file name and the missing fields named, so no input row is silently lost.
    """
    rows = validated_vendor_rows(spark, raw)
    valid = completeness_filter(rows).select(*VENDOR_COLUMNS, *VENDOR_OPTIONAL_COLUMNS, "isValid")
    target = single_file_parquet(valid, acquisition, file_name)
    if quarantine is not None:
        rejects = reject_incomplete(rows.drop("isValid"), VENDOR_COLUMNS)
        safe_overwrite(rejects, quarantine)
    return spark.read.parquet(target).count()


def read_acquired_vendors(spark: SparkSession, acquisition: str,
                          file_name: str = VENDOR_ACQUISITION_FILE) -> DataFrame:
    return spark.read.parquet(f"{acquisition.rstrip('/')}/{file_name}")


def acquire_objects(spark: SparkSession, paths: dict[str, ObjectPaths], names: list[str]) -> int:
    """Stage 2 over the listed objects; returns rows written."""
    total = 0
    for n in names:
        p = paths[n]
        if OBJECT_RULES[n].kind == "materials":
            total += convert_materials(spark, p.raw, p.acquisition)
        else:
            total += validate_vendors(spark, p.raw, p.acquisition,
                                      quarantine=quarantine_path(p.acquisition))
    return total


def quarantine_path(acquisition: str) -> str:
    """Where an object's rejected rows are stored: beside its acquisition folder."""
    return acquisition.rstrip("/") + "_quarantine"


def acquired_file_counts(spark: SparkSession, paths: dict[str, ObjectPaths],
                         names: list[str]) -> DataFrame:
    """(object_name, file_name, row_count): rows stored in acquisition per source file."""
    frames = []
    for n in names:
        p = paths[n]
        if OBJECT_RULES[n].kind == "materials":
            counts = (read_acquired_materials(spark, p.acquisition).groupBy("source_file")
                      .agg(F.count(F.lit(1)).alias("row_count")))
        else:
            counts = (validated_vendor_rows(spark, p.raw).groupBy("source_file")
                      .agg(F.count_if(F.col("isValid") == 1).alias("row_count")))
        frames.append(counts.select(F.lit(n).alias("object_name"),
                                    F.col("source_file").alias("file_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def control_driven_ingest(spark: SparkSession, control: DataFrame, names: list[str],
                          root: str = "", run: RunInfo | None = None,
                          audit_path: str | None = None) -> DataFrame:
    """Land and acquire each listed object by its rule; rows stored per source file.

    Unknown or missing objects fail before anything is written.
    """
    paths = object_paths(control, names, root)
    run_stage(spark, "source_to_raw", run, audit_path, lambda: land_objects(spark, paths, names))
    run_stage(spark, "raw_to_acquisition", run, audit_path,
           lambda: acquire_objects(spark, paths, names))
    return acquired_file_counts(spark, paths, names)


# --- stages 3 and 4 ---------------------------------------------------------------------------

def curate_objects(spark: SparkSession, paths: dict[str, ObjectPaths]) -> int:
    """Stage 3: write the enriched unharmonised material and vendor tables; returns rows written."""
    mat, ven = paths[MATERIAL_OBJECT], paths[VENDOR_OBJECT]
    materials = curation.curate_materials(read_acquired_materials(spark, mat.acquisition))
    vendors = curation.curate_vendors(read_acquired_vendors(spark, ven.acquisition))
    return (observed_overwrite(materials, mat.enriched_unharmonised)
            + observed_overwrite(vendors, ven.enriched_unharmonised))


def harmonise_objects(spark: SparkSession, paths: dict[str, ObjectPaths],
                      table_name: str = HARMONISED_TABLE) -> int:
    """Stage 4: write the published join to the materials' harmonised path and register it."""
    mat, ven = paths[MATERIAL_OBJECT], paths[VENDOR_OBJECT]
    if not mat.enriched_harmonised:
        raise ValueError(f"{MATERIAL_OBJECT} has no harmonised path in the control table")
    materials = spark.read.parquet(mat.enriched_unharmonised)
    vendors = spark.read.parquet(ven.enriched_unharmonised)
    published = curation.harmonise(
        materials, vendors, lambda: find_hot_keys(materials.select("SupplierCode"), "SupplierCode", 0.02),
        broadcast_max_rows=500_000)
    rows = observed_overwrite(published, mat.enriched_harmonised)
    register_external_table(spark, table_name, mat.enriched_harmonised)
    return rows


def run_stage(spark: SparkSession, stage: str, run: RunInfo | None, audit_path: str | None,
              body: Callable[[], int]) -> int | None:
    """Run one stage, with a row in the audit table if there is one."""
    if run is None or audit_path is None:
        return body()
    stage_run = RunInfo(f"{run.pipeline_name}.{stage}", run.run_id, run.trigger_type,
                        run.trigger_time)
    return audited(spark, audit_path, stage_run, body)


def master_data_refresh(spark: SparkSession, control: DataFrame, root: str, run: RunInfo,
                        audit_path: str, table_name: str = HARMONISED_TABLE) -> DataFrame:
    """Run the four stages in order and return the registered harmonised table."""
    names = [MATERIAL_OBJECT, VENDOR_OBJECT]
    paths = object_paths(control, names, root)
    run_stage(spark, "source_to_raw", run, audit_path, lambda: land_objects(spark, paths, names))
    run_stage(spark, "raw_to_acquisition", run, audit_path,
           lambda: acquire_objects(spark, paths, names))
    run_stage(spark, "acquisition_to_enriched_unharmonised", run, audit_path,
           lambda: curate_objects(spark, paths))
    run_stage(spark, "enriched_unharmonised_to_harmonised", run, audit_path,
           lambda: harmonise_objects(spark, paths, table_name))
    return spark.table(table_name)


def new_run(pipeline_name: str, run_id: str, trigger_type: str = "Manual") -> RunInfo:
    return RunInfo(pipeline_name, run_id, trigger_type, dt.datetime.now(dt.timezone.utc))
