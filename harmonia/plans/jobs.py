"""Jobs that store their result: curated and published tables, quarantines, and tables kept current by merging.

Every job writes to ``target`` and appends a row to the audit table at ``audit_path``, also when it fails.
Without them, both lie in the session's working folder. Each returns the table as stored. The plans
themselves are those of ``queries``; jobs are what a schedule calls.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harmonia.operators import conform, fx, history, masters, sales
from harmonia.plans import queries
from harmonia.plans.stages import HARMONISED_TABLE, new_run
from harmonia.schema import MATERIAL_COLUMNS
from harmonia.session import scratch_folder
from harmonia.sinks import fs
from harmonia.sinks.audit import audited_write
from harmonia.sinks.tables import register_external_table, safe_overwrite
from harmonia.sources.tables import read_named_table


def store(df: DataFrame, job: str, target: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Overwrite a job's table, audited, and return it as stored."""
    spark = df.sparkSession
    target = target or scratch_folder(spark, job)
    audited_write(df, target, new_run(job, uuid.uuid4().hex), audit_path or scratch_folder(spark, f"{job}-audit"))
    return spark.read.schema(df.schema).parquet(target)


def curate_materials(spark: SparkSession, folder: str, target: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Store the curated materials: distinct rows of all snapshots under business names."""
    return store(queries.curated_materials(spark, folder), "curate_materials", target, audit_path)


def curate_vendors(spark: SparkSession, folder: str, target: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Store the curated vendors: complete rows under business names."""
    return store(queries.curated_vendors(spark, folder), "curate_vendors", target, audit_path)


def harmonise_master(spark: SparkSession, folder: str, target: str | None = None, audit_path: str | None = None,
                     table_name: str | None = None) -> DataFrame:
    """Store the published table, register it in the catalog and return it by name.

    Without a ``target`` the table gets a name of its own, so that trials never change the published one.
    """
    name = table_name or (HARMONISED_TABLE if target else f"{HARMONISED_TABLE}_{uuid.uuid4().hex[:8]}")
    target = target or scratch_folder(spark, "harmonise_master")
    store(queries.harmonised_master(spark, folder), "harmonise_master", target, audit_path)
    register_external_table(spark, name, target)
    return spark.table(name)


def quarantine_vendors(spark: SparkSession, folder: str, target: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Store the vendor rows that lack a declared field, with the missing fields named."""
    return store(queries.vendor_rejects(spark, folder), "quarantine_vendors", target, audit_path)


def _merge(spark: SparkSession, job: str, merge: Callable[[DataFrame], DataFrame], schema: StructType,
           target: str | None, audit_path: str | None) -> DataFrame:
    """Merge new rows into the table at ``target``, which starts empty."""
    target = target or scratch_folder(spark, job)
    current = spark.read.schema(schema).parquet(target) if fs.exists(spark, target) else spark.createDataFrame([], schema)
    return store(merge(current), job, target, audit_path)


def merge_materials(spark: SparkSession, folder: str, target: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Merge landed snapshots into the current material table; merging them again changes nothing."""
    rows = history.with_snapshot_tag(read_named_table(spark, folder, "material_snapshot")).where("O8_PART_NO IS NOT NULL")
    key = ["O8_PART_NO", "PLANT_CODE"]
    schema = StructType.fromDDL(", ".join(f"{c} string" for c in [*MATERIAL_COLUMNS, "first_tag", "last_tag"])).add(rows.schema["file_modified"])
    merged = _merge(spark, "merge_materials", lambda current: history.merge_current(current, rows, key, MATERIAL_COLUMNS), schema, target, audit_path)
    return merged.select(*key, *[c for c in MATERIAL_COLUMNS if c not in key], "first_tag", "last_tag")


def merge_rates(spark: SparkSession, folder: str, target: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Merge landed exchange-rate files into the current rates, the file that landed last winning."""
    feed = read_named_table(spark, folder, "fx_rate_feed")
    schema = fx.upsert_rates(feed, keep_landing_time=True).schema
    return _merge(spark, "merge_rates", lambda current: fx.merge_rates(current, feed), schema, target, audit_path).drop("file_modified")


def merge_customers(spark: SparkSession, folder: str, target: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Merge landed customer workbooks into the current customers, the latest update winning."""
    sheet = read_named_table(spark, folder, "customer_sheet")
    return _merge(spark, "merge_customers", lambda current: masters.merge_customers(current, sheet),
                  masters.keyed_customers(sheet).schema, target, audit_path)


def _typed(spark: SparkSession, job: str, typed: Callable[[Observation], DataFrame], target: str | None, audit_path: str | None,
           report_path: str | None) -> DataFrame:
    """Store typed rows, and how many values of each column could not be read, counted on the way."""
    seen = Observation(job)
    stored = store(typed(seen), job, target, audit_path)
    counts = [(name.removeprefix("unparseable_"), int(n)) for name, n in seen.get.items()]
    safe_overwrite(spark.createDataFrame(counts, "column_name string, unreadable bigint"), report_path or scratch_folder(spark, f"{job}-unreadable"))
    return stored


def type_materials(spark: SparkSession, folder: str, target: str | None = None, audit_path: str | None = None,
                   report_path: str | None = None) -> DataFrame:
    """Store curated materials with types, and the number of unreadable values per column at ``report_path``."""
    return _typed(spark, "type_materials", lambda seen: conform.conform(
        queries.curated_materials(spark, folder), conform.material_conversions(), seen), target, audit_path, report_path)


def type_transactions(spark: SparkSession, folder: str, target: str | None = None, audit_path: str | None = None,
                      report_path: str | None = None) -> DataFrame:
    """Store transactions with types, and the number of unreadable values per column at ``report_path``."""
    return _typed(spark, "type_transactions", lambda seen: sales.conform_transactions(
        read_named_table(spark, folder, "pos_transactions"), seen), target, audit_path, report_path)
