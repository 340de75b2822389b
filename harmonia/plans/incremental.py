"""Incremental curation: keep the distinct material rows in a bucketed table and add snapshots to it.

Deduplicating every snapshot ever received costs a shuffle of the whole
history each month. Here the distinct rows are stored once, bucketed on a
64-bit fingerprint of the row. A new snapshot is deduplicated on its own,
hashed into the same buckets and anti-joined against the stored buckets on the
fingerprint, with full-row equality (NULL equal to NULL) checked inside each
bucket pair; only the new snapshot moves through a shuffle, the stored table
is read bucket by bucket in place. Rows not yet stored are appended, so the
monthly cost follows the size of the new snapshot, and adding a snapshot twice
adds nothing.

Bucketed tables live in the session catalog (a metastore on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harmonia.operators.transform import null_out_matches, rename_and_select
from harmonia.schema import MATERIAL_BUSINESS_NAMES, MATERIAL_COLUMNS

FINGERPRINT = "row_fingerprint"


def with_fingerprint(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*columns).withColumn(FINGERPRINT, F.xxhash64(*[F.col(c) for c in columns]))


def create_distinct_table(spark: SparkSession, table: str, path: str, rows: DataFrame,
                          columns: list[str] = MATERIAL_COLUMNS, buckets: int = 64) -> int:
    """Create the bucketed table of distinct rows from ``rows``; returns rows stored."""
    obs = Observation("stored")
    distinct = with_fingerprint(rows, columns).dropDuplicates(columns)
    (distinct.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("parquet")
     .bucketBy(buckets, FINGERPRINT).option("path", path).mode("error").saveAsTable(table))
    return int(obs.get["rows"])


def new_rows(spark: SparkSession, table: str, rows: DataFrame,
             columns: list[str] = MATERIAL_COLUMNS) -> DataFrame:
    """Distinct rows of ``rows`` that the table does not hold yet."""
    stored = spark.table(table)
    # Hashing the snapshot into the table's buckets first lets its own dedupe reuse that shuffle.
    incoming = (with_fingerprint(rows, columns).repartition(_bucket_count(spark, table), FINGERPRINT)
                .dropDuplicates([FINGERPRINT, *columns]))
    # Only the fingerprint is an equality key, so the join keeps the stored table's buckets.
    # The full-row test (NULL equal to NULL) names both sides in one expression, so it stays a
    # condition checked within matching buckets rather than becoming a further join key.
    pair = F.array(F.struct(*[incoming[c] for c in columns]), F.struct(*[stored[c] for c in columns]))
    cond = (incoming[FINGERPRINT] == stored[FINGERPRINT]) & (F.size(F.array_distinct(pair)) == 1)
    return incoming.join(stored, cond, "left_anti")


def add_snapshot(spark: SparkSession, table: str, rows: DataFrame,
                 columns: list[str] = MATERIAL_COLUMNS) -> int:
    """Append the rows of a snapshot that are not stored yet; returns rows appended."""
    fresh = new_rows(spark, table, rows, columns)
    obs = Observation("appended")
    staged = fresh.observe(obs, F.count(F.lit(1)).alias("rows"))
    buckets = _bucket_count(spark, table)
    (staged.write.format("parquet").bucketBy(buckets, FINGERPRINT).mode("append")
     .saveAsTable(table))
    spark.catalog.refreshTable(table)
    return int(obs.get["rows"])


def _bucket_count(spark: SparkSession, table: str) -> int:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Num Buckets":
            return int(row[1])
    raise ValueError(f"{table} is not bucketed")


def curated_from_table(spark: SparkSession, table: str) -> DataFrame:
    """Curated materials from the stored distinct rows: '?' cells nulled, 23 business columns."""
    distinct = spark.table(table).select(*MATERIAL_COLUMNS)
    return rename_and_select(null_out_matches(distinct, "?"), MATERIAL_BUSINESS_NAMES)
