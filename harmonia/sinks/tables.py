"""Table writes that never lose the previous rows.

``safe_overwrite`` writes the new rows to a staging sibling first; only when
that job has fully succeeded is the old folder moved aside (kept under
``_previous/`` for rollback, to be pruned by the storage retention policy)
and the staging folder renamed into place. A failed write therefore leaves
the old table readable, and rows computed from the table being replaced are
safe, because they are materialised before the old folder moves.

The swap is two renames, which is atomic per rename on HDFS and on object
stores with a hierarchical namespace, but not a transaction: a reader that
lists the folder between the two renames finds it missing.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from harmonia.sinks import fs


# So many files are open at once in a task; one that writes into more folders sorts the rest of its rows.
_OPEN_FILES = 20
# Up to so many files are each put together by a task of their own from rows stored by name.
_FEW_NAMES = 32


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write into several folders at once, where they would sort and spill all their rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, "0")
    spark.conf.set(setting, str(_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def safe_overwrite(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None,
                   options: Mapping[str, str] | None = None) -> str:
    """Replace the table at ``path`` with ``df``; returns where the previous copy was kept ('' if none).

    If the new table cannot be moved into place, the previous one is moved back.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    staging = fs.staging_path(path)
    writer = df.write.format(fmt).mode("error").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _unsorted_writes(spark):
        writer.save(staging)
    kept = ""
    if fs.exists(spark, path):
        kept = fs.previous_version_path(path)
        fs.rename(spark, path, kept)
    try:
        fs.rename(spark, staging, path)
    except Exception:
        if kept:
            fs.rename(spark, kept, path)
        raise
    return kept


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet",
                    table_name: str | None = None) -> None:
    """Overwrite a table's rows (reruns are idempotent) and refresh its catalog entry."""
    safe_overwrite(df, path, fmt)
    if table_name is not None:
        df.sparkSession.catalog.refreshTable(table_name)


def overwrite_merge_schema(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite with new rows while keeping the union of old and new columns.

    Old columns keep their order; new ones are appended; an old column the new
    rows lack reads as NULL.
    """
    spark = df.sparkSession
    if fs.exists(spark, path):
        old_schema = spark.read.format(fmt).load(path).schema
        shaped = spark.createDataFrame([], old_schema).unionByName(df, allowMissingColumns=True)
    else:
        shaped = df
    safe_overwrite(shaped, path, fmt)


# Folder names can't tell an empty text from NULL, so an empty text is written as this, and a text that begins with
# it has it twice.
_EMPTY = "~"


def partitioned_overwrite(df: DataFrame, path: str, columns: list[str],
                          fmt: str = "parquet") -> None:
    """Overwrite a table as one folder per value of ``columns``; all old partitions go.

    Rows are brought together by their values first, large groups in several tasks, so that tasks don't
    each write a small file into every folder. Read the table with ``read_partitioned``, which
    keeps empty texts and NULL apart.
    """
    for c in columns:
        if isinstance(df.schema[c].dataType, StringType):
            value = F.col(c)
            df = df.withColumn(c, F.when((value == "") | value.startswith(_EMPTY), F.concat(F.lit(_EMPTY), value)).otherwise(value))
    safe_overwrite(df.hint("rebalance", *columns), path, fmt, partition_by=columns)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, columns: Collection[str] = (),
                     fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table with its declared schema, so partition values keep their text.

    ``columns`` names the partition columns of a table written by ``partitioned_overwrite``.
    """
    table = spark.read.format(fmt).schema(schema).load(path)
    texts = {f.name for f in schema.fields if f.name in columns and isinstance(f.dataType, StringType)}
    return table.select(*[F.regexp_replace(c, f"^{_EMPTY}", "").alias(c) if c in texts else F.col(c) for c in schema.fieldNames()])


def single_file_parquet(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as one Parquet file named ``file_name`` inside ``folder``; returns the path.

    The rows are computed in parallel into a staging folder and then copied into the one file by one
    task, row group by row group. An existing target is kept under ``_previous/``.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    target = f"{folder}/{file_name}"
    staging, single = fs.staging_path(target), fs.staging_path(target, "single")
    df.write.mode("error").parquet(staging)
    spark.read.schema(df.schema).parquet(staging).coalesce(1).write.mode("error").parquet(single)
    _move_into_place(spark, fs.list_files(spark, single, "part-*")[0][0], target)
    fs.remove_own(spark, single)
    fs.remove_own(spark, staging)
    return target


def register_external_table(spark: SparkSession, name: str, path: str,
                            fmt: str = "parquet") -> None:
    """Register a folder as a catalog table; an existing name is left as it is, then refreshed."""
    quoted = ".".join(f"`{p}`" for p in name.split("."))
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} USING {fmt} LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def write_files_by_name(df: DataFrame, folder: str, name_column: str, fmt: str = "csv",
                        options: Mapping[str, str] | None = None, gathered: bool = False,
                        empty_names: Collection[str] = ()) -> list[str]:
    """Write one file per value of ``name_column``, named by that value, inside ``folder``.

    Each file is written by one task, row by row, and many files are written in parallel. ``gathered`` says
    that every name's rows are in one task already, as when whole files are read; otherwise they are
    brought together first: stored by name as compressed columns if there are few names, so that large files
    aren't shuffled, else by a shuffle. The name column itself is not written. A name in ``empty_names`` that has no rows gets
    a file too, with a header if the format has one. An existing file of the same name is kept under
    ``_previous/``. Returns the written paths.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    written: list[str] = []
    staging = fs.staging_path(f"{folder}/files")
    by_name = fs.staging_path(f"{folder}/files", "by-name")
    # Nobody reads the staging folders before the job has ended, so each task may put its files in place itself.
    placed = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    few = not gathered and 0 < df.select(name_column).distinct().limit(_FEW_NAMES + 1).count() <= _FEW_NAMES
    with _unsorted_writes(spark):
        if few:
            df.write.mode("error").options(compression="zstd", **placed).partitionBy(name_column).parquet(by_name)
            _write_one_each(spark, by_name, staging, df.drop(name_column).schema, fmt, options or {})
        else:
            # With a number of its own the shuffle isn't merged into few tasks, which would write many small files one by one.
            rows = df if gathered else df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), F.col(name_column))
            rows.write.mode("error").format(fmt).options(**placed, **(options or {})).partitionBy(name_column).save(staging)
    fs.remove_own(spark, by_name)
    parts = [(fs.partition_value(path.rsplit("/", 2)[1]), path) for path in fs.part_files(spark, staging)]
    names = {value for value, _ in parts}
    if len(names) != len(parts):
        raise RuntimeError(f"expected one file for each of {len(names)} names, found {len(parts)}")
    fs.mkdirs(spark, folder)
    present = names & fs.names(spark, folder)
    for value in present:
        fs.rename(spark, f"{folder}/{value}", fs.previous_version_path(f"{folder}/{value}"))
    fs.rename_all(spark, [(path, f"{folder}/{value}") for value, path in parts])
    written += [f"{folder}/{value}" for value, _ in parts]
    fs.remove_own(spark, staging)
    for name in sorted(set(empty_names) - {path.rsplit("/", 1)[1] for path in written}):
        staging = fs.staging_path(f"{folder}/{name}")
        nothing = spark.createDataFrame([], df.drop(name_column).schema)
        nothing.coalesce(1).write.mode("error").format(fmt).options(**(options or {})).save(staging)
        written.append(_move_into_place(spark, fs.list_files(spark, staging, "part-*")[0][0], f"{folder}/{name}"))
        fs.remove_own(spark, staging)
    return written


def _write_one_each(spark: SparkSession, stored: str, staging: str, schema: StructType, fmt: str, options: Mapping[str, str]) -> None:
    """Write the rows stored in each folder of ``stored`` as one file in a folder of the same name, several at a time."""

    def write(path: str) -> None:
        rows = spark.read.schema(schema).parquet(path).coalesce(1)
        rows.write.mode("error").format(fmt).options(**options).save(f"{staging}/{path.rsplit('/', 1)[1]}")

    with ThreadPoolExecutor(16) as pool:
        for _ in pool.map(write, fs.list_dirs(spark, stored)):
            pass


def _move_into_place(spark: SparkSession, src: str, target: str) -> str:
    if fs.exists(spark, target):
        fs.rename(spark, target, fs.previous_version_path(target))
    fs.rename(spark, src, target)
    return target
