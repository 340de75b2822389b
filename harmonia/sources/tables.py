"""Parquet folders, stored tables and snapshot selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_named_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: StructType | None = None) -> DataFrame:
    """Read a stored table, all partitions. With a schema, partition values keep its types."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def parquet_folder_scan(spark: SparkSession, folder: str, optional: bool = False,
                        schema: StructType | None = None) -> DataFrame:
    """Read the direct children of a folder whose names end in ``.parquet`` as one table.

    Sub-folders are not descended into and other files are ignored. A missing
    folder raises, unless ``optional`` is set and a ``schema`` given, in which
    case the result is empty.
    """
    if not _exists(spark, folder):
        if optional:
            if schema is None:
                raise ValueError("an optional folder needs a schema for its empty result")
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"folder not found: {folder}")
    reader = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/*.parquet")


def snapshot_files_scan(spark: SparkSession, folder: str, tag: str) -> DataFrame:
    """Read the Parquet files of a folder whose names contain ``tag``."""
    return parquet_folder_scan_glob(spark, folder, f"*{tag}*.parquet")


def parquet_folder_scan_glob(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Read the direct-child files of a folder matching a name glob."""
    return spark.read.option("pathGlobFilter", glob).parquet(folder)


def snapshot_rows(df: DataFrame, tag: str, file_column: str = "source_file",
                  check: bool = True) -> DataFrame:
    """Rows whose file name contains ``tag`` (case-sensitive substring).

    With ``check`` a tag matching no file raises; the check reads only the
    file-name column and stops at the first match.
    """
    picked = df.where(F.col(file_column).contains(tag))
    if check and not picked.select(file_column).limit(1).collect():
        raise ValueError(f"no file name contains the snapshot tag {tag!r}")
    return picked
