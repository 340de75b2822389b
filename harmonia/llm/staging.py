"""Intermediate tables in the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.session import scratch_folder
from harmonia.sinks.fs import remove_own


# The column that tells rows apart whatever their ids are.
ROW = "__row"


def numbered(frame: DataFrame) -> DataFrame:
    """Store a frame with a number of its own in ``ROW`` for every row, which stays the same at every reading."""
    return stored(frame.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def privately_named(frame: DataFrame, *kept: str) -> tuple[DataFrame, list[Column]]:
    """The frame with names of its own for all columns but ``kept``, and the columns that turn them back.

    Operators can then add columns without regard to the names that are there.
    """
    names = [c if c in kept else f"__{k}" for k, c in enumerate(frame.columns)]
    return frame.toDF(*names), [F.col(name).alias(c) for name, c in zip(names, frame.columns, strict=True)]


_WRITTEN: set[str] = set()
# Without this, Spark keeps what a job has shuffled until the driver's memory is next tidied up.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet under ``spark.checkpoint.dir`` and return it read back.

    What was shuffled for it is removed from the executors' disks once it is written.
    """
    spark, path = frame.sparkSession, scratch_folder(frame.sparkSession, purpose)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    _WRITTEN.add(path.rsplit("/", 1)[1])
    return spark.read.schema(frame.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` wrote in this process, once nothing that is still to run reads them."""
    for table in tables:
        for path in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            if path.rsplit("/", 1)[1] in _WRITTEN:
                remove_own(table.sparkSession, path)
                _WRITTEN.discard(path.rsplit("/", 1)[1])
