"""The control table, from a database query or a stored copy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, query: str,
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """All rows of a SQL query run in a database.

    For a large table pass ``dbtable`` with ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` in ``options`` instead, so the read is split.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if query:
        reader = reader.option("query", query)
    return reader.options(**(options or {})).load()
