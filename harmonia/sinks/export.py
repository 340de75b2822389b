"""Publishing a catalog table to a SQL database table over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from harmonia.sinks.tables import safe_overwrite

INT_MIN, INT_MAX = -2147483648, 2147483647


def split_int_range(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose listed columns fit a 32-bit int, with them cast to int; the other rows).

    NULL fits. Out-of-range values are never wrapped or clipped: their rows go
    to the second frame unchanged.
    """
    fits = F.lit(True)
    for c in columns:
        fits = fits & (F.col(c).isNull() | F.col(c).between(INT_MIN, INT_MAX))
    ok = df.where(fits).withColumns({c: F.col(c).cast("int") for c in columns})
    return ok, df.where(~fits)


def jdbc_table_export(df: DataFrame, url: str, table: str, narrow: list[str],
                      reject_path: str, options: Mapping[str, str] | None = None) -> int:
    """Replace a database table with ``df``, narrowing ``narrow`` columns to int.

    Rows that do not fit go to ``reject_path`` (Parquet) instead. Writes use
    ``truncate`` so the target keeps its definition, and run in parallel, one
    connection per partition (cap it with ``numPartitions`` in ``options``).
    Returns the rows exported.
    """
    ok, rejects = split_int_range(df, narrow)
    safe_overwrite(rejects, reject_path)
    obs = Observation("exported")
    counted = ok.observe(obs, F.count(F.lit(1)).alias("rows"))
    (counted.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .option("truncate", "true").options(**(options or {})).save())
    return int(obs.get["rows"])
