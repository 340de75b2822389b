"""Landed transactions checked against the site master and the product hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harmonia.functions.text import is_blank
from harmonia.operators.sales import transaction_conversions
from harmonia.sinks.tables import safe_overwrite

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def _filled(col: str) -> Column:
    return F.col(col).isNotNull() & ~is_blank(col)


def transaction_problems(transactions: DataFrame, sites: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Every transaction row unchanged, with the names of the checks it fails.

    date: no readable transaction time. amount: no readable amount. site: missing or not in the site
    master. currency: missing, or not the site's; any currency passes where the site's is not known.
    product: missing or in no country's hierarchy. Site and product codes compare as exact text.
    Both lookups hold one row per code and are joined as measured: by broadcast while small, else by
    shuffle with hot sites split.
    """
    known_sites = sites.select(F.col("SITE_ID").alias("__site"), F.when(_filled("CURRENCY"), F.upper(
        F.trim("CURRENCY"))).alias("__currency"))
    products = hierarchy.select(F.col("Sub_Category_Code").alias("__product")).where("__product IS NOT NULL").distinct()
    joined = (transactions.join(known_sites, F.col("SITE_ID") == F.col("__site"), "left")
              .join(products, F.col("LOCAL_PRODUCT_GROUP") == F.col("__product"), "left"))
    read = transaction_conversions()
    wrong_currency = F.coalesce(F.upper(F.trim("CURRENCY")) != F.col("__currency"), F.lit(False))
    checks = {
        "date": read["transaction_ts"].isNull(),
        "amount": read["amount"].isNull(),
        "site": F.col("__site").isNull(),
        "currency": ~_filled("CURRENCY") | wrong_currency,
        "product": F.col("__product").isNull(),
    }
    problems = F.array_compact(F.array(*[F.when(failed, name) for name, failed in checks.items()]))
    return joined.select(*transactions.columns, problems.alias("problems"))


def store_validated(checked: DataFrame, path: str) -> DataFrame:
    """Write accepted and quarantined rows in one pass, as two folders of one table; returns it.

    ``<path>/status=accepted`` holds the rows without problems, ``<path>/status=quarantined`` the
    others with theirs; reading ``path`` gives all rows and their status.
    """
    status = F.when(F.size("problems") == 0, ACCEPTED).otherwise(QUARANTINED)
    safe_overwrite(checked.withColumn("status", status), path, partition_by=["status"])
    return read_validated(checked.sparkSession, path, checked.schema)


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType(schema.fields).add("status", "string")).parquet(path)
