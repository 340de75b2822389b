"""Stage 3 (curation) and stage 4 (harmonisation) as lazy DataFrame plans.

Materials: all snapshots are merged by name over the 58 business columns and
each distinct row kept once; only then is every cell containing '?' set to
NULL and the 23 published columns renamed. Dedupe therefore sees raw values,
and the output may hold repeated rows (two snapshots differing only in a
dropped column). The plan has exactly one shuffle, the dedupe.

Vendors: rows with all six declared fields present are kept as they are.

Published table: materials left-joined to vendors on exact key equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from collections.abc import Callable

from harmonia.operators.joins import balanced_left_join, left_join
from harmonia.operators.quality import all_present
from harmonia.operators.transform import distinct_rows, null_out_matches, rename_and_select
from harmonia.schema import (
    HARMONISED_COLUMNS, MATERIAL_BUSINESS_NAMES, MATERIAL_COLUMNS, VENDOR_BUSINESS_NAMES,
    VENDOR_COLUMNS, VENDOR_LOOKUP_COLUMNS,
)


def material_business_rows(snapshots: DataFrame) -> DataFrame:
    """The 58 business columns of material rows; file columns take no part."""
    return snapshots.select(*MATERIAL_COLUMNS)


def distinct_materials(snapshots: DataFrame) -> DataFrame:
    """Each distinct 58-column material row once, before any cleaning."""
    return distinct_rows(material_business_rows(snapshots))


def curate_materials(snapshots: DataFrame) -> DataFrame:
    """Merge, dedupe, null out '?' cells and publish 23 columns under business names."""
    cleaned = null_out_matches(distinct_materials(snapshots), "?")
    return rename_and_select(cleaned, MATERIAL_BUSINESS_NAMES)


def complete_vendors(vendors: DataFrame) -> DataFrame:
    """Vendor rows whose six declared columns are all non-NULL; blanks count as present."""
    return vendors.where(all_present(VENDOR_COLUMNS))


def curate_vendors(vendors: DataFrame) -> DataFrame:
    """Complete vendor rows under business names; no cleaning, no dedupe."""
    return rename_and_select(complete_vendors(vendors), VENDOR_BUSINESS_NAMES)


def harmonise(materials: DataFrame, vendors: DataFrame,
              hot_keys: list[tuple[str, float]] | Callable[[], list[tuple[str, float]]] | None = None,
              broadcast_max_rows: int | None = None) -> DataFrame:
    """The published 29-column table: curated materials left-joined to curated vendors.

    With ``broadcast_max_rows`` the vendor side is broadcast when its row count
    is within the bound; otherwise (or without it) the join shuffles, salting
    the hot supplier codes (a list, or a function computing it on demand).
    """
    if broadcast_max_rows is not None:
        finder = hot_keys if callable(hot_keys) else (lambda: hot_keys or [])
        joined = balanced_left_join(materials, vendors, "SupplierCode", "VendorAccountNumber",
                                    finder, broadcast_max_rows)
    else:
        listed = hot_keys() if callable(hot_keys) else hot_keys
        joined = left_join(materials, vendors, "SupplierCode", "VendorAccountNumber",
                           hot_keys=listed)
    return joined.select(*HARMONISED_COLUMNS)


def vendor_lookup(materials: DataFrame, vendors: DataFrame,
                  hot_keys: list[tuple[str, float]] | Callable[[], list[tuple[str, float]]] | None = None,
                  broadcast_max_rows: int | None = None) -> DataFrame:
    """The narrow part-to-vendor view; same rows as the published join."""
    return harmonise(materials, vendors, hot_keys, broadcast_max_rows).select(
        *VENDOR_LOOKUP_COLUMNS)
