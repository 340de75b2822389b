"""Report and job entry points over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; the caller decides
when to act on it. A few first run a small, bounded action to choose their
plan (a size check before broadcasting, the hot-key list, graph rounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.functions.parse import parse_decimal
from harmonia.functions.text import WHITESPACE_CLASS
from harmonia.operators import (
    demand, discovery, forecast, graph, history, masters, matching, quality, release,
    repair, sales, schedule, stock, validation, versions,
)
from harmonia.operators.transform import constant_enrich as add_constants
from harmonia.operators.transform import null_out_matches, union_all
from harmonia.plans import curation, stages
from harmonia.session import materialize, scratch_folder
from harmonia.schema import (
    FX_DATA_COLUMNS, MATERIAL_CHECKED_COLUMNS, MATERIAL_COLUMNS, MATERIAL_OUTPUT_COLUMNS,
    VENDOR_CHECKED_COLUMNS, VENDOR_COLUMNS,
)
from harmonia.sinks.fs import list_dirs
from harmonia.sinks.tables import safe_overwrite
from harmonia.sources.tables import read_named_table, snapshot_rows


def _materials(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_table(spark, folder, "material_snapshot")


def _vendors(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_table(spark, folder, "vendor_extract")


def curated_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3 materials over all snapshots (23 business columns)."""
    return curation.curate_materials(_materials(spark, folder))


def curated_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3 vendors: complete rows under business names."""
    return curation.curate_vendors(_vendors(spark, folder))


# Vendor tables up to this many rows are broadcast to the published join.
VENDOR_BROADCAST_ROWS = 500_000


def merged_snapshots(spark: SparkSession, folder: str, tags: list[str] | None = None) -> DataFrame:
    """Distinct 58-column rows of the chosen snapshot tags (all by default)."""
    rows = _materials(spark, folder)
    if tags is not None:
        tags = list(tags)
        # The substring test reaches the Parquet reader (row groups and files are skipped);
        # the exact tag test then decides.
        maybe = F.lit(False)
        for t in tags:
            maybe = maybe | F.col("source_file").contains(t)
        rows = rows.where(maybe & F.regexp_extract("source_file", r"(\d{8})", 1).isin(tags))
    return curation.distinct_materials(rows)


def snapshots_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of all snapshot files, concatenated by column position.

    The rows are stored by file once, so that each file's frame reads its own folder only.
    """
    by_file = scratch_folder(spark, "snapshots-by-file")
    rows = _materials(spark, folder).select("source_file", *MATERIAL_COLUMNS)
    safe_overwrite(rows, by_file, partition_by=["source_file"])
    columns = rows.drop("source_file").schema
    return union_all([spark.read.schema(columns).parquet(path) for path in list_dirs(spark, by_file)], by_name=False)


def materials_without_question_marks(spark: SparkSession, folder: str) -> DataFrame:
    """All material rows and columns with every text cell containing '?' set to NULL."""
    return null_out_matches(_materials(spark, folder), "?")


def vendor_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor row plus isValid: 1 when the six declared fields are all present."""
    return quality.completeness_flag(_vendors(spark, folder), VENDOR_COLUMNS)


def vendor_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor rows failing the completeness rule, naming their missing fields."""
    return quality.reject_incomplete(_vendors(spark, folder), VENDOR_COLUMNS)


def snapshot_by_tag(spark: SparkSession, folder: str, tag: str = "20260313") -> DataFrame:
    """Material rows of the files whose names contain the snapshot tag."""
    return snapshot_rows(_materials(spark, folder), tag)


def enriched_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Curated materials with the constant column Enriched = 'EnrichedValue'."""
    return add_constants(curated_materials(spark, folder), {"Enriched": "EnrichedValue"})


def material_special_char_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct material rows with a special character in a checked column."""
    distinct = curation.distinct_materials(_materials(spark, folder))
    return quality.flag_rate(distinct, quality.any_special_char(MATERIAL_CHECKED_COLUMNS))


def vendor_special_char_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of complete vendor rows with a special character in a checked column."""
    complete = curation.complete_vendors(_vendors(spark, folder))
    return quality.flag_rate(complete, quality.any_special_char(VENDOR_CHECKED_COLUMNS))


def special_char_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct material rows with a special character, naming the flagged checked columns."""
    distinct = curation.distinct_materials(_materials(spark, folder))
    flagged = distinct.withColumn("flagged_columns",
                                  quality.special_char_columns(MATERIAL_CHECKED_COLUMNS))
    return flagged.where(F.size("flagged_columns") > 0)


def question_mark_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per material column: distinct rows containing '?' and their share."""
    distinct = curation.distinct_materials(_materials(spark, folder))
    return quality.question_mark_profile(distinct, MATERIAL_COLUMNS)


def question_mark_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Material columns with at least one cell containing '?'."""
    distinct = curation.distinct_materials(_materials(spark, folder))
    return quality.question_mark_columns(distinct, MATERIAL_COLUMNS)


def post_clean_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per material column: cells containing '?' before and after cleaning."""
    distinct = curation.distinct_materials(_materials(spark, folder))
    return quality.post_clean_check(distinct, MATERIAL_COLUMNS)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and blank cells per column of the material and vendor extracts."""
    return (quality.null_profile(_materials(spark, folder), "material_snapshot")
            .unionByName(quality.null_profile(_vendors(spark, folder), "vendor_extract")))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact NULLs and approximate distinct values per material column."""
    return quality.approx_cardinality(_materials(spark, folder))


def duplicate_vendor_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor account numbers held by more than one complete vendor row."""
    vendors = curated_vendors(spark, folder)
    row = F.struct(*[F.col(c) for c in vendors.columns])
    return (vendors.groupBy("VendorAccountNumber")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(row).alias("distinct_rows"))
            .where(F.col("row_count") > 1))


def orphan_supplier_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier codes matching no vendor, their row counts, and whether zero padding would match.

    Materials are first reduced to one row per code (partial aggregation), so
    both joins run on the distinct codes, not on the material rows.
    """
    codes = (curated_materials(spark, folder).groupBy("SupplierCode")
             .agg(F.count(F.lit(1)).alias("material_rows")))
    keys = curated_vendors(spark, folder).select(
        F.col("VendorAccountNumber").alias("key")).distinct()
    orphans = codes.join(keys, codes["SupplierCode"] == keys["key"], "left_anti")
    padded = F.when(F.col("SupplierCode").rlike(r"^[0-9]{1,9}$"),
                    F.lpad("SupplierCode", 10, "0"))
    with_pad = orphans.withColumn("padded", padded)
    matched = with_pad.join(keys, with_pad["padded"] == keys["key"], "left")
    return matched.select("SupplierCode", "material_rows",
                          F.col("key").isNotNull().alias("padded_match"))


def supplier_part_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows, distinct parts and share of all rows per supplier code."""
    counts = materialize(curated_materials(spark, folder).groupBy("SupplierCode")
                         .agg(F.count(F.lit(1)).alias("material_rows"),
                              F.count_distinct("PartNumber").alias("distinct_parts")))
    total = counts.agg(F.sum("material_rows")).first()[0] or 0
    return counts.select("SupplierCode", "material_rows", "distinct_parts",
                         F.try_divide(F.col("material_rows") * 100.0, F.lit(total))
                         .alias("share_pct"))


# --- material history -------------------------------------------------------------------------

def _tagged_materials(spark: SparkSession, folder: str) -> DataFrame:
    return history.with_snapshot_tag(_materials(spark, folder))


def material_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current material table: per part and plant, the latest snapshot's row."""
    rows = _tagged_materials(spark, folder).where(F.col("O8_PART_NO").isNotNull())
    cur = history.current_rows(rows, ["O8_PART_NO", "PLANT_CODE"], MATERIAL_COLUMNS)
    rest = [c for c in MATERIAL_COLUMNS if c not in ("O8_PART_NO", "PLANT_CODE")]
    return cur.select("O8_PART_NO", "PLANT_CODE", *rest, "first_tag", "last_tag")


def material_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Parts added, removed or changed between consecutive snapshots."""
    rows = _tagged_materials(spark, folder).where(F.col("O8_PART_NO").isNotNull())
    return history.snapshot_diff(rows, ["O8_PART_NO", "PLANT_CODE"], MATERIAL_COLUMNS)


def material_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Part and plant pairs with several curated versions, naming the differing columns."""
    cur = curated_materials(spark, folder).where(F.col("PartNumber").isNotNull())
    return history.version_conflicts(cur, ["PartNumber", "PlantCode"], MATERIAL_OUTPUT_COLUMNS)


def _successors(tagged: DataFrame) -> DataFrame:
    """(node, succ): the replacement that each part names in its latest snapshot."""
    per_tag = tagged.where("O8_PART_NO IS NOT NULL").groupBy("O8_PART_NO", "snapshot_tag").agg(
        F.min("O8_REPLACEMENT_PART").alias("succ"))
    latest = per_tag.groupBy("O8_PART_NO").agg(F.max_by("succ", "snapshot_tag").alias("succ"))
    return latest.where(F.col("succ").isNotNull()).select(F.col("O8_PART_NO").alias("node"), "succ")


def replacement_part_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each part's replacement chain followed to its final successor."""
    rows = _tagged_materials(spark, folder).where(F.col("O8_PART_NO").isNotNull())
    resolved = graph.resolve_successors(_successors(rows), rows.select(F.col("O8_PART_NO").alias("node")))
    return resolved.select(F.col("node").alias("O8_PART_NO"), F.col("final").alias("final_part"),
                           "hops", "status")


def vendor_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor accounts grouped with those sharing an account or a normalised name and postal code."""
    v = _vendors(spark, folder)
    name = F.regexp_replace(F.lower("VENDOR_NAME_1"), r"[^\p{L}\p{Nd}]", "")
    postal = F.regexp_replace(F.upper("VENDOR_POSTAL_CODE"), f"[{WHITESPACE_CLASS}]", "")
    link = F.when((F.length(name) > 0) & (F.length(postal) > 0),
                  F.concat(name, F.lit("\u0001"), postal))
    members = v.where(F.col("VENDOR_OR_CREDITOR_ACCOUNT_NO").isNotNull()).select(
        F.col("VENDOR_OR_CREDITOR_ACCOUNT_NO").alias("member"), link.alias("link"))
    labels = graph.connected_labels(members)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("member").alias("VENDOR_OR_CREDITOR_ACCOUNT_NO"), F.col("label").alias("cluster_id"),
        "cluster_size")


# --- exchange rates ---------------------------------------------------------------------------

def _fx(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_table(spark, folder, "fx_rate_feed")


# --- transactions -----------------------------------------------------------------------------

def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_table(spark, folder, "pos_transactions")


def routed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows with their route from the file-name prefix."""
    return sales.route_transactions(_transactions(spark, folder))


def conform_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions."""
    return sales.conform_transactions(_transactions(spark, folder))


def daily_site_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily transactions, amount and quantity per site and currency."""
    return sales.daily_site_sales(sales.conform_transactions(_transactions(spark, folder)))


# --- customers, hierarchy, demand -------------------------------------------------------------

def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer master, one row per customer code."""
    return masters.current_customers(read_named_table(spark, folder, "customer_sheet"))


def current_product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Current product hierarchy, one row per sub-category and country."""
    return masters.current_product_hierarchy(read_named_table(spark, folder, "product_hierarchy"))


def demand_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error per plant and month."""
    return demand.forecast_accuracy(read_named_table(spark, folder, "demand_forecast"))


def control_table(spark: SparkSession, folder: str) -> DataFrame:
    """The control table with trimmed names and paths, one row per object."""
    return stages.read_control_table(read_named_table(spark, folder, "control_objects"))


def demand_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted monthly demand for the material, customer and plant months with no actual yet."""
    return forecast.forecast_open_months(read_named_table(spark, folder, "demand_forecast"))


# --- further checks on the landed data ------------------------------------------------------

def supplier_code_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan supplier codes that a trim or zero padding would match to a vendor account.

    One row per orphan code and working repair: the code, its curated rows, the
    repaired code, the repair ('trim', 'zero_pad' or 'trim_zero_pad') and how
    many curated vendor rows hold the repaired code. Codes and vendor keys are
    first reduced to one row each, so both joins run on distinct keys.
    """
    codes = (curated_materials(spark, folder).where(F.col("SupplierCode").isNotNull())
             .groupBy("SupplierCode").agg(F.count(F.lit(1)).alias("material_rows")))
    keys = (curated_vendors(spark, folder).groupBy(F.col("VendorAccountNumber").alias("key"))
            .agg(F.count(F.lit(1)).alias("vendor_rows")))
    orphans = codes.join(keys, codes["SupplierCode"] == keys["key"], "left_anti")
    trimmed = F.regexp_replace("SupplierCode", f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
    padded = F.when(F.col("SupplierCode").rlike(r"^[0-9]{1,9}$"), F.lpad("SupplierCode", 10, "0"))
    trim_padded = F.when((trimmed != F.col("SupplierCode")) & trimmed.rlike(r"^[0-9]{1,9}$"), F.lpad(trimmed, 10, "0"))
    candidates = orphans.select("SupplierCode", "material_rows", F.explode(F.array(
        F.struct(trimmed.alias("code"), F.lit("trim").alias("repair")),
        F.struct(padded.alias("code"), F.lit("zero_pad").alias("repair")),
        F.struct(trim_padded.alias("code"), F.lit("trim_zero_pad").alias("repair")))).alias("c"))
    return (candidates.where(F.col("c.code").isNotNull() & (F.col("c.code") != F.col("SupplierCode")))
            .join(keys, F.col("c.code") == keys["key"])
            .select("SupplierCode", "material_rows", F.col("c.code").alias("repaired_code"),
                    F.col("c.repair").alias("repair"), "vendor_rows"))


def late_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Material snapshot files that landed after a file of a later snapshot had landed.

    One row per such file: its name, tag, landing time, and the earliest
    landing time among files of later tags. The per-file table has one row per
    landed file, so ordering it in one window is cheap.
    """
    files = (_tagged_materials(spark, folder).groupBy("source_file", "snapshot_tag")
             .agg(F.max("file_modified").alias("file_modified")))
    per_tag = files.groupBy("snapshot_tag").agg(F.min("file_modified").alias("tag_first"))
    ahead = per_tag.select("snapshot_tag", F.min("tag_first").over(
        Window.orderBy(F.col("snapshot_tag").desc()).rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_landed"))
    return (files.join(ahead, "snapshot_tag")
            .where(F.col("file_modified") > F.col("next_landed"))
            .select("source_file", "snapshot_tag", "file_modified",
                    F.col("next_landed").alias("later_snapshot_landed")))


def vendor_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """One surviving vendor record per duplicate cluster.

    Clusters are those of ``vendor_duplicate_clusters``. Among the cluster's
    complete rows (six declared fields present) the newest file wins: the
    largest eight-digit date in the file name, a name without a date counting
    as oldest; then the greater file name, then the smallest row. Output: the
    cluster id and size, the surviving row's six fields, its file, and how many
    complete rows the cluster had. A cluster without a complete row gives no record.
    """
    v = _vendors(spark, folder)
    clusters = vendor_duplicate_clusters(spark, folder)
    complete = curation.complete_vendors(v).withColumn(
        "file_date", F.coalesce(F.regexp_extract("source_file", r"(\d{8})", 1), F.lit("")))
    member = complete.join(clusters, "VENDOR_OR_CREDITOR_ACCOUNT_NO")
    order = [F.col("file_date").desc(), F.col("source_file").desc()] + [
        F.col(c).asc_nulls_first() for c in VENDOR_COLUMNS]
    counted = member.withColumn("complete_rows", F.count(F.lit(1)).over(
        Window.partitionBy("cluster_id")))
    best = history.latest_per_key(counted, ["cluster_id"], order)
    return best.select("cluster_id", "cluster_size", *VENDOR_COLUMNS, "source_file",
                       "complete_rows")


def material_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Standard-price changes per part and plant between the snapshots holding them.

    In each snapshot tag a part and plant takes the row the current table would
    take (latest file time, then the smallest row) and its price is read as
    decimal(18,2), a decimal comma accepted. One row per tag whose price differs
    (NULL counting as a value) from the key's previous tag: both tags, both
    prices, the change and the change in percent. Rows are shuffled once, on
    the key; both windows reuse that partitioning.
    """
    key = ["O8_PART_NO", "PLANT_CODE"]
    rows = _tagged_materials(spark, folder).where(F.col("O8_PART_NO").isNotNull()) \
        .repartition(*[F.col(k) for k in key])
    per_tag = history.latest_per_key(
        rows, key + ["snapshot_tag"],
        [F.col("file_modified").desc()] + [F.col(c).asc_nulls_first() for c in MATERIAL_COLUMNS])
    priced = per_tag.select(*key, "snapshot_tag",
                            parse_decimal("STANDARD_PRICE", 18, 2, signed=False).alias("standard_price"))
    by_key = Window.partitionBy(*[F.col(k) for k in key]).orderBy("snapshot_tag")
    walked = (priced.withColumn("previous_tag", F.lag("snapshot_tag").over(by_key))
              .withColumn("previous_price", F.lag("standard_price").over(by_key)))
    changed = walked.where(F.col("previous_tag").isNotNull()
                           & ~F.col("standard_price").eqNullSafe(F.col("previous_price")))
    change = F.col("standard_price") - F.col("previous_price")
    return changed.select(*key, "snapshot_tag", "previous_tag", "previous_price", "standard_price",
                          change.alias("change"),
                          (F.try_divide(change.cast("double"), F.col("previous_price").cast("double"))
                           * 100).alias("change_pct"))


def damaged_material_rows(spark: SparkSession, folder: str, pattern: str = r"\?+",
                          columns: list[str] | None = None) -> DataFrame:
    """Distinct material rows in which a listed column (any by default) matches a text pattern."""
    distinct = curation.distinct_materials(_materials(spark, folder))
    return quality.pattern_filter(distinct, columns or MATERIAL_COLUMNS, pattern)


def supplier_name_match(spark: SparkSession, folder: str) -> DataFrame:
    """For supplier codes that match no vendor, the vendor with the most similar name."""
    return matching.match_suppliers_to_vendors(_materials(spark, folder), _vendors(spark, folder))


def material_version_history(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Every version of a part and plant with its dates, from all snapshots merged into a stored table.

    The table is kept at ``history_path``, or in the session's working folder.
    """
    target = history_path or scratch_folder(spark, "material-history")
    return versions.merge_material_snapshots(_tagged_materials(spark, folder), target,
                                             scratch_folder(spark, "material-snapshots"))


def restore_damaged_text(spark: SparkSession, folder: str, restored_path: str | None = None) -> DataFrame:
    """What each damaged material value can be restored to; the restored rows are stored.

    The rows go to ``restored_path``, or to the session's working folder.
    """
    materials = _materials(spark, folder)
    repairs = materialize(repair.damaged_text_repairs(materials))
    safe_overwrite(repair.restore_cells(materials, repairs),
                   restored_path or scratch_folder(spark, "restored-materials"))
    return repairs


def stockout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, the parts whose forecast demand uses up their stock, and when."""
    return stock.stockout_forecast(_tagged_materials(spark, folder), read_named_table(spark, folder, "demand_forecast"))


def missing_rate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days, weeks or months for which a scheduled exchange-rate feed delivered no file."""
    return schedule.missing_feed_periods(read_named_table(spark, folder, "feed_config"), _fx(spark, folder))


def validate_transactions(spark: SparkSession, folder: str, stored_path: str | None = None) -> DataFrame:
    """Transactions with the checks they fail; accepted and quarantined rows are stored apart.

    The table goes to ``stored_path``, or to the session's working folder.
    """
    return _validated_transactions(spark, folder, stored_path).drop("status")


def _validated_transactions(spark: SparkSession, folder: str, stored_path: str | None) -> DataFrame:
    checked = validation.transaction_problems(
        _transactions(spark, folder), read_named_table(spark, folder, "site_master"),
        read_named_table(spark, folder, "product_hierarchy"))
    return validation.store_validated(checked, stored_path or scratch_folder(spark, "validated-transactions"))


def supplier_demand_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast demand per customer region that depends on each supplier."""
    return demand.supplier_exposure(read_named_table(spark, folder, "demand_forecast"),
                                    material_current(spark, folder), current_customers(spark, folder))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's site sales changed after the month, as transactions arrived in later files."""
    return sales.sales_restatements(_transactions(spark, folder))


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly orders that keep each part at its buffer, planned from every snapshot."""
    return stock.replenishment_plan(_tagged_materials(spark, folder), read_named_table(spark, folder, "demand_forecast"))


def release_snapshots(spark: SparkSession, folder: str, released_path: str | None = None) -> DataFrame:
    """Which snapshots are good enough to be curated; the rows of all are stored, held ones apart.

    The rows go to ``released_path``, or to the session's working folder.
    """
    tagged = _tagged_materials(spark, folder)
    checked = release.check_snapshots(tagged)
    release.store_released(tagged, checked, released_path or scratch_folder(spark, "released-snapshots"))
    return checked


def reassign_phased_out_demand(spark: SparkSession, folder: str, planned_path: str | None = None) -> DataFrame:
    """Demand passed on from phased-out parts to the replacement active in that month, as stored.

    The table goes to ``planned_path``, or to the session's working folder.
    """
    planned = demand.reassign_phased_out(read_named_table(spark, folder, "demand_forecast"), material_current(spark, folder),
                                         _successors(_tagged_materials(spark, folder)))
    target = planned_path or scratch_folder(spark, "planned-demand")
    safe_overwrite(planned, target)
    return spark.read.schema(planned.schema).parquet(target)


# The landed tables whose columns are compared.
LANDED_TABLES = ["material_snapshot", "vendor_extract", "control_objects", "feed_config", "fx_rate_feed", "customer_sheet",
                 "demand_forecast", "pos_transactions", "product_hierarchy", "site_master", "fx_rate_type"]


def joinable_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of different landed tables that hold the same keys."""
    return discovery.joinable_columns({name: read_named_table(spark, folder, name) for name in LANDED_TABLES})
