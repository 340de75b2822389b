"""Physical-plan checks: shuffles, scans and Python evaluation stay where they belong."""

import os
import re

import pytest

from harmonia.operators.repair import damaged_text_repairs
from harmonia.plans import queries as q


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_curation_has_one_shuffle(spark, tables_dir):
    plan = physical(q.curated_materials(spark, tables_dir))
    assert shuffles(plan) == 1
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["question_mark_profile", "post_clean_check", "column_null_profile",
                                  "material_special_char_rate"])
def test_profiles_read_each_table_once(spark, tables_dir, name):
    plan = physical(getattr(q, name)(spark, tables_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == (2 if name == "column_null_profile" else 1)


@pytest.mark.parametrize("name", ["curated_materials", "harmonised_master", "question_mark_profile",
                                  "material_special_char_rate", "material_snapshot_diff",
                                  "material_current", "daily_site_sales", "fx_rate_upsert",
                                  ])
def test_no_python_evaluation(spark, tables_dir, name):
    plan = physical(getattr(q, name)(spark, tables_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_snapshot_diff_shuffles_history_once(spark, tables_dir):
    plan = physical(q.material_snapshot_diff(spark, tables_dir))
    # The rows move once, hashed on part and plant; the other exchange carries only the tags.
    assert len(re.findall(r"Exchange hashpartitioning\(O8_PART_NO", plan)) == 1
    assert shuffles(plan) == 2


def test_scans_prune_columns(spark, tables_dir):
    plan = physical(q.vendor_special_char_rate(spark, tables_dir))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "source_file" not in read and "VENDOR_COUNTRY_CODE" not in read


def test_price_history_shuffles_once(spark, tables_dir):
    plan = physical(q.material_price_history(spark, tables_dir))
    assert shuffles(plan) == 1


def sorted_before_shuffle(df) -> bool:
    """Whether a task sorts the material rows it reads before they are shuffled."""
    lines = physical(df).splitlines()
    scan = next(k for k, line in enumerate(lines) if "FileScan parquet" in line and "O8_PART_NO" in line)
    shuffle = max(k for k in range(scan) if "Exchange hashpartitioning" in lines[k])
    return any("Sort " in line for line in lines[shuffle:scan])


@pytest.mark.parametrize("columns", [
    ["O8_PART_NO", "PLANT_CODE", "STANDARD_PRICE", "O8_SUPPLIER_CODE", "O8_PART_STATUS"],
    ["O8_PART_NO", "O8_PHASE_OUT_DATE"],
    ["O8_PART_NO", "PLANT_CODE", "O8_SUPPLIER_CODE"],
])
def test_current_materials_are_shuffled_before_they_are_sorted(spark, tables_dir, columns):
    assert not sorted_before_shuffle(q.material_current(spark, tables_dir).select(*columns))


def test_stock_is_shuffled_before_it_is_sorted(spark, tables_dir):
    assert not sorted_before_shuffle(q.replenishment_plan(spark, tables_dir))


def test_joinable_columns_trim_distinct_values_only(spark, tables_dir):
    lines = physical(q.joinable_columns(spark, tables_dir)).splitlines()
    scans = [k for k, line in enumerate(lines) if "FileScan parquet" in line]
    assert scans and any("regexp_replace" in line for line in lines)
    for scan in scans:
        shuffle = max(k for k in range(scan) if "Exchange hashpartitioning" in lines[k])
        assert not any("regexp_replace" in line for line in lines[shuffle:scan])


def test_damaged_values_are_looked_for_once(spark, tables_dir):
    repairs = damaged_text_repairs(spark.read.parquet(os.path.join(tables_dir, "material_snapshot.parquet")))
    # What is left to read are the sound values.
    assert physical(repairs).count("FileScan parquet") == 1
