"""Jobs that store tables: repeated merges change nothing, and counts and audit rows are kept."""

from harmonia.plans import jobs
from tests.compare import bag


def test_merging_again_changes_nothing(spark, tables_dir, scratch):
    for merge in (jobs.merge_materials, jobs.merge_rates, jobs.merge_customers):
        target = f"{scratch}/{merge.__name__}"
        first = bag(merge(spark, tables_dir, target).collect())
        assert first and bag(merge(spark, tables_dir, target).collect()) == first


def test_published_table_is_registered(spark, tables_dir, scratch):
    published = jobs.harmonise_master(spark, tables_dir, f"{scratch}/published", table_name="published_for_test")
    assert published.count() == spark.table("published_for_test").count() == spark.read.parquet(f"{scratch}/published").count() > 0
