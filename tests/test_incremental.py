import re
import uuid

from pyspark.sql import functions as F

from harmonia.functions.files import snapshot_tag
from harmonia.plans import curation
from harmonia.plans.incremental import (
    add_snapshot, create_distinct_table, curated_from_table, new_rows,
)
from tests.compare import bag


def test_adding_snapshots_one_by_one_equals_full_curation(spark, tables_dir, scratch):
    rows = spark.read.parquet(f"{tables_dir}/material_snapshot.parquet")
    tags = sorted(r[0] for r in rows.select(snapshot_tag().alias("t")).distinct().collect())
    table = f"distinct_materials_{uuid.uuid4().hex[:8]}"
    of = lambda t: rows.where(snapshot_tag() == t)
    create_distinct_table(spark, table, f"{scratch}/distinct", of(tags[0]), buckets=8)
    for t in tags[1:]:
        add_snapshot(spark, table, of(t))
    assert add_snapshot(spark, table, of(tags[-1])) == 0
    full = curation.curate_materials(rows)
    assert bag(curated_from_table(spark, table).collect()) == bag(full.collect())

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = new_rows(spark, table, of(tags[-1]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The stored table is read by bucket; only the incoming snapshot passes through exchanges.
    assert "Bucketed: true" in plan
    assert "SortMergeJoin [row_fingerprint" in plan
    stored_side = plan.split("SortMergeJoin")[1].split("Bucketed: true")[0]
    assert stored_side.count("Exchange") == 1
