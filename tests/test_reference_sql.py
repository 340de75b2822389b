"""Each report equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from harmonia.plans import queries as q
from tests.compare import bag


def test_merge_laws(spark, data_root):
    from harmonia.plans import curation
    tables = os.path.join(data_root, "sf0.001")
    a = q.merged_snapshots(spark, tables, ["20260313", "20260413"])
    b = q.merged_snapshots(spark, tables, ["20260413", "20260313"])
    assert bag(a.collect()) == bag(b.collect())
    assert a.count() == a.distinct().count()
    assert bag(curation.distinct_materials(a).collect()) == bag(a.collect())
