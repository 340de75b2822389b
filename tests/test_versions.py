"""The stored history of versions, merged snapshot by snapshot."""

import datetime as dt

import pytest

from harmonia.operators.versions import merge_versions, read_versions
from tests.compare import bag

KEY = ["part", "plant"]
JAN, FEB, MAR, APR = "20260113", "20260213", "20260313", "20260413"


def day(tag):
    return dt.datetime.strptime(tag, "%Y%m%d").date()


def merge(spark, history, tag, rows):
    merge_versions(history, spark.createDataFrame(rows, "part string, plant string, price string"), tag, KEY)


def versions(spark, history):
    schema = spark.createDataFrame([], "part string, plant string, price string").schema
    return [tuple(r) for r in read_versions(spark, history, schema).collect()]


def test_changes_gaps_and_repeated_merges(spark, scratch):
    history = f"{scratch}/history"
    merge(spark, history, JAN, [("a", "1", "5"), ("b", None, None), ("c", "1", "7")])
    merge(spark, history, FEB, [("a", "1", "5"), ("b", None, None)])
    merge(spark, history, MAR, [("a", "1", "6"), ("b", None, None), ("c", "1", "7")])
    expected = [
        ("a", "1", "5", day(JAN), day(MAR)), ("a", "1", "6", day(MAR), None),
        ("b", None, None, day(JAN), None),
        ("c", "1", "7", day(JAN), day(FEB)), ("c", "1", "7", day(MAR), None)]
    assert bag(versions(spark, history)) == bag(expected)
    merge(spark, history, MAR, [("a", "1", "6"), ("b", None, None), ("c", "1", "7")])
    assert bag(versions(spark, history)) == bag(expected)
    merge(spark, history, APR, [])
    assert all(valid_to is not None for *_, valid_to in versions(spark, history))


def test_older_snapshot_is_refused(spark, scratch):
    merge(spark, f"{scratch}/h", FEB, [("a", "1", "5")])
    with pytest.raises(ValueError, match="older"):
        merge(spark, f"{scratch}/h", JAN, [("a", "1", "5")])
