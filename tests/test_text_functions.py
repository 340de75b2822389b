import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harmonia.functions.text import (
    contains_question_mark, has_special_char, is_blank, null_if_contains,
)

# Python's own reading of "special": not an ASCII letter or digit and not white space.
def python_special(s):
    if s is None:
        return False
    return re.search(r"[^a-zA-Z0-9\s]", s) is not None


@pytest.mark.parametrize("value,expected", [
    ("Oil 5W30", False), (None, False), ("", False), ("ab\tc", False), ("ab c", False),
    ("5W-30", True), ("1.5", True), ("a_b", True), ("Köln", True), ("?", True),
    ("line break", False), ("x　y", False), ("emoji \U0001F600", True),
])
def test_special_char_flag(spark, value, expected):
    row = spark.createDataFrame([(value,)], "v string").select(has_special_char("v")).first()
    assert row[0] is expected


@given(st.lists(st.text(max_size=12), min_size=1, max_size=25))
@settings(max_examples=15, deadline=None)
def test_special_char_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(has_special_char("v")).collect()]
    assert got == [python_special(v) for v in values]


@pytest.mark.parametrize("value,expected", [
    ("?", None), ("a??b", None), ("Why?", None), ("？", "？"), ("�", "�"),
    ("plain", "plain"), (None, None),
])
def test_null_if_contains(spark, value, expected):
    row = spark.createDataFrame([(value,)], "v string").select(null_if_contains("v")).first()
    assert row[0] == expected


@pytest.mark.parametrize("value,expected", [
    ("", True), ("   ", True), ("\t ", True), (" a ", False), (None, False),
])
def test_is_blank(spark, value, expected):
    assert spark.createDataFrame([(value,)], "v string").select(is_blank("v")).first()[0] is expected


def test_contains_question_mark_null_is_false(spark):
    df = spark.createDataFrame([(None,), ("a?",)], "v string")
    assert [r[0] for r in df.select(contains_question_mark(F.col("v"))).collect()] == [False, True]
