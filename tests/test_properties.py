"""Property checks over generated rows: join row counts, dedupe and cleaning laws."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from harmonia.operators.transform import distinct_rows, null_out_matches

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot", "0042", "42", " a"]))


cells = st.one_of(st.none(), st.sampled_from(["x", "x?", "?", "？", "", " "]))


@given(st.lists(st.tuples(cells, cells), max_size=30))
@settings(max_examples=12, deadline=None)
def test_dedupe_and_cleaning_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    once = distinct_rows(df)
    assert sorted(distinct_rows(once).collect(), key=repr) == sorted(once.collect(), key=repr)
    cleaned = null_out_matches(df, "?")
    again = null_out_matches(cleaned, "?")
    assert sorted(again.collect(), key=repr) == sorted(cleaned.collect(), key=repr)
    assert cleaned.count() == df.count()
    before_nulls = df.where(F.col("a").isNull()).count()
    assert cleaned.where(F.col("a").isNull()).count() >= before_nulls
