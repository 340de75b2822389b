"""Which columns of different tables hold the same keys."""

from harmonia.operators.discovery import column_values, joinable_columns


def tables(spark):
    parts = [("0012", " A ", 7), ("12", " ", None), ("", "a", 7), (None, "000", 7), ("0012", " A ", 7)]
    return {"parts": spark.createDataFrame(parts, "code string, label string, amount int"),
            "orders": spark.createDataFrame([("12 ", 1.5), ("A", 2.5), ("0", None), ("\t\n", 0.5)], "key string, price double")}


def test_values_are_trimmed_and_blank_ones_left_out(spark):
    found = sorted((r.column.table_name, r.column.column_name, r.value) for r in column_values(tables(spark)).collect())
    assert found == [("orders", "key", "0"), ("orders", "key", "12"), ("orders", "key", "A"), ("parts", "amount", "7"),
                     ("parts", "code", "12"), ("parts", "label", "0"), ("parts", "label", "A"), ("parts", "label", "a")]


def test_pairs_count_distinct_values(spark):
    found = {(r.column_name, r.other_column): (r.column_values, r.shared_values) for r in joinable_columns(tables(spark)).collect()}
    assert found == {("code", "key"): (1, 1), ("key", "code"): (3, 1), ("label", "key"): (3, 2), ("key", "label"): (3, 2)}
