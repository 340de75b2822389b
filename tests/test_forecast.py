import os

import pytest
from pyspark.sql import functions as F

from harmonia.operators import forecast
from harmonia.plans import queries
from harmonia.sinks.export import split_int_range


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_beats_forecast_last_month_and_constant_on_held_out_months(spark, data_root, scale):
    demand = spark.read.parquet(os.path.join(data_root, scale, "demand_forecast.parquet"))
    m = forecast.evaluate_holdout(demand).first()
    assert m.rows > 0
    assert m.model_mae_log <= m.forecast_mae_log + 1e-9
    assert m.model_mae_log < m.latest_mae_log
    assert m.model_mae_log < 0.5 * m.constant_mae_log


def test_predictions_cover_exactly_the_open_months(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    pred = queries.demand_forecast_model(spark, tables)
    series = forecast.monthly_series(spark.read.parquet(f"{tables}/demand_forecast.parquet"))
    open_rows = series.where(F.col("actual").isNull())
    assert pred.count() == open_rows.count()
    assert pred.where(F.col("predicted_demand").isNull()).count() == 0


def test_model_learns_from_history_where_no_forecast_helps(spark):
    """Made-up demand: each material sells its own amount every month, and forecasts are missing or a third."""
    rows = [(f"M{m}", f"C{m % 3}", "P", 2024 + k // 12, k % 12 + 1, None if k == 29 else 10 * 4 ** m, None if (m + k) % 2 else 10 * 4 ** m // 3, "A")
            for m in range(6) for k in range(30)]
    demand = spark.createDataFrame(rows, "MATERIAL_NO string, CUSTOMER_CODE string, PLANT string, YEAR_NO int, MONTH_NO int, "
                                         "ACTUAL_DEMAND bigint, FORECAST_VOLUME bigint, DEMAND_CLASSIFICATION string")
    found = {r.MATERIAL_NO: r for r in forecast.forecast_open_months(demand).collect()}
    assert len(found) == 6
    for m in range(6):
        assert found[f"M{m}"].predicted_demand == pytest.approx(10 * 4 ** m, rel=0.25)


def test_months_known_before_are_never_broadcast(spark, data_root):
    """Compressed files look small to the optimiser, but these tables grow with the demand."""
    demand = spark.read.parquet(os.path.join(data_root, "sf0.01", "demand_forecast.parquet"))
    history = forecast.with_history(forecast.monthly_series(demand))
    assert "Broadcast" not in history._jdf.queryExecution().executedPlan().toString()


def test_export_split_never_wraps(spark):
    df = spark.createDataFrame([(1, 2147483647), (2, 2147483648), (3, None), (4, -2147483649)],
                               "id int, v bigint")
    ok, bad = split_int_range(df, ["v"])
    assert sorted(r.id for r in ok.collect()) == [1, 3]
    assert dict(ok.dtypes)["v"] == "int"
    assert sorted(r.v for r in bad.collect()) == [-2147483649, 2147483648]
