"""Monthly demand model: learn actual demand per material and customer, predict open months.

Demand is heavy tailed (a few huge orders, some returns), so the model works on a signed log scale. A
robust linear regression learns how much to trust what was known before each month: the usual level of the
material, of the customer and of both together, the material's last month, the same calendar month of earlier
years, and the supplied forecast. What is missing has its own weight, so every open month gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.session import materialize

SERIES_KEY = ["MATERIAL_NO", "CUSTOMER_CODE", "PLANT", "YEAR_NO", "MONTH_NO"]
# Whose earlier months are averaged. Most pairs of material and customer have few months of their own.
LEVELS = {
    "pair_level": ["MATERIAL_NO", "CUSTOMER_CODE"],
    "material_level": ["MATERIAL_NO"],
    "customer_level": ["CUSTOMER_CODE"],
    "season": ["MATERIAL_NO", "MONTH_NO"],
}
KNOWN_BEFORE = [*LEVELS, "latest", "forecast_log"]


def signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def signed_exp(c: Column) -> Column:
    return F.signum(c) * F.expm1(F.abs(c))


def monthly_series(demand: DataFrame) -> DataFrame:
    """One row per material, customer, plant and month over distinct demand rows.

    ``actual`` is NULL when no row of the month has an actual; ``month_ix``
    counts months from year 0 so months can be compared and cut.
    """
    rows = demand.dropDuplicates()
    series = rows.groupBy(*SERIES_KEY).agg(
        F.when(F.count("ACTUAL_DEMAND") > 0, F.sum("ACTUAL_DEMAND")).alias("actual"),
        F.sum("FORECAST_VOLUME").alias("forecast"))
    return (series.withColumn("month_ix", F.col("YEAR_NO") * 12 + F.col("MONTH_NO") - 1)
            .withColumn("forecast_log", signed_log(F.col("forecast")))
            .withColumn("actual_log", signed_log(F.col("actual"))))


def with_history(series: DataFrame, known_until: int | None = None) -> DataFrame:
    """Add what was known before each month: the averages of ``LEVELS`` and the material's ``latest`` month.

    Actuals from month ``known_until`` on are not looked at. Each value that is missing becomes 0 and is
    marked by a ``no_...`` column. Months are summed up before they are put in order, so a customer or
    material with very many rows is a short list of months. The tables of months grow with the demand, so
    they are joined by merging and never sent whole to every task.
    """
    known = F.col("actual_log") if known_until is None else F.when(F.col("month_ix") < known_until, F.col("actual_log"))
    seen = series
    for name, keys in LEVELS.items():
        before = Window.partitionBy(*keys).orderBy("month_ix").rowsBetween(Window.unboundedPreceding, -1)
        months = series.groupBy(*dict.fromkeys([*keys, "month_ix"])).agg(F.sum(known).alias("total"), F.count(known).alias("n"))
        values = {name: F.try_divide(F.sum("total").over(before), F.sum("n").over(before))}
        if name == "material_level":
            values["latest"] = F.last(F.try_divide("total", "n"), ignorenulls=True).over(before)
        seen = seen.join(months.withColumns(values).drop("total", "n").hint("merge"), [*keys, "month_ix"], "left")
    return seen.withColumns({f"no_{c}": F.col(c).isNull().cast("double") for c in KNOWN_BEFORE}).fillna(0.0, KNOWN_BEFORE)


def train_demand_model(history: DataFrame) -> PipelineModel:
    """Fit the regression to the months with actuals; Huber's loss keeps huge orders from dragging it."""
    inputs = VectorAssembler(inputCols=[*KNOWN_BEFORE, *(f"no_{c}" for c in KNOWN_BEFORE)], outputCol="inputs")
    regression = LinearRegression(featuresCol="inputs", labelCol="actual_log", predictionCol="pred_log",
                                  loss="huber", regParam=0.001)
    return Pipeline(stages=[inputs, regression]).fit(history.where(F.col("actual_log").isNotNull()))


def forecast_open_months(demand: DataFrame) -> DataFrame:
    """Learn from every month with actuals and predict the months that have none yet."""
    history = materialize(with_history(materialize(monthly_series(demand))))
    scored = train_demand_model(history).transform(history.where(F.col("actual").isNull()))
    return scored.select(*SERIES_KEY, F.col("forecast").alias("forecast_volume"),
                         signed_exp(F.col("pred_log")).alias("predicted_demand"))


def evaluate_holdout(demand: DataFrame, holdout_months: int = 3) -> DataFrame:
    """Learn from months before the last ``holdout_months`` with actuals; score those months.

    One row: rows scored and the mean absolute error on the signed log scale of the model, of the
    supplied forecast, of the material's last known month (0 without one) and of a constant guess (the
    training median of the actuals).
    """
    series = monthly_series(demand)
    cut = series.where(F.col("actual").isNotNull()).agg(F.max("month_ix")).first()[0] - holdout_months + 1
    history = with_history(series, cut)
    train = history.where((F.col("month_ix") < cut) & F.col("actual").isNotNull())
    constant = train.agg(F.percentile_approx("actual_log", 0.5)).first()[0]
    scored = train_demand_model(train).transform(history.where((F.col("month_ix") >= cut) & F.col("actual").isNotNull()))
    error = lambda guess: F.avg(F.abs(guess - F.col("actual_log")))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        error(F.col("pred_log")).alias("model_mae_log"),
        error(F.col("forecast_log")).alias("forecast_mae_log"),
        error(F.col("latest")).alias("latest_mae_log"),
        error(F.lit(constant)).alias("constant_mae_log"))
