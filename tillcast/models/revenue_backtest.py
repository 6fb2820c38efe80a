"""How far off past revenue forecasts would have been: forecasts made anew from each of the latest months."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import year_month_text
from tillcast.models.revenue_model import LABEL, forecast_series
from tillcast.models.tuning import REVENUE_COMPACT_GRID, fit
from tillcast.plans.base import SalesData
from tillcast.plans.revenue import REVENUE_FEATURE_COLUMNS, features_from_sales, forecast_state, monthly_sales, naive_forecasts
from tillcast.session import cut_lineage

MIN_MONTHS = 24
KEYS = ["origin"]


def _months_apart(first: date, last: date) -> int:
    return 12 * (last.year - first.year) + last.month - first.month


def backtest_forecasts(sales: DataFrame, origins: int = 12, horizon: int = 12,
                       params: dict = REVENUE_COMPACT_GRID[-1]) -> DataFrame:
    """Every forecast made from the latest months before the last: (origin, forecast_month, horizon_step, model, rule).

    ``sales`` is the monthly frame of ``monthly_sales``. For each origin, the
    history ends there and the model is fitted anew to it, with the same fixed
    ``params`` everywhere since tuning could see later months. Only months up to the last are forecast.
    """
    spark = sales.sparkSession
    features = cut_lineage(features_from_sales(sales), spark)
    # One entry per calendar month.
    months = sorted(row[0] for row in features.select("month_end").collect())
    if len(months) < MIN_MONTHS:
        raise ValueError(f"{len(months)} months with features; at least {MIN_MONTHS} are needed for a backtest")
    chosen = months[-origins - 1:-1]
    starts = spark.createDataFrame([(month,) for month in chosen], "origin date")

    def known(table: DataFrame) -> DataFrame:
        return table.join(F.broadcast(starts), F.col("month_end") <= F.col("origin"))

    state = cut_lineage(forecast_state(known(features), known(sales.drop("revenue")), KEYS), spark)

    def by_model(origin: date) -> DataFrame:
        model = fit(features.where(F.col("month_end") <= F.lit(origin)), params, REVENUE_FEATURE_COLUMNS, LABEL)
        steps = min(horizon, _months_apart(origin, months[-1]))
        return cut_lineage(forecast_series(state.where(F.col("origin") == F.lit(origin)), model, steps, KEYS), spark)

    with ThreadPoolExecutor(max_workers=min(len(chosen), spark.sparkContext.defaultParallelism)) as pool:
        modelled = reduce(DataFrame.unionByName, pool.map(by_model, chosen))
    ruled = naive_forecasts(state, horizon, KEYS).withColumnRenamed("predicted_revenue", "rule")
    return modelled.withColumnRenamed("predicted_revenue", "model").join(ruled, [*KEYS, "forecast_month", "horizon_step"])


def backtest_errors(forecasts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Mean absolute error and mean relative error (over months with revenue; 0 if none) per step ahead."""
    actual = monthly.select(year_month_text(F.col("month_end")).alias("forecast_month"), "revenue")

    def errors(name: str):
        miss = F.abs(F.col("revenue") - F.col(name))
        share = F.avg(F.when(F.col("revenue") != 0, miss / F.abs("revenue")))
        return F.avg(miss).alias(f"{name}_mae"), F.coalesce(share, F.lit(0.0)).alias(f"{name}_mape")

    return forecasts.join(actual, "forecast_month").groupBy("horizon_step").agg(
        F.count("*").alias("forecasts"), *errors("rule"), *errors("model"))


def forecast_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    sales = cut_lineage(monthly_sales(SalesData.from_exports(spark, folder)), spark)
    return backtest_errors(backtest_forecasts(sales), sales)
