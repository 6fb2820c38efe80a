"""Demand of every product for the coming year, from its category's level, trend and season.

Each category's months are smoothed in one pass over an array (Holt-Winters with
an additive season of twelve months), all categories in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans.base import SalesData
from tillcast.plans.cleaning import clean_products
from tillcast.plans.products import latest_counts, product_monthly
from tillcast.session import cut_lineage
from tillcast.sources.exports import STOCK_LEVELS, Exports

SEASON = 12
#: Weight of a new month in level, trend and season.
ALPHA = BETA = GAMMA = 0.1


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, y: total + y) / F.size(values)


def smoothed_forecast(y: Column) -> Column:
    """The next twelve values of a monthly series (array of doubles, at least one), none below 0.

    With under two full years, each is the mean of the last twelve values.
    """
    level = _mean(F.slice(y, 1, SEASON))
    start = F.struct(level.alias("level"), ((_mean(F.slice(y, SEASON + 1, SEASON)) - level) / SEASON).alias("trend"),
                     F.transform(F.slice(y, 1, SEASON), lambda v: v - level).alias("season"))

    def step(state: Column, value: Column) -> Column:
        old = F.get(state["season"], F.lit(0))
        new_level = ALPHA * (value - old) + (1 - ALPHA) * (state["level"] + state["trend"])
        season = GAMMA * (value - new_level) + (1 - GAMMA) * old
        return F.struct(new_level.alias("level"),
                        (BETA * (new_level - state["level"]) + (1 - BETA) * state["trend"]).alias("trend"),
                        F.concat(F.slice(state["season"], 2, SEASON - 1), F.array(season)).alias("season"))

    rest = F.slice(y, SEASON + 1, F.greatest(F.size(y) - SEASON, F.lit(0)))
    seasonal = F.aggregate(rest, start, step, lambda end: F.transform(
        end["season"], lambda s, i: F.greatest(end["level"] + (i + 1) * end["trend"] + s, F.lit(0.0))))
    recent = F.greatest(_mean(F.slice(y, F.greatest(F.size(y) - SEASON + 1, F.lit(1)), SEASON)), F.lit(0.0))
    return F.when(F.size(y) >= 2 * SEASON, seasonal).otherwise(F.array_repeat(recent, SEASON))


def seasonal_demand_plan(monthly: DataFrame) -> DataFrame:
    """``predicted_units`` per product, category and month for the twelve months after the latest one in ``monthly``.

    A category's forecast is dealt to its products by their units over the
    latest twelve months; returns count as none.
    """
    monthly = cut_lineage(monthly.select("product_name", "product_category", "month", "units_sold"), monthly.sparkSession)
    last = monthly.agg(F.max("month").alias("last"))
    facts = monthly.groupBy("product_category", "month").agg(F.sum("units_sold").alias("units"))
    series = facts.groupBy("product_category").agg(F.min("month").alias("first"), F.map_from_entries(
        F.collect_list(F.struct("month", "units"))).alias("units")).crossJoin(F.broadcast(last))
    months = F.sequence("first", "last", F.expr("interval 1 month"))
    forecasts = series.select("product_category", smoothed_forecast(
        F.transform(months, lambda month: F.coalesce(F.try_element_at("units", month), F.lit(0.0)))).alias("ahead"))

    recent = F.when(F.col("month") > F.add_months("last", -SEASON), F.col("units_sold"))
    sold = (monthly.crossJoin(F.broadcast(last)).groupBy("product_name", "product_category", "last")
            .agg(F.greatest(F.coalesce(F.sum(recent), F.lit(0.0)), F.lit(0.0)).alias("sold")))
    of_all = sold.groupBy("product_category").agg(F.sum("sold").alias("of_all"))
    share = F.coalesce(F.try_divide("sold", "of_all"), F.lit(0.0))
    return (sold.join(of_all.join(forecasts, "product_category"), "product_category")
            .select("product_name", "product_category", "last", share.alias("share"), F.posexplode("ahead").alias("at", "units"))
            .select("product_name", "product_category", F.add_months("last", F.col("at") + 1).alias("forecast_month"),
                    (F.col("at") + 1).alias("horizon_step"), (F.col("share") * F.col("units")).alias("predicted_units")))


def procurement_plan(products: DataFrame, stock_levels: DataFrame, demand: DataFrame, steps: int = 4) -> DataFrame:
    """Units of each stocked product to buy so that stock covers the forecast ``demand`` of the next ``steps`` months.

    Products are the active ones of the master that stock is counted for, by
    name; all references of a name share its stock. Units owed (negative stock)
    are bought on top. Where no count gives a figure, the order is unknown (null).
    """
    stock = latest_counts(stock_levels).groupBy("internal_reference").agg(F.sum("on_hand").alias("on_hand"))
    stocked = (products.where("active and name is not null").join(stock, "internal_reference")
               .groupBy(F.col("name").alias("product_name")).agg(F.sum("on_hand").cast("double").alias("on_hand")))
    ahead = (demand.where(F.col("horizon_step") <= steps).groupBy("product_name")
             .agg(F.sum("predicted_units").alias("forecast_demand")))
    return (stocked.join(ahead, "product_name", "left")
            .select("product_name", "on_hand", F.coalesce("forecast_demand", F.lit(0.0)).alias("forecast_demand"))
            .withColumn("units_to_order", F.when(F.col("on_hand").isNotNull(), F.greatest(
                F.col("forecast_demand") - F.col("on_hand"), F.lit(0.0)))))


def seasonal_demand_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_demand_plan(product_monthly(SalesData.from_exports(spark, folder)))


def procurement_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    exports = Exports(spark, folder)
    return procurement_plan(clean_products(exports.product_export, exports.product_templates), exports.read(STOCK_LEVELS),
                            seasonal_demand_plan_job(spark, folder))
