"""Product demand jobs: product x category x month facts, the gap-filled panel
with lag and prior-window features, model-ready rows, the positional holdout
and rule-based demand forecasts.

The panel's windows are partitioned by product and ordered by month, so each
window partition is bounded by the months of one product, however many lines a
best-selling product has: its lines are first combined into monthly sums by a
partially aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import epoch_micros, month_cos, month_sin
from tillcast.functions.text import product_code
from tillcast.operators.calendar import fill_month_gaps
from tillcast.operators.dedup import keep_first
from tillcast.operators.ranking import positions_in_order
from tillcast.plans.base import SalesData
from tillcast.plans.cleaning import clean_products
from tillcast.session import cut_lineage
from tillcast.sources.exports import STOCK_LEVELS, Exports

PANEL_COLUMNS = (
    "product_name", "month", "product_category", "units_sold", "revenue", "order_count",
    "units_lag_1", "units_lag_2", "units_lag_3", "units_lag_6",
    "revenue_lag_1", "revenue_lag_3", "revenue_lag_6", "orders_lag_1", "orders_lag_3",
    "rolling_mean_3", "rolling_mean_6", "rolling_std_3",
    "year", "month_num", "quarter", "month_sin", "month_cos",
)
FEATURE_COLUMNS = ("product_name", "month", "product_id", *PANEL_COLUMNS[2:])
#: Columns of the feature rows that are not model inputs.
NON_INPUT_COLUMNS = ("units_sold", "month", "product_name", "revenue", "order_count")
MIN_PRODUCT_UNITS = 50.0
DECAY_PER_STEP = 0.02
FORECAST_STEPS = 4


def product_monthly(data: SalesData) -> DataFrame:
    """Units, revenue and distinct orders per (product_name, product_category, month)."""
    lines = (data.lines_with_orders("order_date")
             .filter(F.col("product_name").isNotNull() & F.col("product_category").isNotNull()))
    return (lines.groupBy("product_name", "product_category",
                          F.trunc(F.col("order_date").cast("date"), "MM").alias("month"))
            .agg(F.sum("quantity").alias("units_sold"), F.sum("subtotal").alias("revenue"),
                 F.countDistinct("order_reference").alias("order_count")))


def product_panel(monthly: DataFrame) -> DataFrame:
    """Per product every month from its first to its last sale, with lags and
    rolling statistics over the months before (full windows only)."""
    per_month = monthly.groupBy("product_name", "month").agg(
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.min("product_category").alias("product_category"))
    filled = fill_month_gaps(per_month, ["product_name"], "month",
                             {"units_sold": F.lit(0.0), "revenue": F.lit(0.0),
                              "order_count": F.lit(0).cast("bigint"),
                              "product_category": F.lit(None).cast("string")})
    category = F.min("product_category").over(Window.partitionBy("product_name"))
    df = filled.select("product_name", "month", category.alias("product_category"),
                       "units_sold", "revenue", "order_count")
    w = Window.partitionBy("product_name").orderBy("month")

    def prior(n: int, agg: Column) -> Column:
        frame = w.rowsBetween(-n, -1)
        return F.when(F.count("units_sold").over(frame) == n, agg.over(frame))

    m = F.month("month")
    return df.select(
        "product_name", "month", "product_category", "units_sold", "revenue", "order_count",
        *[F.lag("units_sold", k).over(w).alias(f"units_lag_{k}") for k in (1, 2, 3, 6)],
        *[F.lag("revenue", k).over(w).alias(f"revenue_lag_{k}") for k in (1, 3, 6)],
        *[F.lag("order_count", k).over(w).alias(f"orders_lag_{k}") for k in (1, 3)],
        prior(3, F.avg("units_sold")).alias("rolling_mean_3"),
        prior(6, F.avg("units_sold")).alias("rolling_mean_6"),
        prior(3, F.stddev_samp("units_sold")).alias("rolling_std_3"),
        F.year("month").alias("year"), m.alias("month_num"), F.quarter("month").alias("quarter"),
        month_sin(m).alias("month_sin"), month_cos(m).alias("month_cos"))


def product_ids(rows: DataFrame) -> DataFrame:
    """0-based rank of each distinct product name of ``rows`` (code point order).

    The ranking runs over the distinct product list, whose size is that of the
    catalogue, not of the sales.
    """
    names = rows.select("product_name").distinct()
    return names.select("product_name", (F.row_number().over(Window.orderBy("product_name")) - 1)
                        .cast("int").alias("product_id"))


def product_features(panel: DataFrame, min_units: float = MIN_PRODUCT_UNITS,
                     ids: DataFrame | None = None) -> DataFrame:
    """Model-ready rows: product id (assigned before filtering), products with at
    least ``min_units`` units over the panel, rows without any null.

    ``ids`` may be given from the monthly facts the panel was built from (same
    product names), which spares re-running the panel's windows for them.
    """
    ids = ids if ids is not None else product_ids(panel)
    volume = F.sum("units_sold").over(Window.partitionBy("product_name"))
    kept = panel.withColumn("_units", volume).filter(F.col("_units") >= min_units)
    return kept.join(ids, "product_name").select(*FEATURE_COLUMNS).na.drop("any")


def product_holdout(features: DataFrame, test_share: float = 0.15, min_rows: int = 10) -> DataFrame:
    """Positional split: rows ordered by product_name then month; the last
    max(1, floor(test_share * n)) rows are 'test'. The test set therefore holds
    the alphabetically last products."""
    n = features.count()
    if n < min_rows:
        raise ValueError(f"product features have {n} rows; at least {min_rows} are needed")
    n_test = max(1, int(test_share * n))
    pos = positions_in_order(features, "product_name", "month")
    return pos.select("product_name", "month",
                      F.when(F.col("_pos") >= n - n_test, "test").otherwise("train").alias("split"))


def latest_rows(features: DataFrame) -> DataFrame:
    """Each product's row with its latest month."""
    w = Window.partitionBy("product_name").orderBy(F.col("month").desc())
    return features.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def rule_base_predictions(features: DataFrame) -> DataFrame:
    """Rule stand-in for the demand model: max(0, prior three-month mean) of the latest row."""
    return latest_rows(features).select(
        "product_name", "product_id", F.col("product_category").alias("category_name"),
        F.greatest(F.col("rolling_mean_3"), F.lit(0.0)).alias("predicted_demand"))


def decay_steps(predictions: DataFrame, steps: int = FORECAST_STEPS,
                decay: float = DECAY_PER_STEP) -> DataFrame:
    """Demand for steps 1..n: prediction x (1 - decay x step), linear, not compounded."""
    step = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("horizon_step")
    exploded = predictions.select("product_name", "product_id", "predicted_demand", step)
    return exploded.select("product_name", "product_id", F.col("horizon_step").cast("int"),
                           (F.col("predicted_demand") * (1 - F.lit(decay) * F.col("horizon_step")))
                           .alias("predicted_demand"))


def category_demand(predictions: DataFrame) -> DataFrame:
    """Predicted demand summed per category, with the number of products."""
    return predictions.groupBy("category_name").agg(
        F.sum("predicted_demand").alias("predicted_category_demand"),
        F.count(F.lit(1)).alias("active_products"))


def demand_kpis(predictions: DataFrame) -> DataFrame:
    """Total demand, top product (ties: smallest name) and number of products."""
    order = F.struct((-F.col("predicted_demand")).alias("d"), F.col("product_name").alias("n"))
    return predictions.agg(F.sum("predicted_demand").alias("total_demand"),
                           F.min_by("product_name", order).alias("top_product"),
                           F.count(F.lit(1)).alias("products"))


def fast_slow_movers(monthly: DataFrame, share: float = 0.1) -> DataFrame:
    """Rank products by total units; flag the fastest and slowest ``share``."""
    totals = monthly.groupBy("product_name").agg(F.sum("units_sold").alias("total_units"))
    rank = F.row_number().over(Window.orderBy(F.col("total_units").desc(), "product_name"))
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    ranked = totals.select("product_name", "total_units", rank.cast("bigint").alias("units_rank"),
                           n.alias("_n"))
    c = F.ceil(F.lit(share) * F.col("_n"))
    mover = (F.when(F.col("units_rank") <= c, "fast")
             .when(F.col("units_rank") > F.col("_n") - c, "slow").otherwise("regular"))
    return ranked.select("product_name", "total_units", "units_rank", mover.alias("mover"))


def latest_counts(stock_levels: DataFrame) -> DataFrame:
    """The latest stock count of each product reference and location."""
    return keep_first(stock_levels, ["internal_reference", "location"],
                      [-F.unix_date("snapshot_date"), -epoch_micros(F.col("recorded_on")), "on_hand", "lead_days"])


def stockout_prevention(data: SalesData, products: DataFrame, stock_levels: DataFrame, days: int = 90) -> DataFrame:
    """Warn of products whose stock runs out before a new delivery can arrive.

    Stock is the sum of each location's latest count; demand is the daily mean
    of the last ``days`` days up to the latest count of all. Negative stock
    covers no day. Without demand or a stock figure the cover is unknown (null).
    """
    counts = latest_counts(stock_levels)
    latest = stock_levels.agg(F.max("snapshot_date").alias("latest"))
    age = F.datediff("latest", F.col("order_date").cast("date"))
    sold = (data.lines_with_orders("order_date").crossJoin(F.broadcast(latest)).where((age >= 0) & (age < days))
            .select(product_code(F.col("product")).alias("internal_reference"), F.lit(None).cast("double").alias("on_hand"),
                    F.lit(None).cast("long").alias("lead_days"), "quantity"))
    stocked = counts.select("internal_reference", "on_hand", "lead_days", F.lit(0.0).alias("quantity"))
    demand = F.greatest(F.sum("quantity") / days, F.lit(0.0))
    facts = stocked.unionByName(sold).groupBy("internal_reference").agg(
        F.sum("on_hand").alias("on_hand"), F.max("lead_days").alias("lead_days"), demand.alias("daily_demand"))
    cover = F.when(F.col("on_hand").isNotNull(), F.try_divide(F.greatest("on_hand", F.lit(0.0)), F.col("daily_demand")))
    return (facts.withColumn("days_of_cover", cover)
            .withColumn("at_risk", F.col("days_of_cover") < F.col("lead_days"))
            .join(products.select("internal_reference", "active"), "internal_reference", "left"))


# ---------------------------------------------------------------- query entry points

def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return product_monthly(SalesData.from_exports(spark, folder))


def features_from_data(data: SalesData) -> DataFrame:
    """Product features from cleaned sales. The monthly facts feed both the panel
    and the product ids, so they are materialised once (a small aggregate)
    instead of re-running the line pipeline for each branch."""
    monthly = cut_lineage(product_monthly(data), data.orders.sparkSession)
    return product_features(product_panel(monthly), ids=product_ids(monthly))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return features_from_data(SalesData.from_exports(spark, folder))


def product_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder)


def product_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_panel(_monthly(spark, folder))


def product_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)


def product_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    # the size guard counts the rows and the split reads them: build them once
    return product_holdout(cut_lineage(_features(spark, folder), spark))


def product_forecast_naive_job(spark: SparkSession, folder: str) -> DataFrame:
    return decay_steps(rule_base_predictions(_features(spark, folder)))


def category_demand_naive_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_demand(rule_base_predictions(_features(spark, folder)))


def demand_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return demand_kpis(rule_base_predictions(_features(spark, folder)))


def fast_slow_movers_job(spark: SparkSession, folder: str) -> DataFrame:
    return fast_slow_movers(_monthly(spark, folder))


def stockout_prevention_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    data = SalesData.from_exports(spark, folder)
    return stockout_prevention(data, clean_products(ex.product_export, ex.product_templates), ex.read(STOCK_LEVELS))
