"""Revenue jobs: calendar-complete monthly series, feature frame, rule-based
recursive forecasts, temporal splits and roll-ups.

Monthly frames are aggregates: their size is bounded by the calendar (months
in the data span), whatever the number of orders. Windows over them are
ordered by month without partitioning, which is safe only because of that
bound; every step before runs fully distributed.

Where a function takes ``keys``, these columns part the rows into independent
series (several companies, requests or dates to forecast from), built side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_cos, month_sin, year_month_text
from tillcast.functions.numbers import safe_ratio
from tillcast.operators.calendar import fill_month_gaps
from tillcast.operators.forecast import BUSINESS_METRICS, forecast_row, recursive_forecast
from tillcast.operators.metrics import regression_metrics
from tillcast.plans.base import SalesData, exported_orders
from tillcast.session import cut_lineage

REVENUE_FEATURE_COLUMNS = (
    "month", "quarter", "year", "month_sin", "month_cos",
    "revenue_lag_1", "revenue_lag_2", "revenue_lag_3", "revenue_lag_6",
    "rolling_mean_3", "rolling_mean_6", "rolling_std_3",
    *[f"{m}_lag_{k}" for k in (1, 3, 6)
      for m in ("order_count", "active_customers", "unique_products", "units", "avg_order_value")],
)

HISTORY_TYPE = "array<struct<month_end:date,revenue:double>>"


def monthly_order_facts(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per calendar month from the first to the last order month: revenue, orders
    and distinct customers (0 for months without orders).

    One aggregation feeds both the revenue series and the order metrics, so a
    plan that uses both runs it once (the identical exchange is reused).
    """
    facts = (orders.groupBy(*keys, F.last_day("order_date").alias("month_end"))
             .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("order_count"),
                  F.countDistinct("customer").alias("active_customers")))
    return fill_month_gaps(facts, keys, "month_end",
                           {"revenue": F.lit(0.0), "order_count": F.lit(0),
                            "active_customers": F.lit(0)}, label="end")


def revenue_monthly(orders: DataFrame) -> DataFrame:
    """Revenue per calendar month from the first to the last order month; empty months 0.0."""
    return monthly_order_facts(orders).select("month_end", "revenue")


def monthly_sales(data: SalesData, keys: Sequence[str] = ()) -> DataFrame:
    """One row per calendar month: revenue, orders, distinct customers, distinct
    products and units. Revenue and the business metrics come from one frame,
    so the feature frame needs a single pass over the orders."""
    orders = data.orders.withColumn("month_end", F.last_day("order_date"))
    spine = monthly_order_facts(data.orders, keys)
    per_line = (data.lines.join(orders.select(*keys, "order_reference", "month_end"), [*keys, "order_reference"])
                .groupBy(*keys, "month_end").agg(F.countDistinct("product_name").alias("unique_products"),
                                          F.sum("quantity").alias("units")))
    return (spine.join(per_line, [*keys, "month_end"], "left")
            .select(*keys, "month_end", "revenue",
                    F.col("order_count").cast("bigint").alias("order_count"),
                    F.col("active_customers").cast("bigint").alias("active_customers"),
                    F.coalesce("unique_products", F.lit(0)).cast("bigint").alias("unique_products"),
                    F.coalesce("units", F.lit(0.0)).alias("units")))


def business_metrics_monthly(data: SalesData) -> DataFrame:
    """Orders, distinct customers, distinct products and units per calendar month."""
    return monthly_sales(data).drop("revenue")


def revenue_features(monthly: DataFrame, business: DataFrame) -> DataFrame:
    """Monthly feature frame from a revenue series and the business metrics."""
    return features_from_sales(monthly.join(business, "month_end"))


def features_from_sales(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Monthly feature frame: calendar terms, revenue lags and rolling statistics
    (window including the current month, full windows only) and lagged business
    metrics; months with any null feature are dropped."""
    w = Window.partitionBy(*keys).orderBy("month_end")
    cols = {
        "month": F.month("month_end"), "quarter": F.quarter("month_end"),
        "year": F.year("month_end"),
        "month_sin": month_sin(F.month("month_end")), "month_cos": month_cos(F.month("month_end")),
    }
    for k in (1, 2, 3, 6):
        cols[f"revenue_lag_{k}"] = F.lag("revenue", k).over(w)

    def full(n: int, agg):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count("revenue").over(frame) == n, agg.over(frame))

    cols["rolling_mean_3"] = full(3, F.avg("revenue"))
    cols["rolling_mean_6"] = full(6, F.avg("revenue"))
    cols["rolling_std_3"] = full(3, F.stddev_samp("revenue"))
    for k in (1, 3, 6):
        for m in BUSINESS_METRICS:
            cols[f"{m}_lag_{k}"] = F.lag(m, k).over(w)
        cols[f"avg_order_value_lag_{k}"] = safe_ratio(F.lag("revenue", k).over(w),
                                                      F.lag("order_count", k).over(w))
    out = df.select(*keys, "month_end", "revenue", *[c.alias(n) for n, c in cols.items()])
    return out.select(*keys, "month_end", "revenue", *REVENUE_FEATURE_COLUMNS).na.drop("any")


def _history(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per series with its (month_end, revenue) history array, sorted by month."""
    return features.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        F.col("month_end").cast("date").alias("month_end"),
        F.col("revenue").cast("double").alias("revenue")))).cast(HISTORY_TYPE).alias("history"))


def _business_history(business: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return business.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        "month_end", *BUSINESS_METRICS))).alias("business"))


def forecast_state(features: DataFrame, business: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """What a forecast starts from: one row per series with its ``history`` and ``business`` arrays."""
    history, metrics = _history(features, keys), _business_history(business, keys)
    return history.join(metrics, list(keys)) if keys else history.crossJoin(metrics)


def build_forecast_row(features: DataFrame, business: DataFrame) -> DataFrame:
    """The feature row of the month after the feature history, with fallbacks for missing lags."""
    state = forecast_state(features, business)
    row = state.select(forecast_row(F.col("history"), F.col("business")).alias("r")).select("r.*")
    return row.select("month_end", *[F.col(c).cast("double") if "_lag_" in c and
                                     c.split("_lag_")[0] in BUSINESS_METRICS else F.col(c)
                                     for c in REVENUE_FEATURE_COLUMNS])


def rolling_mean_rule(row):
    """Rule-based stand-in model: next month = mean of the last three months."""
    return row["rolling_mean_3"]


def revenue_forecast_naive(features: DataFrame, months: int = 12) -> DataFrame:
    """Recursive forecast with the rolling-mean rule standing in for the model."""
    return naive_forecasts(_history(features).filter(F.size("history") > 0), months)


def naive_forecasts(state: DataFrame, months: int, keys: Sequence[str] = ()) -> DataFrame:
    """The rolling-mean rule's forecast for every row's ``history``."""
    steps = state.select(*keys, F.explode(recursive_forecast(F.col("history"), months,
                                                      rolling_mean_rule)).alias("s"))
    return steps.select(*keys, year_month_text(F.col("s.month_end")).alias("forecast_month"),
                        F.col("s.horizon_step").alias("horizon_step"),
                        F.col("s.predicted_revenue").alias("predicted_revenue"))


def category_revenue_monthly(data: SalesData) -> DataFrame:
    """Per product category, revenue (sum of subtotal) per month, gap-filled per series."""
    lines = (data.lines_with_orders("order_date")
             .filter(F.col("product_category").isNotNull())
             .withColumn("month_end", F.last_day("order_date")))
    facts = lines.groupBy("product_category", "month_end").agg(F.sum("subtotal").alias("revenue"))
    return fill_month_gaps(facts, ["product_category"], "month_end", {"revenue": F.lit(0.0)},
                           label="end")


def category_revenue_forecast_naive(data: SalesData, months: int = 6) -> DataFrame:
    """The rule-based recursive forecast for every category series at once."""
    series = category_revenue_monthly(data)
    state = series.groupBy("product_category").agg(F.sort_array(F.collect_list(F.struct(
        F.col("month_end").alias("month_end"), F.col("revenue").alias("revenue"))))
        .cast(HISTORY_TYPE).alias("history"))
    return naive_forecasts(state, months, ["product_category"])


def revenue_holdout(features: DataFrame, test_months: int = 3, min_rows: int = 12) -> DataFrame:
    """Temporal split: the latest ``test_months`` months are 'test', the rest 'train'."""
    n = features.count()
    if n < min_rows:
        raise ValueError(f"revenue features have {n} rows; at least {min_rows} are needed")
    rank = F.row_number().over(Window.orderBy(F.col("month_end").desc()))
    return features.select("month_end", F.when(rank <= test_months, "test").otherwise("train")
                           .alias("split"))


def walk_forward_folds(rows: DataFrame, order_col: str, splits: int = 5) -> DataFrame:
    """Expanding-window folds over rows sorted by ``order_col``.

    With n rows and t = n // (splits + 1), fold i tests positions
    [n - (splits - i) t, n - (splits - i) t + t) and trains on every earlier position.
    """
    n = rows.count()
    t = n // (splits + 1)
    if t == 0:
        raise ValueError(f"{n} rows are too few for {splits} walk-forward folds")
    pos = rows.withColumn("_pos", F.row_number().over(Window.orderBy(order_col)) - 1)
    folds = rows.sparkSession.range(splits).select(F.col("id").cast("int").alias("fold"))
    start = F.lit(n) - (F.lit(splits) - F.col("fold")) * F.lit(t)
    joined = pos.crossJoin(F.broadcast(folds))
    role = (F.when(F.col("_pos") < start, "train")
            .when(F.col("_pos") < start + F.lit(t), "test"))
    return joined.withColumn("role", role).filter(F.col("role").isNotNull())


def revenue_walk_forward_folds(features: DataFrame, splits: int = 5) -> DataFrame:
    train = revenue_holdout(features).filter(F.col("split") == "train").select("month_end")
    return walk_forward_folds(train, "month_end", splits).select("fold", "month_end", "role")


def history_and_forecast(features: DataFrame, forecast: DataFrame) -> DataFrame:
    actual = features.select("month_end", "revenue", F.lit("actual").alias("kind"))
    ahead = forecast.select(F.last_day(F.to_date(F.concat("forecast_month", F.lit("-01"))))
                            .alias("month_end"),
                            F.col("predicted_revenue").alias("revenue"),
                            F.lit("forecast").alias("kind"))
    return actual.unionByName(ahead)


def forecast_kpis(forecast: DataFrame) -> DataFrame:
    return forecast.agg(F.sum("predicted_revenue").alias("total_forecast"),
                        F.avg("predicted_revenue").alias("avg_monthly"),
                        F.min_by("predicted_revenue", "forecast_month").alias("next_month"),
                        F.count(F.lit(1)).alias("months"))


def quarterly_annual_revenue(monthly: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actual and forecast revenue rolled up to (kind, year, quarter) and (kind, year)."""
    actual = monthly.select(F.lit("actual").alias("kind"), "month_end", "revenue")
    ahead = forecast.select(F.lit("forecast").alias("kind"),
                            F.to_date(F.concat("forecast_month", F.lit("-01"))).alias("month_end"),
                            F.col("predicted_revenue").alias("revenue"))
    months = (actual.unionByName(ahead)
              .withColumn("year", F.year("month_end")).withColumn("quarter", F.quarter("month_end")))
    return (months.groupingSets([["kind", "year", "quarter"], ["kind", "year"]],
                                "kind", "year", "quarter")
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("months"))
            .select("kind", F.col("year").cast("int"), F.col("quarter").cast("int"),
                    "revenue", "months"))


def revenue_per_customer(monthly: DataFrame, business: DataFrame) -> DataFrame:
    return (monthly.join(business.select("month_end", "active_customers"), "month_end")
            .select("month_end", "revenue", "active_customers",
                    safe_ratio(F.col("revenue"), F.col("active_customers"))
                    .alias("revenue_per_customer")))


def lag_one_regression_metrics(features: DataFrame) -> DataFrame:
    """Quality of the previous-month rule as a forecast of revenue."""
    return regression_metrics(features, "revenue", "revenue_lag_1")


# ---------------------------------------------------------------- query entry points

def _features(spark: SparkSession, folder: str):
    """(feature frame, business metrics), both from one monthly sales frame."""
    sales = monthly_sales(SalesData.from_exports(spark, folder))
    return features_from_sales(sales), sales.drop("revenue")


def revenue_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_monthly(exported_orders(spark, folder))


def business_metrics_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return business_metrics_monthly(SalesData.from_exports(spark, folder))


def revenue_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)[0]


def forecast_row_job(spark: SparkSession, folder: str) -> DataFrame:
    features, business = _features(spark, folder)
    return build_forecast_row(features, business)


def revenue_forecast_naive_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_forecast_naive(_features(spark, folder)[0])


def category_revenue_forecast_naive_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue_forecast_naive(SalesData.from_exports(spark, folder))


def revenue_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    # the size guard counts the rows and the split reads them: build them once
    return revenue_holdout(cut_lineage(_features(spark, folder)[0], spark))


def revenue_walk_forward_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_walk_forward_folds(cut_lineage(_features(spark, folder)[0], spark))


def history_and_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    features = _features(spark, folder)[0]
    return history_and_forecast(features, revenue_forecast_naive(features))


def forecast_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_kpis(revenue_forecast_naive(_features(spark, folder)[0]))


def quarterly_annual_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    sales = monthly_sales(SalesData.from_exports(spark, folder))
    return quarterly_annual_revenue(sales.select("month_end", "revenue"),
                                    revenue_forecast_naive(features_from_sales(sales)))


def revenue_per_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    sales = monthly_sales(SalesData.from_exports(spark, folder))
    return sales.select("month_end", "revenue", "active_customers",
                        safe_ratio(F.col("revenue"), F.col("active_customers"))
                        .alias("revenue_per_customer"))


def regression_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return lag_one_regression_metrics(_features(spark, folder)[0])
