"""Customer jobs: behaviour measures, scores, rule-based segments and the
customer-by-month panel.

Per-customer measures come from one distributed aggregation. The mean gap
between consecutive purchases needs an ordered pass per customer; instead of
sorting a customer's raw orders (a customer can hold a large share of all
orders), orders are first combined per (customer, calendar day): two orders on
the same day are less than a day apart, so their whole-day gap is 0, and only
the gap from one purchase day to the next matters. The window then runs over
at most one row per calendar day per customer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import whole_days
from tillcast.operators.calendar import fill_month_gaps
from tillcast.operators.metrics import classification_metrics
from tillcast.operators.windows import lag_features, rolling_features
from tillcast.plans.base import SalesData, exported_orders
from tillcast.plans.cleaning import clean_order_lines_multi, clean_orders
from tillcast.session import cut_lineage
from tillcast.sources.exports import Exports

MEASURES = ("frequency", "monetary", "recency", "avg_order_value", "total_units",
            "avg_units_per_order", "unique_products", "customer_lifetime", "months_active",
            "avg_days_between")

# Segment names by rank of the cluster score (best first), for 3, 4 and 5 clusters.
SEGMENT_NAMES = {
    3: ("VIP Customers", "Loyal Customers", "At Risk Customers"),
    4: ("VIP Customers", "Loyal Customers", "Regular Customers", "At Risk Customers"),
    5: ("VIP Customers", "Loyal Customers", "Regular Customers", "Occasional Customers",
        "At Risk Customers"),
}


def _zero_if_missing(c: Column) -> Column:
    """null, NaN and +-inf become 0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(math.inf)), F.lit(0)).otherwise(c)


def _measures(events: DataFrame, snapshot: DataFrame, products: DataFrame,
              order_count: Column | None = None) -> DataFrame:
    """The ten measures from events (one row per order or per line) with columns
    customer, order_date, order_reference, total, units.

    ``order_count`` counts a customer's orders among its events; None means one
    event per order, so the count comes with the per-day aggregate for free.
    """
    per_day = (events.groupBy("customer", F.to_date("order_date").alias("_day"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("order_date").alias("_first"),
                    F.max("order_date").alias("_last"), F.sum("total").alias("_total"),
                    F.sum("units").alias("_units")))
    w = Window.partitionBy("customer").orderBy("_day")
    per_day = per_day.withColumn("_gap", whole_days(F.lag("_last").over(w), F.col("_first")))
    per_customer = per_day.groupBy("customer").agg(
        F.sum("_rows").alias("_rows"), F.sum("_total").alias("monetary"),
        F.sum("_units").alias("total_units"), F.min("_first").alias("_first"),
        F.max("_last").alias("_last"), F.sum("_gap").alias("_gaps"),
        F.countDistinct(F.trunc("_day", "MM")).alias("months_active"))
    if order_count is None:
        per_customer = per_customer.withColumn("frequency", F.col("_rows"))
    else:
        counted = events.groupBy("customer").agg(order_count.alias("frequency"))
        per_customer = per_customer.join(counted, "customer")
    df = (per_customer
          .join(products, "customer", "left")
          .crossJoin(F.broadcast(snapshot)))
    freq = F.col("frequency")
    out = df.select(
        "customer",
        F.col("frequency").cast("bigint").alias("frequency"),
        _zero_if_missing(F.col("monetary")).cast("double").alias("monetary"),
        whole_days(F.col("_last"), F.col("_snapshot")).alias("recency"),
        _zero_if_missing(F.try_divide(F.col("monetary"), freq)).cast("double").alias("avg_order_value"),
        _zero_if_missing(F.col("total_units")).cast("double").alias("total_units"),
        _zero_if_missing(F.try_divide(F.col("total_units"), freq)).cast("double")
        .alias("avg_units_per_order"),
        F.coalesce(F.col("unique_products"), F.lit(0)).cast("bigint").alias("unique_products"),
        whole_days(F.col("_first"), F.col("_last")).alias("customer_lifetime"),
        F.col("months_active").cast("bigint").alias("months_active"),
        _zero_if_missing(F.try_divide(F.col("_gaps").cast("double"), F.col("_rows") - 1))
        .cast("double").alias("avg_days_between"),
    )
    return out


def customer_features(data: SalesData) -> DataFrame:
    """Ten behaviour measures per customer at order grain (each order's total once).

    Snapshot date D is the latest order date of all cleaned orders, including
    orders without a customer.
    """
    per_order = data.lines.groupBy("order_reference").agg(F.sum("quantity").alias("units"), F.collect_set("product_name").alias("products"))
    # Written once for its three uses: cleaning and joining the lines takes most of the time.
    orders = cut_lineage(data.orders.join(per_order, "order_reference", "left")
                         .select("customer", "order_date", "order_reference", "total", F.coalesce("units", F.lit(0.0)).alias("units"),
                                 "products"), data.orders.sparkSession)
    snapshot = orders.agg(F.max("order_date").alias("_snapshot"))
    orders = orders.filter(F.col("customer").isNotNull())
    products = (orders.select("customer", F.explode("products").alias("product_name"))
                .groupBy("customer").agg(F.countDistinct("product_name").alias("unique_products")))
    return _measures(orders, snapshot, products)


def exported_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """``customer_features`` of the raw exports, with the orders cleaned once for their own rows and for the lines."""
    exports = Exports(spark, folder)
    orders = cut_lineage(clean_orders(exports.order_headers), spark)
    return customer_features(SalesData(orders, clean_order_lines_multi(exports.order_rows, orders)))


def customer_features_line_grain(data: SalesData) -> DataFrame:
    """The ten measures over the joined line-grain frame, as the literal rules give them:
    an order's total counts once per line and lines of one order add 0-day gaps."""
    rows = data.lines_with_orders("order_date", "customer", "total")
    snapshot = rows.agg(F.max("order_date").alias("_snapshot"))
    events = (rows.filter(F.col("customer").isNotNull())
              .select("customer", "order_date", "order_reference", "total",
                      F.col("quantity").alias("units"), "product_name"))
    products = events.groupBy("customer").agg(F.countDistinct("product_name").alias("unique_products"))
    return _measures(events, snapshot, products, F.countDistinct("order_reference"))


def activity_score(features: DataFrame, *also: Column) -> DataFrame:
    """0-100: 60 % recency decay exp(-recency / 60) and 40 % log frequency relative
    to the most frequent customer; rounded to 1 decimal, halves to even.
    ``also`` names further columns to return."""
    top = features.agg(F.max("frequency").alias("_top")).select(
        F.when(F.col("_top") > 0, F.col("_top")).otherwise(F.lit(1)).alias("_top"))
    raw = (0.6 * F.exp(-F.col("recency") / 60.0)
           + 0.4 * F.log1p(F.col("frequency")) / F.log1p(F.col("_top"))) * 100
    return (features.crossJoin(F.broadcast(top))
            .select("customer", *also, F.bround(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)), 1)
                    .alias("activity_score")))


def repeat_heuristic(features: DataFrame) -> DataFrame:
    """Rule used when no trained model exists: 0.9 for repeat buyers, 0.1 otherwise."""
    return features.select("customer", F.when(F.col("frequency") > 1, F.lit(0.9))
                           .otherwise(F.lit(0.1)).alias("repeat_probability"))


def frequency_band(frequency: Column) -> Column:
    """Rule-based cluster: 0 for one order, 1 for 2-3, 2 for 4-9, 3 for 10 or more."""
    return (F.when(frequency <= 1, 0).when(frequency <= 3, 1).when(frequency <= 9, 2)
            .otherwise(3).cast("int"))


def name_clusters(assigned: DataFrame, cluster_col: str = "cluster",
                  log_monetary_col: str = "log_monetary") -> DataFrame:
    """Name clusters by score = mean frequency x mean log monetary, best first.

    Returns (cluster, segment). The ranking runs over the k cluster summaries only.
    """
    summary = assigned.groupBy(cluster_col).agg(
        (F.avg("frequency") * F.avg(log_monetary_col)).alias("_score"))
    k = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    rank = F.row_number().over(Window.orderBy(F.col("_score").desc_nulls_last(), F.col(cluster_col)))
    ranked = summary.select(cluster_col, k.alias("_k"), rank.alias("_rank"))
    segment = F.concat(F.lit("Segment "), (F.col("_rank") - 1).cast("string"))
    for size, names in SEGMENT_NAMES.items():
        segment = F.when(F.col("_k") == size,
                         F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_rank"))
                         ).otherwise(segment)
    return ranked.select(cluster_col, segment.alias("segment"))


def segment_naming(features: DataFrame) -> DataFrame:
    """Rule-based clusters from order frequency, named by cluster score."""
    assigned = features.select("customer", "frequency",
                               frequency_band(F.col("frequency")).alias("cluster"),
                               F.log1p("monetary").alias("log_monetary"))
    names = name_clusters(assigned)
    return assigned.join(F.broadcast(names), "cluster").select("customer", "cluster", "segment")


def customer_360(segments: DataFrame, repeat: DataFrame, activity: DataFrame) -> DataFrame:
    """Segment, repeat probability and activity score, one row per customer (full outer)."""
    return (segments.select("customer", "segment")
            .join(repeat.select("customer", "repeat_probability"), "customer", "full")
            .join(activity.select("customer", "activity_score"), "customer", "full")
            .select("customer", "segment", "repeat_probability", "activity_score"))


def customer_360_rules(features: DataFrame) -> DataFrame:
    return customer_360(segment_naming(features), repeat_heuristic(features),
                        activity_score(features))


def segment_distribution(view: DataFrame) -> DataFrame:
    return (view.groupBy(F.coalesce("segment", F.lit("Unassigned")).alias("segment"))
            .agg(F.count(F.lit(1)).alias("customers")))


def customer_kpis(view: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    vip = F.sum(F.coalesce(F.col("segment").contains("VIP"), F.lit(False)).cast("long"))
    return view.agg(n.alias("customers"),
                    F.when(n > 0, vip / n).otherwise(F.lit(0.0)).cast("double").alias("vip_ratio"),
                    F.avg("repeat_probability").alias("avg_repeat_probability"))


def churn_risk_score(features: DataFrame) -> DataFrame:
    """0-100 risk: silence (recency) relative to the customer's usual purchase gap.

    risk = 100 (1 - exp(-recency / avg_days_between)); null for customers with
    no gap to compare with (one order, or all orders on one day).
    """
    gap = F.col("avg_days_between")
    risk = F.when(gap > 0, 100 * (1 - F.exp(-F.col("recency") / gap)))
    return features.select("customer", risk.alias("risk_score"))


def customer_lifetime_value(features: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Observed value plus the value expected over the next ``horizon_months``.

    expected = average order value x orders per month of tenure x horizon x
    retention, with retention = exp(-recency / typical gap) (the gap defaulting
    to 30 days for one-off buyers). lifetime_value = monetary + expected.
    """
    tenure_months = F.greatest(F.col("customer_lifetime") / 30.4375, F.lit(1.0))
    orders_per_month = F.col("frequency") / tenure_months
    gap = F.when(F.col("avg_days_between") > 0, F.col("avg_days_between")).otherwise(F.lit(30.0))
    retention = F.exp(-F.col("recency") / gap)
    expected = F.greatest(F.col("avg_order_value"), F.lit(0.0)) * orders_per_month \
        * F.lit(float(horizon_months)) * retention
    return features.select(
        "customer", "monetary", "avg_order_value",
        orders_per_month.alias("orders_per_month"), retention.alias("retention"),
        expected.alias("expected_value"), (F.col("monetary") + expected).alias("lifetime_value"))


def standardize_features(features: DataFrame, columns=MEASURES) -> DataFrame:
    """z = (value - mean) / population std per measure; 0 where a measure has no spread."""
    stats = features.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                         *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])
    df = features.crossJoin(F.broadcast(stats))
    z = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
         .otherwise(F.lit(0.0)).alias(f"z_{c}") for c in columns]
    return df.select("customer", *z)


def customer_monthly(orders: DataFrame) -> DataFrame:
    """Customer x month revenue and orders, gap-filled from first to last purchase month."""
    o = (orders.filter(F.col("customer").isNotNull())
         .withColumn("month_end", F.last_day("order_date")))
    facts = o.groupBy("customer", "month_end").agg(
        F.sum("total").alias("revenue"),
        F.countDistinct("order_reference").cast("bigint").alias("order_count"))
    return fill_month_gaps(facts, ["customer"], "month_end",
                           {"revenue": F.lit(0.0), "order_count": F.lit(0).cast("bigint")},
                           label="end")


def customer_panel(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Monthly panel with running totals, trailing windows, growth, recency and a
    label for any purchase in the next ``horizon`` months (0 unless all exist).

    Rows after the global last month minus ``horizon`` months are cut, since
    their label cannot be known.
    """
    w = Window.partitionBy("customer").orderBy("month_end")
    running = w.rowsBetween(Window.unboundedPreceding, 0)

    def trailing(n):
        return w.rowsBetween(-(n - 1), 0)

    def growth(c):
        prev = F.lag(c, 1).over(w)
        return F.coalesce((F.try_divide(F.col(c), prev) - 1).cast("double"), F.lit(0.0))

    purchase = (F.col("order_count") > 0).cast("int")
    df = monthly.withColumn("purchase", purchase)
    ahead = [F.lead("purchase", k).over(w) for k in range(1, horizon + 1)]
    any_ahead = ahead[0]
    for a in ahead[1:]:
        any_ahead = any_ahead + a
    panel = df.select(
        "customer", "month_end", "revenue", "order_count",
        F.sum("order_count").over(running).cast("bigint").alias("lifetime_orders"),
        F.sum("revenue").over(running).alias("lifetime_revenue"),
        F.sum("revenue").over(trailing(3)).alias("revenue_last_3m"),
        F.sum("revenue").over(trailing(6)).alias("revenue_last_6m"),
        F.avg("order_count").over(trailing(3)).alias("avg_orders_last_3m"),
        growth("revenue").alias("revenue_growth"),
        growth("order_count").alias("order_growth"),
        "purchase",
        F.last(F.when(F.col("purchase") == 1, F.col("month_end")), ignorenulls=True)
        .over(running).alias("last_purchase"),
        F.min("month_end").over(Window.partitionBy("customer")).alias("_first"),
        F.coalesce((any_ahead > 0).cast("int"), F.lit(0)).alias("repeat_purchase"),
    )
    cutoff = monthly.agg(F.add_months(F.max("month_end"), -horizon).alias("_cutoff"))
    return (panel.crossJoin(F.broadcast(cutoff)).filter(F.col("month_end") <= F.col("_cutoff"))
            .select("customer", "month_end", "revenue", "order_count", "lifetime_orders",
                    "lifetime_revenue", "revenue_last_3m", "revenue_last_6m", "avg_orders_last_3m",
                    "revenue_growth", "order_growth", "purchase", "last_purchase",
                    F.datediff("month_end", "last_purchase").cast("bigint").alias("recency"),
                    F.datediff("month_end", "_first").cast("bigint").alias("customer_lifetime"),
                    "repeat_purchase"))


def activity_classification_metrics(features: DataFrame) -> DataFrame:
    """How well activity_score / 100 separates repeat buyers (frequency > 1)."""
    pairs = (activity_score(features, (F.col("frequency") > 1).cast("int").alias("truth"))
             .select("truth", (F.col("activity_score") / 100.0).alias("score")))
    return classification_metrics(pairs, "truth", "score")


# ---------------------------------------------------------------- query entry points

def _features(spark: SparkSession, folder: str) -> DataFrame:
    return exported_customer_features(spark, folder)


def customer_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)


def customer_features_line_grain_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_features_line_grain(SalesData.from_exports(spark, folder))


def activity_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity_score(_features(spark, folder))


def repeat_heuristic_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_heuristic(_features(spark, folder))


def segment_naming_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_naming(_features(spark, folder))


def customer_360_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_360_rules(_features(spark, folder))


def segment_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_distribution(customer_360_rules(_features(spark, folder)))


def customer_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_kpis(customer_360_rules(_features(spark, folder)))


def churn_risk_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_risk_score(_features(spark, folder))


def customer_lifetime_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_lifetime_value(_features(spark, folder))


def standardize_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return standardize_features(_features(spark, folder))


def customer_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_monthly(exported_orders(spark, folder))


def customer_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_panel(customer_monthly(exported_orders(spark, folder)))


def rolling_generic_job(spark: SparkSession, folder: str) -> DataFrame:
    monthly = customer_monthly(exported_orders(spark, folder))
    monthly = monthly.select("customer", "month_end", "revenue")
    return rolling_features(monthly, "revenue", [3, 6], ["mean", "std", "min", "max"],
                            group_col="customer", order_col="month_end")


def lag_generic_job(spark: SparkSession, folder: str) -> DataFrame:
    monthly = customer_monthly(exported_orders(spark, folder)).select("customer", "month_end", "revenue")
    return lag_features(monthly, "revenue", [1, 2, 3], order_col="month_end", group_col="customer")


def classification_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity_classification_metrics(_features(spark, folder))
