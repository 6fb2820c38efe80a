"""Versions of an order over its exports, each with the time in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillcast.operators.dedup import keep_first
from tillcast.plans.cleaning import convert_latest, prepare_orders, status_kept
from tillcast.sources.exports import Exports


def order_history(raw_orders: DataFrame) -> DataFrame:
    """One row per version of an order: its values, since when and until when they held.

    Exports that change nothing extend a version; a value that returns later
    starts a new one. Of several exports of one moment the smallest raw row counts.
    """
    exports = prepare_orders(raw_orders).where(F.col("order_reference").isNotNull())
    exports = convert_latest(keep_first(exports, ["order_reference", "last_updated_on"],
                                        ["order_date_text", "total", "customer", "status", "untaxed_amount"]))
    by_time = W.partitionBy("order_reference").orderBy("last_updated_on")
    values = F.struct("order_date", "customer", "total", "untaxed_amount", "status")
    before = F.lag(values).over(by_time)
    versions = exports.withColumn("changed", before.isNull() | ~before.eqNullSafe(values)).where("changed")
    until = F.lead("last_updated_on").over(by_time)
    return (versions.withColumn("valid_to", until).select(
        "order_reference", "order_date", "customer", "total", "untaxed_amount", "status",
        F.col("last_updated_on").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")))


def revenue_revisions(versions: DataFrame) -> DataFrame:
    """Revenue of each order month as it was known at the end of every month in which it may have changed.

    A version adds its total in the month it begins and takes it back in the
    month it ends, so what was known is a running sum over monthly changes.
    Quotations, cancelled orders and orders without a date don't count; a
    missing total counts as 0. Sums are exact, in decimals.
    """
    total = F.coalesce(F.col("total").cast("decimal(30,6)"), F.lit(0))
    changes = versions.where(F.col("order_date").isNotNull() & status_kept(F.col("status"))).select(
        F.trunc("order_date", "month").alias("order_month"),
        F.explode(F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("orders"), total.alias("revenue")),
                          F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("orders"), (-total).alias("revenue")))).alias("change"))
    monthly = changes.where("change.at is not null").groupBy("order_month", F.trunc("change.at", "month").alias("report_month")).agg(
        F.sum("change.orders").alias("orders"), F.sum("change.revenue").alias("revenue"))
    by_report = W.partitionBy("order_month").orderBy("report_month")
    known = monthly.select("order_month", "report_month", F.sum("orders").over(by_report).alias("known_orders"),
                           F.round(F.sum("revenue").over(by_report), 2).alias("known"))
    revision = F.col("known") - F.coalesce(F.lag("known").over(by_report), F.lit(0))
    return known.select("order_month", "report_month", "known_orders", F.col("known").cast("double").alias("known_revenue"),
                        revision.cast("double").alias("revision"))


def order_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_history(Exports(spark, folder).order_headers)


def revenue_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_revisions(order_history(Exports(spark, folder).order_headers))
