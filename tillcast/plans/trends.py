"""Shifts over time: customer cohorts, product categories and countries by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillcast.functions.text import strip_white_space
from tillcast.plans.base import SalesData, exported_orders
from tillcast.plans.cleaning import clean_customers
from tillcast.sources.exports import Exports


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of the customers who first bought in a month that buy again N months later.

    Every cohort has a row for each month up to the latest order of any known
    customer, also those in which none of its own customers bought.
    """
    months = (orders.where(F.col("customer").isNotNull())
              .select("customer", F.trunc(F.col("order_date").cast("date"), "MM").alias("month")).distinct())
    first = months.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.join(first, "customer").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count("*").alias("active_customers")))
    latest = months.agg(F.max("month").alias("latest"))
    age = F.months_between("latest", "cohort_month").cast("int")
    spine = (active.where("months_since = 0").crossJoin(F.broadcast(latest))
             .select("cohort_month", F.col("active_customers").alias("cohort_size"),
                     F.explode(F.sequence(F.lit(0), age)).alias("months_since")))
    bought = F.coalesce("active_customers", F.lit(0))
    return spine.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", bought.alias("active_customers"),
        (bought / F.col("cohort_size")).alias("retention"))


def category_mix(data: SalesData) -> DataFrame:
    """Revenue of each product category per month and its share of the month's revenue."""
    sums = (data.lines_with_orders("order_date")
            .groupBy(F.trunc(F.col("order_date").cast("date"), "MM").alias("month"), "product_category")
            .agg(F.coalesce(F.sum("subtotal"), F.lit(0.0)).alias("revenue")))
    whole = F.sum("revenue").over(W.partitionBy("month"))
    return sums.withColumn("share", F.when(F.abs(whole) >= 0.005, F.col("revenue") / whole))


def revenue_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue, orders and customers per country; orders without a known country form a group."""
    country = F.upper(strip_white_space(F.col("country")))
    known = customers.select(F.col("company_name").alias("customer"), country.alias("country"))
    return (orders.select("customer", "total", F.last_day("order_date").alias("month_end")).join(known, "customer", "left")
            .groupBy("country", "month_end")
            .agg(F.sum("total").alias("revenue"), F.count("*").alias("order_count"),
                 F.countDistinct("customer").alias("customers")))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(exported_orders(spark, folder))


def category_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_mix(SalesData.from_exports(spark, folder))


def revenue_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_country(exported_orders(spark, folder), clean_customers(Exports(spark, folder).contacts))
