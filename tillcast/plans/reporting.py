"""Reporting jobs: dataset summaries (exact and sketch-based), search, date parts,
imputation and label encoding of the product master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.text import contains_ci
from tillcast.operators.calendar import fill_month_gaps
from tillcast.operators.encode import label_encode
from tillcast.operators.impute import impute
from tillcast.plans.base import SalesData, exported_orders
from tillcast.plans.cleaning import clean_products
from tillcast.sources.exports import Exports

#: Relative standard deviation asked of the distinct-count sketches (HyperLogLog++).
SKETCH_RSD = 0.01


def dataset_summary(data: SalesData) -> DataFrame:
    """Order and line counts, date range, distinct customers and products."""
    o = data.orders.agg(F.count(F.lit(1)).alias("total_orders"),
                        F.min("order_date").alias("start_date"), F.max("order_date").alias("end_date"),
                        F.countDistinct("customer").alias("unique_customers"))
    line = data.lines.agg(F.count(F.lit(1)).alias("total_order_lines"),
                          F.countDistinct("product_name").alias("unique_products"))
    return o.crossJoin(line).select("total_orders", "total_order_lines", "start_date", "end_date",
                                    "unique_customers", "unique_products")


def approx_dataset_summary(data: SalesData, rsd: float = SKETCH_RSD) -> DataFrame:
    """The summary with sketch-estimated distinct counts: one pass, constant memory
    per task, no shuffle of distinct keys."""
    o = data.orders.agg(F.count(F.lit(1)).alias("total_orders"),
                        F.min("order_date").alias("start_date"), F.max("order_date").alias("end_date"),
                        F.approx_count_distinct("customer", rsd).cast("double")
                        .alias("unique_customers_est"))
    line = data.lines.agg(F.count(F.lit(1)).alias("total_order_lines"),
                          F.approx_count_distinct("product_name", rsd).cast("double")
                          .alias("unique_products_est"))
    return o.crossJoin(line).select("total_orders", "total_order_lines", "start_date", "end_date",
                                    "unique_customers_est", "unique_products_est")


def approx_active_customers_monthly(data: SalesData, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per calendar month: exact order count, sketch estimates of distinct customers
    and distinct products (0 for months without orders)."""
    orders = data.orders.withColumn("month_end", F.last_day("order_date"))
    per_order = orders.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("customer", rsd).alias("active_customers_est"))
    spine = fill_month_gaps(per_order, [], "month_end",
                            {"order_count": F.lit(0), "active_customers_est": F.lit(0)}, label="end")
    per_line = (data.lines.join(orders.select("order_reference", "month_end"), "order_reference")
                .groupBy("month_end")
                .agg(F.approx_count_distinct("product_name", rsd).alias("unique_products_est")))
    return (spine.join(per_line, "month_end", "left")
            .select("month_end",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("active_customers_est", F.lit(0)).cast("double")
                    .alias("active_customers_est"),
                    F.coalesce("unique_products_est", F.lit(0)).cast("double")
                    .alias("unique_products_est")))


def table_search(orders: DataFrame, q: str) -> DataFrame:
    """Orders whose reference, customer, status or date text contains ``q``, ignoring case."""
    if q == "":
        return orders
    date_text = F.date_format("order_date", "yyyy-MM-dd HH:mm:ss")
    hit = (contains_ci(F.col("order_reference"), q) | contains_ci(F.col("customer"), q)
           | contains_ci(F.col("status"), q) | contains_ci(date_text, q))
    return orders.filter(hit)


def date_parts(orders: DataFrame) -> DataFrame:
    """Year, month, day, weekday (Monday 0) and quarter of each order date."""
    d = F.col("order_date")
    return orders.select("order_reference", F.year(d).alias("year"), F.month(d).alias("month"),
                         F.dayofmonth(d).alias("day"), F.weekday(d).alias("day_of_week"),
                         F.quarter(d).alias("quarter"))


def encoded_products(products: DataFrame) -> DataFrame:
    coded = label_encode(products, ["product_type", "unit"])
    return coded.select("internal_reference", "product_type_code", "unit_code")


# ---------------------------------------------------------------- query entry points

#: Search text of the registered search job: a company-form suffix, in other case.
DEFAULT_SEARCH = "GmbH"


def _products(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return clean_products(ex.product_export, ex.product_templates)


def dataset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_summary(SalesData.from_exports(spark, folder))


def approx_dataset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_dataset_summary(SalesData.from_exports(spark, folder))


def approx_active_customers_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_active_customers_monthly(SalesData.from_exports(spark, folder))


def table_search_job(spark: SparkSession, folder: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    return table_search(exported_orders(spark, folder), q)


def date_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return date_parts(exported_orders(spark, folder))


def impute_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return impute(_products(spark, folder), "mean")


def impute_median_job(spark: SparkSession, folder: str) -> DataFrame:
    return impute(_products(spark, folder), "median")


def label_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    return encoded_products(_products(spark, folder))
