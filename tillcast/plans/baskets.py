"""Jobs over the lines of each order: margins, agreement with the order's amount, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.text import product_code
from tillcast.plans.base import SalesData
from tillcast.plans.cleaning import clean_products
from tillcast.session import cut_lineage, written_table
from tillcast.sources.exports import Exports


def line_margins(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Margin of each line against the cost in the product master; null without a known cost."""
    costs = products.where(F.col("cost").isNotNull()).select("internal_reference", "cost")
    margin = F.col("subtotal") - F.col("quantity") * F.col("cost")
    return (lines.withColumn("internal_reference", product_code(F.col("product")))
            .join(costs, "internal_reference", "left")
            .select("order_reference", "order_lines", "internal_reference", "quantity", "subtotal", "cost",
                    margin.alias("margin"), F.try_divide(margin, F.col("subtotal")).alias("margin_rate")))


def product_margins(margins: DataFrame) -> DataFrame:
    """Margin per product code; lines without a cost are counted but add no money."""
    costed = F.col("cost").isNotNull()
    return margins.groupBy("internal_reference").agg(
        F.count("*").alias("lines"), F.count_if(~costed).alias("lines_without_cost"),
        F.sum(F.when(costed, F.col("subtotal"))).alias("subtotal"), F.sum("margin").alias("margin"),
    ).withColumn("margin_rate", F.try_divide("margin", "subtotal"))


def order_reconciliation(data: SalesData) -> DataFrame:
    """Each order's untaxed amount beside the sum of its lines, and how the two agree."""
    sums = data.lines.groupBy("order_reference").agg(F.count("*").alias("line_count"), F.sum("subtotal").alias("lines_amount"))
    joined = data.orders.select("order_reference", "untaxed_amount").join(sums, "order_reference", "left").select(
        "order_reference", "untaxed_amount", F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("lines_amount", F.lit(0.0)).alias("lines_amount"))
    outcome = (F.when(F.col("untaxed_amount").isNull(), "no_amount").when(F.col("difference") == 0, "match")
               .when(F.col("line_count") == 0, "no_lines").otherwise("mismatch"))
    return (joined.withColumn("difference", F.round(F.col("untaxed_amount") - F.col("lines_amount"), 2))
            .withColumn("outcome", outcome))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with support, confidence both ways and lift.

    A basket is the set of an order's products, however often a line repeats.
    """
    baskets = cut_lineage(lines.where(F.col("product_name").isNotNull()).groupBy("order_reference")
                          .agg(F.array_sort(F.collect_set("product_name")).alias("basket")), lines.sparkSession)
    total = baskets.agg(F.count("*").alias("baskets"))
    times = baskets.select(F.explode("basket").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    pairs = (baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
             .select("product_a", F.explode(F.expr("slice(basket, place + 2, size(basket))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    counted = (pairs.join(times.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
               .join(times.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
               .crossJoin(F.broadcast(total)))
    together = F.col("orders_together")
    return counted.select(
        "product_a", "product_b", "orders_together", (together / F.col("baskets")).alias("support"),
        (together / F.col("n_a")).alias("confidence_a_to_b"), (together / F.col("n_b")).alias("confidence_b_to_a"),
        (together * F.col("baskets") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


# ---------------------------------------------------------------- query entry points

def order_line_margin_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the margins per line and per product; return those per line."""
    ex = Exports(spark, folder)
    products = clean_products(ex.product_export, ex.product_templates)
    margins = written_table(line_margins(SalesData.from_exports(spark, folder).lines, products), "line_margins")
    written_table(product_margins(margins), "product_margins")
    return margins


def order_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_reconciliation(SalesData.from_exports(spark, folder))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(SalesData.from_exports(spark, folder).lines)
