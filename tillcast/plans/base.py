"""Cleaned inputs shared by the downstream jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.cleaning import clean_order_lines_multi, clean_orders
from tillcast.sources.exports import Exports


@dataclass
class SalesData:
    """Cleaned orders and their multi-line cleaned order lines."""

    orders: DataFrame
    lines: DataFrame

    @classmethod
    def from_exports(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "SalesData":
        ex = Exports(spark, folder, fmt)
        orders = clean_orders(ex.order_headers)
        return cls(orders=orders, lines=clean_order_lines_multi(ex.order_rows, orders))

    @classmethod
    def from_clean_tables(cls, spark: SparkSession, folder: str) -> "SalesData":
        """The tables written by the whole cleaning job (``clean_all``).

        Cleaning once and reading the written tables lets every later job read
        only the columns it needs and push its filters into the scan, which a
        plan that deduplicates whole raw rows cannot do.
        """
        root = folder.rstrip("/")
        return cls(orders=spark.read.parquet(f"{root}/orders"),
                   lines=spark.read.parquet(f"{root}/order_lines"))

    def lines_with_orders(self, *order_columns: str) -> DataFrame:
        """Each cleaned line with the named columns of its order (inner join, no fan-out:
        order_reference is unique among cleaned orders)."""
        return self.lines.join(self.orders.select("order_reference", *order_columns),
                               "order_reference")


def exported_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned orders alone, for jobs that need no other export."""
    return clean_orders(Exports(spark, folder).order_headers)
