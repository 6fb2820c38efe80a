"""Lasting numbers for products and categories, so that a saved demand model reads them alike year after year."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.store import path_exists
from tillcast.operators.ranking import with_rank
from tillcast.plans.base import SalesData
from tillcast.plans.products import product_monthly
from tillcast.session import cut_lineage, output_path

KINDS = ("product_name", "product_category")
SCHEMA = "kind string, value string, id int, first_year int"


class IdRegistry:
    """A saved table of (kind, value, id, first_year) that only grows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def ids(self, kind: str, name: str = "product_id") -> DataFrame:
        """The ids of one kind, as (kind, name): what ``product_features`` takes."""
        return self.entries().where(F.col("kind") == kind).select(F.col("value").alias(kind), F.col("id").alias(name))

    def add(self, values: DataFrame, year: int) -> None:
        """Give those (kind, value) that have no id yet the next ones of their kind, in code point order.

        A batch that comes again finds all its values and adds nothing.
        """
        known = self.entries()
        new = values.select("kind", "value").distinct().join(known, ["kind", "value"], "left_anti")
        ranked = cut_lineage(with_rank(new, ["kind", "value"], "rank"), self.spark)
        if ranked.isEmpty():
            return
        firsts = ranked.groupBy("kind").agg(F.min("rank").alias("first"))
        following = known.groupBy("kind").agg((F.max("id") + 1).alias("next"))
        (ranked.join(firsts, "kind").join(following, "kind", "left")
         .select("kind", "value", (F.coalesce("next", F.lit(0)) + F.col("rank") - F.col("first")).cast("int").alias("id"),
                 F.lit(year).alias("first_year"))
         .write.mode("append").parquet(self.path))


def register_years(monthly: DataFrame, registry: IdRegistry) -> DataFrame:
    """Add the products and categories of ``product_monthly`` rows year by year, oldest first."""
    values = cut_lineage(monthly.select(F.year("month").alias("year"), F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in KINDS])).alias("v"))
        .select("year", "v.*").distinct(), monthly.sparkSession)
    for year in sorted(row[0] for row in values.select("year").distinct().collect()):
        registry.add(values.where(F.col("year") == year), year)
    return registry.entries()


def folder_registry(spark: SparkSession, folder: str) -> IdRegistry:
    """The registry of the exports in ``folder``; later exports there are added to it."""
    return IdRegistry(spark, output_path(spark, "registries", hashlib.sha256(folder.encode()).hexdigest()[:16]))


def stable_feature_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return register_years(product_monthly(SalesData.from_exports(spark, folder)), folder_registry(spark, folder))
