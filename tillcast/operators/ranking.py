"""Global row positions without a single-partition sort of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import cut_lineage


def positions_in_order(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in (group_col, order_col) order.

    Rows are counted per group, the counts turned into group offsets over the
    distinct groups (one row each), and each row's position is its group's
    offset plus its rank within the group. Only the group list is ordered
    globally; the rows themselves are ranked inside their group's partition.
    """
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(group_col).orderBy(order_col)) - 1
    return (df.withColumn("_within", within).join(offsets, group_col)
            .withColumn("_pos", F.col("_offset") + F.col("_within"))
            .drop("_within", "_offset"))


def with_prefix_sums(df: DataFrame, order: Sequence[Column | str], sums: dict[str, Column | str]) -> DataFrame:
    """Add, per entry of ``sums``, the total of its column over this row and all rows before it in ``order``.

    Rows are dealt to range partitions by ``order`` and summed within them;
    each partition's start is the total of those before it. So no task sees
    more than its range. ``order`` should tell rows apart: what it can't is summed in any order.
    """
    placed = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), df.sparkSession)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range").agg(*[F.sum(value).alias(f"_{name}") for name, value in sums.items()])
    starts = totals.select("_range", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", *[F.sum(value).over(within).alias(name) for name, value in sums.items()])
    # One row per partition.
    return summed.join(F.broadcast(starts), "_range").select(
        *df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in sums])


def with_rank(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add each row's position in ``order``, from 1."""
    return with_prefix_sums(df, order, {name: F.lit(1)}).withColumn(name, F.col(name).cast("bigint"))
