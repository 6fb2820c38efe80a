"""Column-wise imputation of missing numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillcast.operators.ranking import with_prefix_sums


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """One-row exact median of a column's non-null values (mean of the two middle values
    for an even count).

    Values are first reduced to (value, count) pairs by a partially aggregated
    group-by, and their counts summed over range partitions, so no task orders them all.
    """
    counts = (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    running = with_prefix_sums(counts, ["_v"], {"_upto": "_c"})
    cum = running.crossJoin(F.broadcast(running.agg(F.max("_upto").alias("_n"))))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    # position p (0-based) lies in a value's run when upto - c <= p < upto
    def covers(p):
        return (F.col("_upto") - F.col("_c") <= p) & (p < F.col("_upto"))

    picked = cum.agg(F.max(F.when(covers(lo), F.col("_v"))).alias("_lo"),
                     F.max(F.when(covers(hi), F.col("_v"))).alias("_hi"))
    return picked.select(((F.col("_lo") + F.col("_hi")) / 2.0).cast("double").alias(column))


def impute(df: DataFrame, strategy: str = "mean", columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls in each numeric column by that column's mean or exact median.

    Booleans and text are left alone; a column without any value stays null.
    Any other strategy returns the frame unchanged.
    """
    columns = list(columns) if columns is not None else [
        c for c in numeric_columns(df)]
    if strategy not in ("mean", "median") or not columns:
        return df
    if strategy == "mean":
        fill = df.agg(*[F.avg(c).alias(c) for c in columns])
    else:
        fill = None
        for c in columns:
            m = exact_median(df, c)
            fill = m if fill is None else fill.crossJoin(m)
    fill = fill.select(*[F.col(c).alias(f"_fill_{c}") for c in columns])
    out = df.crossJoin(F.broadcast(fill))
    return out.select(*[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in columns
                        else F.col(c) for c in df.columns])
