"""Month spines: every calendar month between two bounds, as rows.

Spines are built from one-row (global) or one-row-per-entity bounds with
``sequence`` + ``explode``, then facts are left-joined on. The number of rows a
spine adds is bounded by the calendar (months in the data span), never by the
number of facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start


def month_starts_between(first: Column, last: Column) -> Column:
    """Array of first-of-month dates from the month of ``first`` to that of ``last``."""
    return F.sequence(month_start(first), month_start(last), F.expr("interval 1 month"))


def global_month_spine(df: DataFrame, date_col: str, name: str = "month_end",
                       label: str = "end") -> DataFrame:
    """One row per calendar month from the earliest to the latest ``date_col`` of ``df``.

    ``label`` 'end' gives the month's last day, 'start' its first day.
    """
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    months = bounds.select(F.explode(month_starts_between(F.col("_lo"), F.col("_hi"))).alias("_m"))
    value = F.last_day("_m") if label == "end" else F.col("_m")
    return months.select(value.alias(name))


def entity_month_spine(df: DataFrame, keys: Sequence[str], month_col: str,
                       name: str | None = None, label: str = "start") -> DataFrame:
    """One row per entity and every month from its first to its last ``month_col``."""
    name = name or month_col
    bounds = df.groupBy(*keys).agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi"))
    exploded = bounds.select(*keys, F.explode(month_starts_between(F.col("_lo"), F.col("_hi"))).alias("_m"))
    value = F.last_day("_m") if label == "end" else F.col("_m")
    return exploded.select(*keys, value.alias(name))


def fill_month_gaps(facts: DataFrame, keys: Sequence[str], month_col: str,
                    defaults: dict[str, Column], label: str = "start") -> DataFrame:
    """Add the missing months between an entity's first and last month.

    ``facts`` has at most one row per (keys, month). Each row is followed, in
    month order within its entity, by the months before the entity's next
    row; those gap rows take ``defaults`` for the listed columns and keep the
    entity's keys. The work is one window pass partitioned by the keys (the
    same partitioning later per-entity windows need), with no bounds
    aggregation and no join back to the facts. ``label``: the month column
    holds first ('start') or last ('end') days; the output keeps that form.
    """
    w = Window.partitionBy(*keys).orderBy(month_col) if keys else Window.orderBy(month_col)
    start = month_start(F.col(month_col))
    nxt = month_start(F.lead(month_col).over(w))
    months = F.sequence(start, F.coalesce(F.add_months(nxt, -1), start), F.expr("interval 1 month"))
    others = [c for c in facts.columns if c not in (*keys, month_col)]
    with_months = facts.select(*keys, *others, months.alias("_months"))
    exploded = with_months.select(*keys, *others, F.posexplode("_months").alias("_gap", "_m"))
    value = F.last_day("_m") if label == "end" else F.col("_m")
    out = [F.col(k) for k in keys] + [value.alias(month_col)]
    for c in others:
        if c in defaults:
            out.append(F.when(F.col("_gap") == 0, F.col(c)).otherwise(defaults[c]).alias(c))
        else:
            out.append(F.col(c))
    return exploded.select(*out)
