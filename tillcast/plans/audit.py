"""Data-quality jobs: header audit, quarantine of dropped orders, orphan lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tillcast.functions.dates import parse_order_date
from tillcast.operators.dedup import keep_first
from tillcast.plans.cleaning import ORDER_COLUMNS, clean_orders, status_kept
from tillcast.session import written_table
from tillcast.sources.exports import (CONTACTS, ORDER_HEADERS, ORDER_ROWS, PRODUCT_EXPORT,
                                      PRODUCT_TEMPLATES, Exports)
from tillcast.sources.headers import (REQUIRED_COLUMNS, STRIPPED_PREFIX, normalize_columns,
                                      normalize_header)

AUDITED_TABLES = (ORDER_HEADERS, ORDER_ROWS, CONTACTS, PRODUCT_EXPORT, PRODUCT_TEMPLATES)

_AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("raw_header", StringType()),
    StructField("clean_name", StringType()), StructField("required", BooleanType()),
])


def header_audit(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per raw header: its normalised name and whether a cleaning job requires
    it; plus one row (raw_header null) per required column that no header provides.

    Works on the schemas only: no data is read.
    """
    rows = []
    for table, df in tables.items():
        required = set(REQUIRED_COLUMNS[table])
        clean_names = set()
        for raw in df.columns:
            name = normalize_header(raw, STRIPPED_PREFIX.get(table))
            clean_names.add(name)
            rows.append((table, raw, name, name in required))
        for name in REQUIRED_COLUMNS[table]:
            if name not in clean_names:
                rows.append((table, None, name, True))
    return spark.createDataFrame(rows, _AUDIT_SCHEMA)


def quarantine_bad_orders(raw_orders: DataFrame) -> DataFrame:
    """Every raw order row the order cleaner drops, with the first reason that applies:
    no_reference, bad_date, no_total, duplicate, excluded_status.

    Rows are identified by their file position, so exact repeats are told apart:
    one copy is kept by the cleaner and the others are quarantined as duplicates.
    """
    df = normalize_columns(raw_orders, ORDER_HEADERS)
    if "last_updated_on" not in df.columns:
        df = df.withColumn("last_updated_on", F.lit(None).cast("timestamp_ntz"))
    df = df.withColumn("_date", parse_order_date(F.col("order_date")))
    valid = (F.col("order_reference").isNotNull() & F.col("_date").isNotNull()
             & F.col("total").isNotNull())
    candidates = df.filter(valid)
    kept = keep_first(candidates.select("order_reference", "last_updated_on", "_date", "total",
                                        "customer", "status", "untaxed_amount", "order_date",
                                        "_file", "_row"),
                      ["order_reference"],
                      ["last_updated_on", "_date", "total", "customer", "status",
                       "untaxed_amount", "order_date", "_file", "_row"])
    winners = kept.select("order_reference", F.col("_file").alias("_kf"), F.col("_row").alias("_kr"))
    # rows without a reference need no winner lookup; keeping them out of the
    # join keeps a mass of null keys from landing in a single join task
    no_reference = df.filter(F.col("order_reference").isNull()).select(
        *ORDER_COLUMNS, F.lit("no_reference").alias("reason"))
    marked = df.filter(F.col("order_reference").isNotNull()).join(winners, "order_reference", "left")
    is_winner = (F.col("_file") == F.col("_kf")) & (F.col("_row") == F.col("_kr"))
    reason = (F.when(F.col("_date").isNull(), "bad_date")
              .when(F.col("total").isNull(), "no_total")
              .when(~F.coalesce(is_winner, F.lit(False)), "duplicate")
              .when(~status_kept(F.col("status")), "excluded_status"))
    referenced = (marked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                  .select(*[F.col(c) for c in ORDER_COLUMNS], "reason"))
    return referenced.unionByName(no_reference)


def orphan_lines(raw_lines: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Order references on lines that match no exported order, with their line count
    and subtotal sum (null when every subtotal is null)."""
    lines = normalize_columns(raw_lines, ORDER_ROWS).filter(F.col("order_reference").isNotNull())
    orders = (normalize_columns(raw_orders, ORDER_HEADERS).select("order_reference")
              .filter(F.col("order_reference").isNotNull()))
    sums = lines.groupBy("order_reference").agg(F.count(F.lit(1)).alias("line_rows"), F.sum("subtotal").alias("subtotal_sum"))
    return sums.join(orders, "order_reference", "left_anti")


# ---------------------------------------------------------------- query entry points

def header_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return header_audit(spark, {t: ex.read(t) for t in AUDITED_TABLES})


def quarantine_bad_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned orders and the rows set aside; return the latter."""
    ex = Exports(spark, folder)
    written_table(clean_orders(ex.order_headers), "orders")
    return written_table(quarantine_bad_orders(ex.read(ORDER_HEADERS, with_position=True)), "quarantined_orders")


def orphan_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return orphan_lines(ex.order_rows, ex.order_headers)
