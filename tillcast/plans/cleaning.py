"""Cleaning jobs: raw ERP exports to typed, deduplicated tables.

Every job normalises headers, checks its required columns and that the export
is not empty, then applies its row rules. Deduplication is an aggregation
(``keep_first``), so it combines map-side and tolerates hot keys.

The order and line cleaners take ``keys``: columns that part one table into
independent exports, which are cleaned side by side as if each came alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import epoch_micros, parse_order_date
from tillcast.functions.numbers import parse_amount
from tillcast.functions.text import before_first_comma
from tillcast.operators.dedup import keep_first
from tillcast.sources.exports import ROW_NUMBER, Exports
from tillcast.session import fresh_output_path, output_path, written_table
from tillcast.sources.headers import prepare

# Order statuses that are not sales: dropped by the order cleaner (exact text).
EXCLUDED_STATUSES = ("Cancelled", "Quotation", "Quotation Sent")

ORDER_COLUMNS = ("order_reference", "order_date", "customer", "total", "untaxed_amount",
                 "status", "last_updated_on")
LINE_COLUMNS = ("order_lines", "order_reference", "product", "product_name", "product_category",
                "quantity", "delivery_quantity", "unit_price", "subtotal", "discount")
PRODUCT_COLUMNS = ("internal_reference", "name", "cost", "sales_price", "product_category",
                   "active", "product_type", "unit")
# Which row of an order or a line is kept: the smallest by these columns, nulls first.
EARLIEST_EXPORT = ("last_updated_on", "order_date", "total", "customer", "status", "untaxed_amount", "order_date_text")
LINE_ORDER = ("quantity", "subtotal", "product", "product_name", "product_category", "delivery_quantity", "unit_price", "discount")
CUSTOMER_COLUMNS = ("display_name", "country", "company_name")

_OPTIONAL_TYPES = {
    "last_updated_on": "timestamp_ntz", "product_name": "string", "product_category": "string",
}


def _with_optional(df: DataFrame, names) -> DataFrame:
    """Add absent optional columns as typed nulls so every output has the same schema."""
    for name in names:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(_OPTIONAL_TYPES[name]))
    return df


def status_kept(status) -> F.Column:
    """True unless the status is exactly one of EXCLUDED_STATUSES; null status is kept."""
    return F.coalesce(~status.isin(*EXCLUDED_STATUSES), F.lit(True))


def prepare_orders(raw_orders: DataFrame, check_empty: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """Normalised, validated order export with ``order_date`` parsed (raw text kept)."""
    df = _with_optional(prepare(raw_orders, "order_headers", check_empty), ["last_updated_on"])
    return (df.select(*keys, *ORDER_COLUMNS)
            .withColumn("order_date_text", F.col("order_date"))
            .withColumn("order_date", parse_order_date(F.col("order_date"))))


def with_order_facts(prepared: DataFrame) -> DataFrame:
    """Prepared rows that have a parseable date, a reference and a total."""
    return prepared.na.drop(subset=["order_date", "order_reference", "total"])


def keep_earliest_export(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per order_reference the earliest export: smallest (last_updated_on, order_date,
    total text, customer, status), nulls first."""
    return keep_first(df, [*keys, "order_reference"], EARLIEST_EXPORT)


def finish_orders(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert the kept rows: amount text to number, status filter, company name."""
    return (df.withColumn("total", parse_amount(F.col("total")))
            .filter(status_kept(F.col("status")))
            .withColumn("customer", before_first_comma(F.col("customer")))
            .select(*keys, *ORDER_COLUMNS))


def clean_orders(raw_orders: DataFrame, keys: Sequence[str] = (), check_empty: bool = True) -> DataFrame:
    """One typed row per valid sales order.

    Rows without a parseable date, a reference or a total are dropped; per
    reference the earliest export wins; unparseable totals become 0.0;
    cancelled orders and quotations are dropped (null status is kept); the
    customer becomes the company part of 'Company, Contact'.
    """
    df = with_order_facts(prepare_orders(raw_orders, check_empty, keys))
    return finish_orders(keep_earliest_export(df, keys), keys)


def prepare_lines(raw_lines: DataFrame, check_empty: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    df = prepare(raw_lines, "order_rows", check_empty)
    return _with_optional(df, ["product_name", "product_category"]).select(*keys, *LINE_COLUMNS)


def _line_usable(df: DataFrame) -> DataFrame:
    return df.na.drop(subset=["quantity", "order_reference", "product", "subtotal"])


def clean_order_lines(raw_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Literal line cleaning: one line per order_reference survives.

    Per order_reference (null references forming one group) the smallest
    (order_lines, quantity, subtotal, product) row is kept; then rows null in
    quantity, reference, product or subtotal are dropped; then only lines of a
    cleaned order are kept.
    """
    df = prepare_lines(raw_lines)
    kept = keep_first(df, ["order_reference"],
                      ["order_lines", "quantity", "subtotal", "product", "product_name",
                       "product_category", "delivery_quantity", "unit_price", "discount"])
    return (_line_usable(kept)
            .join(orders.select("order_reference"), "order_reference", "left_semi")
            .select(*LINE_COLUMNS))


def clean_order_lines_multi(raw_lines: DataFrame, orders: DataFrame, keys: Sequence[str] = (),
                            check_empty: bool = True) -> DataFrame:
    """Line cleaning that keeps every distinct line of an order.

    Per (order_reference, order_lines) the smallest (quantity, subtotal,
    product) row is kept; unusable rows are dropped; only lines of a cleaned
    order remain. Rows with a null reference are removed before the dedup
    (they would be dropped after it anyway), and the lines are hash-partitioned
    by order_reference once: the dedup and the join with the orders both use
    that partitioning, so the line table is shuffled a single time.
    """
    df = prepare_lines(raw_lines, check_empty, keys).filter(F.col("order_reference").isNotNull())
    df = df.repartition(*keys, "order_reference")
    return lines_of_orders(keep_first(df, [*keys, "order_reference", "order_lines"], LINE_ORDER), orders, keys)


def lines_of_orders(kept: DataFrame, orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicated lines that are usable and belong to a cleaned order."""
    return (_line_usable(kept)
            .join(orders.select(*keys, "order_reference"), [*keys, "order_reference"], "left_semi")
            .select(*keys, *LINE_COLUMNS))


def clean_products(raw_products: DataFrame, raw_templates: DataFrame) -> DataFrame:
    """Product master: the product export fully joined with the template export.

    In each export the earlier row per internal_reference wins (file position
    in ``_file``/``_row`` or ``file_row``). Product fields come from
    the product side only (null for template-only references); product_type and
    unit from the template side.
    """
    products = prepare(raw_products, "product_export")
    templates = prepare(raw_templates, "product_templates")

    def earliest(df: DataFrame, columns) -> DataFrame:
        position = [c for c in ("_file", "_row", ROW_NUMBER) if c in df.columns]
        if not position:
            raise ValueError(f"a {ROW_NUMBER} column is required to keep the earlier row")
        kept = keep_first(df.select(*columns, *position), ["internal_reference"], position)
        return kept.select(*columns)

    products = earliest(products, ["internal_reference", "name", "cost", "sales_price",
                                   "product_category", "active"])
    products = products.na.drop(subset=["internal_reference", "name", "cost", "sales_price"])
    templates = earliest(templates, ["internal_reference", "product_category", "name",
                                     "sales_price", "cost", "product_type", "unit"])
    templates = templates.na.drop(subset=["internal_reference", "product_category", "name",
                                          "sales_price", "cost"])
    joined = products.alias("p").join(templates.alias("t"), "internal_reference", "full")
    return joined.select(
        "internal_reference", F.col("p.name").alias("name"), F.col("p.cost").alias("cost"),
        F.col("p.sales_price").alias("sales_price"),
        F.col("p.product_category").alias("product_category"), F.col("p.active").alias("active"),
        F.col("t.product_type").alias("product_type"), F.col("t.unit").alias("unit"))


def clean_customers(raw_contacts: DataFrame) -> DataFrame:
    """One row per company: the contact with the smallest display_name (code point order)."""
    df = prepare(raw_contacts, "contacts").select("display_name", "country")
    df = df.na.drop(subset=["display_name", "country"])
    df = df.withColumn("company_name", before_first_comma(F.col("display_name")))
    return keep_first(df, ["company_name"], ["display_name", "country"]).select(*CUSTOMER_COLUMNS)


def latest_export() -> list:
    """The latest export of an order comes first; ties go to the smallest (order_date text,
    total text, customer, status), nulls first."""
    return [-epoch_micros(F.col("last_updated_on")), "order_date_text", "total", "customer", "status", "untaxed_amount"]


def convert_latest(picked: DataFrame) -> DataFrame:
    """Typed current-state rows: amounts parsed (null stays null), company names."""
    return (picked.withColumn("total", parse_amount(F.col("total")))
            .withColumn("customer", before_first_comma(F.col("customer")))
            .select(*ORDER_COLUMNS))


# ---------------------------------------------------------------- query entry points

def clean_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return written_table(clean_orders(Exports(spark, folder).order_headers), "orders")


def clean_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return written_table(clean_order_lines(ex.order_rows, clean_orders(ex.order_headers)), "first_order_lines")


def clean_order_lines_multi_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return written_table(clean_order_lines_multi(ex.order_rows, clean_orders(ex.order_headers)), "order_lines")


def clean_products_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return written_table(clean_products(ex.product_export, ex.product_templates), "products")


def clean_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return written_table(clean_customers(Exports(spark, folder).contacts), "customers")


CLEAN_TABLES = ("orders", "order_lines", "customers", "products")


def clean_all(exports: Exports, target: str) -> DataFrame:
    """Validate all five exports, then write the four cleaned tables below ``target``.

    Every required-column and non-empty check runs before anything is written,
    so a bad export leaves the previous tables untouched. The lines are checked
    against the orders as written, so the order plan runs once. Returns
    (table_name, row_count) per written table; a rerun overwrites them.
    """
    spark = exports.spark
    raw = {name: exports.read(name, with_position=name in ("product_export", "product_templates"))
           for name in ("order_headers", "order_rows", "contacts", "product_export",
                        "product_templates")}
    for name, df in raw.items():
        prepare(df, name)
    counts = []

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        counts.append((name, written.count()))
        return written

    orders = write("orders", clean_orders(raw["order_headers"]))
    write("order_lines", clean_order_lines_multi(raw["order_rows"], orders))
    write("customers", clean_customers(raw["contacts"]))
    write("products", clean_products(raw["product_export"], raw["product_templates"]))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def clean_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_all(Exports(spark, folder), output_path(spark, "tables"))


def records_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned orders as JSON records and return them as read back."""
    from tillcast.sources.records import read_records, write_records

    orders = clean_orders(Exports(spark, folder).order_headers)
    path = fresh_output_path(spark, "records", "orders")
    write_records(orders, path)
    return read_records(spark, path, orders.schema)
