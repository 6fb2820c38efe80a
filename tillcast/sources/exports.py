"""Raw ERP exports as the cleaning jobs receive them.

Each export is one table in a folder: ``<folder>/<name>.parquet`` by default.
CSV and JSON exports may carry their columns as labels (``Order Lines/Quantity``)
and in any order. They get the types declared below, never inferred ones, so a
column keeps its type whatever the first rows look like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from tillcast.sources.headers import normalize_header

ORDER_HEADERS = "order_headers"
ORDER_ROWS = "order_rows"
CONTACTS = "contacts"
PRODUCT_EXPORT = "product_export"
PRODUCT_TEMPLATES = "product_templates"
STOCK_LEVELS = "stock_levels"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Declared raw types of the exports, by raw field name.
RAW_SCHEMAS: dict[str, StructType] = {
    ORDER_HEADERS: _schema(
        ("order_reference", StringType()), ("order_date", StringType()),
        ("customer", StringType()), ("total", StringType()),
        ("untaxed_amount", DoubleType()), ("status", StringType()),
        ("last_updated_on", TimestampNTZType())),
    ORDER_ROWS: _schema(
        ("order_lines", StringType()), ("order_reference", StringType()),
        ("order_lines_product", StringType()), ("order_lines_product_name", StringType()),
        ("order_lines_product_category", StringType()),
        ("order_lines_quantity", DoubleType()), ("order_lines_delivery_quantity", DoubleType()),
        ("order_lines_unit_price", DoubleType()), ("order_lines_subtotal", DoubleType()),
        ("order_lines_discount", DoubleType())),
    CONTACTS: _schema(("display_name", StringType()), ("country", StringType())),
    PRODUCT_EXPORT: _schema(
        ("product_internal_reference", StringType()), ("product_name", StringType()),
        ("product_cost", DoubleType()), ("product_sales_price", DoubleType()),
        ("product_product_category", StringType()), ("product_active", BooleanType())),
    PRODUCT_TEMPLATES: _schema(
        ("internal_reference", StringType()), ("product_category", StringType()),
        ("name", StringType()), ("sales_price", DoubleType()), ("cost", DoubleType()),
        ("product_type", StringType()), ("unit", StringType())),
    STOCK_LEVELS: _schema(
        ("internal_reference", StringType()), ("location", StringType()), ("snapshot_date", DateType()),
        ("on_hand", DoubleType()), ("lead_days", LongType()), ("recorded_on", TimestampNTZType())),
}


#: Optional column of CSV and JSON exports that says which of two rows came earlier.
ROW_NUMBER = "file_row"

# Quotes inside a field are doubled and white space counts. An empty field is null only without quotes,
# so what stands for null must be a text that no export holds.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\0", "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_export(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
                with_position: bool = False) -> DataFrame:
    """Read one raw export.

    ``with_position`` adds ``_file`` and ``_row`` (the row's index inside its
    parquet file), for jobs whose rule is "the earlier row in the file wins".
    CSV and JSON exports bring a ``file_row`` column for that. In these, a value
    that does not fit its column's type is null. A CSV file is read by one task,
    since its texts may hold line breaks: split large exports into several files.
    """
    path = export_path(folder, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        if with_position:
            df = df.select("*", df["_metadata.file_path"].alias("_file"),
                           df["_metadata.row_index"].alias("_row"))
        return df
    if fmt == "csv":
        texts = spark.read.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        texts = spark.read.option("primitivesAsString", True).json(path)
    else:
        raise ValueError(f"unsupported export format: {fmt}")
    texts = texts.toDF(*[normalize_header(c) for c in texts.columns])
    types = {f.name: f.dataType for f in RAW_SCHEMAS[name]} | {ROW_NUMBER: LongType()}
    return texts.select(*[F.col(f"`{c}`").try_cast(types.get(c, StringType())).alias(c) for c in texts.columns])


class Exports:
    """The raw exports of one folder, read lazily and by name."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def read(self, name: str, with_position: bool = False) -> DataFrame:
        return read_export(self.spark, self.folder, name, self.fmt, with_position)

    @property
    def order_headers(self) -> DataFrame:
        return self.read(ORDER_HEADERS)

    @property
    def order_rows(self) -> DataFrame:
        return self.read(ORDER_ROWS)

    @property
    def contacts(self) -> DataFrame:
        return self.read(CONTACTS)

    @property
    def product_export(self) -> DataFrame:
        return self.read(PRODUCT_EXPORT, with_position=self.fmt == "parquet")

    @property
    def product_templates(self) -> DataFrame:
        return self.read(PRODUCT_TEMPLATES, with_position=self.fmt == "parquet")
