"""Header normalisation and the required-column contract of each cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Required columns (normalised names) of each raw export's cleaning job.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": ("order_date", "order_reference", "customer", "total",
                      "untaxed_amount", "status"),
    "order_rows": ("order_lines", "order_reference", "quantity", "product",
                   "delivery_quantity", "unit_price", "subtotal", "discount"),
    "contacts": ("display_name", "country"),
    "product_export": ("internal_reference", "name", "cost", "sales_price",
                       "product_category", "active"),
    "product_templates": ("internal_reference", "product_category", "name",
                          "sales_price", "cost", "product_type", "unit"),
}

# Prefix each export's cleaning job removes after normalising a header.
STRIPPED_PREFIX: dict[str, str] = {
    "order_rows": "order_lines_",
    "product_export": "product_",
}

# Columns added by the readers (file position); never renamed or audited.
POSITION_COLUMNS = ("_file", "_row")


def normalize_header(raw: str, prefix: str | None = None) -> str:
    """trim, lower case, then ' ', '/' and '-' become '_'; optionally drop a prefix."""
    name = raw.strip().lower()
    for ch in (" ", "/", "-"):
        name = name.replace(ch, "_")
    if prefix and name.startswith(prefix):
        name = name[len(prefix):]
    return name


def normalize_columns(df: DataFrame, table: str) -> DataFrame:
    """Rename every column of a raw export to its normalised name."""
    prefix = STRIPPED_PREFIX.get(table)
    names = [c if c in POSITION_COLUMNS else normalize_header(c, prefix) for c in df.columns]
    seen: set[str] = set()
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"{table}: header {raw!r} normalises to duplicate name {name!r}")
        seen.add(name)
    return df.toDF(*names)


def require_columns(df: DataFrame, table: str, check_empty: bool = True) -> None:
    """Fail before any job starts when a required column is absent or the table is empty."""
    missing = [c for c in REQUIRED_COLUMNS[table] if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required columns {missing}")
    if check_empty and df.isEmpty():
        raise ValueError(f"{table}: the export is empty")


def prepare(df: DataFrame, table: str, check_empty: bool = True) -> DataFrame:
    """Normalise headers and validate: the first step of every cleaning job."""
    out = normalize_columns(df, table)
    require_columns(out, table, check_empty)
    return out
