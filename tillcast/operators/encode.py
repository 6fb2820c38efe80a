"""Label encoding of text categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_codes(df: DataFrame, column: str, null_label: str = "nan") -> DataFrame:
    """(text, code) for a column: code = 0-based rank of the text among the column's
    distinct texts in code point order; null counts as the text ``null_label``.

    Only the distinct values are ranked, so the global ordering is over the
    category list, not over the rows.
    """
    text = F.coalesce(F.col(column).cast("string"), F.lit(null_label))
    distinct = df.select(text.alias("_text")).distinct()
    return distinct.select("_text", (F.row_number().over(Window.orderBy("_text")) - 1)
                           .cast("int").alias("_code"))


def label_encode(df: DataFrame, columns: Sequence[str], null_label: str = "nan",
                 suffix: str = "_code") -> DataFrame:
    """Add ``<column><suffix>`` integer codes for each listed column present in ``df``."""
    out = df
    for c in columns:
        if c not in df.columns:
            continue
        codes = label_codes(df, c, null_label).withColumnRenamed("_code", f"{c}{suffix}")
        out = (out.withColumn("_text", F.coalesce(F.col(c).cast("string"), F.lit(null_label)))
               .join(codes, "_text").drop("_text"))
    return out
