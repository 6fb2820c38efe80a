"""Deterministic "keep one row per key" without a per-key sort.

The rule "per key keep the row that is smallest by (a, b, c), nulls first" is an
aggregation: ``min(struct(a, b, c, payload...))`` per key. Spark compares
structs field by field with nulls first, and computes the minimum partially on
the map side before the shuffle, so a key holding a large share of the rows is
combined early instead of landing whole in one task (which a ``row_number``
window would do).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _as_column(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike],
               descending: Sequence[bool] | None = None) -> tuple[Column, dict[str, str]]:
    """A row of ``df`` as a struct that compares by ``order_by``, and the field that holds each column but the keys."""
    descending = list(descending or [False] * len(order_by))
    order_fields = []
    for i, (term, desc) in enumerate(zip(order_by, descending)):
        c = _as_column(term)
        order_fields.append((-c if desc else c).alias(f"_k{i}"))
    # A plain order column is read back from its order field instead of being carried twice.
    fields = {term: f"_k{i}" for i, (term, desc) in enumerate(zip(order_by, descending))
              if isinstance(term, str) and not desc and term in df.columns}
    payload = [c for c in df.columns if c not in keys and c not in fields]
    return F.struct(*order_fields, *[F.col(c).alias(c) for c in payload]), fields | {c: c for c in payload}


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike],
               descending: Sequence[bool] | None = None) -> DataFrame:
    """One row per ``keys`` value: the row smallest by ``order_by`` (nulls first).

    ``descending[i]`` turns the i-th order term into "largest first" (nulls
    still first among equals is not needed there: callers pass non-null terms).
    Columns of ``df`` come back unchanged, in their original order. Null keys
    form one group, as in a GROUP BY.
    """
    row, fields = packed_row(df, keys, order_by, descending)
    out = df.groupBy(*keys).agg(F.min(row).alias("_best"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{fields[c]}").alias(c) for c in df.columns])
