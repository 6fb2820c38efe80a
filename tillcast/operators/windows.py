"""Generic lag and trailing-window features within optional groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROLLING = {
    "mean": F.avg, "std": F.stddev_samp, "var": F.var_samp, "sum": F.sum,
    "min": F.min, "max": F.max, "median": F.median, "count": F.count,
}


def _window(group_col: str | None, order_col: str):
    w = Window.orderBy(order_col)
    return Window.partitionBy(group_col).orderBy(order_col) if group_col else w


def lag_features(df: DataFrame, target: str, lags: Sequence[int], order_col: str,
                 group_col: str | None = None) -> DataFrame:
    """``<target>_lag_<k>`` = value k rows earlier (k < 0: later) within the group.

    Rows whose group is null get null lags. Without a group the window is
    global: use it only on frames bounded by the calendar or a key list.
    """
    w = _window(group_col, order_col)
    out = df
    for k in lags:
        shifted = F.lag(target, k).over(w) if k >= 0 else F.lead(target, -k).over(w)
        if group_col:
            shifted = F.when(F.col(group_col).isNotNull(), shifted)
        out = out.withColumn(f"{target}_lag_{k}", shifted)
    return out


def rolling_features(df: DataFrame, target: str, windows: Sequence[int],
                     functions: Sequence[str] = ("mean",), order_col: str | None = None,
                     group_col: str | None = None) -> DataFrame:
    """``<target>_rolling_<fn>_<w>`` over this row and up to w-1 earlier rows of the group.

    Partial windows are allowed; std and var of a single value are null.
    All windows share one (partition, order) specification, so Spark sorts once.
    """
    if order_col is None:
        raise ValueError("rolling_features needs an explicit order column")
    base = _window(group_col, order_col)
    cols = []
    for n in windows:
        frame = base.rowsBetween(-(n - 1), 0)
        for fn in functions:
            if fn not in _ROLLING:
                raise ValueError(f"unknown rolling function {fn!r}")
            cols.append(_ROLLING[fn](target).over(frame).alias(f"{target}_rolling_{fn}_{n}"))
    return df.select(*df.columns, *cols)
