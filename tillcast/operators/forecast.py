"""Recursive forecasting over per-series history arrays.

A series' history is an array of ``struct<month_end: date, revenue: double>``
sorted by month. The forecast-row builder and the recursion are column
expressions over that array, so many series (one row each) are forecast in
parallel by ordinary projections, and the recursion itself runs inside the
JVM with the ``aggregate`` higher-order function: no driver loop, no per-step
job, no plan growing with the horizon.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.dates import month_cos, month_sin

BUSINESS_METRICS = ("order_count", "active_customers", "unique_products", "units")
REVENUE_LAGS = (1, 2, 3, 6)
BUSINESS_LAGS = (1, 3, 6)


def _mean(arr: Column, field: str) -> Column:
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x[field].cast("double"))
    return F.when(F.size(arr) > 0, total / F.size(arr))


def _last(arr: Column, n: int) -> Column:
    """The last ``n`` elements (all when fewer)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), F.lit(n))


def _sample_std(arr: Column, field: str) -> Column:
    mean = _mean(arr, field)
    ss = F.aggregate(arr, F.lit(0.0),
                     lambda acc, x: acc + (x[field] - mean) * (x[field] - mean))
    return F.when(F.size(arr) >= 2, F.sqrt(ss / (F.size(arr) - 1))).otherwise(F.lit(0.0))


def _value_at(arr: Column, month: Column, field: str) -> Column:
    return F.try_element_at(F.filter(arr, lambda x: x["month_end"] == month), F.lit(1))[field]


def next_month_end(history: Column) -> Column:
    return F.last_day(F.add_months(F.try_element_at(history, F.lit(-1))["month_end"], 1))


def forecast_row(history: Column, business: Column | None = None) -> Column:
    """Feature row (a struct) of the month after ``history``'s last month.

    Revenue lag k: the history's value at the month k before, else its k-th
    last value, else its mean. Rolling mean 3/6 and sample std 3 over its last
    values (all when fewer; std 0.0 below two values). Business lag k of each
    metric: ``business``'s value at the month k before, else the mean of its
    last 6 months; average order value lag = revenue lag / order-count lag when
    that is above 0, else 0.0.
    """
    n = next_month_end(history)
    size = F.size(history)
    mean_all = _mean(history, "revenue")
    fields: dict[str, Column] = {
        "month_end": n,
        "month": F.month(n), "quarter": F.quarter(n), "year": F.year(n),
        "month_sin": month_sin(F.month(n)), "month_cos": month_cos(F.month(n)),
    }
    for k in REVENUE_LAGS:
        at = _value_at(history, F.last_day(F.add_months(n, -k)), "revenue")
        kth_last = F.when(size >= k, F.try_element_at(history, F.lit(-k))["revenue"])
        fields[f"revenue_lag_{k}"] = F.coalesce(at, kth_last, mean_all).cast("double")
    fields["rolling_mean_3"] = _mean(_last(history, 3), "revenue")
    fields["rolling_mean_6"] = _mean(_last(history, 6), "revenue")
    fields["rolling_std_3"] = _sample_std(_last(history, 3), "revenue")
    if business is not None:
        recent = _last(business, 6)
        for k in BUSINESS_LAGS:
            target = F.last_day(F.add_months(n, -k))
            for m in BUSINESS_METRICS:
                fields[f"{m}_lag_{k}"] = F.coalesce(_value_at(business, target, m).cast("double"),
                                                    _mean(recent, m))
            oc = fields[f"order_count_lag_{k}"]
            fields[f"avg_order_value_lag_{k}"] = F.when(
                oc > 0, fields[f"revenue_lag_{k}"] / oc).otherwise(F.lit(0.0))
    return F.struct(*[c.alias(name) for name, c in fields.items()])


def recursive_forecast(history: Column, steps: int,
                       predict: Callable[[Column], Column],
                       business: Column | None = None) -> Column:
    """Array of ``struct<month_end, horizon_step, predicted_revenue>`` for ``steps`` months.

    Each step builds the forecast row of the month after the history, predicts
    with ``predict(row)`` (floored at 0) and appends (month, prediction) to the
    history before the next step.
    """
    init = F.struct(history.alias("h"),
                    F.array().cast("array<struct<month_end:date,horizon_step:int,"
                                   "predicted_revenue:double>>").alias("out"))

    def step(acc: Column, i: Column) -> Column:
        row = forecast_row(acc["h"], business)
        pred = F.greatest(predict(row).cast("double"), F.lit(0.0))
        point = F.struct(row["month_end"].alias("month_end"), pred.alias("revenue"))
        emitted = F.struct(row["month_end"].alias("month_end"), i.cast("int").alias("horizon_step"),
                           pred.alias("predicted_revenue"))
        return F.struct(F.concat(acc["h"], F.array(point)).alias("h"),
                        F.concat(acc["out"], F.array(emitted)).alias("out"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["out"]
