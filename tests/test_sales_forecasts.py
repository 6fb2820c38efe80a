"""Forecasts for requests, backtests and activity, on orders and monthly figures made up for the tests."""

import math
from datetime import date, datetime

import pytest

from tillcast.models import  revenue_backtest
from tillcast.models.tuning import fit
from tillcast.plans.revenue import REVENUE_FEATURE_COLUMNS, features_from_sales

TINY = {"n_estimators": 2, "learning_rate": 0.5, "max_depth": 2, "subsample": 1.0, "colsample_bytree": 1.0}
SALES = "month_end date, revenue double, order_count long, active_customers long, unique_products long, units double"


def month_ends(n):
    return [date.fromordinal(date(2019 + (i + 1) // 12, (i + 1) % 12 + 1, 1).toordinal() - 1) for i in range(n)]


def sales(spark, n, changed_from=None):
    rows = []
    for i, end in enumerate(month_ends(n)):
        orders = 40 + 20 * math.sin(i * math.pi / 6) + i + (500 if changed_from is not None and i >= changed_from else 0)
        rows.append((end, 1000.0 * orders, int(orders), int(orders * 0.7), 30 + i % 5, 3.0 * orders))
    return spark.createDataFrame(rows, SALES)


@pytest.fixture(scope="module")
def model(spark):
    return fit(features_from_sales(sales(spark, 24)), TINY, REVENUE_FEATURE_COLUMNS, "revenue")


def order(i, total, status="Sales Order", day="15"):
    return (f"SO{i}", f"{2020 + i // 12}-{i % 12 + 1:02d}-{day}", "Buyer, Kim", total, 1.0, status, datetime(2024, 1, 1))


def line(i):
    return (f"L{i}", f"SO{i}", "[A] Lamp", "Lamp", "All / Lamps", 2.0, 2.0, 5.0, 10.0, 0.0)


def test_later_months_change_no_earlier_forecast(spark):
    def forecasts(changed_from):
        rows = revenue_backtest.backtest_forecasts(sales(spark, 34, changed_from), origins=3, params=TINY).collect()
        return {(r.origin, r.horizon_step): (r.model, r.rule) for r in rows}

    plain, changed = forecasts(None), forecasts(32)
    origins = month_ends(34)[-4:-1]
    assert {key[0] for key in plain} == set(origins)
    assert {key[1] for key in plain if key[0] == origins[0]} == {1, 2, 3}
    for key in plain:
        assert (plain[key] == changed[key]) == (key[0] < month_ends(34)[32])
    with pytest.raises(ValueError):
        revenue_backtest.backtest_forecasts(sales(spark, 29))


def test_backtest_errors(spark):
    rows = [("2024-01", 1, 110.0, 90.0), ("2024-02", 1, 50.0, 0.0), ("2024-02", 2, 7.0, 7.0), ("2024-05", 3, 1.0, 1.0)]
    forecasts = spark.createDataFrame(rows, "forecast_month string, horizon_step int, model double, rule double")
    monthly = spark.createDataFrame([(date(2024, 1, 31), 100.0), (date(2024, 2, 29), 0.0)], "month_end date, revenue double")
    found = {r.horizon_step: r for r in revenue_backtest.backtest_errors(forecasts, monthly).collect()}
    assert set(found) == {1, 2}
    assert found[1].forecasts == 2 and found[1].model_mae == 30 and found[1].rule_mae == 5
    assert found[1].model_mape == pytest.approx(0.1) and found[2].rule_mape == 0
