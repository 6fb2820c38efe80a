"""Customer forecasts and segmentations, on purchases made up for the tests."""

import random

import pytest

from tillcast.models import repeat_forecast, spend_forecast

PURCHASES = "customer string, month int, orders long, revenue double"
LATEST = 2024 * 12 + 6


def purchases(spark, after=None):
    """Customers with a pace of their own for five years; ``after`` replaces what they do in the latest months."""
    rng, rows = random.Random(5), []
    for c in range(150):
        pace, amount = rng.choice([0.9, 0.5, 0.1]), rng.choice([10.0, 1000.0])
        for month in range(LATEST - 60, LATEST + 1):
            if rng.random() < pace:
                rows.append((f"c{c:03d}", month, 1, amount))
    rows += [("once", LATEST - 50, 1, 5.0), ("refund", LATEST - 1, 1, -900.0), ("last", LATEST, 2, 10.0)]
    if after:
        rows = [row for row in rows if row[1] <= after] + [("new", after + 1, 1, 1e6), ("c000", after + 1, 9, 1e6)]
    return spark.createDataFrame(rows, PURCHASES)


def test_inputs_lie_before_their_date(spark):
    date = LATEST - 12
    inputs = ["customer", "revenue_last_12m", *spend_forecast.INPUTS]
    one = spend_forecast.measures_at(purchases(spark), [date]).select(inputs)
    two = spend_forecast.measures_at(purchases(spark, after=date), [date]).select(inputs)
    assert sorted(one.collect()) == sorted(two.collect())


def test_spend_measures_equal_a_loop(spark):
    rows = purchases(spark).collect()
    found = {(r.customer, r.date): r for r in spend_forecast.measures_at(purchases(spark), [LATEST - 3, LATEST - 6]).collect()}
    for date in (LATEST - 3, LATEST - 6):
        for customer in {r.customer for r in rows}:
            own = [r for r in rows if r.customer == customer]
            if not [r for r in own if r.month <= date]:
                assert (customer, date) not in found
                continue
            got = found[customer, date]
            assert got.revenue_last_12m == pytest.approx(sum(r.revenue for r in own if date - 12 < r.month <= date))
            assert got.next_revenue == pytest.approx(sum(r.revenue for r in own if date < r.month <= date + 3))
            assert got.next_orders == sum(r.orders for r in own if date < r.month <= date + 3)


def test_spend_ranks_frequent_buyers_of_dear_goods_first(spark):
    table = purchases(spark)
    model = spend_forecast.train_spend_model(table, LATEST)
    found = spend_forecast.spend_forecast(table, LATEST, model).toPandas().sort_values("opportunity_rank")
    assert found["opportunity_rank"].tolist() == list(range(1, table.select("customer").distinct().count() + 1))
    assert (found["predicted_revenue_3m"] >= 0).all() and found["predicted_revenue_3m"].is_monotonic_decreasing
    # 0.9 orders of 1000 a month make 2700 in three months.
    assert 1500 < found["predicted_revenue_3m"].iloc[0] < 4500
    assert found.set_index("customer").loc["once", "predicted_revenue_3m"] < 100
    with pytest.raises(ValueError):
        spend_forecast.train_spend_model(table.where("customer = 'last'"), LATEST)


def test_unfinished_months_have_no_label(spark):
    rows = purchases(spark).collect()
    found = repeat_forecast.customer_months(purchases(spark).drop("revenue"), LATEST).collect()
    first = {}
    for r in rows:
        first[r.customer] = min(first.get(r.customer, r.month), r.month)
    assert len(found) == sum(LATEST - month + 1 for month in first.values())
    bought = {(r.customer, r.month) for r in rows}
    for r in found:
        expected = float(any((r.customer, r.month + k) in bought for k in (1, 2, 3))) if r.month + 3 <= LATEST else None
        assert r.returns == expected
        assert (r.customer, r.month - r.months_silent) in bought
        assert not any((r.customer, r.month - k) in bought for k in range(r.months_silent))
