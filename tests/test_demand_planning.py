"""Seasonal demand, lasting ids, and rank statistics, on rows made up for the tests."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillcast.models.product_model import CATEGORICAL, LABEL, NUMERIC, _inputs, _NUMERIC_INPUTS, predict_demand
from tillcast.models.tuning import fit
from tillcast.operators.ranking import with_prefix_sums, with_rank
from tillcast.plans.feature_ids import IdRegistry, register_years
from tillcast.plans.products import product_features, product_panel
from tillcast.plans.seasonal import (procurement_plan, procurement_plan_job, seasonal_demand_plan,
                                     seasonal_demand_plan_job)

MONTHLY = "product_name string, product_category string, month date, units_sold double, revenue double, order_count long"


def month(i):
    return date(2021 + i // 12, i % 12 + 1, 1)


def smoothed(y):
    if len(y) < 24:
        return [max(0.0, sum(y[-12:]) / len(y[-12:]))] * 12
    level = sum(y[:12]) / 12
    trend, season = (sum(y[12:24]) / 12 - level) / 12, [v - level for v in y[:12]]
    for t in range(12, len(y)):
        before = level
        level = 0.1 * (y[t] - season[t - 12]) + 0.9 * (level + trend)
        trend = 0.1 * (level - before) + 0.9 * trend
        season.append(0.1 * (y[t] - level) + 0.9 * season[t - 12])
    return [max(0.0, level + h * trend + season[len(y) - 13 + h]) for h in range(1, 13)]


def test_seasonal_plan_equals_a_loop(spark):
    rng, rows = random.Random(3), []
    spans = {("a", "long"): (0, 40), ("b", "long"): (5, 40), ("a", "short"): (25, 40), ("old", "ended"): (0, 20), ("back", "returns"): (10, 40)}
    for (name, category), (first, end) in spans.items():
        for i in range(first, end):
            if i in (first, 39) or rng.random() < 0.8:
                rows.append((name, category, month(i), -5.0 if category == "returns" else rng.randrange(100) + 10.0 * (i % 12), 1.0, 1))
    found = {(r.product_name, r.product_category, r.horizon_step): r
             for r in seasonal_demand_plan(spark.createDataFrame(rows, MONTHLY)).collect()}
    assert len(found) == 12 * len(spans)
    for category in {c for _, c in spans}:
        own = [r for r in rows if r[1] == category]
        first = min(r[2] for r in own)
        y = [sum(r[3] for r in own if r[2] == month(i)) for i in range(40) if month(i) >= first]
        sold = {n: max(0.0, sum(r[3] for r in own if r[0] == n and r[2] > month(27))) for n, c in spans if c == category}
        for name in sold:
            share = sold[name] / sum(sold.values()) if sum(sold.values()) else 0.0
            for h, ahead in enumerate(smoothed(y), 1):
                got = found[name, category, h]
                assert got.predicted_units == pytest.approx(share * ahead) and got.forecast_month == month(39 + h)


def test_orders_cover_demand_and_units_owed(spark):
    products = spark.createDataFrame([("r1", "desk", True), ("r2", "desk", True), ("r3", "lamp", True), ("r4", "sofa", True), ("r5", "old", False),
                                      ("r6", "service", True), ("r7", "arm", True), ("r8", None, True)],
                                     "internal_reference string, name string, active boolean")
    first, later = date(2024, 1, 1), date(2024, 2, 1)
    counts = [("r1", "a", first, 90), ("r1", "a", later, 3), ("r1", "b", first, 2), ("r2", "a", later, None), ("r3", "a", later, -4),
              ("r4", "a", later, None), ("r5", "a", later, 1), ("r7", "a", later, 50), ("r8", "a", later, 1)]
    stock = spark.createDataFrame([(r, w, d, datetime(2024, 2, 2), n, 5) for r, w, d, n in counts],
                                  "internal_reference string, location string, snapshot_date date, recorded_on timestamp_ntz, on_hand long, lead_days long")
    demand = spark.createDataFrame([("desk", "x", 1, 4.0), ("desk", "y", 4, 4.5), ("desk", "x", 5, 99.0), ("sofa", "x", 1, 1.0), ("arm", "x", 1, 8.0)],
                                   "product_name string, product_category string, horizon_step int, predicted_units double")
    found = {tuple(r) for r in procurement_plan(products, stock, demand).collect()}
    assert found == {("desk", 5.0, 8.5, 3.5), ("lamp", -4.0, 0.0, 4.0), ("sofa", None, 1.0, None), ("arm", 50.0, 8.0, 0.0)}


def test_registry_only_grows(spark, tmp_path):
    def monthly(names, year):
        return spark.createDataFrame([(n, "x" if n < "m" else " x", date(year, 3, 1), 1.0, 1.0, 1) for n in names], MONTHLY)

    registry = IdRegistry(spark, str(tmp_path / "ids"))
    assert registry.entries().count() == 0
    register_years(monthly(["lamp", "desk"], 2022).union(monthly(["desk", "Lamp", "zip"], 2023)), registry)
    before = sorted(registry.entries().collect())
    expected = [("desk", 0, 2022), ("lamp", 1, 2022), ("Lamp", 2, 2023), ("zip", 3, 2023)]
    assert sorted((r.value, r.id, r.first_year) for r in before if r.kind == "product_name") == sorted(expected)
    assert {(r.value, r.id) for r in before if r.kind == "product_category"} == {("x", 0), (" x", 1)}
    register_years(monthly(["desk", "Lamp", "zip"], 2023), registry)
    assert sorted(registry.entries().collect()) == before
    register_years(monthly(["arm"], 2024), registry)
    assert set(before) < set(registry.entries().collect())


def test_new_product_changes_no_other_forecast(spark, tmp_path):
    rng = random.Random(4)

    def monthly(names):
        return spark.createDataFrame([(n, "x", month(i), 20.0 * (len(n) + i % 7), 5.0, 2) for n in names for i in range(18)], MONTHLY)

    registry = IdRegistry(spark, str(tmp_path / "ids"))

    def features(names):
        register_years(monthly(names), registry)
        return product_features(product_panel(monthly(names)), ids=registry.ids("product_name"))

    names = [f"p{rng.randrange(10**6)}" for _ in range(5)]
    params = {"n_estimators": 3, "learning_rate": 0.5, "max_depth": 3, "subsample": 1.0, "colsample_bytree": 1.0}
    known = features(names)
    model = fit(_inputs(known), params, _NUMERIC_INPUTS, LABEL, CATEGORICAL)
    saved = [*NUMERIC, *CATEGORICAL]
    before = predict_demand(known, model, saved).collect()
    after = predict_demand(features(["a first name", *names]), model, saved).where("product_name <> 'a first name'").collect()
    assert sorted(before) == sorted(after)


def test_ranks_and_prefix_sums(spark):
    rows = [(i % 7, i, float(i % 3)) for i in range(1000)]
    table = spark.createDataFrame(rows, "a int, b int, v double").repartition(9)
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    found = with_rank(table, [F.desc("a"), "b"], "rank").orderBy("rank").collect()
    assert [(r.a, r.b) for r in found] == [r[:2] for r in ordered] and [r["rank"] for r in found] == list(range(1, 1001))
    sums = with_prefix_sums(table, [F.desc("a"), "b"], {"upto": "v"}).collect()
    total, expected = 0.0, {}
    for a, b, v in ordered:
        total += v
        expected[a, b] = total
    assert {(r.a, r.b): r.upto for r in sums} == expected
    assert with_rank(table.where("false"), ["a"], "rank").count() == 0
