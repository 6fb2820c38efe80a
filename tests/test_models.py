"""Invariants of the model jobs (their numbers are not fixed, their shape and laws are)."""

import os

import pytest

from tillcast.models import product_model
from tillcast.plans import customers, products, revenue


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_product_model_jobs(spark, src):
    res = product_model.product_train_job(spark, src).collect()[0]
    assert res["n_train"] > 0 and res["n_test"] > 0
    demand = product_model.product_demand_job(spark, src).toPandas()
    feats = products.product_features_job(spark, src)
    assert len(demand) == feats.select("product_name").distinct().count()
    assert (demand["predicted_demand"] >= 0).all()
    steps = product_model.product_forecast_job(spark, src).toPandas()
    for name, g in steps.groupby("product_name"):
        base = demand.loc[demand["product_name"] == name, "predicted_demand"].iloc[0]
        got = g.sort_values("horizon_step")["predicted_demand"].tolist()
        assert got == pytest.approx([base * f for f in (0.98, 0.96, 0.94, 0.92)])
    cats = product_model.category_demand_job(spark, src).toPandas()
    assert cats["predicted_category_demand"].sum() == pytest.approx(demand["predicted_demand"].sum())
    one = demand["product_name"].iloc[0]
    assert len(product_model.product_demand_job(spark, src, one).collect()) == 1
    with pytest.raises(ValueError):
        product_model.product_demand_job(spark, src, "no such product, made up for the test")


def test_demand_backtest_by_category(spark, src):
    features = products.product_features_job(spark, src).toPandas()
    test = features[features["month"].isin(sorted(features["month"].unique())[-3:])]
    missed = (test["rolling_mean_3"].clip(lower=0) - test["units_sold"]).abs()
    found = product_model.demand_backtest_job(spark, src).toPandas().set_index("product_category")
    assert found.index.is_unique and found["test_rows"].sum() == len(test)
    assert (found["model_error"].dropna() >= 0).all()
    for category, rows in test.groupby("product_category", dropna=False):
        got, sold = found.loc[category], rows["units_sold"].abs().sum()
        assert got["test_rows"] == len(rows) and got["units_sold"] == pytest.approx(rows["units_sold"].sum())
        assert got["rule_error"] == pytest.approx(missed[rows.index].sum() / sold if sold else float("nan"), nan_ok=True)
    one_month = products.product_features_job(spark, src).where(f"month = '{test['month'].max()}'")
    with pytest.raises(ValueError):
        product_model.demand_backtest(one_month)
