"""Hand-sized tables for the rules the exports exercise only partly.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest

from tillcast.operators.dedup import keep_first
from tillcast.operators.encode import label_encode
from tillcast.operators.impute import impute
from tillcast.operators.metrics import classification_metrics, regression_metrics
from tillcast.operators.windows import lag_features, rolling_features
from tillcast.plans.base import SalesData
from tillcast.plans.cleaning import clean_orders, clean_customers
from tillcast.plans.customers import customer_features, customer_monthly, customer_panel
from tillcast.plans.revenue import business_metrics_monthly, revenue_features, revenue_monthly

ORDER_SCHEMA = ("`Order Reference` string, ` Order Date` string, Customer string, Total string, "
                "`Untaxed-Amount` double, Status string, last_updated_on timestamp_ntz")
LINE_SCHEMA = ("order_lines string, order_reference string, order_lines_product string, "
               "order_lines_product_name string, order_lines_product_category string, "
               "order_lines_quantity double, order_lines_delivery_quantity double, "
               "order_lines_unit_price double, order_lines_subtotal double, order_lines_discount double")
T0 = dt.datetime(2024, 1, 1)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_order_cleaning_rules(spark):
    nbsp = " "
    rows = [
        ("SO1", "2024-01-05 10:00:00", f"{nbsp} Acme GmbH , Jo\t", "1,234.50", 1.0, "Sales Order", T0),
        ("SO2", "05/01/2024", "Beta", "10", 1.0, "Sales Order", T0),             # other date form
        ("SO3", "2023-02-30", "Beta", "10", 1.0, "Sales Order", T0),             # impossible date
        ("SO4", "2024-01-06", "Gamma", "n/a", 1.0, "Cancelled ", T0),           # padded status kept
        ("SO5", "2024-01-07 08:00:00", None, "-80.10", 1.0, None, T0),          # null status kept
        ("SO6", "2024-01-08 09:00:00", "Delta", "5", 1.0, "Quotation", T0),     # excluded
        ("SO7", "2024-01-09 09:00:00", "Eps", "", 1.0, "Sales Order", T0),      # empty total is not null
        ("SO7", "2024-01-01 09:00:00", "Eps", "7", 1.0, "Cancelled", T0 + dt.timedelta(days=1)),
        (None, "2024-01-09 09:00:00", "Eps", "7", 1.0, "Sales Order", T0),
        ("SO8", "2024-01-09 24:00:00", "Eps", "7", 1.0, "Sales Order", T0),     # hour 24 is invalid
    ]
    out = {r["order_reference"]: r for r in clean_orders(orders_df(spark, rows)).collect()}
    assert set(out) == {"SO1", "SO4", "SO5", "SO7"}
    assert out["SO1"]["customer"] == "Acme GmbH" and out["SO1"]["total"] == 0.0
    assert out["SO4"]["total"] == 0.0 and out["SO4"]["order_date"] == dt.datetime(2024, 1, 6)
    assert out["SO5"]["total"] == -80.10 and out["SO5"]["customer"] is None
    assert out["SO7"]["total"] == 0.0 and out["SO7"]["order_date"] == dt.datetime(2024, 1, 9, 9)


def test_orders_fail_on_missing_column_or_empty(spark):
    with pytest.raises(ValueError):
        clean_orders(orders_df(spark, [("SO1", "2024-01-01", "A", "1", 1.0, "x", T0)]).drop("Status"))
    with pytest.raises(ValueError):
        clean_orders(orders_df(spark, []))


def test_customers_keep_smallest_display_name(spark):
    rows = [(" Acme, Zed", "DE"), ("Acme, Ann", "FR"), ("Acme", "AT"), ("Bolt, X", None)]
    out = {r["company_name"]: r for r in clean_customers(
        spark.createDataFrame(rows, "display_name string, country string")).collect()}
    assert set(out) == {"Acme"}
    assert out["Acme"]["display_name"] == " Acme, Zed"  # leading space sorts first


def test_keep_first_nulls_first_and_hot_key(spark):
    rows = [("k", None, 1), ("k", 1, 2), ("k", 0, 3)] + [("hot", i, i) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, a int, b int")
    out = {r["key"]: r["b"] for r in keep_first(df, ["key"], ["a"]).collect()}
    assert out == {"k": 1, "hot": 0}


def _sales(spark, orders, lines):
    from tillcast.plans.cleaning import clean_order_lines_multi
    o = clean_orders(orders_df(spark, orders))
    return SalesData(orders=o, lines=clean_order_lines_multi(spark.createDataFrame(lines, LINE_SCHEMA), o))


def test_purchase_gaps_floor_elapsed_time(spark):
    orders = [
        ("SO1", "2024-01-01 23:00:00", "A, x", "10", 1.0, "Sales Order", T0),
        ("SO2", "2024-01-02 01:00:00", "A, y", "10", 1.0, "Sales Order", T0),  # 2 hours later: 0 days
        ("SO3", "2024-01-02 22:00:00", "A", "10", 1.0, "Sales Order", T0),     # same day as SO2
        ("SO4", "2024-01-05 21:00:00", "A", "10", 1.0, "Sales Order", T0),     # 2 days 23 hours: 2
        ("SO5", "2024-01-10 00:00:00", "B", "5", 1.0, "Sales Order", T0),
    ]
    lines = [("L1", "SO1", "[P1] Pen", "Pen", "All / Pens", 2.0, 2.0, 1.0, 2.0, 0.0),
             ("L2", "SO1", "[P2] Ink", "Ink", "All / Pens", 1.0, 1.0, 1.0, 1.0, 0.0),
             ("L3", "SO4", "[P1] Pen", "Pen", "All / Pens", 3.0, 3.0, 1.0, 3.0, 0.0)]
    feats = {r["customer"]: r for r in customer_features(_sales(spark, orders, lines)).collect()}
    a = feats["A"]
    assert a["frequency"] == 4 and a["avg_days_between"] == pytest.approx(2 / 3)
    assert a["customer_lifetime"] == 3 and a["recency"] == 4 and a["unique_products"] == 2
    assert a["total_units"] == 6.0 and a["months_active"] == 1
    assert feats["B"]["avg_days_between"] == 0.0 and feats["B"]["recency"] == 0


def test_panel_cutoff_keeps_day_of_month(spark):
    orders = [("SO1", "2024-03-31 10:00:00", "A", "1", 1.0, "Sales Order", T0),
              ("SO2", "2024-06-10 10:00:00", "A", "1", 1.0, "Sales Order", T0)]
    panel = customer_panel(customer_monthly(clean_orders(orders_df(spark, orders))))
    months = [r["month_end"] for r in panel.orderBy("month_end").collect()]
    # latest month end 2024-06-30 minus 3 months is 2024-03-30, so March 31 is cut
    assert months == []


def test_empty_month_drops_lagged_rows(spark):
    orders = [(f"SO{m}", f"2024-{m:02d}-15 10:00:00", "A", "100", 1.0, "Sales Order", T0)
              for m in range(1, 13) if m != 4]
    data = _sales(spark, orders, [("L1", "SO1", "[P1] Pen", "Pen", "All / Pens", 1.0, 1.0, 1.0, 1.0, 0.0)])
    monthly = revenue_monthly(data.orders)
    assert monthly.filter("month_end = date'2024-04-30'").first()["revenue"] == 0.0
    feats = revenue_features(monthly, business_metrics_monthly(data))
    kept = [r["month_end"].month for r in feats.orderBy("month_end").collect()]
    # month 7 needs months 1..7; April (no orders) as lag 1, 3 or 6 drops May, July, October
    assert kept == [8, 9, 11, 12]


def test_lag_with_null_group_and_rolling_partial(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 3.0), (None, 1, 5.0), (None, 2, 7.0)],
                               "g string, t int, v double")
    lagged = {(r["g"], r["t"]): r["v_lag_1"] for r in lag_features(df, "v", [1], "t", "g").collect()}
    assert lagged[("a", 2)] == 1.0 and lagged[(None, 2)] is None
    rolled = rolling_features(df.filter("g = 'a'"), "v", [3], ["mean", "std"], "t", "g").orderBy("t").collect()
    assert rolled[0]["v_rolling_mean_3"] == 1.0 and rolled[0]["v_rolling_std_3"] is None
    assert rolled[1]["v_rolling_mean_3"] == 2.0


def test_impute_median_even_count_and_label_nan(spark):
    df = spark.createDataFrame([("a", 1.0, True), ("b", 2.0, None), ("c", 4.0, False),
                                ("d", 9.0, True), ("e", None, True)], "k string, x double, flag boolean")
    out = {r["k"]: r for r in impute(df, "median").collect()}
    assert out["e"]["x"] == 3.0 and out["b"]["flag"] is None
    codes = label_encode(spark.createDataFrame([("a", "Units"), ("b", None), ("c", "Days")],
                                               "k string, unit string"), ["unit"])
    got = {r["k"]: r["unit_code"] for r in codes.collect()}
    assert got == {"c": 0, "a": 1, "b": 2}  # 'Days' < 'Units' < 'nan'


def test_metrics_edge_cases(spark):
    flat = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "y double, p double")
    r = regression_metrics(flat, "y", "p").first()
    assert r["r2"] == 1.0 and r["mape"] == 0.0
    assert regression_metrics(flat.limit(0), "y", "p").count() == 0
    scores = spark.createDataFrame([(1, 0.8), (0, 0.8), (1, 0.3), (0, 0.1)], "y int, s double")
    m = classification_metrics(scores, "y", "s").first()
    assert m["roc_auc"] == pytest.approx((1.5 + 1) / 4)
    assert m["precision"] == 0.5 and m["recall"] == 0.5
    one_class = spark.createDataFrame([(1, 0.8), (1, 0.3)], "y int, s double")
    assert classification_metrics(one_class, "y", "s").first()["roc_auc"] is None
