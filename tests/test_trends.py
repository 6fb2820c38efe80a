"""Cohorts, category shares and countries on hand-made rows; text rules of the export parsers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillcast.functions.dates import parse_order_date
from tillcast.functions.numbers import parse_amount
from tillcast.models.tuning import PRODUCT_COMPACT_GRID, REVENUE_COMPACT_GRID
from tillcast.operators.windows import lag_features
from tillcast.plans.base import SalesData
from tillcast.plans.trends import category_mix, cohort_retention, revenue_by_country

ORDERS = [("o1", "Ada", datetime(2024, 1, 5), 10.0), ("o2", "Ada", datetime(2024, 3, 9), 20.0),
          ("o3", "Bo", datetime(2024, 1, 31), 5.0), ("o4", None, datetime(2024, 4, 1), 7.0)]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, "order_reference string, customer string, order_date timestamp_ntz, total double")


def test_cohort_retention_has_every_month(orders):
    rows = sorted(tuple(r) for r in cohort_retention(orders).collect())
    assert rows == [(date(2024, 1, 1), n, 2, active, active / 2) for n, active in enumerate([2, 0, 1])]


def test_category_shares(spark, orders):
    lines = spark.createDataFrame([("o1", "A", 30.0), ("o1", None, 10.0), ("o3", "A", -20.0), ("o2", "B", 0.0)],
                                  "order_reference string, product_category string, subtotal double")
    found = {(r.month.month, r.product_category): (r.revenue, r.share) for r in category_mix(SalesData(orders, lines)).collect()}
    assert found == {(1, "A"): (10.0, 0.5), (1, None): (10.0, 0.5), (3, "B"): (0.0, None)}


def test_countries_ignore_case_and_outer_space(spark, orders):
    customers = spark.createDataFrame([("Ada", "\u00a0spain "), ("Bo", "SPAIN")], "company_name string, country string")
    found = {(r.country, r.month_end.month): (r.revenue, r.order_count, r.customers)
             for r in revenue_by_country(orders, customers).collect()}
    assert found == {("SPAIN", 1): (15.0, 2, 2), ("SPAIN", 3): (20.0, 1, 1), (None, 4): (7.0, 1, 0)}


def test_lags_stay_within_a_customer(orders):
    found = lag_features(orders, "total", [1], order_col="order_date", group_col="customer").collect()
    assert {r.order_reference: r.total_lag_1 for r in found} == {"o1": None, "o2": 10.0, "o3": None, "o4": None}


@pytest.mark.parametrize("end", ["\n", "\u0085", "\u2028"])
def test_a_trailing_line_break_is_other_text(spark, end):
    row = spark.range(1).select(parse_order_date(F.lit("2024-01-05" + end)), parse_amount(F.lit("12.5" + end))).first()
    assert tuple(row) == (None, 0.0)


@pytest.mark.parametrize("grid", [REVENUE_COMPACT_GRID, PRODUCT_COMPACT_GRID])
def test_every_tuning_parameter_varies(grid):
    assert all(len({candidate[name] for candidate in grid}) == 2 for name in grid[0])
