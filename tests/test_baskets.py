"""Jobs over an order's lines and versions, against their reference SQL and on hand-made rows."""

import os
from datetime import datetime

import pytest

from tillcast.plans import audit, baskets, history
from tillcast.sources.exports import ORDER_HEADERS, RAW_SCHEMAS

JOBS = [
    ("order_line_margin", baskets.order_line_margin_job),
    ("order_reconciliation", baskets.order_reconciliation_job),
    ("products_bought_together", baskets.products_bought_together_job),
    ("order_history", history.order_history_job),
    ("revenue_revisions", history.revenue_revisions_job),
    ("quarantine_bad_orders", audit.quarantine_bad_orders_job),
]


def test_a_value_that_returns_starts_a_new_version(spark):
    days = [datetime(2024, 1, d) for d in range(1, 6)]
    rows = [("o1", "2024-01-01", "Ada, Ann", "10", None, status, day)
            for day, status in zip(days, ["Quotation", "Quotation", "Locked", "Quotation", None])]
    found = sorted(history.order_history(spark.createDataFrame(rows, RAW_SCHEMAS[ORDER_HEADERS])).collect(), key=lambda r: r.valid_from)
    assert [(r.status, r.valid_from, r.valid_to, r.is_current) for r in found] == [
        ("Quotation", days[0], days[2], False), ("Locked", days[2], days[3], False),
        ("Quotation", days[3], days[4], False), (None, days[4], None, True)]


def test_revisions_follow_each_version(spark):
    jan, feb, apr = datetime(2024, 1, 9), datetime(2024, 2, 9), datetime(2024, 4, 9)
    rows = [("o1", "2024-01-01", "Ada", "10.125", None, "Locked", jan), ("o1", "2024-01-01", "Ada", "12", None, None, feb),
            ("o1", "2024-01-01", "Ada", "12", None, "Cancelled", apr), ("o2", "2024-01-31", "Bo", None, None, "Locked", feb),
            ("o3", "no date", "Bo", "5", None, "Locked", jan), ("o4", "2024-01-02", "Bo", "1", None, "Locked", jan),
            ("o4", "2024-01-02", "Bo", "2", None, "Quotation", datetime(2024, 1, 20))]
    versions = history.order_history(spark.createDataFrame(rows, RAW_SCHEMAS[ORDER_HEADERS]))
    found = sorted((r.report_month.month, r.known_orders, r.known_revenue, r.revision) for r in history.revenue_revisions(versions).collect())
    assert found == [(1, 1, 10.13, 10.13), (2, 2, 12.0, 1.87), (4, 1, 0.0, -12.0)]
