import os

import pytest

from tillcast.plans import customers
from tillcast.plans.base import SalesData

JOBS = [
    ("customer_features", customers.customer_features_job),
    ("customer_features_line_grain", customers.customer_features_line_grain_job),
    ("activity_score", customers.activity_score_job),
    ("repeat_heuristic", customers.repeat_heuristic_job),
    ("segment_naming", customers.segment_naming_job),
    ("customer_360_rules", customers.customer_360_rules_job),
    ("segment_distribution", customers.segment_distribution_job),
    ("customer_kpis", customers.customer_kpis_job),
    ("churn_risk_score", customers.churn_risk_score_job),
    ("standardize_features", customers.standardize_features_job),
    ("customer_monthly", customers.customer_monthly_job),
    ("customer_panel", customers.customer_panel_job),
    ("rolling_generic", customers.rolling_generic_job),
    ("classification_metrics", customers.classification_metrics_job),
]


def test_each_line_is_read_once_for_the_customer_measures(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    orders = spark.sql("SELECT 'SO1' AS order_reference, 'Acme' AS customer, 10D AS total, timestamp_ntz'2024-01-05' AS order_date")
    lines = spark.sql("SELECT * FROM VALUES ('SO1', 2D, 'Ink'), ('SO1', 1D, 'Pen'), ('SO1', 1D, 'Ink'), ('SO1', 4D, null) AS t(order_reference, quantity, product_name)")
    found = customers.customer_features(SalesData(orders, lines.mapInPandas(counted, lines.schema))).collect()
    assert [(r.customer, r.frequency, r.monetary, r.total_units, r.unique_products) for r in found] == [("Acme", 1, 10.0, 8.0, 2)]
    assert read.value == 4
