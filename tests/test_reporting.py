import os

import pytest

from tillcast.plans import audit, reporting
from tillcast.plans.base import SalesData

JOBS = [
    ("header_audit", audit.header_audit_job),
    ("quarantine_bad_orders", audit.quarantine_bad_orders_job),
    ("orphan_lines", audit.orphan_lines_job),
    ("dataset_summary", reporting.dataset_summary_job),
    ("table_search", reporting.table_search_job),
    ("date_parts", reporting.date_parts_job),
    ("impute_mean", reporting.impute_mean_job),
    ("impute_median", reporting.impute_median_job),
    ("label_encode", reporting.label_encode_job),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quarantine_and_clean_partition_the_raw_rows(spark, data_dir, which):
    src = os.path.join(data_dir, which)
    raw = spark.read.parquet(os.path.join(src, "order_headers.parquet")).count()
    quarantined = audit.quarantine_bad_orders_job(spark, src).count()
    kept = SalesData.from_exports(spark, src).orders.count()
    assert quarantined + kept == raw
