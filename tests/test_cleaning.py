import os

import pytest

from tillcast.plans import cleaning
from reference import check_against_reference

FOLDERS = ["sf0.01", "odd"]


def folder(data_dir, name):
    return os.path.join(data_dir, name)


def test_records_export_round_trip(spark, data_dir):
    src = folder(data_dir, "odd")
    assert check_against_reference(cleaning.records_export_job(spark, src), "records_export", src) > 0
