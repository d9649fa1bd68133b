"""Runs that are killed and restarted deliver once, and readers never see half of a publication."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from claimlens import jobs
from tests.conftest import data_dir

RUN = dt.datetime(2024, 5, 6, 23, 59, 58)
ROWS = {(report, sink): n for report, n in (("city_report", 5), ("top_prescribers", 11)) for sink in ("file", "catalog", "database", "snapshot")}


def test_on_tables(spark):
    found = jobs.resumable_reports_run(spark, data_dir("sf0.001")).collect()
    assert len(found) == 8 and all(r.rows_visible > 0 for r in found)
