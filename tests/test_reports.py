"""The two reports: hand-worked rows, SQL statements and plan shape."""

from __future__ import annotations

from claimlens import jobs
from claimlens.operators import cleaning
from claimlens.plans import reports
from tests.conftest import assert_same_rows, data_dir, duckdb_rows
from tests.fixtures import (
    EXPECTED_CITY_REPORT,
    EXPECTED_TOP_PRESCRIBERS,
    city_frame,
    claims_frame,
)


def test_city_report_golden(spark):
    out = reports.city_report(cleaning.clean_cities(city_frame(spark)), cleaning.clean_prescribers(claims_frame(spark)))
    assert out.columns == reports.CITY_REPORT_COLUMNS
    assert_same_rows(out.collect(), EXPECTED_CITY_REPORT)


def test_top_prescribers_golden(spark):
    out = reports.top_prescribers_by_state(cleaning.clean_prescribers(claims_frame(spark)))
    assert out.columns == reports.TOP_PRESCRIBER_COLUMNS
    assert_same_rows(out.collect(), EXPECTED_TOP_PRESCRIBERS)


def test_clean_prescribers_keeps_fifteen_rows(spark):
    clean = cleaning.clean_prescribers(claims_frame(spark))
    assert clean.count() == 15
    row = clean.where("presc_id = 1 AND drug_name = 'C'").first()
    assert row.trx_cnt == 97
    assert clean.where("presc_id = 6").first().presc_fullname == ""


def test_city_report_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(jobs.city_report(spark, folder).collect(), duckdb_rows(reports.CITY_REPORT_SQL, folder))


def test_top_prescribers_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(jobs.top_prescribers_by_state(spark, folder).collect(),
                     duckdb_rows(reports.TOP_PRESCRIBERS_SQL, folder))


def test_reports_on_odd_tables(spark):
    folder = data_dir("odd")
    assert_same_rows(jobs.city_report(spark, folder).collect(), duckdb_rows(reports.CITY_REPORT_SQL, folder))
    assert_same_rows(jobs.top_prescribers_by_state(spark, folder).collect(),
                     duckdb_rows(reports.TOP_PRESCRIBERS_SQL, folder))


def test_reports_plan_no_python_and_prune_unused_columns(spark):
    text = jobs.top_prescribers_by_state(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in text
    scan = jobs.city_report(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "description_flag" not in scan and "generic_name" not in scan


def test_top_k_contained_in_top_k_plus_one(spark):
    clean = jobs.clean_facts(spark, data_dir("sf0.01"))
    top5 = reports.top_prescribers_by_state(clean, k=5)
    top6 = reports.top_prescribers_by_state(clean, k=6)
    assert top5.exceptAll(top6).count() == 0


def test_report_changes_is_a_multiset_difference(spark):
    prev = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2)], "city string, n int")
    cur = spark.createDataFrame([("A", 1), ("C", 3), ("B", 5)], "city string, n int")
    got = sorted(tuple(r) for r in reports.report_changes(prev, cur).collect())
    assert got == [("added", "B", 5), ("added", "C", 3), ("removed", "A", 1), ("removed", "B", 2)]
