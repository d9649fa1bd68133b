"""Plan shape: built-in expressions only, pruned scans, and the scale-safe operators chosen."""

from __future__ import annotations

import pytest

from claimlens import jobs
from claimlens.operators.cleaning import impute_group_mean
from tests.conftest import data_dir

# Jobs that return a lazily planned DataFrame over the input tables.
PLANNED = [
    "city_report", "clean_cities", "clean_prescribers", "top_prescribers_by_state", "city_claim_summary",
    "state_summary", "specialty_summary", "drug_summary", "prescriber_summary", "cost_share_by_state",
    "claims_by_year_pivot", "state_city_rollup", "year_over_year_state_claims", "cumulative_claims_by_arrival_day",
    "experience_histogram", "imputation_audit", "prescriber_claim_means", "top_drugs_by_state",
    "specialty_top_drugs", "top_prescribers_by_total_claims", "dense_rank_claims_by_state", "drug_claim_trend",
    "zip_token_count", "zip_codes_exploded", "repeated_city_keys", "unmatched_fact_cities",
    "cities_without_prescribers", "city_report_normalized_keys", "raw_row_counts", "preview_raw_claims",
    "claims_declared_read", "drop_missing_ids_drugs", "extract_years_of_exp", "duplicate_claim_rows",
    "dedup_redelivered_claims", "drug_name_variants", "possible_duplicate_prescribers", "column_profile",
    "drug_cost_percentiles", "drug_cost_outliers", "approx_drug_cost_quantiles",
    "approx_distinct_prescribers_by_city", "approx_city_report", "approx_top_drugs", "stratified_claim_sample",
    "detect_landing_format", "new_landing_folders", "csv_claims_ingest", "csv_claims_quarantine",
    "similar_prescribers", "similar_prescribers_minhash", "fuzzy_city_matches", "drug_generic_consistency",
    "prescriber_state_moves", "city_report_changes",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, name):
    plan = _physical(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_imputation_has_no_window_over_prescribers(spark):
    plan = _physical(jobs.clean_prescribers(spark, data_dir("sf0.001")))
    assert "Window" not in plan


def test_report_scans_are_pruned_and_filtered(spark):
    df = jobs.city_report(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    claim_scans = [line for line in scans if "prescriber_claims" in line]
    assert claim_scans
    for line in claim_scans:
        columns = {c.split("#")[0] for c in line.split("[", 1)[1].split("]", 1)[0].split(",")}
        assert columns == {"npi", "nppes_provider_city", "nppes_provider_state", "drug_name", "total_claim_count"}
        assert "IsNotNull(npi)" in line and "IsNotNull(drug_name)" in line


def test_top_k_plans_window_group_limit(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _physical(jobs.top_prescribers_by_state(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_city_report_scans_the_claims_once(spark):
    plan = _physical(jobs.city_report(spark, data_dir("sf0.001")))
    assert sum("FileScan parquet" in line and "prescriber_claims" in line for line in plan.splitlines()) == 1


def test_hot_prescriber_is_split_in_the_imputation(spark):
    """One prescriber has most rows with a missing count; without broadcasts, the join still splits them."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 10 < 7, 1L, id) as who", "if(id % 3 = 0, null, cast(id % 5 as int)) as n", "uuid() as filler")
        filled = impute_group_mean(rows, "n", ["who"])
        assert filled.where("who = 1 and n is null").count() == 0
        done = filled.toPandas()
        assert len(done) == 60_000
        df = impute_group_mean(rows, "n", ["who"])
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
