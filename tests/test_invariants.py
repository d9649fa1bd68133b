"""Invariants and skew: imputation preserves rows, results ignore partitioning, hot keys stay exact."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.operators import cleaning
from claimlens.plans import reports, statistics, summaries
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


def test_imputation_keeps_rows_and_known_counts(spark):
    claims = jobs._claims(spark, data_dir("odd"))
    kept = cleaning.rename_claims(cleaning.drop_missing(claims, ["npi", "drug_name"]))
    clean = cleaning.clean_prescribers(claims)
    assert clean.count() == kept.count()
    known = kept.where("trx_cnt IS NOT NULL")
    assert known.exceptAll(clean).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    cities, claims = jobs._cities(spark, folder), jobs._claims(spark, folder)
    base_city = reports.city_report_from_raw(cities, claims).collect()
    base_top = reports.top_prescribers_from_raw(claims).collect()
    for n in (1, 3, 17):
        shuffled = claims.repartition(n, F.col("drug_name"))
        assert_same_rows(reports.city_report_from_raw(cities.repartition(n), shuffled).collect(), base_city)
        assert_same_rows(reports.top_prescribers_from_raw(shuffled).collect(), base_top)


@pytest.fixture(scope="module")
def skewed_folder(tmp_path_factory):
    """The sf0.1 tables with every third claim row moved to one prescriber and one drug (invented skew)."""
    src = data_dir("sf0.1")
    out = str(tmp_path_factory.mktemp("skewed"))
    shutil.copy(os.path.join(src, "cities.parquet"), os.path.join(out, "cities.parquet"))
    t = pq.read_table(os.path.join(src, "prescriber_claims.parquet"))
    every_third = pa.array([i % 3 == 0 for i in range(t.num_rows)])
    npi = pc.if_else(every_third, pa.scalar(4242424242, pa.int64()), t.column("npi"))
    drug = pc.if_else(every_third, pa.scalar("HOT DRUG"), t.column("drug_name"))
    t = t.set_column(t.schema.get_field_index("npi"), "npi", npi)
    t = t.set_column(t.schema.get_field_index("drug_name"), "drug_name", drug)
    pq.write_table(t, os.path.join(out, "prescriber_claims.parquet"), row_group_size=20000)
    return out


@pytest.mark.parametrize("name,sql", [
    ("city_report", reports.CITY_REPORT_SQL),
    ("top_prescribers_by_state", reports.TOP_PRESCRIBERS_SQL),
    ("dense_rank_claims_by_state", summaries.DENSE_RANK_CLAIMS_BY_STATE_SQL),
    ("prescriber_summary", summaries.PRESCRIBER_SUMMARY_SQL),
    ("drug_cost_percentiles", statistics.DRUG_COST_PERCENTILES_SQL),
    ("drug_cost_outliers", statistics.DRUG_COST_OUTLIERS_SQL),
])
def test_hot_prescriber_and_drug_stay_exact(spark, skewed_folder, name, sql):
    actual = getattr(jobs, name)(spark, skewed_folder).collect()
    assert_same_rows(actual, duckdb_rows(sql, skewed_folder))
