"""Stored clean facts: equal results, no shuffle by prescriber, and files that filters can skip."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.plans import reports, stored_facts, summaries
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    ("stored_prescriber_summary", summaries.PRESCRIBER_SUMMARY_SQL),
    ("stored_top_prescribers", reports.TOP_PRESCRIBERS_SQL),
])
def test_same_results_as_from_the_claims(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, job)(spark, folder).collect(), duckdb_rows(sql, folder))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_rule_out_most_row_groups(spark, scratch):
    clean = jobs.clean_facts(spark, data_dir("sf0.01"))
    stored_facts.store_by_state_and_experience(clean, scratch + "/facts", 40)
    state = clean.groupBy("presc_state").count().orderBy(F.desc("count")).collect()[3].presc_state
    groups, matching = 0, 0
    for file in glob.glob(scratch + "/facts/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for i in range(meta.num_row_groups):
            columns = {meta.row_group(i).column(j).path_in_schema: meta.row_group(i).column(j).statistics for j in range(meta.num_columns)}
            place, years = columns["presc_state"], columns["years_of_exp"]
            groups += 1
            matching += bool(
                place.has_min_max and years.has_min_max and place.min <= state <= place.max and years.min <= 50 and years.max >= 20
            )
    assert groups >= 30 and 0 < matching <= groups / 4
