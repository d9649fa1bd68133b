"""Percentiles, outliers, estimates and sampling: SQL statements, brute force and error bounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.operators.quantiles import exact_percentiles
from claimlens.plans import statistics
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_and_outliers_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.drug_cost_percentiles(spark, folder).collect(),
                     duckdb_rows(statistics.DRUG_COST_PERCENTILES_SQL, folder))
    assert_same_rows(jobs.drug_cost_outliers(spark, folder).collect(),
                     duckdb_rows(statistics.DRUG_COST_OUTLIERS_SQL, folder))


def _brute(values, p):
    xs = sorted(values)
    h = p * (len(xs) - 1)
    lo = math.floor(h)
    if h == lo:
        return xs[lo]
    return xs[lo] + (h - lo) * (xs[lo + 1] - xs[lo])


def test_bracketed_percentiles_equal_brute_force(spark):
    # One hot group far above the bracketing threshold, with many ties, plus tiny groups.
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(6000)]
    rows += [("hot", float(rng.random())) for _ in range(3000)]
    rows += [("small", 1.0), ("small", 2.0), ("one", 5.0), (None, 3.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    probs = {"p10": 0.1, "median": 0.5, "p90": 0.9, "top": 1.0}
    out = exact_percentiles(df, ["k"], "v", probs, accuracy=20).collect()
    got = {r.k: r for r in out}
    groups: dict = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].n == len(values)
        for name, p in probs.items():
            assert math.isclose(got[k][name], _brute(values, p), rel_tol=1e-12, abs_tol=1e-12), (k, name)


def test_approx_quantiles_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    clean = jobs.cleaning.clean_rows_without_imputation(jobs._claims(spark, folder))
    costs = (clean.where(F.col("total_drug_cost").isNotNull() & ~F.isnan("total_drug_cost"))
             .groupBy("drug_name").agg(F.sort_array(F.collect_list("total_drug_cost")).alias("xs")))
    exact = {r.drug_name: r.xs for r in costs.collect()}
    for r in jobs.approx_drug_cost_quantiles(spark, folder).collect():
        xs = exact[r.drug_name]
        n = len(xs)
        assert r.n == n
        for p, est in ((0.5, r.median_cost), (0.9, r.p90_cost)):
            lo = max(0, math.floor((p - 0.01) * n))
            hi = min(n - 1, math.ceil((p + 0.01) * n))
            assert est in xs[lo:hi + 1]


def test_approx_distinct_within_error(spark):
    folder = data_dir("sf0.01")
    exact = {(r.presc_state, r.presc_city): (r.presc_counts, r.fact_rows)
             for r in jobs.city_claim_summary(spark, folder).collect()}
    est = jobs.approx_distinct_prescribers_by_city(spark, folder).collect()
    assert len(est) == len(exact)
    close = 0
    for r in est:
        true, rows = exact[(r.presc_state, r.presc_city)]
        assert r.fact_rows == rows
        assert abs(r.est_prescribers - true) <= 0.15 * true + 1
        close += abs(r.est_prescribers - true) <= 0.05 * true
    assert close >= 0.95 * len(est)


def test_approx_city_report_exact_columns(spark):
    folder = data_dir("sf0.01")
    exact = jobs.city_report(spark, folder).drop("presc_counts").collect()
    approx = jobs.approx_city_report(spark, folder).drop("presc_counts").collect()
    assert_same_rows(approx, exact)


def test_approx_top_drugs_bounds(spark):
    folder = data_dir("sf0.01")
    totals = (jobs.clean_facts(spark, folder).groupBy("drug_name")
              .agg(F.coalesce(F.sum("trx_cnt"), F.lit(0)).alias("t")).collect())
    t = {r.drug_name: r.t for r in totals}
    grand = sum(t.values())
    t20 = sorted(t.values(), reverse=True)[19]
    out = jobs.approx_top_drugs(spark, folder).collect()
    assert len(out) == min(20, len(t))
    names = {r.drug_name for r in out}
    for r in out:
        assert t[r.drug_name] >= t20 - 0.001 * grand
        assert abs(r.est_trx - t[r.drug_name]) <= 0.001 * grand
    for d, v in t.items():
        if v > t20 + 0.001 * grand:
            assert d in names


def test_stratified_sample_reproducible_and_bounded(spark):
    folder = data_dir("sf0.1")
    first = jobs.stratified_claim_sample(spark, folder)
    again = jobs.stratified_claim_sample(spark, folder)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = first.collect()
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
        assert_same_rows(jobs.stratified_claim_sample(spark, folder).collect(), rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    clean = jobs.clean_facts(spark, folder)
    assert first.exceptAll(clean).count() == 0
    sizes = {r.presc_state: r["count"] for r in first.groupBy("presc_state").count().collect()}
    for r in clean.groupBy("presc_state").count().collect():
        n, k = r["count"], sizes.get(r.presc_state, 0)
        assert abs(k - 0.01 * n) <= 4 * np.sqrt(0.0099 * n) + 1
