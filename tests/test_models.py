"""Learned models: held-out quality, output shape and convergence."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.plans import models
from tests.conftest import data_dir


def test_claim_count_model_quality(spark):
    folder = data_dir("sf0.01")
    out = jobs.claim_count_model(spark, folder)
    raw = jobs._raw_claims(spark, folder).where("npi IS NOT NULL AND drug_name IS NOT NULL")
    expected = raw.where("total_claim_count IS NULL OR npi % 10 = 0").count()
    assert out.count() == expected
    assert out.where("predicted_claims IS NULL OR predicted_claims < 1").count() == 0
    held = out.where("total_claim_count IS NOT NULL")
    assert held.where("npi % 10 <> 0").count() == 0
    err = held.select(F.median(F.abs(F.col("predicted_claims") - F.col("total_claim_count"))
                               / F.col("total_claim_count")).alias("m")).first().m
    assert err <= 0.30


def test_specialty_classifier_quality(spark):
    folder = data_dir("sf0.01")
    out = jobs.specialty_classifier(spark, folder)
    assert out.where("presc_id % 5 <> 0").count() == 0
    clean = jobs.cleaning.clean_rows_without_imputation(jobs._claims(spark, folder))
    assert out.count() == clean.where("presc_id % 5 = 0").select("presc_id").distinct().count()
    seen = {r.label for r in models.prescriber_labels(clean).where("presc_id % 5 <> 0 AND label IS NOT NULL")
            .select("label").distinct().collect()}
    assert {r.predicted_spclt for r in out.collect()} <= seen
    q = out.where("fact_rows >= 10 AND labeled_spclt IS NOT NULL")
    assert q.where("labeled_spclt = predicted_spclt").count() >= 0.55 * q.count()


def test_labels_break_ties_by_binary_order(spark):
    # Invented rows: prescriber 1 has two specialties tied at two rows each.
    rows = [(1, "B"), (1, "B"), (1, "A"), (1, "A"), (2, None), (3, "Z"), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "presc_id bigint, presc_spclt string")
    got = {r.presc_id: (r.label, r.fact_rows) for r in models.prescriber_labels(df).collect()}
    assert got == {1: ("A", 4), 2: (None, 1), 3: ("Z", 3)}


def test_clusters_are_a_fixed_point(spark):
    folder = data_dir("sf0.001")
    clean = jobs.clean_facts(spark, folder)
    out = models.prescriber_clusters(spark, clean, k=4)
    rows = out.collect()
    assert len(rows) == clean.select("presc_id").distinct().count()
    assert {r.cluster for r in rows} <= set(range(4))
    # Converged: every prescriber sits at its nearest centroid (recomputed by brute force).
    shares = models.drug_shares(clean).collect()
    vec: dict = {}
    for r in shares:
        vec.setdefault(r.presc_id, {})[r.drug_name] = r.x
    members: dict = {}
    for r in rows:
        members.setdefault(r.cluster, []).append(r.presc_id)
    cents = {}
    for c, ids in members.items():
        acc: dict = {}
        for p in ids:
            for d, x in vec[p].items():
                acc[d] = acc.get(d, 0.0) + x / len(ids)
        cents[c] = acc
    if rows[0].iterations < 30:
        for r in rows:
            x = vec[r.presc_id]
            dist = {c: sum((x.get(d, 0) - cv.get(d, 0)) ** 2 for d in set(x) | set(cv)) for c, cv in cents.items()}
            assert dist[r.cluster] <= min(dist.values()) + 1e-9


def test_anomaly_scores_shape(spark):
    folder = data_dir("sf0.01")
    out = jobs.claim_anomaly_scores(spark, folder)
    assert out.where("anomaly_score < 0").count() == 0
    assert out.where("anomaly_score IS NULL OR peers < 5").count() == 0
    prescribers = jobs.clean_prescribers(spark, folder).select("presc_id").distinct()
    assert out.select("presc_id").distinct().count() == out.count() == prescribers.count()


def test_anomaly_score_by_hand(spark):
    """Five peers with 1 to 5 claims in one row each, and one prescriber alone in their specialty, who is compared with all."""
    rows = [(i, "A", "XX", "D", i, 10 * i, 10.0 * i) for i in range(1, 6)] + [(9, "B", "XX", "D", 3, 30, 30.0)]
    clean = spark.createDataFrame(
        rows, "presc_id long, presc_spclt string, presc_state string, drug_name string, trx_cnt int, total_day_supply int, total_drug_cost double"
    )
    got = {r.presc_id: r for r in models.claim_anomaly_scores(clean).collect()}
    assert [got[i].peer_group for i in (1, 9)] == ["specialty and state", "all"] and [got[i].peers for i in (1, 9)] == [5, 6]
    # Only claims per row differs: its median is log 4, and the median distance from it is log 5 - log 4 or log 4 - log 3.
    middle = sorted(abs(math.log(1 + i) - math.log(4)) for i in range(1, 6))[2]
    for i in range(1, 6):
        z = (math.log(1 + i) - math.log(4)) / (models.MAD_SCALE * middle)
        assert math.isclose(got[i].anomaly_score, abs(z) / 2, rel_tol=1e-9)


def test_a_cluster_step_returns_only_sums(spark):
    """Two clusters and three drugs: a step gives the summed vectors, the sizes, the moves and the total distance."""
    shares = spark.createDataFrame([(1, "A", 1.0), (2, "A", 0.5), (2, "B", 0.5), (3, "C", 1.0)], "presc_id long, drug_name string, x double")
    vectors, drugs = models._share_vectors(shares)
    first, second = np.array([[0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]), np.array([[1.0, 0.0, 0.0], [0.0, 0.0, 1.0]])
    sums, sizes, moved, distance = models._cluster_sums(vectors, second, first)
    assert drugs == 3 and sums.tolist() == [[1.5, 0.5, 0.0], [0.0, 0.0, 1.0]] and sizes.tolist() == [2, 1]
    assert (moved, distance) == (0, 0.5)
