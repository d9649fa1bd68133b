"""Learned models over the claims: count imputation, specialty prediction, clusters and anomaly scores.

Training is expressed as Spark aggregations of sufficient statistics
(sums of products, per-group counts, per-cluster means), so the work is
distributed and only small parameter tables — a few coefficients, a
(specialty, drug) weight table bounded by the vocabularies, k centroids —
are ever formed. Scoring is a join against those tables.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.operators.cleaning import drop_missing
from claimlens.session import checkpoint_dir

# --- claim-count regression --------------------------------------------------------

# Rows whose prescriber id is divisible by HOLDOUT_MOD are held out from training.
HOLDOUT_MOD = 10
IDENTITY_COLUMNS = ["npi", "drug_name", "service_year", "source_file", "received_at", "total_claim_count"]


def _fit_log_linear(df: DataFrame, target: str, features: list[str]) -> np.ndarray:
    """Least squares of log(target) on [1, log(features)] from one aggregation of cross products."""
    logs = [F.log(F.col(c)) for c in features]
    cols = [F.lit(1.0)] + logs
    y = F.log(F.col(target))
    aggs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
    row = df.agg(*aggs).first()
    k = len(cols)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def _predict_log_linear(beta: np.ndarray, features: list[str]):
    expr = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], features):
        expr = expr + F.lit(float(b)) * F.log(F.col(c))
    return F.exp(expr)


def claim_count_model(claims: DataFrame) -> DataFrame:
    """Predict each row's claim count from its 30-day fills and day supply; fill missing counts.

    Trained on rows with a known count whose npi is not divisible by 10.
    Output: rows to fill (NULL count) and held-out rows, with a positive
    integer ``predicted_claims``. Rows lacking a usable feature fall back to a
    model on the other feature, then to the training median.
    """
    kept = drop_missing(claims, ["npi", "drug_name"])
    train = kept.where(F.col("total_claim_count").isNotNull() & (F.col("npi") % HOLDOUT_MOD != 0)
                       & (F.col("total_claim_count") > 0))
    both = ["total_30_day_fill_count", "total_day_supply"]
    # NaN compares greater than every number in Spark, so it is excluded explicitly.
    usable = {c: (F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) & (F.col(c) > 0)) for c in both}
    beta_both = _fit_log_linear(train.where(usable[both[0]] & usable[both[1]]), "total_claim_count", both)
    beta_fill = _fit_log_linear(train.where(usable[both[0]]), "total_claim_count", both[:1])
    beta_days = _fit_log_linear(train.where(usable[both[1]]), "total_claim_count", both[1:])
    median = train.agg(F.percentile_approx("total_claim_count", 0.5, 10000).alias("m")).first().m or 1
    raw = (
        F.when(usable[both[0]] & usable[both[1]], _predict_log_linear(beta_both, both))
        .when(usable[both[0]], _predict_log_linear(beta_fill, both[:1]))
        .when(usable[both[1]], _predict_log_linear(beta_days, both[1:]))
        .otherwise(F.lit(float(median)))
    )
    targets = kept.where(F.col("total_claim_count").isNull() | (F.col("npi") % HOLDOUT_MOD == 0))
    # Clamp before the cast so no prediction can overflow an int, in either ANSI mode.
    bounded = F.least(F.greatest(F.round(raw, 0), F.lit(1.0)), F.lit(float(2**31 - 1)))
    return targets.select(*IDENTITY_COLUMNS, bounded.cast("int").alias("predicted_claims"))


# --- specialty classification ------------------------------------------------------------

LABEL_HOLDOUT_MOD = 5
SMOOTHING = 1.0


def prescriber_labels(clean: DataFrame) -> DataFrame:
    """Each prescriber's most frequent non-NULL specialty (ties: least in binary order), NULL if none."""
    counts = clean.groupBy("presc_id", "presc_spclt").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("presc_id").orderBy(F.col("n").desc(), F.col("presc_spclt").asc())
    best = counts.where(F.col("presc_spclt").isNotNull()).withColumn("__rn", F.row_number().over(w)).where(
        F.col("__rn") == 1
    )
    rows = clean.groupBy("presc_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return rows.join(best.select("presc_id", F.col("presc_spclt").alias("label")), on="presc_id", how="left")


def specialty_classifier(clean: DataFrame) -> DataFrame:
    """Multinomial naive Bayes over drug counts, trained on prescribers whose id is not divisible by 5.

    Scores are computed only for specialties that share at least one drug
    with the prescriber (a sparse join with the weight table); a prescriber
    sharing none gets the most common training specialty.
    """
    checkpoint_dir(clean.sparkSession)
    labels = prescriber_labels(clean).checkpoint(eager=True)
    drug_counts = clean.groupBy("presc_id", "drug_name").agg(F.count(F.lit(1)).alias("cnt")).checkpoint(eager=True)
    train_labels = labels.where((F.col("presc_id") % LABEL_HOLDOUT_MOD != 0) & F.col("label").isNotNull())
    train = drug_counts.join(train_labels.select("presc_id", "label"), on="presc_id", how="inner")
    vocab = train.select("drug_name").distinct()
    vocab_size = F.lit(float(max(1, vocab.count())))
    label_drug = train.groupBy("label", "drug_name").agg(F.sum("cnt").alias("c"))
    label_tot = train.groupBy("label").agg(F.sum("cnt").alias("total"))
    priors = train_labels.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    n_docs = train_labels.count()
    per_label = label_tot.join(priors, on="label", how="inner").select(
        "label",
        (F.log(F.col("docs")) - F.lit(math.log(max(1, n_docs)))).alias("prior"),
        F.log(F.lit(SMOOTHING) / (F.col("total") + F.lit(SMOOTHING) * vocab_size)).alias("base"),
    )
    weights = label_drug.select("label", "drug_name", F.log1p(F.col("c") / F.lit(SMOOTHING)).alias("w"))

    test = labels.where(F.col("presc_id") % LABEL_HOLDOUT_MOD == 0)
    test_tokens = drug_counts.join(test.select("presc_id"), on="presc_id", how="inner").join(
        vocab, on="drug_name", how="inner"
    )
    n_tokens = test_tokens.groupBy("presc_id").agg(F.sum("cnt").alias("n_tok"))
    matched = test_tokens.join(weights, on="drug_name", how="inner").groupBy("presc_id", "label").agg(
        F.sum(F.col("cnt") * F.col("w")).alias("evidence")
    )
    scored = matched.join(per_label, on="label", how="inner").join(n_tokens, on="presc_id", how="inner").withColumn(
        "score", F.col("prior") + F.col("n_tok") * F.col("base") + F.col("evidence")
    )
    w = Window.partitionBy("presc_id").orderBy(F.col("score").desc(), F.col("label").asc())
    best = scored.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).select(
        "presc_id", F.col("label").alias("__pred")
    )
    top = priors.orderBy(F.col("docs").desc(), F.col("label").asc()).first()
    fallback = F.lit(top.label if top else None).cast("string")
    out = test.join(best, on="presc_id", how="left")
    return out.select(
        "presc_id", "fact_rows", F.col("label").alias("labeled_spclt"),
        F.coalesce(F.col("__pred"), fallback).alias("predicted_spclt"),
    )


# --- k-means over drug-share vectors ------------------------------------------------------------

def drug_shares(clean: DataFrame) -> DataFrame:
    """Sparse vectors: each prescriber's share of claims per drug (row shares when it has no claims)."""
    per = clean.groupBy("presc_id", "drug_name").agg(
        F.coalesce(F.sum("trx_cnt"), F.lit(0)).alias("claims"), F.count(F.lit(1)).alias("rows")
    )
    tot = Window.partitionBy("presc_id")
    total_claims = F.sum("claims").over(tot)
    total_rows = F.sum("rows").over(tot)
    share = F.when(total_claims > 0, F.col("claims") / total_claims).otherwise(F.col("rows") / total_rows)
    return per.select("presc_id", "drug_name", share.cast("double").alias("x"))


def _share_vectors(shares: DataFrame) -> tuple[DataFrame, int]:
    """One row per prescriber with its drugs' numbers and shares side by side, and how many drugs there are."""
    names = [r.drug_name for r in shares.select("drug_name").distinct().orderBy("drug_name").collect()]
    numbers = shares.sparkSession.createDataFrame(list(enumerate(names)), "drug int, drug_name string")
    entries = F.array_sort(F.collect_list(F.struct("drug", "x")))
    vectors = shares.join(F.broadcast(numbers), on="drug_name").groupBy("presc_id").agg(entries.alias("e"))
    return vectors.select("presc_id", F.col("e.drug").alias("drugs"), F.col("e.x").alias("shares")), len(names)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of ``batch``, the number of its nearest centroid (the least of equally near ones) and the squared distance."""
    drugs, x = (batch.column(c).flatten().to_numpy() for c in ("drugs", "shares"))
    lengths = batch.column("drugs").value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    # All three sums run over equally long pieces, so a vector that equals its centroid is at distance 0 without a rounding error.
    dots = np.column_stack([np.add.reduceat(x * c[drugs], starts) for c in centroids])
    squares = np.array([np.add.reduceat(np.append(c[c != 0] ** 2, [] if c.any() else 0.0), [0])[0] for c in centroids])
    d2 = np.add.reduceat(x * x, starts)[:, None] + squares - 2 * dots
    best = d2.argmin(axis=1)
    return best, np.maximum(d2[np.arange(len(best)), best], 0.0)


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each prescriber's nearest centroid and its squared distance ``d2``."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            best, d2 = _nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("presc_id"), pa.array(best, pa.int32()), pa.array(d2)], ["presc_id", "cluster", "d2"])

    return vectors.mapInArrow(assign, "presc_id bigint, cluster int, d2 double")


def _distant_seeds(vectors: DataFrame, drugs: int, k: int, seed: int) -> np.ndarray:
    """The vectors of k prescribers drawn one after another with a chance proportional to the squared distance to those before."""
    chosen: list[np.ndarray] = []
    while len(chosen) < k:
        u = (F.pmod(F.xxhash64(F.lit(seed + len(chosen)), "presc_id"), F.lit(2**52)) + 1) / F.lit(float(2**52 + 1))
        near = _assigned(vectors, np.array(chosen or [np.zeros(drugs)]))
        row = near.where("d2 > 1e-12").orderBy(-F.log(u) / F.col("d2"), "presc_id").first()
        if row is None:
            break
        own = vectors.where(F.col("presc_id") == row.presc_id).first()
        chosen.append(np.zeros(drugs))
        chosen[-1][own.drugs] = own.shares
    return np.array(chosen or [np.zeros(drugs)])


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int, float]:
    """Per cluster the summed vectors and their number, the prescribers that had another cluster ``before``, and the total squared distance."""
    k, drugs = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places hold the number of changes and the total distance.
        sums, sizes, rest = np.zeros(k * drugs), np.zeros(k), np.zeros(2)
        for batch in filter(len, batches):
            best, d2 = _nearest(batch, centroids)
            places = np.repeat(best * drugs, batch.column("drugs").value_lengths().to_numpy()) + batch.column("drugs").flatten().to_numpy()
            sums += np.bincount(places, batch.column("shares").flatten().to_numpy(), k * drugs)
            sizes += np.bincount(best, minlength=k)
            rest += [len(best) if before is None else (best != _nearest(batch, before)[0]).sum(), d2.sum()]
        values = np.concatenate([sums, sizes, rest])
        used = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(values[used])], ["place", "value"])

    found = vectors.mapInArrow(add_up, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    values = np.zeros(k * drugs + k + 2)
    values[found["place"].to_numpy()] = found["value"].to_numpy()
    return values[:k * drugs].reshape(k, drugs), values[k * drugs:-2], int(values[-2]), float(values[-1])


def prescriber_clusters(spark: SparkSession, clean: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Lloyd's k-means on drug-share vectors until no prescriber changes cluster.

    Each step lowers the total squared distance, so the steps end. The first centroids are
    prescribers that lie far apart.

    The vectors are stored once, one row per prescriber. Each step sends the k centroids to the
    tasks, which find every prescriber's nearest one and add up the new centroids, so only those sums
    (k times the number of drugs for each task) are shuffled, however many prescribers there are.
    """
    checkpoint_dir(spark)
    vectors, drugs = _share_vectors(drug_shares(clean).checkpoint(eager=True))
    vectors = vectors.checkpoint(eager=True)
    centroids, earlier, total = _distant_seeds(vectors, drugs, k, seed), None, math.inf
    for iterations in itertools.count(1):
        sums, sizes, changed, distance = _cluster_sums(vectors, centroids, earlier)
        before, total = total, distance
        # Moves between equally near centroids do not lower the total; without this test they could go on forever.
        if changed == 0 or total >= before * (1 - 1e-12):
            break
        earlier = centroids
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return _assigned(vectors, centroids).select("presc_id", "cluster", F.sqrt("d2").alias("distance"), F.lit(iterations).alias("iterations"))


# --- peer-relative anomaly scores -------------------------------------------------------------

ANOMALY_FEATURES = ["claims_per_row", "cost_per_claim", "days_per_claim", "distinct_drugs"]
# Normal-consistency constant of the median absolute deviation.
MAD_SCALE = 1.4826
MIN_PEERS = 5


def claim_anomaly_scores(clean: DataFrame) -> DataFrame:
    """Unusualness of each prescriber against peers of the same specialty and state.

    One row per prescriber, under the specialty and state that most of its rows name. Per
    prescriber: log-scale features, robust z-scores
    against the peers' median and median absolute deviation (from
    Spark's mergeable quantile sketch), and a score equal to the root mean
    square of the z-scores. With fewer than ``MIN_PEERS`` prescribers of the
    specialty in the state, the peers are those of the specialty in all states, and
    failing that all prescribers; ``peer_group`` says which.
    """
    checkpoint_dir(clean.sparkSession)
    places = clean.groupBy("presc_id", "presc_spclt", "presc_state").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("presc_id").orderBy(F.col("n").desc(), F.col("presc_spclt").asc_nulls_last(), F.col("presc_state").asc_nulls_last())
    place = places.withColumn("__rn", F.row_number().over(first)).where("__rn = 1").drop("__rn", "n")
    per = clean.groupBy("presc_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("trx_cnt").alias("claims"),
        F.sum(F.when(~F.isnan("total_drug_cost"), F.col("total_drug_cost"))).alias("cost"),
        F.sum("total_day_supply").alias("days"),
        F.count_distinct("drug_name").alias("distinct_drugs"),
    )
    feats = per.join(place, on="presc_id").select(
        "presc_id", "presc_spclt", "presc_state", "fact_rows",
        F.log1p(F.col("claims") / F.col("fact_rows")).alias("claims_per_row"),
        F.log1p(F.greatest(F.col("cost"), F.lit(0.0)) / F.greatest(F.col("claims"), F.lit(1))).alias("cost_per_claim"),
        F.log1p(F.col("days") / F.greatest(F.col("claims"), F.lit(1))).alias("days_per_claim"),
        F.log1p(F.col("distinct_drugs")).alias("distinct_drugs"),
    ).checkpoint(eager=True)

    # Every prescriber belongs to three groups, from the narrowest to the widest.
    groups = F.array(
        F.struct(F.lit("specialty and state").alias("level"), F.col("presc_spclt").alias("s"), F.col("presc_state").alias("t")),
        F.struct(F.lit("specialty").alias("level"), F.col("presc_spclt").alias("s"), F.lit(None).cast("string").alias("t")),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("s"), F.lit(None).cast("string").alias("t")),
    )
    member = feats.select("*", F.posexplode(groups).alias("width", "g"))
    med = member.groupBy("g").agg(
        F.count(F.lit(1)).alias("peers"),
        *[F.percentile_approx(c, 0.5, 1000).alias(f"m_{c}") for c in ANOMALY_FEATURES],
    ).checkpoint(eager=True)
    widest = F.col("g.level") == "all"
    fit = Window.partitionBy("presc_id").orderBy("width")
    chosen = (
        member.join(med, on="g").where((F.col("peers") >= MIN_PEERS) | widest)
        .withColumn("__rn", F.row_number().over(fit)).where("__rn = 1")
    )
    dev = member.join(med, on="g")
    mad = dev.groupBy("g").agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"m_{c}")), 0.5, 1000).alias(f"d_{c}") for c in ANOMALY_FEATURES]
    )
    scored = chosen.join(mad, on="g", how="inner")
    zs = [
        F.when(F.col(f"d_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / (F.lit(MAD_SCALE) * F.col(f"d_{c}")))
        .otherwise(F.lit(0.0))
        for c in ANOMALY_FEATURES
    ]
    zsq = [F.coalesce(z * z, F.lit(0.0)) for z in zs]
    rms = F.sqrt(sum(zsq[1:], zsq[0]) / F.lit(float(len(zs))))
    return scored.select(
        "presc_id", "presc_spclt", "presc_state", "fact_rows", F.col("g.level").alias("peer_group"), "peers",
        rms.alias("anomaly_score"),
    )
