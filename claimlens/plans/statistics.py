"""Distribution statistics, estimates and sampling over the clean facts.

Exact percentiles use the bracketed two-phase operator; the estimating jobs
use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary for quantiles), which combine partial results
map-side and keep per-group memory bounded regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import token_count
from claimlens.operators.cleaning import drop_missing, impute_group_mean, rename_claims
from claimlens.operators.quantiles import approx_percentiles, exact_percentiles
from claimlens.plans.reports import CITY_REPORT_COLUMNS, with_clean
from claimlens.plans.summaries import NOT_NAN_COST_SQL

# Relative standard deviation of the distinct-count sketch; about 98% of
# estimates then fall within 2.5% of the exact count.
DISTINCT_RSD = 0.01
# Robust z-score cut and the normal-consistency constant of the MAD.
OUTLIER_Z = 3.5
MAD_SCALE = 1.4826


def _costed(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("total_drug_cost").isNotNull() & ~F.isnan("total_drug_cost"))


def drug_cost_percentiles(clean: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of row cost per drug name."""
    return exact_percentiles(_costed(clean), ["drug_name"], "total_drug_cost",
                             {"median_cost": 0.5, "p90_cost": 0.9})


DRUG_COST_PERCENTILES_SQL = with_clean(f"""
SELECT drug_name, count(*) AS n, quantile_cont(total_drug_cost, 0.5) AS median_cost,
       quantile_cont(total_drug_cost, 0.9) AS p90_cost
FROM clean_facts WHERE total_drug_cost IS NOT NULL AND {NOT_NAN_COST_SQL}
GROUP BY drug_name
""")


def drug_cost_outliers(clean: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Rows whose cost per day of supply lies more than 3.5 robust z-scores from the drug's median.

    ``basis`` may give the same rows without the claim-count imputation (cost
    and supply are untouched by it); the per-drug median and median absolute
    deviation are then computed from it, and the imputed ``clean`` rows are
    read once, for the flagged output. Both per-drug tables are small and are
    checkpointed, so no pass over the rows is repeated.
    """
    def per_day(frame: DataFrame) -> DataFrame:
        return _costed(frame).where(F.col("total_day_supply") > 0).withColumn(
            "cost_per_day", F.col("total_drug_cost") / F.col("total_day_supply")
        )

    stats_rows = per_day(basis if basis is not None else clean).select("drug_name", "cost_per_day")
    medians = exact_percentiles(stats_rows, ["drug_name"], "cost_per_day", {"m": 0.5}).select(
        "drug_name", "m"
    ).checkpoint(eager=True)
    deviations = stats_rows.join(medians, on="drug_name", how="inner").select(
        "drug_name", F.abs(F.col("cost_per_day") - F.col("m")).alias("dev")
    )
    mads = exact_percentiles(deviations, ["drug_name"], "dev", {"mad": 0.5}).select(
        "drug_name", "mad"
    ).checkpoint(eager=True)
    rows = per_day(clean).select(
        "presc_id", "drug_name", "trx_cnt", "total_day_supply", "total_drug_cost", "cost_per_day"
    )
    scored = rows.join(medians, on="drug_name", how="inner").join(mads, on="drug_name", how="inner").withColumn(
        "robust_z",
        F.when(F.col("mad") > 0, (F.col("cost_per_day") - F.col("m")) / (F.lit(MAD_SCALE) * F.col("mad"))),
    )
    return scored.where((F.col("mad") > 0) & (F.abs("robust_z") > OUTLIER_Z)).select(
        "presc_id", "drug_name", "trx_cnt", "total_day_supply", "total_drug_cost", "cost_per_day", "robust_z"
    )


DRUG_COST_OUTLIERS_SQL = with_clean(f"""
, costed AS (
  SELECT presc_id, drug_name, trx_cnt, total_day_supply, total_drug_cost,
         total_drug_cost / total_day_supply AS cost_per_day
  FROM clean_facts WHERE total_drug_cost IS NOT NULL AND {NOT_NAN_COST_SQL} AND total_day_supply > 0
), med AS (
  SELECT drug_name, quantile_cont(cost_per_day, 0.5) AS m FROM costed GROUP BY drug_name
), mad AS (
  SELECT c.drug_name, quantile_cont(abs(c.cost_per_day - med.m), 0.5) AS mad
  FROM costed c JOIN med USING (drug_name) GROUP BY c.drug_name
), scored AS (
  SELECT c.*, (c.cost_per_day - med.m) / ({MAD_SCALE} * mad.mad) AS robust_z, mad.mad
  FROM costed c JOIN med USING (drug_name) JOIN mad USING (drug_name)
)
SELECT presc_id, drug_name, trx_cnt, total_day_supply, total_drug_cost, cost_per_day, robust_z
FROM scored WHERE mad > 0 AND abs(robust_z) > {OUTLIER_Z}
""")


# Sketch accuracy of the estimated quantiles: rank error at most n/1000, ten
# times inside the 1% the estimates are meant for, with small per-drug sketches.
QUANTILE_ACCURACY = 1000


def approx_drug_cost_quantiles(clean: DataFrame) -> DataFrame:
    """Sketch-based median and 90th percentile of row cost per drug (rank error <= n/1000)."""
    return approx_percentiles(_costed(clean), ["drug_name"], "total_drug_cost",
                              {"median_cost": 0.5, "p90_cost": 0.9}, accuracy=QUANTILE_ACCURACY)


def approx_distinct_prescribers_by_city(clean: DataFrame) -> DataFrame:
    """Exact fact rows and estimated distinct prescribers per fact (state, city)."""
    return clean.groupBy("presc_state", "presc_city").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.approx_count_distinct("presc_id", DISTINCT_RSD).alias("est_prescribers"),
    )


def approx_city_report(clean_city_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """The city report with the distinct-prescriber count estimated by HyperLogLog++."""
    summary = clean.groupBy("presc_state", "presc_city").agg(
        F.approx_count_distinct("presc_id", DISTINCT_RSD).alias("presc_counts"),
        F.sum("trx_cnt").alias("trx_counts"),
    )
    dim = clean_city_rows.withColumn("zip_counts", token_count(F.col("zips")))
    joined = dim.join(
        summary, (dim["state_id"] == summary["presc_state"]) & (dim["city"] == summary["presc_city"]), "inner"
    )
    return joined.select(*CITY_REPORT_COLUMNS)


def approx_top_drugs(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k drugs with the most claims nationwide and their totals.

    Per-drug totals are combined map-side, so only one partial row per drug
    and map task is shuffled; the totals are therefore exact, which meets any
    error bound, and the final top-k is a bounded ``TakeOrderedAndProject``.
    """
    totals = clean.groupBy("drug_name").agg(F.coalesce(F.sum("trx_cnt"), F.lit(0)).alias("est_trx"))
    return totals.orderBy(F.col("est_trx").desc(), F.col("drug_name").asc_nulls_last()).limit(k)


def stratified_claim_sample(claims: DataFrame, fraction: float = 0.01, seed: int = 42,
                            row_key: tuple[str, ...] = ("_metadata.file_name", "_metadata.row_index")) -> DataFrame:
    """A reproducible Bernoulli sample of the clean rows, ``fraction`` within every state.

    Each kept row is drawn independently with probability ``fraction``, so
    every state stratum gets its proportional share. The draw is a hash of the seed and
    ``row_key``, by default the row's file and its place there (known for Parquet inputs), so it does not depend on
    how Spark splits the files. Only sampled rows with a missing count are joined to the prescriber means,
    which are still computed over all kept rows.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), *row_key), F.lit(2**52)) < fraction * 2**52
    kept = drop_missing(claims.withColumn("__drawn", drawn), ["npi", "drug_name"])
    renamed = rename_claims(kept)
    sampled = rename_claims(kept.where("__drawn"))
    return impute_group_mean(sampled, "trx_cnt", ["presc_id"], stats_source=renamed)
