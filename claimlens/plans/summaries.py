"""Aggregate summaries of the clean claims facts.

Every summary aggregates with ``groupBy``, so Spark combines partial results
map-side before the shuffle; a hot prescriber or state is reduced to one
partial row per map task and never lands whole in a single task. Windows run
only on the already-aggregated, small tables (states x years, states x days).

The ``*_SQL`` constants state each result in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import utc_date
from claimlens.operators.ranking import dense_rank_by_value, top_k_with_ties
from claimlens.plans.reports import (
    EXPERIENCE_HIGH,
    EXPERIENCE_LOW,
    experience_range,
    with_clean,
)

SERVICE_YEARS = [2019, 2020, 2021, 2022, 2023]


def _safe_ratio(num: str, den: str):
    return F.when(F.col(den).isNotNull() & (F.col(den) != 0), F.col(num) / F.col(den))


def city_claim_summary(clean: DataFrame) -> DataFrame:
    """Per (presc_state, presc_city) as written: prescribers, claims and rows."""
    return clean.groupBy("presc_state", "presc_city").agg(
        F.count_distinct("presc_id").alias("presc_counts"),
        F.sum("trx_cnt").alias("trx_counts"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


CITY_CLAIM_SUMMARY_SQL = with_clean("""
SELECT presc_state, presc_city, count(DISTINCT presc_id) AS presc_counts,
       CAST(sum(trx_cnt) AS BIGINT) AS trx_counts, count(*) AS fact_rows
FROM clean_facts GROUP BY presc_state, presc_city
""")


def state_summary(clean: DataFrame) -> DataFrame:
    """Per state: prescribers, rows, claims, day supply and cost (NaN propagates)."""
    return clean.groupBy("presc_state").agg(
        F.count_distinct("presc_id").alias("prescribers"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("trx_cnt").alias("total_trx"),
        F.sum("total_day_supply").alias("total_day_supply"),
        F.sum("total_drug_cost").alias("total_cost"),
    )


STATE_SUMMARY_SQL = with_clean("""
SELECT presc_state, count(DISTINCT presc_id) AS prescribers, count(*) AS fact_rows,
       CAST(sum(trx_cnt) AS BIGINT) AS total_trx, CAST(sum(total_day_supply) AS BIGINT) AS total_day_supply,
       sum(total_drug_cost) AS total_cost
FROM clean_facts GROUP BY presc_state
""")


def specialty_summary(clean: DataFrame) -> DataFrame:
    """Per specialty: prescribers, claims, cost and cost per claim."""
    agg = clean.groupBy("presc_spclt").agg(
        F.count_distinct("presc_id").alias("prescribers"),
        F.sum("trx_cnt").alias("total_trx"),
        F.sum("total_drug_cost").alias("total_cost"),
    )
    return agg.withColumn("cost_per_claim", _safe_ratio("total_cost", "total_trx"))


SPECIALTY_SUMMARY_SQL = with_clean("""
, agg AS (
  SELECT presc_spclt, count(DISTINCT presc_id) AS prescribers, CAST(sum(trx_cnt) AS BIGINT) AS total_trx,
         sum(total_drug_cost) AS total_cost
  FROM clean_facts GROUP BY presc_spclt
)
SELECT *, CASE WHEN total_trx <> 0 THEN total_cost / total_trx END AS cost_per_claim FROM agg
""")


def drug_summary(clean: DataFrame) -> DataFrame:
    """Per exact drug name: prescribers, claims, day supply, cost and cost per day."""
    agg = clean.groupBy("drug_name").agg(
        F.count_distinct("presc_id").alias("prescribers"),
        F.sum("trx_cnt").alias("total_trx"),
        F.sum("total_day_supply").alias("total_day_supply"),
        F.sum("total_drug_cost").alias("total_cost"),
    )
    return agg.withColumn("cost_per_day", _safe_ratio("total_cost", "total_day_supply"))


DRUG_SUMMARY_SQL = with_clean("""
, agg AS (
  SELECT drug_name, count(DISTINCT presc_id) AS prescribers, CAST(sum(trx_cnt) AS BIGINT) AS total_trx,
         CAST(sum(total_day_supply) AS BIGINT) AS total_day_supply, sum(total_drug_cost) AS total_cost
  FROM clean_facts GROUP BY drug_name
)
SELECT *, CASE WHEN total_day_supply <> 0 THEN total_cost / total_day_supply END AS cost_per_day FROM agg
""")


def prescriber_summary(clean: DataFrame) -> DataFrame:
    """Per prescriber: distinct drugs and states, rows, claims and cost."""
    return clean.groupBy("presc_id").agg(
        F.count_distinct("drug_name").alias("drugs"),
        F.count_distinct("presc_state").alias("states"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("trx_cnt").alias("total_trx"),
        F.sum("total_drug_cost").alias("total_cost"),
    )


PRESCRIBER_SUMMARY_SQL = with_clean("""
SELECT presc_id, count(DISTINCT drug_name) AS drugs, count(DISTINCT presc_state) AS states,
       count(*) AS fact_rows, CAST(sum(trx_cnt) AS BIGINT) AS total_trx, sum(total_drug_cost) AS total_cost
FROM clean_facts GROUP BY presc_id
""")


def cost_share_by_state(clean: DataFrame) -> DataFrame:
    """Each state's share of the national cost; NULL and NaN costs are ignored."""
    counted = clean.where(F.col("total_drug_cost").isNotNull() & ~F.isnan("total_drug_cost"))
    per_state = counted.groupBy("presc_state").agg(F.sum("total_drug_cost").alias("total_cost"))
    # The grand total is a window over the per-state table (one row per state).
    grand = F.sum("total_cost").over(Window.partitionBy())
    return per_state.withColumn("cost_share", F.when(grand != 0, F.col("total_cost") / grand))


# DuckDB compares some stored NaN values inconsistently; their text form is reliable.
NOT_NAN_COST_SQL = "lower(CAST(total_drug_cost AS VARCHAR)) NOT LIKE '%nan%'"

COST_SHARE_BY_STATE_SQL = with_clean(f"""
, per_state AS (
  SELECT presc_state, sum(total_drug_cost) AS total_cost FROM clean_facts
  WHERE total_drug_cost IS NOT NULL AND {NOT_NAN_COST_SQL} GROUP BY presc_state
)
SELECT presc_state, total_cost, total_cost / sum(total_cost) OVER () AS cost_share FROM per_state
""")


def claims_by_year_pivot(clean_with_year: DataFrame, years: list[int] = SERVICE_YEARS) -> DataFrame:
    """Per state, total claims of each service year side by side (conditional sums)."""
    aggs = [
        F.sum(F.when(F.col("service_year") == F.lit(y), F.col("trx_cnt"))).alias(f"trx_{y}")
        for y in years
    ]
    return clean_with_year.groupBy("presc_state").agg(*aggs)


CLAIMS_BY_YEAR_PIVOT_SQL = with_clean("""
SELECT presc_state,
""" + ",\n".join(
    f"       CAST(sum(trx_cnt) FILTER (WHERE service_year = {y}) AS BIGINT) AS trx_{y}" for y in SERVICE_YEARS
) + """
FROM clean_facts GROUP BY presc_state
""").replace("SELECT k.npi AS presc_id,", "SELECT k.npi AS presc_id, k.service_year,")


def state_city_rollup(clean: DataFrame) -> DataFrame:
    """City rows, a subtotal per state and a grand total, with exact distinct prescribers per level."""
    agg = clean.rollup("presc_state", "presc_city").agg(
        F.grouping_id().alias("__gid"),
        F.count_distinct("presc_id").alias("presc_counts"),
        F.sum("trx_cnt").alias("trx_counts"),
    )
    level = (
        F.when(F.col("__gid") == 0, F.lit("city"))
        .when(F.col("__gid") == 1, F.lit("state"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("grouping_level"), "presc_state", "presc_city", "presc_counts", "trx_counts")


STATE_CITY_ROLLUP_SQL = with_clean("""
SELECT CASE grouping(presc_state, presc_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS grouping_level,
       presc_state, presc_city, count(DISTINCT presc_id) AS presc_counts, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts
FROM clean_facts GROUP BY ROLLUP (presc_state, presc_city)
""")


def year_over_year_state_claims(clean_with_year: DataFrame) -> DataFrame:
    """Per (state, service year): claims and the change from the previous year present."""
    per_year = clean_with_year.groupBy("presc_state", "service_year").agg(F.sum("trx_cnt").alias("total_trx"))
    w = Window.partitionBy("presc_state").orderBy("service_year")
    prev = F.lag("total_trx").over(w)
    return per_year.withColumn("prev_trx", prev).withColumn("change_trx", F.col("total_trx") - F.col("prev_trx"))


YEAR_OVER_YEAR_STATE_CLAIMS_SQL = with_clean("""
, per_year AS (
  SELECT presc_state, service_year, CAST(sum(trx_cnt) AS BIGINT) AS total_trx FROM clean_facts
  GROUP BY presc_state, service_year
), lagged AS (
  SELECT *, lag(total_trx) OVER (PARTITION BY presc_state ORDER BY service_year) AS prev_trx FROM per_year
)
SELECT presc_state, service_year, total_trx, prev_trx, total_trx - prev_trx AS change_trx FROM lagged
""").replace("SELECT k.npi AS presc_id,", "SELECT k.npi AS presc_id, k.service_year,")


def cumulative_claims_by_arrival_day(raw_claims: DataFrame) -> DataFrame:
    """Per state and UTC arrival day: that day's raw claims and the running total."""
    daily = raw_claims.groupBy(
        F.col("nppes_provider_state"), utc_date(F.col("received_at")).alias("arrival_date")
    ).agg(F.sum("total_claim_count").alias("day_claims"))
    w = Window.partitionBy("nppes_provider_state").orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_claims", F.sum("day_claims").over(w))


CUMULATIVE_CLAIMS_BY_ARRIVAL_DAY_SQL = """
WITH daily AS (
  SELECT nppes_provider_state,
         CAST(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS DATE) AS arrival_date,
         CAST(sum(total_claim_count) AS BIGINT) AS day_claims
  FROM prescriber_claims GROUP BY ALL
)
SELECT nppes_provider_state, arrival_date, day_claims,
       CAST(sum(day_claims) OVER (PARTITION BY nppes_provider_state ORDER BY arrival_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_claims
FROM daily
"""


def experience_histogram(clean: DataFrame) -> DataFrame:
    """Per parsed experience value: distinct prescribers and fact rows."""
    return clean.groupBy("years_of_exp").agg(
        F.count_distinct("presc_id").alias("prescribers"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


EXPERIENCE_HISTOGRAM_SQL = with_clean("""
SELECT years_of_exp, count(DISTINCT presc_id) AS prescribers, count(*) AS fact_rows
FROM clean_facts GROUP BY years_of_exp
""")


def imputation_audit(clean_with_raw: DataFrame) -> DataFrame:
    """Per state: kept rows, rows filled from the prescriber mean, rows still empty."""
    return clean_with_raw.groupBy("presc_state").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if(F.col("raw_trx_cnt").isNull() & F.col("trx_cnt").isNotNull()).alias("imputed_rows"),
        F.count_if(F.col("trx_cnt").isNull()).alias("still_missing"),
    )


IMPUTATION_AUDIT_SQL = with_clean("""
SELECT presc_state, count(*) AS kept_rows,
       count(*) FILTER (WHERE raw_trx_cnt IS NULL AND trx_cnt IS NOT NULL) AS imputed_rows,
       count(*) FILTER (WHERE trx_cnt IS NULL) AS still_missing
FROM clean_facts GROUP BY presc_state
""").replace("SELECT k.npi AS presc_id,", "SELECT k.npi AS presc_id, k.total_claim_count AS raw_trx_cnt,")


def prescriber_claim_means(kept_claims: DataFrame) -> DataFrame:
    """Per prescriber: known and missing counts, the mean used for filling and the fill value."""
    agg = kept_claims.groupBy(F.col("npi").alias("presc_id")).agg(
        F.count("total_claim_count").alias("known_rows"),
        F.count_if(F.col("total_claim_count").isNull()).alias("missing_rows"),
        F.avg("total_claim_count").alias("mean_trx"),
    )
    return agg.withColumn("fill_value", F.round("mean_trx", 0).cast("int"))


PRESCRIBER_CLAIM_MEANS_SQL = """
SELECT npi AS presc_id, count(total_claim_count) AS known_rows,
       count(*) FILTER (WHERE total_claim_count IS NULL) AS missing_rows,
       avg(total_claim_count) AS mean_trx, CAST(round(avg(total_claim_count)) AS INTEGER) AS fill_value
FROM prescriber_claims WHERE npi IS NOT NULL AND drug_name IS NOT NULL GROUP BY npi
"""


def _ranked_groups(clean: DataFrame, group: str, k: int, rank_col: str) -> DataFrame:
    agg = clean.groupBy(group, "drug_name").agg(
        F.sum("trx_cnt").alias("total_trx"),
        F.count_distinct("presc_id").alias("prescribers"),
    )
    return top_k_with_ties(agg, [group], "total_trx", k, rank_col=rank_col)


def top_drugs_by_state(clean: DataFrame, k: int = 5) -> DataFrame:
    """Per state, drugs with the k highest distinct total claims, ties kept."""
    return _ranked_groups(clean, "presc_state", k, "drug_rank")


def specialty_top_drugs(clean: DataFrame, k: int = 3) -> DataFrame:
    """Per specialty, drugs with the k highest distinct total claims, ties kept."""
    return _ranked_groups(clean, "presc_spclt", k, "drug_rank")


def _ranked_groups_sql(group: str, k: int) -> str:
    return with_clean(f"""
, agg AS (
  SELECT {group}, drug_name, CAST(sum(trx_cnt) AS BIGINT) AS total_trx, count(DISTINCT presc_id) AS prescribers
  FROM clean_facts GROUP BY {group}, drug_name
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY {group} ORDER BY total_trx DESC NULLS LAST) AS INTEGER) AS drug_rank
  FROM agg
)
SELECT * FROM ranked WHERE drug_rank <= {k}
""")


TOP_DRUGS_BY_STATE_SQL = _ranked_groups_sql("presc_state", 5)
SPECIALTY_TOP_DRUGS_SQL = _ranked_groups_sql("presc_spclt", 3)


def top_prescribers_by_total_claims(clean: DataFrame, k: int = 5) -> DataFrame:
    """Per state, prescribers with the k highest distinct summed claims (20-50 years), ties kept."""
    # The rows are first hash-aggregated with the name in the key; the least
    # name (a string minimum, which Spark sorts for) is then taken over that
    # small table only.
    per_name = experience_range(clean).groupBy("presc_state", "presc_id", "presc_fullname").agg(
        F.sum("trx_cnt").alias("total_trx"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    agg = per_name.groupBy("presc_state", "presc_id").agg(
        F.min("presc_fullname").alias("presc_fullname"),
        F.sum("total_trx").alias("total_trx"),
        F.sum("fact_rows").alias("fact_rows"),
    )
    return top_k_with_ties(agg, ["presc_state"], "total_trx", k, rank_col="trx_rank")


TOP_PRESCRIBERS_BY_TOTAL_CLAIMS_SQL = with_clean(f"""
, agg AS (
  SELECT presc_state, presc_id, min(presc_fullname) AS presc_fullname, CAST(sum(trx_cnt) AS BIGINT) AS total_trx,
         count(*) AS fact_rows
  FROM clean_facts WHERE years_of_exp BETWEEN {EXPERIENCE_LOW} AND {EXPERIENCE_HIGH}
  GROUP BY presc_state, presc_id
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY total_trx DESC NULLS LAST) AS INTEGER) AS trx_rank
  FROM agg
)
SELECT * FROM ranked WHERE trx_rank <= 5
""")


def dense_rank_claims_by_state(clean: DataFrame) -> DataFrame:
    """Every clean row in the experience range with its dense claim rank within its state."""
    rows = experience_range(clean).select("presc_id", "presc_state", "drug_name", "years_of_exp", "trx_cnt")
    return dense_rank_by_value(rows, ["presc_state"], "trx_cnt", "claim_rank")


DENSE_RANK_CLAIMS_BY_STATE_SQL = with_clean(f"""
SELECT presc_id, presc_state, drug_name, years_of_exp, trx_cnt,
       CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY trx_cnt DESC NULLS LAST) AS INTEGER) AS claim_rank
FROM clean_facts WHERE years_of_exp BETWEEN {EXPERIENCE_LOW} AND {EXPERIENCE_HIGH}
""")


def drug_claim_trend(clean_with_year: DataFrame, target_year: int = 2024) -> DataFrame:
    """Per drug, the least-squares line of yearly total claims over service years."""
    yearly = (
        clean_with_year.groupBy("drug_name", "service_year")
        .agg(F.sum("trx_cnt").alias("y"))
        .where(F.col("y").isNotNull())
    )
    x = F.col("service_year").cast("double")
    y = F.col("y").cast("double")
    fit = yearly.groupBy("drug_name").agg(
        F.count(F.lit(1)).cast("int").alias("year_points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    ).where(F.col("year_points") >= 2)
    return fit.withColumn("predicted_2024", F.col("intercept") + F.col("slope") * F.lit(float(target_year)))


DRUG_CLAIM_TREND_SQL = with_clean("""
, yearly AS (
  SELECT drug_name, service_year, sum(trx_cnt) AS y FROM clean_facts GROUP BY drug_name, service_year
  HAVING sum(trx_cnt) IS NOT NULL
), fit AS (
  SELECT drug_name, CAST(count(*) AS INTEGER) AS year_points,
         regr_slope(CAST(y AS DOUBLE), CAST(service_year AS DOUBLE)) AS slope,
         regr_intercept(CAST(y AS DOUBLE), CAST(service_year AS DOUBLE)) AS intercept
  FROM yearly GROUP BY drug_name HAVING count(*) >= 2
)
SELECT *, intercept + slope * 2024 AS predicted_2024 FROM fit
""").replace("SELECT k.npi AS presc_id,", "SELECT k.npi AS presc_id, k.service_year,")
