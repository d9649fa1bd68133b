"""The two delivered reports, composed from the cleaning and ranking operators.

* City report: for each city with at least one prescriber, its zip count,
  distinct prescribers and total (imputed) claims.
* Top-prescriber report: per state, the clean fact rows holding the five
  highest distinct claim counts among prescribers with 20 to 50 years of
  experience. Fact rows are ranked, not prescribers, so one prescriber can
  appear several times and ties can give a state more than five rows.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (DuckDB dialect); the test suite compares the DataFrame plans with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from claimlens.functions import token_count
from claimlens.operators.cleaning import (
    clean_cities,
    clean_prescribers,
    drop_missing,
    range_filter,
    round_half_away,
)
from claimlens.operators.ranking import top_k_with_ties

CITY_REPORT_COLUMNS = ["city", "state_name", "county_name", "population", "zip_counts", "trx_counts", "presc_counts"]
TOP_PRESCRIBER_COLUMNS = ["presc_id", "presc_fullname", "presc_state", "country_name", "years_of_exp",
                          "trx_cnt", "total_day_supply", "total_drug_cost"]

# Experience range of the top-prescriber report, both bounds inclusive, and its rank cut.
EXPERIENCE_LOW = 20
EXPERIENCE_HIGH = 50
TOP_K = 5


def city_facts_summary(clean_facts: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """Distinct prescribers, total claims and ``more`` named aggregates per (presc_state, presc_city) as written."""
    return clean_facts.groupBy("presc_state", "presc_city").agg(
        F.count_distinct("presc_id").alias("presc_counts"),
        F.sum("trx_cnt").alias("trx_counts"),
        *(value.alias(name) for name, value in (more or {}).items()),
    )


def city_report(clean_city_rows: DataFrame, clean_facts: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """Join the per-city fact summary to the clean dimension, exactly and case-sensitively.

    The facts are aggregated *before* the join, so the join sees one row per
    fact city; a repeated dimension key gives each of its rows the full totals
    and cities without a match are absent. ``more`` named aggregates of the
    facts follow the report's columns.
    """
    summary = city_facts_summary(clean_facts, more)
    dim = clean_city_rows.withColumn("zip_counts", token_count(F.col("zips")))
    joined = dim.join(
        summary,
        (dim["state_id"] == summary["presc_state"]) & (dim["city"] == summary["presc_city"]),
        "inner",
    )
    return joined.select(*CITY_REPORT_COLUMNS, *(more or {}))


def experience_range(clean_facts: DataFrame, low: int = EXPERIENCE_LOW, high: int = EXPERIENCE_HIGH) -> DataFrame:
    """Rows with ``low <= years_of_exp <= high``; NULL experience fails."""
    return range_filter(clean_facts, "years_of_exp", low, high)


def top_prescribers_by_state(clean_facts: DataFrame, low: int = EXPERIENCE_LOW, high: int = EXPERIENCE_HIGH,
                             k: int = TOP_K) -> DataFrame:
    """Fact rows with the ``k`` highest distinct claim counts per state, ties kept."""
    in_range = experience_range(clean_facts.select(*TOP_PRESCRIBER_COLUMNS), low, high)
    return top_k_with_ties(in_range, ["presc_state"], "trx_cnt", k)


def prescriber_city_partials(claims: DataFrame) -> DataFrame:
    """Per (prescriber, state, city) of the kept raw rows: sum and number of known counts, and missing counts.

    Everything the city report needs, in one partially aggregated pass.
    """
    kept = drop_missing(claims, ["npi", "drug_name"])
    return kept.groupBy(
        F.col("npi").alias("presc_id"),
        F.col("nppes_provider_state").alias("presc_state"),
        F.col("nppes_provider_city").alias("presc_city"),
    ).agg(
        F.sum("total_claim_count").cast("long").alias("known_sum"),
        F.count("total_claim_count").alias("known_rows"),
        F.count_if(F.col("total_claim_count").isNull()).alias("missing_rows"),
    )


def fill_value(over: WindowSpec | None = None):
    """The rounded mean of all known counts from summed partials, NULL when none is known: an aggregate, or a window value."""
    total, known = (F.sum(c) if over is None else F.sum(c).over(over) for c in ("known_sum", "known_rows"))
    return F.when(known > 0, round_half_away(total / known)).alias("fill")


def city_report_from_partials(clean_city_rows: DataFrame, partials: DataFrame) -> DataFrame:
    """The city report from per-(prescriber, state, city) partials.

    A prescriber's missing counts are filled with the rounded mean of all of
    its known counts, so a partial contributes known_sum + missing_rows * fill
    (NULL when the prescriber has no known count at all). The facts are read
    once and aggregated map-side; no fact row is joined to anything.
    """
    parts = partials.groupBy("presc_id", "presc_state", "presc_city").agg(
        F.sum("known_sum").alias("known_sum"),
        F.sum("known_rows").alias("known_rows"),
        F.sum("missing_rows").alias("missing_rows"),
    )
    # A prescriber has one row for each of its cities here, so the window stays small, and the facts are read once.
    filled = parts.withColumn("fill", fill_value(Window.partitionBy("presc_id"))).withColumn(
        "trx",
        F.when(F.col("known_rows") > 0,
               F.col("known_sum") + F.coalesce(F.col("fill"), F.lit(0)) * F.col("missing_rows"))
        .when(F.col("fill").isNotNull(), F.col("fill") * F.col("missing_rows")),
    )
    summary = filled.groupBy("presc_state", "presc_city").agg(
        F.count(F.lit(1)).alias("presc_counts"),
        F.sum("trx").cast("long").alias("trx_counts"),
    )
    dim = clean_city_rows.withColumn("zip_counts", token_count(F.col("zips")))
    joined = dim.join(
        summary, (dim["state_id"] == summary["presc_state"]) & (dim["city"] == summary["presc_city"]), "inner"
    )
    return joined.select(*CITY_REPORT_COLUMNS)


def city_report_from_raw(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """The city report straight from the raw inputs through prescriber partials."""
    return city_report_from_partials(clean_cities(cities), prescriber_city_partials(claims))


def top_prescribers_from_raw(claims: DataFrame) -> DataFrame:
    return top_prescribers_by_state(clean_prescribers(claims))


# --- SQL statements of the same results -------------------------------------

# Clean city rows. DuckDB upper-cases 'ß' to 'ẞ' where Unicode's full mapping
# (and Spark) gives 'SS', hence the replace.
CLEAN_CITIES_SQL = """
SELECT replace(upper(city), 'ẞ', 'SS') AS city,
       state_id,
       replace(upper(state_name), 'ẞ', 'SS') AS state_name,
       replace(upper(county_name), 'ẞ', 'SS') AS county_name,
       CAST(population AS INTEGER) AS population,
       zips
FROM cities
"""

# Clean fact rows: drop, rename, parse experience, join names, impute.
CLEAN_PRESCRIBERS_SQL = """
WITH kept AS (
  SELECT * FROM prescriber_claims WHERE npi IS NOT NULL AND drug_name IS NOT NULL
), means AS (
  SELECT npi, avg(total_claim_count) AS mean_trx FROM kept GROUP BY npi
)
SELECT k.npi AS presc_id,
       k.nppes_provider_city AS presc_city,
       k.nppes_provider_state AS presc_state,
       k.specialty_description AS presc_spclt,
       TRY_CAST(regexp_extract(k.years_of_exp, '[0-9]+', 0) AS INTEGER) AS years_of_exp,
       k.drug_name,
       CAST(coalesce(CAST(k.total_claim_count AS DOUBLE), round(m.mean_trx)) AS INTEGER) AS trx_cnt,
       k.total_day_supply,
       k.total_drug_cost,
       'USA' AS country_name,
       concat_ws(' ', k.nppes_provider_first_name, k.nppes_provider_last_org_name) AS presc_fullname
FROM kept k JOIN means m ON k.npi = m.npi
"""


def with_clean(body: str, cities: bool = False, facts: bool = True) -> str:
    """Prefix ``body`` with CTEs ``clean_cities`` and/or ``clean_facts``."""
    ctes = []
    if cities:
        ctes.append(f"clean_cities AS ({CLEAN_CITIES_SQL})")
    if facts:
        ctes.append(f"clean_facts AS ({CLEAN_PRESCRIBERS_SQL})")
    return "WITH " + ",\n".join(ctes) + "\n" + body


# zip_counts: spaces plus one, computed by length so '' gives 1 and NULL stays NULL.
ZIP_COUNT_SQL = "CAST(length(zips) - length(replace(zips, ' ', '')) + 1 AS INTEGER)"

CITY_REPORT_SQL = with_clean(f"""
, summary AS (
  SELECT presc_state, presc_city, count(DISTINCT presc_id) AS presc_counts, sum(trx_cnt) AS trx_counts
  FROM clean_facts GROUP BY presc_state, presc_city
)
SELECT c.city, c.state_name, c.county_name, c.population,
       {ZIP_COUNT_SQL.replace('zips', 'c.zips')} AS zip_counts,
       CAST(s.trx_counts AS BIGINT) AS trx_counts,
       CAST(s.presc_counts AS BIGINT) AS presc_counts
FROM clean_cities c JOIN summary s ON c.state_id = s.presc_state AND c.city = s.presc_city
""", cities=True)

TOP_PRESCRIBERS_SQL = with_clean(f"""
, ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY presc_state ORDER BY trx_cnt DESC NULLS LAST) AS rk
  FROM clean_facts WHERE years_of_exp BETWEEN {EXPERIENCE_LOW} AND {EXPERIENCE_HIGH}
)
SELECT presc_id, presc_fullname, presc_state, country_name, years_of_exp, trx_cnt, total_day_supply, total_drug_cost
FROM ranked WHERE rk <= {TOP_K}
""")


# --- changes between two versions of the city report ---------------------------

# How far back from the newest arrival the earlier report version is cut.
CHANGE_WINDOW_DAYS = 30


def report_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rows that differ between two versions of a report, as a multiset difference.

    ``change`` is 'removed' for rows of ``previous`` not matched in ``current``
    and 'added' for the reverse; a changed row appears once each way. Both
    sides are compared whole (``exceptAll``), so repeated rows count.
    """
    removed = previous.exceptAll(current).withColumn("change", F.lit("removed"))
    added = current.exceptAll(previous).withColumn("change", F.lit("added"))
    out = removed.unionByName(added)
    return out.select("change", *[c for c in out.columns if c != "change"])


def city_report_changes(cities: DataFrame, claims: DataFrame, cutoff) -> DataFrame:
    """How rows received after ``cutoff`` changed the city report.

    The earlier version is the report over rows received at or before
    ``cutoff`` (the imputation too sees only those rows); the current one
    uses every row. Rows arriving late change totals and prescriber counts
    of cities already published.
    """
    earlier = claims.where(F.col("received_at") <= F.lit(cutoff))
    return report_changes(city_report_from_raw(cities, earlier), city_report_from_raw(cities, claims))


def _before_cutoff_sql(sql: str) -> str:
    cut = f"(SELECT max(received_at) - INTERVAL {CHANGE_WINDOW_DAYS} DAY FROM prescriber_claims)"
    return sql.replace(
        "SELECT * FROM prescriber_claims WHERE npi IS NOT NULL",
        f"SELECT * FROM prescriber_claims WHERE received_at <= {cut} AND npi IS NOT NULL",
    )


CITY_REPORT_CHANGES_SQL = f"""
WITH earlier AS ({_before_cutoff_sql(CITY_REPORT_SQL)}),
current AS ({CITY_REPORT_SQL})
SELECT 'removed' AS change, * FROM (SELECT * FROM earlier EXCEPT ALL SELECT * FROM current)
UNION ALL
SELECT 'added' AS change, * FROM (SELECT * FROM current EXCEPT ALL SELECT * FROM earlier)
"""
