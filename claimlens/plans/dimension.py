"""City-dimension checks and the join diagnostics of the city report.

The dimension is small (thousands of rows) while the facts are large, so each
diagnostic first reduces the facts to their distinct (state, city) keys with a
partial aggregation and only then joins; adaptive execution broadcasts
whichever side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import normalize_key, token_count
from claimlens.plans.reports import CITY_REPORT_COLUMNS, ZIP_COUNT_SQL, with_clean
from claimlens.plans.summaries import city_claim_summary


def zip_token_count(cities: DataFrame) -> DataFrame:
    """Per city row: its packed zip string and the number of space-separated tokens."""
    return cities.select("city_id", "zips", token_count(F.col("zips")).alias("zip_counts"))


ZIP_TOKEN_COUNT_SQL = f"SELECT city_id, zips, {ZIP_COUNT_SQL} AS zip_counts FROM cities"


def zip_codes_exploded(cities: DataFrame) -> DataFrame:
    """One row per (city_id, zip) listed in the packed strings, empty tokens dropped.

    ``city_id`` is unique, so de-duplicating each row's own token list
    (``array_distinct``) gives distinct pairs without a shuffle.
    """
    tokens = F.array_distinct(F.filter(F.split(F.col("zips"), " ", -1), lambda t: t != F.lit("")))
    return cities.where(F.col("zips").isNotNull()).select("city_id", F.explode(tokens).alias("zip"))


ZIP_CODES_EXPLODED_SQL = """
SELECT DISTINCT city_id, zip FROM (
  SELECT city_id, unnest(string_split(zips, ' ')) AS zip FROM cities WHERE zips IS NOT NULL
) WHERE zip <> ''
"""


def repeated_city_keys(clean_city_rows: DataFrame) -> DataFrame:
    """(state_id, city) keys on two or more clean city rows, with their distinct counties."""
    keyed = clean_city_rows.where(F.col("state_id").isNotNull() & F.col("city").isNotNull())
    return (
        keyed.groupBy("state_id", "city")
        .agg(F.count(F.lit(1)).alias("city_rows"), F.count_distinct("county_name").alias("counties"))
        .where(F.col("city_rows") >= 2)
    )


REPEATED_CITY_KEYS_SQL = with_clean("""
SELECT state_id, city, count(*) AS city_rows, count(DISTINCT county_name) AS counties
FROM clean_cities WHERE state_id IS NOT NULL AND city IS NOT NULL
GROUP BY state_id, city HAVING count(*) >= 2
""", cities=True, facts=False)


def _normalized_dimension_keys(clean_city_rows: DataFrame) -> DataFrame:
    return (
        clean_city_rows.select(
            normalize_key(F.col("state_id")).alias("__n_state"), normalize_key(F.col("city")).alias("__n_city")
        )
        .where(F.col("__n_state").isNotNull() & F.col("__n_city").isNotNull())
        .distinct()
    )


def unmatched_fact_cities(clean_city_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """Fact (state, city) pairs the exact join drops, and whether a normalised match exists."""
    summary = city_claim_summary(clean)
    dim_keys = clean_city_rows.select(F.col("state_id").alias("__d_state"), F.col("city").alias("__d_city"))
    unmatched = summary.join(
        dim_keys,
        (summary["presc_state"] == dim_keys["__d_state"]) & (summary["presc_city"] == dim_keys["__d_city"]),
        "left_anti",
    )
    norm = _normalized_dimension_keys(clean_city_rows).withColumn("__hit", F.lit(True))
    flagged = unmatched.join(
        norm,
        (normalize_key(unmatched["presc_state"]) == norm["__n_state"])
        & (normalize_key(unmatched["presc_city"]) == norm["__n_city"]),
        "left",
    )
    return flagged.select(
        "presc_state", "presc_city", "fact_rows", "presc_counts", "trx_counts",
        F.coalesce(F.col("__hit"), F.lit(False)).alias("normalized_match"),
    )


def _norm_sql(expr: str) -> str:
    return f"replace(upper(trim({expr})), 'ẞ', 'SS')"


UNMATCHED_FACT_CITIES_SQL = with_clean(f"""
, summary AS (
  SELECT presc_state, presc_city, count(*) AS fact_rows, count(DISTINCT presc_id) AS presc_counts,
         CAST(sum(trx_cnt) AS BIGINT) AS trx_counts
  FROM clean_facts GROUP BY presc_state, presc_city
), unmatched AS (
  SELECT * FROM summary s WHERE NOT EXISTS (
    SELECT 1 FROM clean_cities c WHERE c.state_id = s.presc_state AND c.city = s.presc_city)
)
SELECT u.presc_state, u.presc_city, u.fact_rows, u.presc_counts, u.trx_counts,
       EXISTS (SELECT 1 FROM clean_cities c
               WHERE {_norm_sql('c.state_id')} = {_norm_sql('u.presc_state')}
                 AND {_norm_sql('c.city')} = {_norm_sql('u.presc_city')}) AS normalized_match
FROM unmatched u
""", cities=True)


def cities_without_prescribers(clean_city_rows_with_id: DataFrame, clean: DataFrame) -> DataFrame:
    """City rows (by city_id) whose clean key matches no clean fact key exactly.

    Rows with a NULL state or city never match, so they always qualify.
    """
    fact_keys = clean.select(F.col("presc_state").alias("__f_state"), F.col("presc_city").alias("__f_city")).distinct()
    dim = clean_city_rows_with_id
    missing = dim.join(
        fact_keys,
        (dim["state_id"] == fact_keys["__f_state"]) & (dim["city"] == fact_keys["__f_city"]),
        "left_anti",
    )
    return missing.select("city_id", "city", "state_id")


CITIES_WITHOUT_PRESCRIBERS_SQL = with_clean("""
SELECT c.city_id, replace(upper(c.city), 'ẞ', 'SS') AS city, c.state_id FROM cities c
WHERE NOT EXISTS (SELECT 1 FROM clean_facts f
                  WHERE f.presc_state = c.state_id AND f.presc_city = replace(upper(c.city), 'ẞ', 'SS'))
""")


def city_report_normalized_keys(clean_city_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """The city report with both join keys trimmed and upper-cased before grouping and joining."""
    summary = clean.groupBy(
        normalize_key(F.col("presc_state")).alias("__n_state"), normalize_key(F.col("presc_city")).alias("__n_city")
    ).agg(F.count_distinct("presc_id").alias("presc_counts"), F.sum("trx_cnt").alias("trx_counts"))
    dim = clean_city_rows.select(
        normalize_key(F.col("city")).alias("city"),
        normalize_key(F.col("state_id")).alias("__d_state"),
        "state_name", "county_name", "population",
        token_count(F.col("zips")).alias("zip_counts"),
    )
    joined = dim.join(
        summary, (dim["__d_state"] == summary["__n_state"]) & (dim["city"] == summary["__n_city"]), "inner"
    )
    return joined.select(*CITY_REPORT_COLUMNS)


CITY_REPORT_NORMALIZED_KEYS_SQL = with_clean(f"""
, summary AS (
  SELECT {_norm_sql('presc_state')} AS n_state, {_norm_sql('presc_city')} AS n_city,
         count(DISTINCT presc_id) AS presc_counts, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts
  FROM clean_facts GROUP BY ALL
)
SELECT {_norm_sql('c.city')} AS city, c.state_name, c.county_name, c.population,
       {ZIP_COUNT_SQL.replace('zips', 'c.zips')} AS zip_counts, s.trx_counts, s.presc_counts
FROM clean_cities c JOIN summary s ON {_norm_sql('c.state_id')} = s.n_state AND {_norm_sql('c.city')} = s.n_city
""", cities=True)
