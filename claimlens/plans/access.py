"""Who prescribes where: counties short of prescribers, and prescribers who come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import normalize_key
from claimlens.plans.dimension import _norm_sql
from claimlens.plans.reports import with_clean


def county_access(cities: DataFrame, clean: DataFrame) -> DataFrame:
    """Each county's residents, distinct prescribers and residents per prescriber, also for counties without any.

    Clean rows match a county's cities by normalised state and city. The facts are reduced to one row for
    each prescriber and place before the join.
    """
    place = lambda state, city: (normalize_key(F.col(state)).alias("state"), normalize_key(F.col(city)).alias("place"))
    counties = cities.where(F.col("county_fips").isNotNull())
    residents = counties.groupBy("county_fips").agg(F.sum("population").alias("population"))
    towns = counties.select("county_fips", *place("state_id", "city")).distinct()
    active = clean.select("presc_id", *place("presc_state", "presc_city")).distinct()
    counts = towns.join(active, ["state", "place"]).groupBy("county_fips").agg(F.count_distinct("presc_id").alias("presc_counts"))
    return residents.join(counts, "county_fips", "left").select(
        "county_fips", "population", F.coalesce("presc_counts", F.lit(0)).alias("presc_counts"),
        (F.col("population") / F.col("presc_counts")).alias("residents_per_prescriber"),
    )


COUNTY_ACCESS_SQL = with_clean(f"""
, towns AS (
  SELECT DISTINCT county_fips, {_norm_sql("state_id")} AS state, {_norm_sql("city")} AS place FROM cities WHERE county_fips IS NOT NULL
), active AS (
  SELECT DISTINCT presc_id, {_norm_sql("presc_state")} AS state, {_norm_sql("presc_city")} AS place FROM clean_facts
), counts AS (
  SELECT county_fips, count(DISTINCT presc_id) AS n FROM towns JOIN active USING (state, place) GROUP BY county_fips
)
SELECT county_fips, CAST(sum(population) AS BIGINT) AS population, coalesce(any_value(n), 0) AS presc_counts,
       CAST(sum(population) AS DOUBLE) / any_value(n) AS residents_per_prescriber
FROM cities LEFT JOIN counts USING (county_fips) WHERE county_fips IS NOT NULL GROUP BY county_fips
""")


def prescriber_turnover(clean: DataFrame) -> DataFrame:
    """Per state and service year: prescribers, and how many of them were kept, returned or joined, and how many were lost.

    Each prescriber's active years in a state are followed in order, so every state and year comes from one pass over them.
    """
    active = clean.select("presc_state", "presc_id", "service_year").distinct()
    years = active.select("service_year").distinct()
    one = Window.partitionBy("presc_state", "presc_id").orderBy("service_year")
    last, following = (f("service_year").over(one) for f in (F.lag, F.lead))
    year = F.col("service_year")
    seen = active.select("presc_state", "service_year", last.alias("last"), following.alias("following"))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("int")
    here = seen.select(
        "presc_state", "service_year", F.lit(1).alias("prescribers"), flag(F.col("last") == year - 1).alias("kept"),
        flag(F.col("last") < year - 1).alias("returned"), F.col("last").isNull().cast("int").alias("joined"), F.lit(0).alias("lost"),
    )
    none = F.lit(0)
    gone = seen.where(F.col("following").isNull() | (F.col("following") > year + 1)).select(
        "presc_state", (year + 1).alias("service_year"), none, none, none, none, F.lit(1)
    ).join(years, "service_year", "left_semi").select("presc_state", "service_year", *[none] * 4, F.lit(1))
    return here.union(gone).groupBy("presc_state", "service_year").agg(
        *(F.sum(c).alias(c) for c in ("prescribers", "kept", "returned", "joined", "lost"))
    )


PRESCRIBER_TURNOVER_SQL = """
WITH active AS (
  SELECT DISTINCT nppes_provider_state AS presc_state, npi, service_year FROM prescriber_claims WHERE npi IS NOT NULL AND drug_name IS NOT NULL
), spans AS (
  SELECT presc_state, npi, y.service_year, bool_or(a.service_year = y.service_year) AS here,
         bool_or(a.service_year = y.service_year - 1) AS before, bool_or(a.service_year < y.service_year - 1) AS earlier
  FROM active a, (SELECT DISTINCT service_year FROM active) y GROUP BY ALL
)
SELECT presc_state, service_year, count(*) FILTER (WHERE here) AS prescribers, count(*) FILTER (WHERE here AND before) AS kept,
       count(*) FILTER (WHERE here AND NOT before AND earlier) AS returned,
       count(*) FILTER (WHERE here AND NOT before AND NOT earlier) AS joined, count(*) FILTER (WHERE before AND NOT here) AS lost
FROM spans WHERE here OR before GROUP BY presc_state, service_year
"""
