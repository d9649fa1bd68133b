"""The city report's history, and what the claims say over time.

``city_report_history`` gives the report as it stood at many delivery dates from one scan of the claims.
Each prescriber's sums are followed from one delivery to the next, and only their changes are added up
per city, so the work grows with the arrivals and not with the number of deliveries times the claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import normalize_key, token_count
from claimlens.operators.cleaning import clean_cities, clean_prescribers, clean_rows_without_imputation, drop_missing
from claimlens.operators.nearest import nearest_points
from claimlens.plans.reports import (
    CITY_REPORT_COLUMNS,
    CITY_REPORT_SQL,
    CLEAN_CITIES_SQL,
    CLEAN_PRESCRIBERS_SQL,
    fill_value,
)
from claimlens.plans.summaries import NOT_NAN_COST_SQL
from claimlens.session import checkpoint_dir
from claimlens.sinks.outputs import DATE_COLUMN


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def month_end(timestamp: str = "received_at") -> Column:
    """The last day of the timestamp's calendar month (UTC) as 'YYYY-MM-DD'."""
    return F.last_day(utc_day(timestamp)).cast("string")


def first_delivery(dates: list[str], timestamp: str = "received_at") -> Column:
    """The first of ``dates`` whose day had not ended when the row arrived; NULL after the last one."""
    day = utc_day(timestamp).cast("string")
    return F.array_min(F.filter(F.array(*map(F.lit, dates)), lambda d: d >= day))


def city_report_history(cities: DataFrame, claims: DataFrame, seen_by: Column, dates: list[str] | None = None) -> DataFrame:
    """The city report at each delivery date, with ``delivery_date``.

    ``seen_by`` gives the first delivery that includes a claim row. ``dates`` lists the deliveries; by default there is one for
    each value of ``seen_by``. Means, filled counts and totals are as known at each date.
    """
    spark = claims.sparkSession
    checkpoint_dir(spark)
    dated = claims.withColumn(DATE_COLUMN, seen_by).where(F.col(DATE_COLUMN).isNotNull())
    if dates is None:
        deliveries = dated.select(DATE_COLUMN).distinct()
    else:
        deliveries = spark.createDataFrame([(d,) for d in dates], f"{DATE_COLUMN} string")
    place = ["presc_id", "presc_state", "presc_city"]
    sums = ["known_sum", "known_rows", "missing_rows"]
    parts = drop_missing(dated, ["npi", "drug_name"]).groupBy(
        F.col("npi").alias("presc_id"), F.col("nppes_provider_state").alias("presc_state"),
        F.col("nppes_provider_city").alias("presc_city"), DATE_COLUMN,
    ).agg(
        F.coalesce(F.sum("total_claim_count"), F.lit(0)).cast("long").alias("known_sum"),
        F.count("total_claim_count").alias("known_rows"),
        F.count_if(F.col("total_claim_count").isNull()).alias("missing_rows"),
    ).checkpoint(eager=True)
    # A new count changes the prescriber's mean and so the filled counts in all of its cities: each city seen
    # so far needs a row at each date on which the prescriber had arrivals.
    arrivals = parts.select("presc_id", DATE_COLUMN).distinct()
    first_seen = parts.groupBy(*place).agg(F.min(DATE_COLUMN).alias("first_seen"))
    empty = first_seen.join(arrivals, "presc_id").where(F.col(DATE_COLUMN) >= F.col("first_seen")).select(
        *place, DATE_COLUMN, *(F.lit(0).cast("long").alias(c) for c in sums)
    )
    steps = parts.union(empty.select(*parts.columns)).groupBy(*place, DATE_COLUMN).agg(*(F.sum(c).alias(c) for c in sums))
    so_far = Window.partitionBy(*place).orderBy(DATE_COLUMN)
    state = steps.select(*place, DATE_COLUMN, *(F.sum(c).over(so_far).alias(c) for c in sums))
    state = state.withColumn("fill", fill_value(Window.partitionBy("presc_id", DATE_COLUMN)))
    trx = F.when(
        (F.col("known_rows") > 0) | F.col("fill").isNotNull(),
        F.col("known_sum") + F.coalesce("fill", F.lit(0)) * F.col("missing_rows"),
    )
    state = state.withColumn("trx", trx)
    before = F.lag("trx").over(so_far)
    changes = state.select(
        "presc_state", "presc_city", DATE_COLUMN,
        (F.coalesce("trx", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("trx"),
        (F.col("trx").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("counted"),
        F.lag(F.lit(1)).over(so_far).isNull().cast("int").alias("prescribers"),
    ).groupBy("presc_state", "presc_city", DATE_COLUMN).agg(*(F.sum(c).alias(c) for c in ("trx", "counted", "prescribers")))
    # One row for each city and change, which holds until the city's next change.
    by_city = Window.partitionBy("presc_state", "presc_city").orderBy(DATE_COLUMN)
    held = changes.select(
        "presc_state", "presc_city", F.col(DATE_COLUMN).alias("since"), F.lead(DATE_COLUMN).over(by_city).alias("until"),
        F.when(F.sum("counted").over(by_city) > 0, F.sum("trx").over(by_city)).cast("long").alias("trx_counts"),
        F.sum("prescribers").over(by_city).cast("long").alias("presc_counts"),
    )
    all_dates = deliveries.agg(F.sort_array(F.collect_set(DATE_COLUMN)).alias("dates")).first().dates
    current = F.filter(
        F.array(*map(F.lit, all_dates)) if all_dates else F.array().cast("array<string>"),
        lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))),
    )
    summary = held.withColumn(DATE_COLUMN, F.explode(current))
    dim = clean_cities(cities).withColumn("zip_counts", token_count(F.col("zips")))
    return dim.join(summary, (dim["state_id"] == summary["presc_state"]) & (dim["city"] == summary["presc_city"])).select(
        *CITY_REPORT_COLUMNS, DATE_COLUMN
    )


def version_difference(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between two versions of a report: the row, ``change`` and ``copies``."""
    rows = later.withColumn("__n", F.lit(1)).unionByName(earlier.withColumn("__n", F.lit(-1)))
    counted = rows.groupBy(*earlier.columns).agg(F.sum("__n").alias("__n")).where("__n <> 0")
    return counted.select(
        *earlier.columns, F.when(F.col("__n") > 0, "added").otherwise("removed").alias("change"), F.abs("__n").alias("copies")
    )


def report_reconciliation(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """Per source file: rows delivered, dropped, without a city and in the city report, and the claims published."""
    lacking = F.col("npi").isNull() | F.col("drug_name").isNull()
    raw = claims.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(lacking).alias("dropped_rows"))
    facts = clean_prescribers(claims, extra=["source_file"]).groupBy("source_file", "presc_state", "presc_city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("trx_cnt").alias("trx")
    )
    keys = clean_cities(cities).groupBy("state_id", "city").agg(F.count(F.lit(1)).alias("copies"))
    found = facts.join(keys, (F.col("presc_state") == F.col("state_id")) & (F.col("presc_city") == F.col("city")), "left")
    matched = F.col("copies").isNotNull()
    clean = found.groupBy("source_file").agg(
        F.sum(F.when(matched, 0).otherwise(F.col("n"))).alias("unmatched_rows"),
        F.sum(F.when(matched, F.col("n")).otherwise(0)).alias("matched_rows"),
        F.sum(F.when(matched, F.col("trx"))).alias("matched_trx"),
        F.sum(F.col("trx") * F.col("copies")).alias("published_trx"),
    )
    counts = ["raw_rows", "dropped_rows", "unmatched_rows", "matched_rows"]
    return raw.unionByName(clean, allowMissingColumns=True).groupBy("source_file").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), *(F.sum(c).alias(c) for c in ("matched_trx", "published_trx"))
    )


REPORT_RECONCILIATION_SQL = f"""
WITH facts AS ({CLEAN_PRESCRIBERS_SQL.replace("SELECT k.npi", "SELECT k.source_file, k.npi")}),
dim AS (SELECT state_id, city, count(*) AS copies FROM ({CLEAN_CITIES_SQL}) GROUP BY ALL),
clean AS (
  SELECT source_file, count(*) FILTER (WHERE copies IS NULL) AS unmatched_rows, count(copies) AS matched_rows,
         sum(trx_cnt) FILTER (WHERE copies IS NOT NULL) AS matched_trx, sum(trx_cnt * copies) AS published_trx
  FROM facts LEFT JOIN dim ON state_id = presc_state AND city = presc_city GROUP BY source_file
)
SELECT r.source_file, r.raw_rows, r.dropped_rows, coalesce(unmatched_rows, 0), coalesce(matched_rows, 0),
       CAST(matched_trx AS BIGINT), CAST(published_trx AS BIGINT)
FROM (
  SELECT source_file, count(*) AS raw_rows, count(*) FILTER (WHERE npi IS NULL OR drug_name IS NULL) AS dropped_rows
  FROM prescriber_claims GROUP BY source_file
) r LEFT JOIN clean USING (source_file)
"""


def drug_cost_drivers(claims: DataFrame) -> DataFrame:
    """Per drug and year: cost now and a year before, and what this year's days would have cost at last year's price."""
    checkpoint_dir(claims.sparkSession)
    rows = clean_rows_without_imputation(claims, extra=["service_year"]).where(
        "total_day_supply > 0 and total_drug_cost is not null and not isnan(total_drug_cost)"
    )
    yearly = rows.groupBy("drug_name", "service_year").agg(
        F.sum("total_drug_cost").alias("cost"), F.sum("total_day_supply").alias("days")
    ).checkpoint(eager=True)
    next_year = F.col("service_year") + 1
    years = yearly.select("service_year").distinct()
    compared = years.join(years.select(next_year.alias("service_year")), "service_year")
    now = yearly.select("drug_name", "service_year", "cost", "days")
    then = yearly.select("drug_name", next_year.alias("service_year"), F.col("cost").alias("cost_then"), F.col("days").alias("days_then"))
    pairs = now.join(then, ["drug_name", "service_year"], "full").join(F.broadcast(compared), "service_year", "left_semi")
    return pairs.select(
        "drug_name", "service_year", F.coalesce("cost_then", F.lit(0.0)).alias("prev_cost"), F.coalesce("cost", F.lit(0.0)).alias("total_cost"),
        (F.col("days") * (F.col("cost_then") / F.col("days_then"))).alias("cost_at_prev_price"),
    )


DRUG_COST_DRIVERS_SQL = f"""
WITH rows AS (
  SELECT * FROM prescriber_claims WHERE npi IS NOT NULL AND drug_name IS NOT NULL
    AND total_day_supply > 0 AND {NOT_NAN_COST_SQL}
), grid AS (
  SELECT drug_name, y FROM (SELECT DISTINCT drug_name FROM rows),
    (SELECT DISTINCT service_year AS y FROM rows WHERE service_year - 1 IN (SELECT service_year FROM rows))
), summed AS (
  SELECT g.drug_name, g.y, sum(total_drug_cost) FILTER (WHERE service_year = y - 1) AS c0, sum(total_drug_cost) FILTER (WHERE service_year = y) AS c1,
         sum(total_day_supply) FILTER (WHERE service_year = y - 1) AS d0, sum(total_day_supply) FILTER (WHERE service_year = y) AS d1
  FROM grid g JOIN rows r ON r.drug_name = g.drug_name AND r.service_year IN (y, y - 1) GROUP BY ALL
)
SELECT drug_name, y, coalesce(c0, 0), coalesce(c1, 0), d1 * (c0 / d0) FROM summed
"""


def prescriber_directory(claims: DataFrame) -> DataFrame:
    """One current record for each prescriber: each value from the latest row that has it, and of equally late ones the least.

    Rows that differ only in time are collapsed first, so a prescriber with very many claims costs the
    second step no more than its few different names and places.
    """
    values = ["presc_fullname", "presc_state", "presc_city", "presc_spclt", "years_of_exp"]
    rows = clean_rows_without_imputation(claims, extra=["received_at"]).groupBy("presc_id", *values).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )

    def latest(present: Column, *columns: str) -> Column:
        return F.min(F.when(present, F.struct((-F.unix_micros("last")).alias("age"), *columns)))

    found = rows.groupBy("presc_id").agg(
        latest(F.trim("presc_fullname") != "", "presc_fullname").alias("name"),
        latest(F.col("presc_state").isNotNull() & F.col("presc_city").isNotNull(), "presc_state", "presc_city").alias("place"),
        latest(F.col("presc_spclt").isNotNull(), "presc_spclt").alias("specialty"),
        latest(F.col("years_of_exp").isNotNull(), "years_of_exp").alias("experience"),
        F.min("first").alias("first_received_at"), F.max("last").alias("last_received_at"),
    )
    return found.select(
        "presc_id", "name.presc_fullname", "place.presc_state", "place.presc_city", "specialty.presc_spclt",
        "experience.years_of_exp", "first_received_at", "last_received_at",
    )


PRESCRIBER_DIRECTORY_SQL = f"""
WITH facts AS ({CLEAN_PRESCRIBERS_SQL.replace("SELECT k.npi", "SELECT k.received_at AS t, k.npi")})
SELECT presc_id,
       first(presc_fullname ORDER BY t DESC, presc_fullname) FILTER (WHERE trim(presc_fullname) <> ''),
       first(presc_state ORDER BY t DESC, presc_state, presc_city) FILTER (WHERE presc_state IS NOT NULL AND presc_city IS NOT NULL),
       first(presc_city ORDER BY t DESC, presc_state, presc_city) FILTER (WHERE presc_state IS NOT NULL AND presc_city IS NOT NULL),
       first(presc_spclt ORDER BY t DESC, presc_spclt) FILTER (WHERE presc_spclt IS NOT NULL),
       first(years_of_exp ORDER BY t DESC, years_of_exp) FILTER (WHERE years_of_exp IS NOT NULL),
       min(t), max(t)
FROM facts GROUP BY presc_id
"""


def nearest_prescriber_city(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """For each city without a prescriber the nearest city that has one; keys match trimmed and in upper case."""
    keys = ["state", "name"]
    served_keys = clean_rows_without_imputation(claims).select(
        normalize_key(F.col("presc_state")).alias("state"), normalize_key(F.col("presc_city")).alias("name")
    ).distinct()
    dim = cities.select(
        F.col("city_id").alias("id"), "population", "lat", "lng",
        normalize_key(F.col("state_id")).alias("state"), normalize_key(F.col("city")).alias("name"),
    )
    checkpoint_dir(cities.sparkSession)
    dim = dim.join(served_keys.withColumn("served", F.lit(True)), keys, "left").checkpoint(eager=True)
    unserved = dim.where("served is null")
    found = nearest_points(unserved, dim.where("served"))
    return unserved.join(found, "id", "left").select(
        F.col("id").alias("city_id"), "population", F.col("nearest_id").alias("nearest_city_id"), "distance_km"
    )


def _as_known_sql(dates: str) -> str:
    """The city report at each date of the query ``dates`` (column ``d``, text), computed anew from the claims seen by then."""
    facts = CLEAN_PRESCRIBERS_SQL.replace(
        "SELECT * FROM prescriber_claims WHERE",
        "SELECT c.*, d FROM prescriber_claims c JOIN dates ON CAST(c.received_at AT TIME ZONE 'UTC' AS DATE) <= CAST(d AS DATE) WHERE",
    ).replace("SELECT npi, avg", "SELECT npi, d, avg").replace("GROUP BY npi", "GROUP BY npi, d").replace(
        "SELECT k.npi", "SELECT k.d, k.npi").replace("ON k.npi = m.npi", "ON k.npi = m.npi AND k.d = m.d")
    report = CITY_REPORT_SQL.replace(CLEAN_PRESCRIBERS_SQL, facts).replace(
        "SELECT presc_state, presc_city, count", "SELECT d, presc_state, presc_city, count"
    ).replace("GROUP BY presc_state, presc_city", "GROUP BY d, presc_state, presc_city").replace(
        "AS presc_counts\nFROM clean_cities", "AS presc_counts, s.d AS delivery_date\nFROM clean_cities")
    return f"WITH dates AS ({dates}) SELECT * FROM ({report})"


CITY_REPORT_BACKFILL_SQL = _as_known_sql(
    "SELECT DISTINCT CAST(last_day(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS VARCHAR) AS d FROM prescriber_claims"
)
