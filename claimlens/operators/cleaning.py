"""Cleaning operators for the city dimension and the claims fact.

The prescriber cleaning keeps the original job's semantics exactly:

* rows lacking ``npi`` or ``drug_name`` are dropped first (empty strings stay);
* a missing claim count is filled with the rounded mean of the same
  prescriber's known counts over *all* kept rows (every city, state, year and
  drug); if the prescriber has no known count the value stays NULL;
* experience is the first run of ASCII digits of the free text.

Scale note: the original computes the mean with an unordered window
partitioned by prescriber, which sorts every row of a prescriber in one task.
One mail-order organisation holds about a tenth of all rows, so that task
would carry a tenth of the table. Here the mean is a ``groupBy`` with
map-side partial aggregation (the hot key collapses to one partial row per map
task) and only the rows whose count is missing are joined to it; rows with a
known count never leave their scan partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import first_digits_int, full_name
from claimlens.session import checkpoint_dir

# Country stamped on every clean fact row.
COUNTRY = "USA"

CLEAN_PRESCRIBER_COLUMNS = [
    "presc_id", "presc_city", "presc_state", "presc_spclt", "years_of_exp", "drug_name",
    "trx_cnt", "total_day_supply", "total_drug_cost", "country_name", "presc_fullname",
]


def clean_cities(cities: DataFrame) -> DataFrame:
    """Keep six dimension columns; upper-case city, state name and county name.

    ``upper`` applies the Unicode default full case mapping ('ß' -> 'SS').
    Nothing is trimmed, and state codes keep their case.
    """
    return cities.select(
        F.upper("city").alias("city"),
        F.col("state_id"),
        F.upper("state_name").alias("state_name"),
        F.upper("county_name").alias("county_name"),
        F.col("population"),
        F.col("zips"),
    )


def drop_missing(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows where any ``required`` column is NULL or, in float columns, NaN (empty strings stay).

    Written as ``isNotNull`` conjuncts rather than ``dropna`` so the predicate
    is pushed into the Parquet scan.
    """
    cond: Column | None = None
    for name in required:
        c = F.col(name).isNotNull()
        if df.schema[name].dataType.typeName() in ("float", "double"):
            c = c & ~F.isnan(name)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def range_filter(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= column <= high``; both bounds inclusive and NULL fails.

    A plain ``between`` predicate, so Catalyst can push it towards the scan
    where the column comes straight from the input.
    """
    return df.where(F.col(column).between(low, high))


def rename_claims(claims: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One projection of the raw claims into the clean layout, before imputation.

    Also derives ``years_of_exp`` (first ASCII digit run), ``country_name`` and
    ``presc_fullname``. ``extra`` raw columns are carried along unchanged.
    """
    cols = [
        F.col("npi").alias("presc_id"),
        F.col("nppes_provider_city").alias("presc_city"),
        F.col("nppes_provider_state").alias("presc_state"),
        F.col("specialty_description").alias("presc_spclt"),
        first_digits_int(F.col("years_of_exp")).alias("years_of_exp"),
        F.col("drug_name"),
        F.col("total_claim_count").alias("trx_cnt"),
        F.col("total_day_supply"),
        F.col("total_drug_cost"),
        F.lit(COUNTRY).alias("country_name"),
        full_name(F.col("nppes_provider_first_name"), F.col("nppes_provider_last_org_name")).alias("presc_fullname"),
    ]
    for name in extra or []:
        cols.append(F.col(name))
    return claims.select(*cols)


def round_half_away(value: Column) -> Column:
    """Round to a whole number with halves away from zero (96.5 -> 97), as an int."""
    return F.round(value, 0).cast("int")


def impute_group_mean(df: DataFrame, value: str, keys: list[str], stats_source: DataFrame | None = None) -> DataFrame:
    """Fill NULL ``value`` with the rounded mean of its group's known values.

    The group mean is computed over every row of ``stats_source`` (default
    ``df`` itself; a sample passes its full population here). Rows with a known
    value pass through untouched; only the rows with a NULL value are joined
    to the per-group means, so the join shuffles the minority of rows and the
    hot group's known rows are never shuffled. The means are worked out first and
    checkpointed: adaptive execution can broadcast them when they are small, and it can
    split a hot group's partition, which it does not do while the join's
    other side is an aggregation. Column order and types are preserved.
    """
    out_cols = df.columns
    value_type = dict(df.dtypes)[value]
    source = df if stats_source is None else stats_source
    checkpoint_dir(df.sparkSession)
    missing_keys = source.groupBy(*keys).agg(F.avg(value).alias("__mean"), F.count_if(F.col(value).isNull()).alias("__n"))
    means = missing_keys.where("__n > 0" if stats_source is None else "true").drop("__n").checkpoint(eager=True)
    known = df.where(F.col(value).isNotNull())
    missing = (
        df.where(F.col(value).isNull())
        .join(means, on=keys, how="left")
        .withColumn(value, round_half_away(F.col("__mean")).cast(value_type))
        .select(*out_cols)
    )
    return known.unionByName(missing)


def clean_prescribers(claims: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Clean the claims fact into the report layout.

    Order matters: drop rows lacking id or drug, then impute; the experience
    filter of the top-prescriber report comes later and does not affect the
    means. ``extra`` raw columns (for example ``service_year``) are appended.
    """
    kept = drop_missing(claims, ["npi", "drug_name"])
    renamed = rename_claims(kept, extra)
    return impute_group_mean(renamed, "trx_cnt", ["presc_id"])


def clean_prescribers_with_raw_count(claims: DataFrame) -> DataFrame:
    """Clean rows with the raw claim count kept as ``raw_trx_cnt``, for audits."""
    kept = drop_missing(claims, ["npi", "drug_name"]).withColumn("raw_trx_cnt", F.col("total_claim_count"))
    renamed = rename_claims(kept, ["raw_trx_cnt"])
    return impute_group_mean(renamed, "trx_cnt", ["presc_id"])


def clean_rows_without_imputation(claims: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The clean rows with the raw claim count, for jobs that never read ``trx_cnt``.

    Same rows and other columns as :func:`clean_prescribers`, without the
    mean join, so jobs about cost, names or experience skip that work.
    """
    return rename_claims(drop_missing(claims, ["npi", "drug_name"]), extra)
