"""Stored monthly summaries that answer questions about any span of months without the claims.

A load writes one partition for each calendar month (UTC) of the claims it gets, and replaces the months that
are there already, so repeating a load changes nothing. The summaries are sketches: they have a
bounded size and can be merged, so the distinct prescribers of a year or the median of all earlier months come from
the table alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions import is_missing
from claimlens.operators.cleaning import clean_rows_without_imputation
from claimlens.plans.history import utc_day

# Sketch sizes: a relative standard error of 1.04 / 2^(14/2) (0.8%) for distinct counts, and a rank error well below 1%.
DISTINCT_LOG_SIZE = 14
QUANTILE_SIZE = 2000
PLACE = ["presc_state", "presc_city"]
MEASURES = ["bene_count", "total_claim_count", "total_30_day_fill_count", "total_day_supply", "total_drug_cost"]


def month_of(timestamp: str = "received_at") -> Column:
    """The timestamp's calendar month (UTC) as 'YYYY-MM'."""
    return F.date_format(utc_day(timestamp), "yyyy-MM")


def _store(summaries: DataFrame, path: str) -> None:
    summaries.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def load_prescriber_months(claims: DataFrame, path: str) -> None:
    """Store each month's clean rows and a sketch of its prescribers per state and city.

    ``claims`` must hold all rows of every month it touches.
    """
    clean = clean_rows_without_imputation(claims, ["received_at"]).withColumn("month", month_of())
    _store(
        clean.groupBy(*PLACE, "month").agg(F.count("*").alias("fact_rows"), F.hll_sketch_agg("presc_id", F.lit(DISTINCT_LOG_SIZE)).alias("prescribers")),
        path,
    )


def active_prescribers(spark: SparkSession, path: str, months: int = 12) -> DataFrame:
    """Per state, city and month with rows: the clean rows and estimated distinct prescribers of the ``months`` ending with it."""
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    span = Window.partitionBy(*PLACE).orderBy("number").rangeBetween(1 - months, 0)
    stored = _stored(spark, path, "presc_state string, presc_city string, fact_rows bigint, prescribers binary, month string")
    return stored.withColumn("number", number).select(
        *PLACE, "month", F.sum("fact_rows").over(span).alias("fact_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("prescribers").over(span)).alias("est_prescribers"),
    )


def load_value_months(claims: DataFrame, path: str, measures: list[str] = MEASURES) -> None:
    """Store, per month and measure, the numbers of present and missing values and a sketch of their distribution.

    ``claims`` must hold all rows of every month it touches. NaN counts as missing.
    """
    def value(name: str) -> Column:
        return F.when(~is_missing(F.col(name), claims.schema[name].dataType), F.col(name).cast("double"))

    wide = claims.select(month_of().alias("month"), *(value(m).alias(m) for m in measures)).groupBy("month").agg(
        F.count("*").alias("rows"),
        *(F.struct(F.count(m).alias("n"), F.kll_sketch_agg_double(m, F.lit(QUANTILE_SIZE)).alias("sketch")).alias(m) for m in measures),
    )
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("column_name"), f"{m}.n", f"{m}.sketch") for m in measures)))
    long = wide.select("month", "rows", each.alias("m")).select("month", "m.column_name", "m.n", (F.col("rows") - F.col("m.n")).alias("missing"), "m.sketch")
    _store(long, path)


def value_drift(spark: SparkSession, path: str) -> DataFrame:
    """Each month's median and 95th percentile per measure, beside those of all earlier months together."""
    stored = _stored(spark, path, "column_name string, n bigint, missing bigint, sketch binary, month string")
    before = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    usable = F.when(F.col("n") > 0, F.col("sketch"))
    both = stored.select(
        "*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("prior_n"), F.kll_merge_agg_double(usable).over(before).alias("prior"),
    )

    def quantile(sketch: str, n: str, p: float) -> Column:
        return F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(p)))

    return both.select(
        "month", "column_name", "n", "missing", quantile("sketch", "n", 0.5).alias("median"), quantile("sketch", "n", 0.95).alias("p95"),
        "prior_n", quantile("prior", "prior_n", 0.5).alias("prior_median"), quantile("prior", "prior_n", 0.95).alias("prior_p95"),
    )
