"""Stored monthly summaries against the claims themselves."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.plans import monthly
from tests.conftest import data_dir


def _claims(spark):
    """Rows with their month, as plain tuples for the brute-force versions."""
    table = spark.read.parquet(data_dir("odd") + "/prescriber_claims.parquet")
    return table, table.withColumn("month", F.date_format("received_at", "yyyy-MM")).collect()


def _months_before(month: str, n: int) -> str:
    at = int(month[:4]) * 12 + int(month[5:]) - 1 - n
    return f"{at // 12:04d}-{at % 12 + 1:02d}"


def test_trailing_year_of_prescribers(spark, scratch):
    table, rows = _claims(spark)
    monthly.load_prescriber_months(table, scratch)
    # The same months again, and one of them alone: each stays once.
    monthly.load_prescriber_months(table, scratch)
    monthly.load_prescriber_months(table.where(F.date_format("received_at", "yyyy-MM") == "2021-05"), scratch)
    by_place = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.npi is not None and r.drug_name is not None:
            by_place[r.nppes_provider_state, r.nppes_provider_city][r.month].append(r.npi)
    expected = {}
    for place, months in by_place.items():
        for month in months:
            span = [i for m, ids in months.items() if _months_before(month, 11) <= m <= month for i in ids]
            expected[(*place, month)] = (len(span), len(set(span)))
    found = {tuple(r)[:3]: (r.fact_rows, r.est_prescribers) for r in monthly.active_prescribers(spark, scratch).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == expected[k][0] for k in expected)
    errors = [abs(found[k][1] - expected[k][1]) / expected[k][1] for k in expected]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_many_prescribers_of_one_city(spark, scratch):
    day = dt.datetime(2021, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    claims = spark.range(60_000).select(
        F.col("id").alias("npi"), F.lit("X").alias("drug_name"), F.lit("S").alias("nppes_provider_state"), F.lit("C").alias("nppes_provider_city"),
        F.lit("").alias("specialty_description"), F.lit("").alias("years_of_exp"), F.lit(1).alias("total_claim_count"), F.lit(1).alias("total_day_supply"),
        F.lit(1.0).alias("total_drug_cost"), F.lit("").alias("nppes_provider_first_name"), F.lit("").alias("nppes_provider_last_org_name"),
        (F.lit(day) + F.make_dt_interval((F.col("id") % 3 * 30).cast("int"))).alias("received_at"),
    )
    monthly.load_prescriber_months(claims, scratch)
    last = monthly.active_prescribers(spark, scratch).orderBy(F.desc("month")).first()
    assert last.fact_rows == 60_000 and abs(last.est_prescribers - 60_000) < 3_000


def _check_quantile(value, values, p):
    if not values:
        assert value is None
        return
    n = len(values)
    low, high = max(0, math.floor((p - 0.01) * n)), min(n - 1, math.ceil((p + 0.01) * n))
    assert values[low] <= value <= values[high] and value in values


def test_value_drift(spark, scratch):
    table, rows = _claims(spark)
    monthly.load_value_months(table, scratch)
    monthly.load_value_months(table, scratch)
    found = monthly.value_drift(spark, scratch).collect()
    months = sorted({r.month for r in rows})
    assert len(found) == 5 * len(months) == len({(r.month, r.column_name) for r in found})
    good = lambda v: v is not None and not (isinstance(v, float) and math.isnan(v))
    for r in found:
        own = [x[r.column_name] for x in rows if x.month == r.month]
        now = sorted(v for v in own if good(v))
        before = sorted(x[r.column_name] for x in rows if x.month < r.month and good(x[r.column_name]))
        assert (r.n, r.missing, r.prior_n) == (len(now), len(own) - len(now), len(before))
        for value, values, p in ((r.median, now, 0.5), (r.p95, now, 0.95), (r.prior_median, before, 0.5), (r.prior_p95, before, 0.95)):
            _check_quantile(value, values, p)


def test_registered_summaries(spark):
    assert jobs.active_prescribers_trailing_year(spark, data_dir("sf0.001")).count() > 0
    assert jobs.delivery_value_drift(spark, data_dir("sf0.001")).count() % 5 == 0
