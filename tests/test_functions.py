"""Column functions on odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimlens.functions import first_digits_int, full_name, normalize_key, token_count, utc_date


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_first_digits_int(spark):
    texts = ["= 45.0", "30-35 yrs", "-7", "  12.0  ", "n/a", "", None, "１２ yrs", "１２ 34", "99999999999",
             "over 12 years", "007", "2147483647", "2147483648"]
    got = _values(spark, [(t,) for t in texts], "t string", first_digits_int(F.col("t")))
    assert got == [45, 30, 7, 12, None, None, None, None, 34, None, 12, 7, 2147483647, None]


def test_first_digits_int_without_ansi(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = _values(spark, [("n/a",), ("99999999999",), ("= 3.0",)], "t string", first_digits_int(F.col("t")))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert got == [None, None, 3]


def test_token_count(spark):
    zips = ["97001 97002", "", "1  2", "98010 ", None, "00601 00601", " "]
    got = _values(spark, [(z,) for z in zips], "z string", token_count(F.col("z")))
    assert got == [2, 1, 3, 2, None, 2, 2]


def test_full_name(spark):
    # Invented name parts, including empty and NULL parts.
    rows = [("ANN", "ASH"), (None, "BAY"), ("CAL", None), (None, None), ("", "DAY"), (" EVE", "FOX ")]
    got = _values(spark, rows, "f string, l string", full_name(F.col("f"), F.col("l")))
    assert got == ["ANN ASH", "BAY", "CAL", "", " DAY", " EVE FOX "]


def test_normalize_key(spark):
    got = _values(spark, [(" oh ",), ("Straße",), (None,), ("\\tX",)], "t string", normalize_key(F.col("t")))
    assert got == ["OH", "STRASSE", None, "\\tX".upper()]


def test_utc_date_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    moments = [dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 2, 0, 30,
                                                                                        tzinfo=dt.timezone.utc)]
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = _values(spark, [(m,) for m in moments], "ts timestamp", utc_date(F.col("ts")))
            assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
