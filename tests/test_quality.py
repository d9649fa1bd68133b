"""Column profile, preview and row counts against brute force over the stored files."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimlens import jobs, schemas
from claimlens.plans import quality
from tests.conftest import data_dir

SIMPLE = {"int64": "bigint", "int32": "int", "double": "double", "string": "string", "large_string": "string"}


def _missing(values, floating):
    return sum(1 for v in values if v is None or (floating and isinstance(v, float) and math.isnan(v)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_of_raw_tables(spark, scale):
    folder = data_dir(scale)
    got = {(r.dataset, r.column_name): r for r in jobs.column_profile(spark, folder).collect()}
    for table in ("cities", "prescriber_claims"):
        t = pq.read_table(os.path.join(folder, f"{table}.parquet"))
        for field in t.schema:
            row = got[(table, field.name)]
            values = t.column(field.name).to_pylist()
            floating = str(field.type) == "double"
            assert row.row_count == t.num_rows
            assert row.missing_count == _missing(values, floating), (table, field.name)
            if str(field.type) in SIMPLE:
                assert row.data_type == SIMPLE[str(field.type)]
            else:
                assert row.data_type == "timestamp"
    clean = [r for (d, _), r in got.items() if d == "clean_prescribers"]
    assert {r.column_name for r in clean} == {
        "presc_id", "presc_city", "presc_state", "presc_spclt", "years_of_exp", "drug_name", "trx_cnt",
        "total_day_supply", "total_drug_cost", "country_name", "presc_fullname"}
    assert all(r.missing_count <= r.row_count for r in got.values())
    assert got[("clean_prescribers", "presc_id")].missing_count == 0


def test_preview_rows_come_from_the_table(spark):
    folder = data_dir("odd")
    preview = jobs.preview_raw_claims(spark, folder)
    assert preview.count() == 10
    assert preview.exceptAll(jobs._raw_claims(spark, folder)).count() == 0


def test_raw_row_counts(spark):
    folder = data_dir("sf0.01")
    got = {r.table_name: r.row_count for r in jobs.raw_row_counts(spark, folder).collect()}
    for table, n in got.items():
        assert n == pq.ParquetFile(os.path.join(folder, f"{table}.parquet")).metadata.num_rows


def test_redelivery_keeps_first_arrival_and_least_file_on_ties(spark):
    import datetime as dt

    from claimlens import schemas
    from claimlens.plans import quality

    def row(source, ts, drug="D", cost=1.0):
        # Invented claim row; only the arrival columns and a few values vary.
        return (1, "L", "F", "C", "OH", "S", "S", drug, "G", None, 11, 1.0, 30, cost, "= 30.0", 2023, source,
                dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc))

    rows = [
        row("b.csv", "2024-01-02 00:00:00"), row("a.csv", "2024-01-03 00:00:00"),
        row("c.csv", "2024-01-02 00:00:00"),
        row("z.csv", "2024-01-05 00:00:00", drug="E"), row("y.csv", "2024-01-05 00:00:00", drug="E"),
        row("x.csv", "2024-01-01 00:00:00", drug="F", cost=float("nan")),
        row("w.csv", "2024-01-04 00:00:00", drug="F", cost=float("nan")),
    ]
    out = {r.drug_name: (r.first_source_file, r.first_received_at.day, r.copies)
           for r in quality.dedup_redelivered_claims(spark.createDataFrame(rows, schemas.CLAIMS)).collect()}
    assert out == {"D": ("b.csv", 2, 3), "E": ("y.csv", 5, 2), "F": ("x.csv", 1, 2)}


def test_redelivery_shuffles_the_claims_once(spark):
    """Also with missing arrivals: rows without a file are left out, rows without a time only count as copies."""
    import datetime as dt

    day = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [
        ("A", "a.csv", None), ("A", "b.csv", day), ("A", None, day), ("B", "a.csv", None), ("C", None, day),
        (None, "c.csv", day), (None, "b.csv", day), ("D", "", day), ("D", "a.csv", day),
    ]
    raw = spark.createDataFrame([{"drug_name": d, "source_file": f, "received_at": t} for d, f, t in rows], schemas.CLAIMS)
    found = quality.dedup_redelivered_claims(raw)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r.drug_name, r.first_source_file, r.copies) for r in found.collect()} == {("A", "b.csv", 2), (None, "b.csv", 2), ("D", "", 2)}


def test_rows_without_copies_are_not_grouped_by_all_columns(spark):
    """Unique rows are left out by their hash before the grouping; NULL, NaN and signed zeros still count as equal."""
    rows = [(1, None, float("nan")), (1, None, float("nan")), (2, "A", 0.0), (2, "A", -0.0), (3, "B", 1.0), (3, None, 1.0)]
    made_up = spark.createDataFrame(rows, "npi long, drug_name string, total_drug_cost double")
    raw = made_up.select(*(F.col(f.name) if f.name in made_up.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CLAIMS.fields))
    found = quality.duplicate_claim_rows(raw)
    assert sorted((r.npi, r.copies) for r in found.collect()) == [(1, 2), (2, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
