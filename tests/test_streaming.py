"""Streams over several arriving files: final results equal the batch jobs, across restarts and replays."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from claimlens import jobs, schemas
from claimlens.streaming import claims as streams
from tests.conftest import assert_same_rows, data_dir


def _land(src_table: str, dest: str, parts: int, order_by: str) -> list[str]:
    """Split a table into ``parts`` files in arrival order; return the file paths (not yet in ``dest``)."""
    table = pq.read_table(src_table).sort_by(order_by)
    size = (table.num_rows + parts - 1) // parts
    os.makedirs(dest, exist_ok=True)
    staged = []
    for i in range(parts):
        path = os.path.join(dest, f".staged-{i:03d}")
        pq.write_table(table.slice(i * size, size), path)
        staged.append(path)
    return staged


def _release(staged: list[str], dest: str, name: str, upto: int) -> None:
    for i, path in enumerate(staged[:upto]):
        target = os.path.join(dest, f"{name}-{i:03d}.parquet")
        if not os.path.exists(target):
            os.rename(path, target)


@pytest.fixture()
def claims_landing(scratch):
    folder = data_dir("odd")
    dest = os.path.join(scratch, "landing")
    staged = _land(os.path.join(folder, "prescriber_claims.parquet"), dest, 4, "received_at")
    return folder, dest, staged


def _source(dest: str) -> streams.StreamSource:
    return streams.StreamSource(dest, schemas.CLAIMS, pattern="prescriber_claims*.parquet", max_files_per_trigger=1)


def _run_in_two_parts(start, spark, dest, staged, out, ckpt):
    _release(staged, dest, "prescriber_claims", 2)
    streams.run_to_end(start(spark, _source(dest), out, ckpt))
    _release(staged, dest, "prescriber_claims", 4)
    streams.run_to_end(start(spark, _source(dest), out, ckpt))


def test_city_and_top_reports_survive_restart_and_replay(spark, scratch, claims_landing):
    folder, dest, staged = claims_landing
    out, ckpt = os.path.join(scratch, "city"), os.path.join(scratch, "city-ckpt")
    _run_in_two_parts(streams.start_city_report, spark, dest, staged, out, ckpt)
    # Force a replay of the last batch: drop its commit record and restart.
    last = max(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    streams.run_to_end(streams.start_city_report(spark, _source(dest), out, ckpt))
    expected = jobs.city_report(spark, folder).collect()
    assert_same_rows(streams.current_city_report(spark, out, jobs.clean_cities(spark, folder)).collect(), expected)

    out2, ckpt2 = os.path.join(scratch, "top"), os.path.join(scratch, "top-ckpt")
    _run_in_two_parts(streams.start_top_prescribers, spark, dest, staged, out2, ckpt2)
    assert_same_rows(streams.current_top_prescribers(spark, out2).collect(),
                     jobs.top_prescribers_by_state(spark, folder).collect())


def test_dedup_and_aggregates_equal_batch(spark, scratch, claims_landing):
    folder, dest, staged = claims_landing
    raw = jobs._raw_claims(spark, folder)

    out, ckpt = os.path.join(scratch, "dedup"), os.path.join(scratch, "dedup-ckpt")
    _run_in_two_parts(streams.start_dedup_claims, spark, dest, staged, out, ckpt)
    assert_same_rows(spark.read.parquet(out).collect(), raw.distinct().collect())

    out, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "daily-ckpt")
    _run_in_two_parts(streams.start_daily_state_claims, spark, dest, staged, out, ckpt)
    from pyspark.sql import functions as F
    from claimlens.functions import utc_date
    expected = raw.groupBy("nppes_provider_state", utc_date(F.col("received_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_claim_count").alias("day_claims"))
    assert_same_rows(streams.current_daily_state_claims(spark, out).collect(), expected.collect())

    out, ckpt = os.path.join(scratch, "files"), os.path.join(scratch, "files-ckpt")
    _run_in_two_parts(streams.start_file_row_counts, spark, dest, staged, out, ckpt)
    expected = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_claim_count").alias("total_claims"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    assert_same_rows(streams.current_file_row_counts(spark, out).collect(), expected.collect())

    out, ckpt = os.path.join(scratch, "late"), os.path.join(scratch, "late-ckpt")
    _run_in_two_parts(streams.start_late_arrival_audit, spark, dest, staged, out, ckpt)
    audit = streams.current_late_arrivals(spark, out).collect()
    assert sum(r.fact_rows for r in audit) == raw.count()
    assert all(0 <= r.late_rows <= r.fact_rows for r in audit)

    out, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "hourly-ckpt")
    _run_in_two_parts(streams.start_hourly_arrivals, spark, dest, staged, out, ckpt)
    hourly = spark.read.parquet(out)
    assert hourly.groupBy("nppes_provider_state", "hour_start").count().where("count > 1").count() == 0
    assert hourly.agg(F.sum("arrivals")).first()[0] <= raw.count()


def test_csv_landing_exactly_once_across_restarts(spark, scratch):
    folder = data_dir("sf0.01")
    dest = os.path.join(scratch, "csv")
    table = pq.read_table(os.path.join(folder, "claim_csv_lines.parquet"))
    os.makedirs(dest)
    names = sorted(set(table.column("file_name").to_pylist()))
    source = streams.StreamSource(dest, schemas.CLAIM_CSV_LINES, pattern="claim_csv_lines*.parquet",
                                  max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "csv-out"), os.path.join(scratch, "csv-ckpt")
    for i, name in enumerate(names):
        part = table.filter(pc.equal(table.column("file_name"), name))
        pq.write_table(part, os.path.join(dest, f"claim_csv_lines-{i:03d}.parquet"))
        if i % 2 == 1 or i == len(names) - 1:
            streams.run_to_end(streams.start_csv_landing(spark, source, out, ckpt))
    assert_same_rows(streams.current_csv_rows(spark, out).collect(), jobs.csv_claims_ingest(spark, folder).collect())
    assert_same_rows(streams.current_csv_quarantine(spark, out).collect(),
                     jobs.csv_claims_quarantine(spark, folder).collect())


def _claim_rows(spark, rows):
    """Invented claim rows: (state, source_file, received_at) with other columns defaulted."""
    import datetime as dt

    full = []
    for state, source, ts in rows:
        full.append((1, "L", "F", "C", state, "S", "S", "D", "G", None, 11, 1.0, 30, 1.0, "= 30.0", 2023, source,
                     dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(full, schemas.CLAIMS)


def test_watermark_drops_and_audits_late_rows(spark, scratch):
    dest = os.path.join(scratch, "late-landing")
    batches = [
        [("OH", "f1", "2024-01-01 10:10:00"), ("OH", "f1", "2024-01-01 10:50:00")],
        [("OH", "f2", "2024-01-01 13:30:00"), ("OH", "f2", "2024-01-01 12:40:00")],
        # The watermark is now 13:30 - 2h = 11:30: 11:20 and 10:20 are behind it, 12:05 is not.
        [("OH", "f3", "2024-01-01 11:20:00"), ("OH", "f3", "2024-01-01 10:20:00"),
         ("OH", "f3", "2024-01-01 12:05:00"), ("TX", "f3", "2024-01-01 16:00:00")],
    ]
    audit_out, audit_ckpt = os.path.join(scratch, "audit"), os.path.join(scratch, "audit-ckpt")
    hourly_out, hourly_ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "hourly-ckpt")
    source = _source(dest)
    for i, rows in enumerate(batches):
        _claim_rows(spark, rows).coalesce(1).write.parquet(os.path.join(scratch, f"stage{i}"))
        part = [f for f in os.listdir(os.path.join(scratch, f"stage{i}")) if f.endswith(".parquet")][0]
        os.makedirs(dest, exist_ok=True)
        os.rename(os.path.join(scratch, f"stage{i}", part), os.path.join(dest, f"prescriber_claims-{i:03d}.parquet"))
        streams.run_to_end(streams.start_late_arrival_audit(spark, source, audit_out, audit_ckpt))
        streams.run_to_end(streams.start_hourly_arrivals(spark, source, hourly_out, hourly_ckpt))
    audit = {r.source_file: (r.fact_rows, r.late_rows)
             for r in streams.current_late_arrivals(spark, audit_out).collect()}
    assert audit == {"f1": (2, 0), "f2": (2, 0), "f3": (4, 2)}
    hourly = {(r.nppes_provider_state, r.hour_start.hour): r.arrivals for r in spark.read.parquet(hourly_out).collect()}
    # An hour is emitted once, after the watermark (finally 16:00 - 2h = 14:00) passes its end. A late row
    # still counts while its hour is open (11:20) and is dropped once its hour has closed (10:20).
    assert hourly == {("OH", 10): 2, ("OH", 11): 1, ("OH", 12): 2, ("OH", 13): 1}


def test_state_partitions_leave_the_session_setting_unchanged(spark, scratch, claims_landing):
    folder, dest, staged = claims_landing
    _release(staged, dest, "prescriber_claims", 4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "daily-ckpt")
    query = streams.start_daily_state_claims(spark, _source(dest), out, ckpt, partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    streams.run_to_end(query)
    assert streams.current_daily_state_claims(spark, out).count() > 0


def test_bounded_dedup_drops_repeats_within_the_delay(spark, scratch, claims_landing):
    folder, dest, staged = claims_landing
    _release(staged, dest, "prescriber_claims", 4)
    out, ckpt = os.path.join(scratch, "dedup-bounded"), os.path.join(scratch, "dedup-bounded-ckpt")
    streams.run_to_end(streams.start_dedup_claims(spark, _source(dest), out, ckpt, max_delay="3650 days"))
    raw = jobs._raw_claims(spark, folder)
    # With a delay longer than the data's span nothing is late, so the result is exact.
    assert_same_rows(spark.read.parquet(out).collect(), raw.distinct().collect())
