"""Delivery runs: validate, clean once, build the reports, write every sink, then publish snapshots.

A run takes one run timestamp ``T``; its delivery date is ``T``'s date and its
snapshot folders are named by ``T``, so every output of a run agrees even if
the run crosses midnight.

Execution plan of a run:

1. The raw inputs' row counts are computed in one job and logged with their
   schemas.
2. The clean facts are computed once and written as a Parquet table under
   the shared ``spark.checkpoint.dir``; both reports read that table, so the
   raw input is cleaned once and a lost executor never re-runs the cleaning.
   (Caching them instead is available.)
3. Each report is checkpointed to the same shared folder. The reports are
   small, and checkpointing cuts their lineage so every sink writes identical
   rows.
4. Files, catalog table and database table are written; only when all of
   them succeeded are the snapshots published. Any failure propagates, so a
   failed run publishes no snapshot.

Reruns with the same ``T`` replace the file outputs, the date's catalog
partition and the snapshot; the database append has no key, so it keeps
rows of earlier attempts.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.cleaning import clean_cities, clean_prescribers
from claimlens.plans import quality
from claimlens.plans.reports import TOP_PRESCRIBER_COLUMNS, city_report, report_changes, top_prescribers_by_state
from claimlens.session import checkpoint_dir, join_path, work_dir
from claimlens.sinks import outputs

log = logging.getLogger(__name__)

CITY_REPORT = "city_report"
TOP_PRESCRIBERS = "top_prescribers"
SINKS = ("file", "catalog", "database", "snapshot")


@dataclass(frozen=True)
class ExportSpec:
    """How a report is exported to files: format, file count cap and codec."""

    fmt: str
    files: int
    compression: str


# The delivered file layouts: the city report as one bzip2 JSON-lines file,
# the top-prescriber report as at most two snappy ORC files.
EXPORTS = {
    CITY_REPORT: ExportSpec("json", 1, "bzip2"),
    TOP_PRESCRIBERS: ExportSpec("orc", 2, "snappy"),
}


@dataclass(frozen=True)
class DeliveryTargets:
    """Where a run writes. Paths may be any Hadoop file-system URI."""

    output_dir: str
    snapshot_dir: str
    database: str
    jdbc_url: str
    database_location: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)

    def file_path(self, report: str) -> str:
        return join_path(self.output_dir, report)

    def snapshot_base(self, report: str) -> str:
        return join_path(self.snapshot_dir, report)

    def table(self, report: str) -> str:
        return f"{self.database}.{report}"


def log_raw_inputs(named: dict[str, DataFrame]) -> dict[str, int]:
    """Log each raw input's row count (one job for all) and schema; return the counts."""
    counts = {r.table_name: r.row_count for r in quality.row_counts(named).collect()}
    for name, df in named.items():
        log.info("raw input %s: %d rows; schema %s", name, counts[name], df.schema.simpleString())
    return counts


def build_reports(spark: SparkSession, claims: DataFrame, cities: DataFrame | None,
                  which: tuple[str, ...] = (CITY_REPORT, TOP_PRESCRIBERS),
                  materialize: str = "table") -> dict[str, DataFrame]:
    """Compute the requested reports from one cleaning of the facts; each returned report is checkpointed.

    ``materialize`` decides how the clean facts are shared by the reports:
    ``"table"`` (default) writes them once as a Parquet table in a new folder
    under the shared checkpoint folder and reads that table back, which cuts
    the lineage, so a lost executor never re-runs the cleaning; ``"cache"``
    persists them in executor memory and disk instead.
    """
    checkpoint_dir(spark)
    # Only the columns the two reports read are kept.
    needed = sorted(set(TOP_PRESCRIBER_COLUMNS) | {"presc_city"})
    clean = clean_prescribers(claims).select(*needed)
    cached = None
    if materialize == "table":
        folder = work_dir(spark, "clean-facts")
        clean.write.parquet(folder)
        clean = spark.read.parquet(folder)
    elif materialize == "cache":
        clean = cached = clean.persist(StorageLevel.MEMORY_AND_DISK)
    else:
        raise ValueError(f"unknown materialization {materialize!r}")
    try:
        out: dict[str, DataFrame] = {}
        if CITY_REPORT in which:
            if cities is None:
                raise ValueError("the city report needs the city dimension")
            out[CITY_REPORT] = city_report(clean_cities(cities), clean).checkpoint(eager=True)
        if TOP_PRESCRIBERS in which:
            out[TOP_PRESCRIBERS] = top_prescribers_by_state(clean).checkpoint(eager=True)
        return out
    finally:
        if cached is not None:
            cached.unpersist()


def deliver_report(spark: SparkSession, name: str, report: DataFrame, targets: DeliveryTargets,
                   run_ts: dt.datetime, replace: bool, sinks: tuple[str, ...] = ("file", "catalog", "database"),
                   ) -> list[tuple[str, str, int]]:
    """Write one report to the non-snapshot sinks; returns (report, sink, rows_written) entries."""
    spec = EXPORTS[name]
    date = outputs.delivery_date(run_ts)
    done: list[tuple[str, str, int]] = []
    if "file" in sinks:
        rows = outputs.export_files(report, targets.file_path(name), spec.fmt, spec.files, spec.compression,
                                    replace=replace)
        done.append((name, "file", rows))
    if "catalog" in sinks:
        outputs.ensure_database(spark, targets.database, targets.database_location)
        rows = outputs.write_dated_table(spark, report, targets.table(name), date, replace=replace)
        done.append((name, "catalog", rows))
    if "database" in sinks:
        rows = outputs.append_jdbc(report, targets.jdbc_url, name, targets.jdbc_properties)
        done.append((name, "database", rows))
    return done


def publish(name: str, report: DataFrame, targets: DeliveryTargets, run_ts: dt.datetime) -> tuple[str, str, int]:
    spec = EXPORTS[name]
    _, rows = outputs.publish_snapshot(report, targets.snapshot_base(name), run_ts, spec.fmt, spec.files,
                                       spec.compression)
    return (name, "snapshot", rows)


def run_reports(spark: SparkSession, cities: DataFrame, claims: DataFrame, targets: DeliveryTargets,
                run_ts: dt.datetime, replace: bool = True,
                reports: tuple[str, ...] = (CITY_REPORT, TOP_PRESCRIBERS),
                sinks: tuple[str, ...] = SINKS) -> DataFrame:
    """The nightly run; returns a manifest (report, sink, rows_written, delivery_date).

    Snapshots are published only after every other requested write of every
    report succeeded, and if one of them fails, none stays. ``sinks`` can restrict the run to some sinks (for
    example to redo one delivery).
    """
    raw = {"prescriber_claims": claims}
    if CITY_REPORT in reports:
        raw = {"cities": cities, **raw}
    log_raw_inputs(raw)
    built = build_reports(spark, claims, cities, reports)
    manifest: list[tuple[str, str, int]] = []
    for name in reports:
        manifest += deliver_report(spark, name, built[name], targets, run_ts, replace,
                                   tuple(s for s in sinks if s != "snapshot"))
    if "snapshot" in sinks:
        published: list[str] = []
        try:
            for name in reports:
                published.append(outputs.snapshot_path(targets.snapshot_base(name), run_ts))
                manifest.append(publish(name, built[name], targets, run_ts))
        except Exception:
            # Readers take a run's snapshots together, so this run's own ones go if any fails.
            outputs.withdraw(spark, published)
            raise
    return manifest_frame(spark, manifest, outputs.delivery_date(run_ts))


def manifest_frame(spark: SparkSession, entries: list[tuple[str, str, int]], date: str) -> DataFrame:
    schema = "report string, sink string, rows_written bigint, delivery_date string"
    return spark.createDataFrame([(r, s, int(n), date) for r, s, n in entries], schema)


def catalog_partition(spark: SparkSession, targets: DeliveryTargets, report: str, date: str) -> DataFrame:
    """The rows of one delivery date in a report's catalog table."""
    return spark.table(targets.table(report)).where(F.col(outputs.DATE_COLUMN) == F.lit(date))


def catalog_changes(spark: SparkSession, targets: DeliveryTargets, report: str, earlier: str,
                    later: str) -> DataFrame:
    """Rows of a report's catalog table that differ between two delivery dates.

    Reads only the two date partitions (partition pruning) and compares them
    as multisets; ``change`` is 'removed' or 'added'.
    """
    def version(date: str) -> DataFrame:
        return catalog_partition(spark, targets, report, date).drop(outputs.DATE_COLUMN)

    return report_changes(version(earlier), version(later))


def city_report_delivery(spark: SparkSession, cities: DataFrame, claims: DataFrame, targets: DeliveryTargets,
                         run_ts: dt.datetime, replace: bool = False) -> DataFrame:
    """The whole city-report job; returns this run's catalog copy (report rows with delivery_date)."""
    run_reports(spark, cities, claims, targets, run_ts, replace=replace, reports=(CITY_REPORT,))
    return catalog_partition(spark, targets, CITY_REPORT, outputs.delivery_date(run_ts))


def top_prescriber_delivery(spark: SparkSession, claims: DataFrame, targets: DeliveryTargets,
                            run_ts: dt.datetime, replace: bool = False) -> DataFrame:
    """The whole top-prescriber job; returns this run's catalog copy."""
    run_reports(spark, None, claims, targets, run_ts, replace=replace, reports=(TOP_PRESCRIBERS,))
    return catalog_partition(spark, targets, TOP_PRESCRIBERS, outputs.delivery_date(run_ts))


def repeated_catalog_deliveries(spark: SparkSession, cities: DataFrame, claims: DataFrame,
                                targets: DeliveryTargets, run_times: list[dt.datetime], replace: bool,
                                sinks: tuple[str, ...] = ("file", "catalog", "database", "snapshot")) -> DataFrame:
    """Deliver the city report once per run time (same inputs) and return the whole catalog table.

    The report is built once and written on every run date, which is what
    repeated nightly runs over unchanged inputs produce.
    """
    report = build_reports(spark, claims, cities, (CITY_REPORT,))[CITY_REPORT]
    for run_ts in run_times:
        deliver_report(spark, CITY_REPORT, report, targets, run_ts, replace,
                       tuple(s for s in sinks if s != "snapshot"))
        if "snapshot" in sinks:
            publish(CITY_REPORT, report, targets, run_ts)
    return spark.table(targets.table(CITY_REPORT))



# --- SQL statements of the fixed-date rerun results --------------------------

def _dated_copies_sql(dates: list[str]) -> str:
    from claimlens.plans.reports import CITY_REPORT_SQL

    return "\nUNION ALL\n".join(f"SELECT *, '{d}' AS delivery_date FROM ({CITY_REPORT_SQL})" for d in dates)


# Replace mode: one copy per run date. Append mode: the repeated date twice.
RERUN_REPLACE_DELIVERY_SQL = _dated_copies_sql(["2024-03-01", "2024-03-02"])
CATALOG_APPEND_HISTORY_SQL = _dated_copies_sql(["2024-03-01", "2024-03-02", "2024-03-02"])
