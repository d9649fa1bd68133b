"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet file per table (``cities.parquet``,
``prescriber_claims.parquet``, ``claim_csv_lines.parquet`` and
``landing_files.parquet``). Every job reads the whole tables it needs and
binds columns by name with declared types. Most jobs return an unevaluated
DataFrame; jobs that write (deliveries, streams, the CSV ingest) or learn
(models, clusters, MinHash signatures) run their Spark jobs first and return
what they wrote or derived. Their outputs and checkpoints go under a new
folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.operators import cleaning
from claimlens.plans import (
    access,
    delivery,
    dimension,
    history,
    matching,
    models,
    monthly,
    quality,
    reports,
    resumable,
    statistics,
    stored_facts,
    summaries,
)
from claimlens.session import join_path, work_dir
from claimlens.sinks import outputs
from claimlens.sources import csv_lines, landing, schema_history, tables
from claimlens.streaming import claims as streams
from claimlens.streaming.store import BatchStore


def _cities(spark: SparkSession, data_dir: str, used_only: bool = True) -> DataFrame:
    return tables.read_cities(spark, data_dir, used_only=used_only)


def _claims(spark: SparkSession, data_dir: str, used_only: bool = True) -> DataFrame:
    return tables.read_claims(spark, data_dir, used_only=used_only)


def clean_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean claim facts (the shared input of most jobs)."""
    return cleaning.clean_prescribers(_claims(spark, data_dir))


# --- the two reports and their cleaning --------------------------------------

def clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city dimension reduced to six columns with upper-cased names."""
    return cleaning.clean_cities(_cities(spark, data_dir))


def clean_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claim facts: renamed, experience parsed, names joined, counts imputed."""
    return clean_facts(spark, data_dir)


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matching city: zip count, distinct prescribers and total claims.

    Computed from per-(prescriber, state, city) partial sums, so the facts are
    aggregated map-side and never joined row by row.
    """
    return reports.city_report_from_raw(_cities(spark, data_dir), _claims(spark, data_dir))


def top_prescribers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, fact rows with the five highest distinct claim counts (20-50 years)."""
    return reports.top_prescribers_by_state(clean_facts(spark, data_dir))


# --- shared inputs -----------------------------------------------------------

def _raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return _claims(spark, data_dir, used_only=False)


def _clean_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = tables.bind_columns(
        spark.read.parquet(tables.table_path(data_dir, "prescriber_claims")),
        schemas.with_column(schemas.CLAIMS_USED, "service_year", schemas.INT),
    )
    return cleaning.clean_prescribers(claims, extra=["service_year"])


def _clean_with_raw_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_prescribers_with_raw_count(_claims(spark, data_dir))


def _kept_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing(_claims(spark, data_dir), ["npi", "drug_name"])


# --- summaries ---------------------------------------------------------------

def city_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact state and city as written: prescribers, claims and rows before the join."""
    return summaries.city_claim_summary(clean_facts(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: prescribers, rows, claims, day supply and cost."""
    return summaries.state_summary(clean_facts(spark, data_dir))


def specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty: prescribers, claims, cost and cost per claim."""
    return summaries.specialty_summary(clean_facts(spark, data_dir))


def drug_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug name: prescribers, claims, day supply, cost and cost per day."""
    return summaries.drug_summary(clean_facts(spark, data_dir))


def prescriber_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prescriber: distinct drugs and states, rows, claims and cost."""
    return summaries.prescriber_summary(clean_facts(spark, data_dir))


def cost_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's share of the national drug cost."""
    return summaries.cost_share_by_state(cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


def claims_by_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, total claims of each service year 2019-2023 side by side."""
    return summaries.claims_by_year_pivot(_clean_with_year(spark, data_dir))


def state_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and prescribers by state and city with state subtotals and a grand total."""
    return summaries.state_city_rollup(clean_facts(spark, data_dir))


def year_over_year_state_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and service year: claims and the change from the previous year present."""
    return summaries.year_over_year_state_claims(_clean_with_year(spark, data_dir))


def cumulative_claims_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and UTC arrival day: raw claims that day and the running total."""
    return summaries.cumulative_claims_by_arrival_day(_raw_claims(spark, data_dir))


def experience_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of parsed experience over prescribers and fact rows."""
    return summaries.experience_histogram(cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: rows kept, filled from the prescriber mean, and still empty."""
    return summaries.imputation_audit(_clean_with_raw_count(spark, data_dir))


def prescriber_claim_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prescriber: the mean used to fill missing counts and how many rows it fills."""
    return summaries.prescriber_claim_means(_kept_claims(spark, data_dir))


def top_drugs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, drugs with the five highest distinct total claims, ties kept."""
    return summaries.top_drugs_by_state(clean_facts(spark, data_dir))


def specialty_top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty, drugs with the three highest distinct total claims, ties kept."""
    return summaries.specialty_top_drugs(clean_facts(spark, data_dir))


def top_prescribers_by_total_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, prescribers with the five highest distinct summed claims (20-50 years)."""
    return summaries.top_prescribers_by_total_claims(clean_facts(spark, data_dir))


def dense_rank_claims_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row in the experience range with its dense claim rank in its state."""
    return summaries.dense_rank_claims_by_state(clean_facts(spark, data_dir))


def drug_claim_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug, the least-squares trend of yearly claims and its 2024 value."""
    return summaries.drug_claim_trend(_clean_with_year(spark, data_dir))


# --- dimension checks ----------------------------------------------------------

def zip_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city row, the number of space-separated zip tokens."""
    return dimension.zip_token_count(_cities(spark, data_dir, used_only=False))


def zip_codes_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city and listed zip code."""
    return dimension.zip_codes_exploded(_cities(spark, data_dir, used_only=False))


def repeated_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(state, city) keys on several clean city rows."""
    return dimension.repeated_city_keys(clean_cities(spark, data_dir))


def unmatched_fact_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact (state, city) pairs the exact join drops, with volume and a normalised-match flag."""
    return dimension.unmatched_fact_cities(clean_cities(spark, data_dir), clean_facts(spark, data_dir))


def cities_without_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """City rows the city report omits because no clean fact matches them."""
    cities = _cities(spark, data_dir, used_only=False)
    with_id = cities.select("city_id", F.upper("city").alias("city"), "state_id")
    clean = cleaning.clean_rows_without_imputation(_claims(spark, data_dir))
    return dimension.cities_without_prescribers(with_id, clean)


def city_report_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city report with trimmed, upper-cased join keys on both sides."""
    return dimension.city_report_normalized_keys(clean_cities(spark, data_dir), clean_facts(spark, data_dir))


# --- validation and data quality -------------------------------------------------

def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw input."""
    return quality.row_counts({
        "cities": _cities(spark, data_dir, used_only=False),
        "prescriber_claims": _raw_claims(spark, data_dir),
        "claim_csv_lines": tables.read_claim_csv_lines(spark, data_dir),
        "landing_files": tables.read_landing_files(spark, data_dir),
    })


def preview_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten arbitrary raw fact rows."""
    return quality.preview(_raw_claims(spark, data_dir), 10)


def claims_declared_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven used fact columns bound by name with declared types."""
    return _claims(spark, data_dir, used_only=True)


def drop_missing_ids_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fact rows with both a prescriber id and a drug name."""
    return quality.drop_missing_ids_drugs(_raw_claims(spark, data_dir))


def extract_years_of_exp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw experience text and the integer derived from it."""
    return quality.extract_years_of_exp(_raw_claims(spark, data_dir))


def duplicate_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows occurring more than once with every column equal."""
    return quality.duplicate_claim_rows(_raw_claims(spark, data_dir))


def dedup_redelivered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows collapsed across re-deliveries, keeping the first arrival."""
    return quality.dedup_redelivered_claims(_raw_claims(spark, data_dir))


def drug_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug names spelt several ways that differ only in case or edge blanks."""
    return quality.drug_name_variants(_raw_claims(spark, data_dir))


def possible_duplicate_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full names under several prescriber ids in the same state and city."""
    return quality.possible_duplicate_prescribers(cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and missing values of every column of the raw and clean inputs."""
    cities = _cities(spark, data_dir, used_only=False)
    claims = _raw_claims(spark, data_dir)
    return quality.column_profile({
        "cities": cities,
        "prescriber_claims": claims,
        "clean_cities": cleaning.clean_cities(cities),
        "clean_prescribers": cleaning.clean_prescribers(claims),
    })


# --- statistics, estimates and sampling ----------------------------------------

def drug_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of row cost per drug name."""
    return statistics.drug_cost_percentiles(cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


def drug_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose cost per day is far from the drug's usual value (robust z > 3.5)."""
    claims = _claims(spark, data_dir)
    return statistics.drug_cost_outliers(cleaning.clean_prescribers(claims),
                                         basis=cleaning.clean_rows_without_imputation(claims))


def approx_drug_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated median and 90th percentile of row cost per drug name."""
    return statistics.approx_drug_cost_quantiles(cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


def approx_distinct_prescribers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct prescribers per fact state and city."""
    clean = cleaning.clean_rows_without_imputation(_claims(spark, data_dir))
    return statistics.approx_distinct_prescribers_by_city(clean)


def approx_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city report with estimated distinct prescribers."""
    return statistics.approx_city_report(clean_cities(spark, data_dir), clean_facts(spark, data_dir))


def approx_top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty drugs with the most claims nationwide."""
    return statistics.approx_top_drugs(clean_facts(spark, data_dir))


def stratified_claim_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of clean rows within each state."""
    return statistics.stratified_claim_sample(_claims(spark, data_dir), fraction=0.01, seed=42)


# --- staging folders and delivered CSV files -------------------------------------

# Checkpoint time of the restartable load: folders ready after it are new.
LANDING_CHECKPOINT = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def detect_landing_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging folder: Parquet, CSV, or why it cannot be read."""
    return landing.classify_folders(tables.read_landing_files(spark, data_dir))


def new_landing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, readable staging folders that became ready after the checkpoint time."""
    return landing.ready_folders(tables.read_landing_files(spark, data_dir), LANDING_CHECKPOINT)


def _ingest_csv(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    out = join_path(work_dir(spark, "csv-ingest"), "parsed")
    return csv_lines.ingest_claim_lines(spark, tables.read_claim_csv_lines(spark, data_dir), out)


def csv_claims_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fact rows of the delivered CSV files, bound by header name; bad lines go to a quarantine table."""
    return _ingest_csv(spark, data_dir)[0]


def csv_claims_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines that cannot become fact rows, with the reason, as written by the ingest."""
    return _ingest_csv(spark, data_dir)[1]


# --- deliveries ---------------------------------------------------------------------

# An in-process database for the JDBC sink when no external database is given.
EMBEDDED_JDBC_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def delivery_targets(spark: SparkSession, purpose: str) -> delivery.DeliveryTargets:
    """Fresh output locations under the session's shared checkpoint folder, one set per call."""
    root = work_dir(spark, purpose)
    name = f"claims_{uuid.uuid4().hex[:10]}"
    return delivery.DeliveryTargets(
        output_dir=join_path(root, "exports"),
        snapshot_dir=join_path(root, "snapshots"),
        database=name,
        database_location=join_path(root, "catalog", f"{name}.db"),
        jdbc_url=f"jdbc:derby:memory:{name};create=true",
        jdbc_properties={"driver": EMBEDDED_JDBC_DRIVER},
    )


def city_report_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole city-report job; returns the dated catalog copy written by this run."""
    return delivery.city_report_delivery(
        spark, _cities(spark, data_dir), _claims(spark, data_dir),
        delivery_targets(spark, "city-report-delivery"), dt.datetime.now(),
    )


def top_prescriber_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole top-prescriber job; returns the dated catalog copy written by this run."""
    return delivery.top_prescriber_delivery(
        spark, _claims(spark, data_dir), delivery_targets(spark, "top-prescriber-delivery"), dt.datetime.now(),
    )


def prescriber_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run of both reports; returns the manifest of the writes."""
    return delivery.run_reports(
        spark, _cities(spark, data_dir), _claims(spark, data_dir),
        delivery_targets(spark, "prescriber-reports-run"), dt.datetime.now(),
    )


# Run dates of the rerun demonstrations: the second date runs twice.
RERUN_TIMES = [
    dt.datetime(2024, 3, 1, 6, 0, 0),
    dt.datetime(2024, 3, 2, 6, 0, 0),
    dt.datetime(2024, 3, 2, 6, 30, 0),
]


def rerun_replace_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three city deliveries in replace mode on two dates; the repeated date keeps one copy."""
    return delivery.repeated_catalog_deliveries(
        spark, _cities(spark, data_dir), _claims(spark, data_dir),
        delivery_targets(spark, "rerun-replace"), RERUN_TIMES, replace=True,
    )


def catalog_append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three catalog appends of the city report on two dates; the repeated date holds two copies."""
    return delivery.repeated_catalog_deliveries(
        spark, _cities(spark, data_dir), _claims(spark, data_dir),
        delivery_targets(spark, "catalog-append"), RERUN_TIMES, replace=False, sinks=("catalog",),
    )


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A nightly run that stopped after its file and catalog writes, restarted with the same run time."""
    cities, claims = _cities(spark, data_dir), _claims(spark, data_dir)
    targets = delivery_targets(spark, "restart-after-stop")
    run_ts = dt.datetime.now().replace(microsecond=0)
    # The stopped attempt: some writes done, no database write, no snapshot.
    delivery.run_reports(spark, cities, claims, targets, run_ts, replace=True, sinks=("file", "catalog"))
    delivery.run_reports(spark, cities, claims, targets, run_ts, replace=True)
    return delivery.catalog_partition(spark, targets, delivery.CITY_REPORT, run_ts.strftime("%Y-%m-%d"))


def catalog_new_report_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog table after two deliveries of the city report, the second with other column order and a new column."""
    targets = delivery_targets(spark, "catalog-new-column")
    report = reports.city_report(clean_cities(spark, data_dir), clean_facts(spark, data_dir), {"fact_rows": F.count("*")}).checkpoint()
    outputs.ensure_database(spark, targets.database, targets.database_location)
    table = targets.table(delivery.CITY_REPORT)
    outputs.write_dated_table(spark, report.drop("fact_rows"), table, "2024-03-01", replace=True)
    outputs.write_dated_table(spark, report.select(*reversed(report.columns)), table, "2024-03-02", replace=True)
    return spark.table(table)


def resumable_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run stopped after its third and its seventh write and restarted, and when readers saw each output."""
    return resumable.interrupted_run(
        spark, _cities(spark, data_dir), _claims(spark, data_dir), delivery_targets(spark, "resumable-reports-run"),
        dt.datetime.now().replace(microsecond=0), work_dir(spark, "run-journal"), stop_after=[3, 7],
    )


# --- streams ------------------------------------------------------------------------------
# Each job streams the table's files from the data folder (new files are new
# input), runs until the available input is processed, and returns the
# result kept by the stream's sink. Checkpoints and outputs live under the
# shared checkpoint folder, so the same call can be restarted.

def _claims_stream(data_dir: str) -> streams.StreamSource:
    return streams.StreamSource(data_dir, schemas.CLAIMS, pattern="prescriber_claims*.parquet",
                                max_files_per_trigger=1)


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = work_dir(spark, purpose)
    return join_path(root, "output"), join_path(root, "checkpoint")


def streaming_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city report maintained over the claim stream, joined to the static dimension."""
    out, ckpt = _stream_dirs(spark, "stream-city-report")
    streams.run_to_end(streams.start_city_report(spark, _claims_stream(data_dir), out, ckpt))
    return streams.current_city_report(spark, out, clean_cities(spark, data_dir))


def streaming_top_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-prescriber report maintained over the claim stream."""
    out, ckpt = _stream_dirs(spark, "stream-top-prescribers")
    streams.run_to_end(streams.start_top_prescribers(spark, _claims_stream(data_dir), out, ckpt))
    return streams.current_top_prescribers(spark, out)


def streaming_dedup_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim stream without exact repeats, as written by the exactly-once file sink."""
    out, ckpt = _stream_dirs(spark, "stream-dedup")
    streams.run_to_end(streams.start_dedup_claims(spark, _claims_stream(data_dir), out, ckpt))
    return spark.read.schema(schemas.CLAIMS).parquet(out)


def streaming_daily_state_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-state daily counts of received rows and claims."""
    out, ckpt = _stream_dirs(spark, "stream-daily-state")
    streams.run_to_end(streams.start_daily_state_claims(spark, _claims_stream(data_dir), out, ckpt))
    return streams.current_daily_state_claims(spark, out)


def streaming_hourly_arrivals_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hourly arrival counts per state under a two-hour watermark."""
    out, ckpt = _stream_dirs(spark, "stream-hourly")
    streams.run_to_end(streams.start_hourly_arrivals(spark, _claims_stream(data_dir), out, ckpt))
    return spark.read.parquet(out)


def streaming_file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-source-file counts and arrival span."""
    out, ckpt = _stream_dirs(spark, "stream-file-counts")
    streams.run_to_end(streams.start_file_row_counts(spark, _claims_stream(data_dir), out, ckpt))
    return streams.current_file_row_counts(spark, out)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, rows that arrived behind the stream's two-hour watermark."""
    out, ckpt = _stream_dirs(spark, "stream-late-audit")
    streams.run_to_end(streams.start_late_arrival_audit(spark, _claims_stream(data_dir), out, ckpt))
    return streams.current_late_arrivals(spark, out)


def csv_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV claim files parsed continuously; returns the typed rows (quarantine kept beside them)."""
    out, ckpt = _stream_dirs(spark, "stream-csv-landing")
    source = streams.StreamSource(data_dir, schemas.CLAIM_CSV_LINES, pattern="claim_csv_lines*.parquet",
                                  max_files_per_trigger=1)
    streams.run_to_end(streams.start_csv_landing(spark, source, out, ckpt))
    return streams.current_csv_rows(spark, out)


# --- entity matching --------------------------------------------------------------------

def similar_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prescriber's three most similar others by Jaccard of drug sets (at least 0.5)."""
    return matching.similar_prescribers(cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


def similar_prescribers_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar prescribers with MinHash-banded candidate generation."""
    return matching.similar_prescribers_minhash(cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


def fuzzy_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension cities 1-2 edits away from fact cities that match nothing after normalising."""
    return matching.fuzzy_city_matches(_cities(spark, data_dir),
                                       cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


# --- learned models ------------------------------------------------------------------------

def claim_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted claim counts for rows missing one and for held-out rows."""
    claims = tables.bind_columns(spark.read.parquet(tables.table_path(data_dir, "prescriber_claims")), schemas.CLAIMS)
    return models.claim_count_model(claims)


def specialty_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specialty predicted from prescribed drugs for held-out prescribers."""
    return models.specialty_classifier(cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


def prescriber_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of prescribers by their share of claims per drug."""
    return models.prescriber_clusters(spark, clean_facts(spark, data_dir))


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer-relative unusualness of each prescriber within its specialty and state."""
    return models.claim_anomaly_scores(clean_facts(spark, data_dir))


def drug_generic_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug names coded with several generic names."""
    return quality.drug_generic_consistency(_raw_claims(spark, data_dir))


def prescriber_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers listed under several states, with their rows and claims per state."""
    return quality.prescriber_state_moves(clean_facts(spark, data_dir))


def city_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """City report rows changed by claims received in the last 30 days of the data."""
    cities = _cities(spark, data_dir)
    claims = tables.read_claims(spark, data_dir, used_only=False)
    newest = claims.agg(F.max("received_at").alias("t")).first().t
    cutoff = newest - dt.timedelta(days=reports.CHANGE_WINDOW_DAYS)
    used = tables.bind_columns(claims, schemas.with_column(schemas.CLAIMS_USED, "received_at", schemas.TIMESTAMP))
    return reports.city_report_changes(cities, used, cutoff)


# --- history --------------------------------------------------------------------

# Deliveries that the history comparison fills in, of which it compares the last two.
COMPARED_DELIVERIES = ["2024-05-31", "2024-06-30", "2024-07-31"]


def _backfilled(spark: SparkSession, data_dir: str, purpose: str, seen_by: Column, dates: list[str] | None = None) -> delivery.DeliveryTargets:
    targets = delivery_targets(spark, purpose)
    report = history.city_report_history(_cities(spark, data_dir), _raw_claims(spark, data_dir), seen_by, dates)
    outputs.ensure_database(spark, targets.database, targets.database_location)
    outputs.replace_dates(spark, report, targets.table(delivery.CITY_REPORT))
    return targets


def city_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog table of the city report rebuilt with one delivery for each month in which claims arrived."""
    targets = _backfilled(spark, data_dir, "city-report-backfill", history.month_end())
    return spark.table(targets.table(delivery.CITY_REPORT))


def report_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that differ between two delivery dates of the city report's catalog table, with their number of copies."""
    targets = _backfilled(spark, data_dir, "report-history", history.first_delivery(COMPARED_DELIVERIES), COMPARED_DELIVERIES)
    earlier, later = (
        delivery.catalog_partition(spark, targets, delivery.CITY_REPORT, date).drop(outputs.DATE_COLUMN)
        for date in COMPARED_DELIVERIES[-2:]
    )
    return history.version_difference(earlier, later)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, what became of its rows: dropped, without a city, or in the city report."""
    return history.report_reconciliation(_cities(spark, data_dir), _raw_claims(spark, data_dir))


def drug_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drug's yearly change in cost, split into days supplied and price."""
    return history.drug_cost_drivers(_raw_claims(spark, data_dir))


def prescriber_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record for each prescriber."""
    return history.prescriber_directory(_raw_claims(spark, data_dir))


def nearest_prescriber_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city without a prescriber, the nearest city that has one."""
    return history.nearest_prescriber_city(_cities(spark, data_dir, used_only=False), _claims(spark, data_dir))


def replay_input_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each complete fact delivery, the city dimension that was current when it became ready."""
    return landing.replay_inputs(tables.read_landing_files(spark, data_dir))


def csv_reports_run(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    """The nightly run of both reports on claims delivered as CSV files; returns the city report that it delivered.

    The delivered files' names must show CSV data, unless ``fmt="csv"`` says so. Lines that do not parse go to
    the quarantine table.
    """
    lines = tables.read_claim_csv_lines(spark, data_dir)
    files = lines.select(
        F.regexp_extract("file_name", "^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("file_name", "([^/]*)$", 1).alias("file_name"), F.length("line").alias("size_bytes"),
    )
    unreadable = None if fmt == "csv" else landing.classify_folders(files).where("format is null or format <> 'csv'").first()
    if unreadable:
        raise landing.UnreadableFolder(f"{unreadable.folder}: {unreadable.error or unreadable.format}")
    claims, _ = _ingest_csv(spark, data_dir)
    targets = delivery_targets(spark, "csv-reports-run")
    run_ts = dt.datetime.now()
    delivery.run_reports(spark, _cities(spark, data_dir), claims, targets, run_ts)
    report = delivery.catalog_partition(spark, targets, delivery.CITY_REPORT, outputs.delivery_date(run_ts))
    return report.drop(outputs.DATE_COLUMN)


def csv_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, lost and retyped columns of each delivered CSV file against the file before it, from the stored schemas."""
    store = BatchStore(spark, work_dir(spark, "csv-schemas"), schema_history.FILE_SCHEMAS)
    store.add(schema_history.file_schemas(tables.read_claim_csv_lines(spark, data_dir)), 0)
    return schema_history.schema_changes(store.read())


# --- stored monthly summaries ---------------------------------------------------

def active_prescribers_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's estimated active prescribers over the last twelve months, month by month."""
    path = work_dir(spark, "prescriber-months")
    monthly.load_prescriber_months(_raw_claims(spark, data_dir), path)
    return monthly.active_prescribers(spark, path)


def delivery_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of each month's claim values beside those of all earlier months."""
    path = work_dir(spark, "value-months")
    monthly.load_value_months(_raw_claims(spark, data_dir), path)
    return monthly.value_drift(spark, path)


# --- access to care ---------------------------------------------------------------

def county_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents and distinct prescribers of each county."""
    return access.county_access(_cities(spark, data_dir, used_only=False), cleaning.clean_rows_without_imputation(_claims(spark, data_dir)))


def prescriber_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year, how many prescribers were kept, returned, joined and lost."""
    return access.prescriber_turnover(cleaning.clean_rows_without_imputation(_raw_claims(spark, data_dir), ["service_year"]))


# --- stored clean facts --------------------------------------------------------

def stored_prescriber_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prescriber summary from clean facts that were stored by prescriber."""
    targets = delivery_targets(spark, "facts-by-prescriber")
    outputs.ensure_database(spark, targets.database, targets.database_location)
    table = targets.table("clean_facts")
    stored_facts.store_by_prescriber(clean_facts(spark, data_dir), table)
    return stored_facts.per_prescriber(spark, table, stored_facts.prescriber_summary)


def stored_top_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-prescriber report from clean facts that were stored by state and experience."""
    path = work_dir(spark, "facts-by-state")
    stored_facts.store_by_state_and_experience(clean_facts(spark, data_dir), path)
    return reports.top_prescribers_by_state(spark.read.parquet(path))
