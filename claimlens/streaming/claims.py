"""Structured Streaming jobs over arriving claim rows and landing CSV files.

Every job reads a file-source stream (new files in a folder are new input),
keeps its progress in a checkpoint folder, and can be stopped and restarted
at any time: offsets and state come back from the checkpoint, and outputs
are either Spark's exactly-once file sink or idempotent per-batch writes
(see :mod:`claimlens.streaming.batches`).

Jobs and their state:

* ``daily_state_claims`` and ``file_row_counts`` are stateful streaming
  aggregations in update mode; each batch's changed groups go to a change
  log and the current result is every group's latest row.
* ``dedup_claims`` drops exact repeats with ``dropDuplicates`` over all
  columns into the file sink. Exact by default: the state holds one key per
  distinct row for the life of the stream, because re-deliveries may arrive
  weeks later. An optional maximum delay bounds the state instead.
* ``hourly_arrivals`` counts rows per state and hour with a two-hour
  watermark: an hour is emitted once, when the watermark passes its end, and
  a row arriving after its hour was closed is dropped.
* ``late_arrival_audit`` counts, per source file, rows whose time lies behind
  the watermark the stream had reached before their batch.
* ``city_report`` and ``top_prescribers`` keep the claim-count imputation
  exact although a prescriber's mean changes as rows arrive: each batch
  stores small partial results (per prescriber, state and city sums; per
  state top-k candidate rows and rows still to impute) and the current
  report is computed from those partials. They are merged on the way, so the files to read stay few.
* ``claim_store`` keeps the claims themselves, with their small files merged.
* ``csv_landing`` parses each landed claim file with its own header and
  writes good rows and quarantined lines per batch.

The stateful jobs take their number of state partitions as an argument
(default: one per core of the cluster); it is fixed for the life of the
stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimlens import schemas
from claimlens.functions import utc_date
from claimlens.operators.cleaning import drop_missing, rename_claims
from claimlens.operators.ranking import top_k_with_ties
from claimlens.plans.reports import (
    EXPERIENCE_HIGH,
    EXPERIENCE_LOW,
    TOP_K,
    TOP_PRESCRIBER_COLUMNS,
    city_report_from_partials,
    fill_value,
    prescriber_city_partials,
)
from claimlens.session import join_path
from claimlens.sources import csv_lines
from claimlens.streaming.batches import latest_per_key, read_batches, write_batch
from claimlens.streaming.store import BatchStore, stored_files

WATERMARK_DELAY = "2 hours"
HOUR_WINDOW = "1 hour"


@dataclass(frozen=True)
class StreamSource:
    """A folder whose Parquet files arrive over time; ``pattern`` selects file names.

    With ``recursive`` the files may also land in subfolders (for example one
    folder per delivery, as Spark writes them).
    """

    folder: str
    schema: T.StructType
    pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None
    recursive: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option("pathGlobFilter", self.pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if self.recursive:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(self.folder)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a stateful stream with ``partitions`` state-store partitions.

    A stream fixes its number of state partitions when it first starts (from
    the shuffle-partition setting, then kept in its checkpoint), and adaptive
    execution does not resize stateful operators. The setting is changed only
    while the query starts, which copies the session configuration, and is
    restored right after. By default the stream gets one state partition per
    core of the cluster.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _start_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- stateful aggregations with a change log ---------------------------------------

DAILY_STATE_SCHEMA = T.StructType([
    T.StructField("nppes_provider_state", T.StringType()),
    T.StructField("arrival_date", T.DateType()),
    T.StructField("fact_rows", T.LongType()),
    T.StructField("day_claims", T.LongType()),
])

FILE_COUNTS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("fact_rows", T.LongType()),
    T.StructField("total_claims", T.LongType()),
    T.StructField("first_received_at", T.TimestampType()),
    T.StructField("last_received_at", T.TimestampType()),
])


def start_daily_state_claims(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                             available_now: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Running per-state daily row and claim counts; a late row counts on its own arrival day."""
    agg = source.read(spark).groupBy(
        "nppes_provider_state", utc_date(F.col("received_at")).alias("arrival_date")
    ).agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("total_claim_count").alias("day_claims"))
    with state_partitions(spark, partitions):
        return _start_batches(agg, lambda df, bid: write_batch(df, out, bid), checkpoint, "update", available_now)


def current_daily_state_claims(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out, DAILY_STATE_SCHEMA), ["nppes_provider_state", "arrival_date"])


def start_file_row_counts(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                          available_now: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Running per-source-file row and claim counts and arrival span."""
    agg = source.read(spark).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_claim_count").alias("total_claims"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    with state_partitions(spark, partitions):
        return _start_batches(agg, lambda df, bid: write_batch(df, out, bid), checkpoint, "update", available_now)


def current_file_row_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out, FILE_COUNTS_SCHEMA), ["source_file"])


# --- deduplication and watermarked windows into the file sink ------------------------

def start_dedup_claims(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                       available_now: bool = True, partitions: int | None = None,
                       max_delay: str | None = None) -> StreamingQuery:
    """Pass the claim stream on without exact repeats (all columns compared; NaN equals NaN).

    By default the result is exact: the state keeps one key per distinct row
    for the life of the stream, because a re-delivery may arrive at any
    time. With ``max_delay`` (for example ``"30 days"``) the state is bounded
    instead: a key is kept only until the watermark on ``received_at`` (the
    latest time seen minus ``max_delay``) passes it, and rows older than the
    watermark are dropped. That trade is right only when re-deliveries and
    late rows are known to arrive within ``max_delay``.
    """
    stream = source.read(spark)
    if max_delay is None:
        deduped = stream.dropDuplicates()
    else:
        deduped = stream.withWatermark("received_at", max_delay).dropDuplicatesWithinWatermark()
    writer = deduped.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(spark, partitions):
        return writer.start()


def start_hourly_arrivals(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                          available_now: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Rows per state and hour of ``received_at``, emitted once the hour closes under a 2-hour watermark.

    The watermark is the greatest ``received_at`` seen in earlier batches
    minus two hours. A late row still counts while its hour is open and is
    dropped once the watermark has passed the hour's end.
    """
    counts = (
        source.read(spark)
        .withWatermark("received_at", WATERMARK_DELAY)
        .groupBy(F.window("received_at", HOUR_WINDOW).alias("hour"), "nppes_provider_state")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .select(
            "nppes_provider_state",
            F.col("hour.start").alias("hour_start"),
            F.col("hour.end").alias("hour_end"),
            "arrivals",
        )
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(spark, partitions):
        return writer.start()


# --- late-arrival audit with the stream's own progress ---------------------------------

LATE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_received_at", T.TimestampType())])


def start_late_arrival_audit(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                             delay_seconds: int = 2 * 3600, available_now: bool = True) -> StreamingQuery:
    """Per batch and source file: rows, and rows older than the watermark reached before the batch.

    The watermark before batch N is the greatest ``received_at`` of batches
    0..N-1 minus ``delay_seconds``, the rule Spark applies to watermarked
    stateful operators. Progress is logged per batch, so a replayed batch sees
    the same watermark.
    """
    counts_path = join_path(out, "counts")
    progress_path = join_path(out, "progress")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, progress_path, PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id)
        mark = earlier.agg(F.max("max_received_at").alias("m")).first().m
        late = F.lit(False) if mark is None else (
            F.col("received_at") < F.lit(mark) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
        )
        counts = batch.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
        )
        write_batch(counts, counts_path, batch_id)
        write_batch(batch.agg(F.max("received_at").alias("max_received_at")), progress_path, batch_id)

    return _start_batches(source.read(spark), handle, checkpoint, "append", available_now)


def current_late_arrivals(spark: SparkSession, out: str) -> DataFrame:
    counts = read_batches(spark, join_path(out, "counts"), LATE_SCHEMA)
    return counts.groupBy("source_file").agg(
        F.sum("rows").alias("fact_rows"), F.sum("late_rows").alias("late_rows")
    )


# --- the two reports, kept exact under changing prescriber means --------------------------

PRESCRIBER_CITY_SCHEMA = T.StructType([
    T.StructField("presc_id", T.LongType()),
    T.StructField("presc_state", T.StringType()),
    T.StructField("presc_city", T.StringType()),
    T.StructField("known_sum", T.LongType()),
    T.StructField("known_rows", T.LongType()),
    T.StructField("missing_rows", T.LongType()),
])


def _city_partials(spark: SparkSession, out: str) -> BatchStore:
    def add_up(parts: DataFrame) -> DataFrame:
        sums = ("known_sum", "known_rows", "missing_rows")
        return parts.groupBy("presc_id", "presc_state", "presc_city").agg(*(F.sum(c).alias(c) for c in sums))

    return BatchStore(spark, out, PRESCRIBER_CITY_SCHEMA, combine=add_up)


def start_city_report(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep per-(prescriber, state, city) partial sums of each batch; see :func:`current_city_report`."""
    store = _city_partials(spark, out)
    return _start_batches(
        source.read(spark), lambda df, bid: store.add(prescriber_city_partials(df), bid), checkpoint, "append", available_now,
    )


def current_city_report(spark: SparkSession, out: str, clean_city_rows: DataFrame) -> DataFrame:
    """The city report over every row received so far, equal to the batch report over the same rows."""
    return city_report_from_partials(clean_city_rows, _city_partials(spark, out).read())


PRESCRIBER_MEAN_SCHEMA = T.StructType([
    T.StructField("presc_id", T.LongType()),
    T.StructField("known_sum", T.LongType()),
    T.StructField("known_rows", T.LongType()),
])


def _report_rows_schema() -> T.StructType:
    by_name = {f.name: f for f in schemas.CLEAN_PRESCRIBERS.fields}
    return T.StructType([by_name[c] for c in TOP_PRESCRIBER_COLUMNS])


def _top_prescriber_parts(spark: SparkSession, out: str, k: int) -> tuple[BatchStore, BatchStore, BatchStore]:
    """Partial means, candidate rows with a known count, and rows whose count is missing."""
    def add_up(means: DataFrame) -> DataFrame:
        return means.groupBy("presc_id").agg(*(F.sum(c).alias(c) for c in ("known_sum", "known_rows")))

    return (
        BatchStore(spark, join_path(out, "means"), PRESCRIBER_MEAN_SCHEMA, combine=add_up),
        BatchStore(spark, join_path(out, "known"), _report_rows_schema(),
                   combine=lambda rows: top_k_with_ties(rows, ["presc_state"], "trx_cnt", k)),
        BatchStore(spark, join_path(out, "missing"), _report_rows_schema()),
    )


def start_top_prescribers(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                          available_now: bool = True, k: int = TOP_K) -> StreamingQuery:
    """Keep per batch: prescriber partial means, top-k candidate rows per state, and rows still to impute.

    A value among a state's k highest distinct counts overall is also among
    the k highest of its own batch, so each batch only needs to keep its own
    top-k rows with a known count (ties kept). Rows with a missing count are
    kept whole because their filled value changes as the prescriber's mean does.
    """
    all_means, all_known, all_missing = _top_prescriber_parts(spark, out, k)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = rename_claims(drop_missing(batch, ["npi", "drug_name"]))
        means = kept.groupBy("presc_id").agg(
            F.sum("trx_cnt").cast("long").alias("known_sum"), F.count("trx_cnt").alias("known_rows")
        )
        all_means.add(means, batch_id)
        in_range = kept.where(F.col("years_of_exp").between(EXPERIENCE_LOW, EXPERIENCE_HIGH)).select(
            *TOP_PRESCRIBER_COLUMNS
        )
        known = top_k_with_ties(in_range.where(F.col("trx_cnt").isNotNull()), ["presc_state"], "trx_cnt", k)
        all_known.add(known, batch_id)
        all_missing.add(in_range.where(F.col("trx_cnt").isNull()), batch_id)

    return _start_batches(source.read(spark), handle, checkpoint, "append", available_now)


def current_top_prescribers(spark: SparkSession, out: str, k: int = TOP_K) -> DataFrame:
    """The top-prescriber report over every row received so far."""
    means, known, missing = (store.read() for store in _top_prescriber_parts(spark, out, k))
    means = means.groupBy("presc_id").agg(fill_value())
    filled = missing.join(means, on="presc_id", how="left").withColumn("trx_cnt", F.col("fill")).select(
        *TOP_PRESCRIBER_COLUMNS
    )
    return top_k_with_ties(known.unionByName(filled), ["presc_state"], "trx_cnt", k)


# --- the claims themselves, stored as they arrive ------------------------------------------

def claim_store(spark: SparkSession, out: str) -> BatchStore:
    """The stored claims, partitioned by service year; ``read`` gives every row delivered so far."""
    return BatchStore(spark, out, schemas.CLAIMS, partition="service_year")


def start_claim_store(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Store every arriving row, all columns unchanged, and merge small files on the way."""
    return _start_batches(source.read(spark), claim_store(spark, out).add, checkpoint, "append", available_now)


def claim_store_files(spark: SparkSession, out: str) -> DataFrame:
    """Per service year: stored rows and claims, and the files that a reader of that year opens."""
    return stored_files(claim_store(spark, out).read(), "service_year")


# --- landing CSV files ---------------------------------------------------------------------

def start_csv_landing(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Parse landed claim files (all lines of a file land together) into rows and a quarantine."""
    rows_path, bad_path = join_path(out, "rows"), join_path(out, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_lines.parse_claim_lines(batch).cache()
        try:
            write_batch(csv_lines.good_claim_rows(parsed), rows_path, batch_id)
            write_batch(csv_lines.quarantined_lines(parsed), bad_path, batch_id)
        finally:
            parsed.unpersist()

    return _start_batches(source.read(spark), handle, checkpoint, "append", available_now)


def current_csv_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, join_path(out, "rows"), schemas.CSV_CLAIM_ROWS).drop("batch_id")


def current_csv_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, join_path(out, "quarantine"), schemas.CSV_QUARANTINE).drop("batch_id")


# --- SQL statements of the final stream results (DuckDB dialect) ----------------------

DEDUP_CLAIMS_SQL = "SELECT DISTINCT * FROM prescriber_claims"

DAILY_STATE_CLAIMS_SQL = """
SELECT nppes_provider_state,
       CAST(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS DATE) AS arrival_date,
       count(*) AS fact_rows, CAST(sum(total_claim_count) AS BIGINT) AS day_claims
FROM prescriber_claims GROUP BY ALL
"""

FILE_ROW_COUNTS_SQL = """
SELECT source_file, count(*) AS fact_rows, CAST(sum(total_claim_count) AS BIGINT) AS total_claims,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM prescriber_claims GROUP BY source_file
"""
