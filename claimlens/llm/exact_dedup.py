"""Exact deduplication with a durable record of every text seen.

The record is the keyed state of a Structured Streaming aggregation in RocksDB, which keeps it on
disk. For each digest it holds the document to keep, where that document stands (the number of its
row in the feed of digests) and how many documents share the digest. Nothing expires, so a copy is found however
late it arrives. A run reads only deliveries that are new since the last one; a stopped run goes
on from its checkpoint.

Equal digests are a claim, not a proof: all texts of a digest are compared byte by byte, as
the least and the greatest text of each digest. These are aggregated before the shuffle, so a text with very many copies
moves once for each task. Where different texts share a digest, the texts themselves form the groups.

Cases: NULL text counts as empty. The largest ``doc_id`` of a group stays; a NULL ``doc_id`` counts as the
smallest, and of rows that share the largest one, exactly one stays. An empty table gives an empty result. Other
columns of any name pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.tables import documents, saved
from claimlens.session import join_path, work_dir
from claimlens.streaming.batches import read_batches, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_FIRST = -(2**63)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _key(name: str) -> Column:
    return F.coalesce(F.col(name).cast("bigint"), F.lit(_FIRST))


def deliver_digests(docs: DataFrame, record: str, delivery: int, digest: Callable[[Column], Column] = sha256) -> None:
    """Append the digests of ``docs`` to the feed of the record; repeating a delivery number replaces that delivery."""
    text = F.coalesce("text", F.lit(""))
    write_batch(
        docs.select(_key("doc_id").alias("order_id"), digest(text).cast("string").alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()),
        join_path(record, "feed"), delivery,
    )


def update_record(spark: SparkSession, record: str) -> DataFrame:
    """Take all new deliveries into the record and return it: digest, keeper (order_id, delivery, row) and group_size."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Each open state partition reserves local disk; a run over few deliveries gains nothing from keeping them open.
    session.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    feed = (
        session.readStream.schema("order_id bigint, digest string, row bigint, batch_id bigint")
        .parquet(join_path(record, "feed"))
    )
    state = feed.groupBy("digest").agg(
        F.max(F.struct("order_id", F.col("batch_id").alias("delivery"), "row")).alias("keeper"), F.count("*").alias("group_size")
    )
    changes = join_path(record, "changes")
    (
        state.writeStream.outputMode("update").trigger(availableNow=True)
        .option("checkpointLocation", join_path(record, "checkpoint"))
        .foreachBatch(lambda rows, batch: write_batch(rows, changes, batch))
        .start().awaitTermination()
    )
    return read_batches(spark, changes, state.schema).groupBy("digest").agg(
        F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")
    )


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: order_id, digest, keep_id, group_size and kept."""
    spark = docs.sparkSession
    record = work_dir(spark, "exact-dedup")
    deliver_digests(docs, record, 0, digest)
    # Stored first, because Spark splits the copies of one text among tasks only if no aggregation feeds the join.
    held = saved(update_record(spark, record), "held")
    feed = spark.read.parquet(join_path(record, "feed"))
    found = feed.join(held, "digest").select(
        "order_id", "digest", F.col("keeper.order_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keeper.row")).alias("kept")
    )
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(_key("doc_id").alias("order_id"), digest(text).cast("string").alias("digest"), text.alias("text"))
    unequal = saved(
        keyed.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least <> most").select("digest"),
        "unequal-texts",
    )
    if unequal.isEmpty():
        return found
    rows = saved(keyed.join(unequal, "digest").withColumn("row", F.monotonically_increasing_id()), "shared-digests")
    groups = rows.groupBy("digest", "text").agg(F.max(F.struct("order_id", "row")).alias("keeper"), F.count("*").alias("group_size"))
    apart = rows.join(groups, ["digest", "text"]).select(
        "order_id", "digest", F.col("keeper.order_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keeper.row")).alias("kept")
    )
    return found.join(unequal, "digest", "left_anti").unionByName(apart)


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with their columns unchanged."""
    copies = saved(exact_copies(docs), "copies")
    # A kept row is found again by its id and digest; rows that share both are equal, and one of them stays.
    own = F.struct(_key("doc_id").alias("order_id"), sha256(F.coalesce("text", F.lit(""))).alias("digest"))
    rows = docs.select(own.alias("own"), F.struct("*").alias("row"))
    dropped = copies.groupBy("order_id", "digest").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    again = not dropped.where("kept and n > 1").isEmpty()
    stays = rows.join(
        dropped.where("not kept"),
        (F.col("own.order_id") == F.col("order_id")) & (F.col("own.digest") == F.col("digest")), "left_anti",
    )
    return (stays.dropDuplicates(["own"]) if again else stays).select("row.*")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the number of copies and the digest of its text."""
    found = exact_copies(documents(spark, data_dir))
    real = lambda c: F.when(F.col(c) != _FIRST, F.col(c))
    return found.select(real("order_id").alias("doc_id"), real("keep_id").alias("keep_id"), "group_size", "kept", F.col("digest").alias("text_sha256"))
