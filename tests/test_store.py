"""The stream's table: every row once, few files, also after stops and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.streaming import claims as streams
from claimlens.streaming import store as stores
from claimlens.streaming.store import BatchStore, stored_files
from tests.conftest import assert_same_rows, data_dir

SCHEMA = schemas._schema([("year", schemas.INT), ("total_claim_count", schemas.INT)])


def rows(spark, batch):
    return spark.createDataFrame([(2019 + i % 3 if i else None, batch * 10 + i) for i in range(7)], SCHEMA)


def expected(spark, batches):
    return [tuple(r) for b in batches for r in rows(spark, b).collect()]


def test_hundred_batches_stay_in_few_files(spark, scratch):
    store = BatchStore(spark, scratch, SCHEMA, partition="year")
    for batch in range(100):
        store.add(rows(spark, batch), batch)
        if batch in (0, 7, 8, 50, 99):
            assert_same_rows(store.read().collect(), expected(spark, range(batch + 1)))
            assert all(r.data_files < stores.MERGE_AT for r in stored_files(store.read(), "year").collect())
    assert stored_files(store.read(), "year").where("year = 2019").first().fact_rows == 200
    assert store.superseded()


def test_large_partitions_are_split_and_left_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(stores, "FULL_FILE_BYTES", 2_000)
    store = BatchStore(spark, scratch, SCHEMA, partition="year")
    for batch in range(40):
        store.add(spark.range(500).select(F.lit(2020).alias("year"), (F.col("id") * 7 + batch).cast("int").alias("total_claim_count")), batch)
    found = stored_files(store.read(), "year").first()
    assert found.fact_rows == 20_000 and found.data_files <= 10 + found.stored_bytes // 2_000


@pytest.mark.parametrize("full, passes", [(stores.FULL_FILE_BYTES, 1), (100, 2)])
def test_small_micro_batches_are_read_once(spark, scratch, monkeypatch, full, passes):
    """Only a micro-batch that may fill a file is counted before it is written; NULL years and repeated rows are stored too."""
    monkeypatch.setattr(stores, "FULL_FILE_BYTES", full)
    made_up = [(2020, 1), (2020, 1), (None, 2), (2021, None), (None, None)]
    spark.createDataFrame(made_up, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def noted(value):
        read.add(1)
        return value

    store = BatchStore(spark, f"{scratch}/out", SCHEMA, partition="year")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in").withColumn("total_claim_count", noted("total_claim_count"))
    writer = stream.writeStream.foreachBatch(store.add).option("checkpointLocation", f"{scratch}/ckpt")
    streams.run_to_end(writer.trigger(availableNow=True).start())
    assert_same_rows(store.read().collect(), made_up)
    assert read.value == passes * len(made_up)


def test_partial_sums_shrink_in_merges(spark, scratch):
    combine = lambda df: df.groupBy("year").agg(F.sum("total_claim_count").cast("int").alias("total_claim_count"))
    store = BatchStore(spark, scratch, SCHEMA, combine=combine)
    for batch in range(17):
        store.add(rows(spark, batch), batch)
    assert store.read().count() < 60
    assert_same_rows(combine(store.read()).collect(), combine(spark.createDataFrame(expected(spark, range(17)), SCHEMA)).collect())


def test_empty_store(spark, scratch):
    assert BatchStore(spark, scratch, SCHEMA, partition="year").read().count() == 0


def test_claims_stream(spark, scratch):
    folder = data_dir("odd")
    source = streams.StreamSource(folder, schemas.CLAIMS, pattern="prescriber_claims*.parquet")
    streams.run_to_end(streams.start_claim_store(spark, source, f"{scratch}/out", f"{scratch}/ckpt"))
    stored = streams.claim_store(spark, f"{scratch}/out").read()
    table = spark.read.schema(schemas.CLAIMS).parquet(f"{folder}/prescriber_claims.parquet")
    assert stored.columns == table.columns
    assert stored.exceptAll(table).isEmpty() and table.exceptAll(stored).isEmpty()
