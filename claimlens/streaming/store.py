"""A table that a stream writes batch by batch and that stays fast to read.

Every micro-batch adds a few small files, so after months of deliveries a reader would
open thousands. The store merges small files as it goes. What readers see is decided by version
records: each names the folders that make up the table, and a new one appears in one step once a batch,
and any merge it led to, is written in full. A stream that is killed before that has changed nothing for readers and
writes the batch again; a batch that is replayed after it is skipped. So every row is found exactly once.

Merged files stay on disk for readers that opened an earlier version. ``superseded`` lists them for removal.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.session import join_path
from claimlens.sinks.journal import Journal

# Small folders of one partition that are merged into one, and the size from which a folder's files are left alone.
MERGE_AT = 8
FULL_FILE_BYTES = 128 * 1024 * 1024
# About what a value takes in a compressed file.
BYTES_PER_VALUE = 2


def _estimated_bytes(df: DataFrame) -> int:
    """The size by Spark's statistics: for a micro-batch of files, that of the files; very large if nothing is known."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


class BatchStore:
    """The batches under ``folder``, optionally partitioned by a column.

    ``combine`` may shrink the rows of a merge, for example by adding up partial sums; it must not change
    what readers work out from them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, partition: str | None = None,
                 combine: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.schema, self.partition, self.combine = spark, schema, partition, combine
        self.data = join_path(folder, "data")
        self.versions = Journal(spark, join_path(folder, "_versions"))

    def _current(self) -> tuple[int, dict]:
        names = self.versions.names()
        return (int(names[-1]), self.versions.read(names[-1])) if names else (0, {"batch": -1, "folders": []})

    def _load(self, folders: list[dict]) -> DataFrame:
        paths = [join_path(self.data, f["path"]) for f in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.data).parquet(*paths).select(*self.schema.names)

    def read(self) -> DataFrame:
        """Every row of the batches added so far."""
        return self._load(self._current()[1]["folders"])

    def superseded(self) -> list[str]:
        """Folders that readers of the current version do not need."""
        used = {f["path"] for f in self._current()[1]["folders"]}
        earlier = (f["path"] for n in self.versions.names() for f in self.versions.read(n)["folders"])
        return sorted({join_path(self.data, p) for p in earlier if p not in used})

    def _write(self, df: DataFrame, sizes: dict[str, int]) -> list[dict]:
        """Write ``df``; a partition gets one file for each full FULL_FILE_BYTES of its expected size, at least one."""
        name = f"part={uuid.uuid4().hex[:12]}"
        path = join_path(self.data, name)
        df = df.select(*self.schema.names)
        files = {k: max(1, size // FULL_FILE_BYTES) for k, size in sizes.items()}
        spread = F.pmod(F.xxhash64(*self.schema.names), F.lit(max(files.values(), default=1)))
        if self.partition:
            counts = F.create_map(*(F.lit(x) for pair in files.items() for x in pair)) if files else None
            share = F.lit(1) if counts is None else F.coalesce(counts[F.col(self.partition).cast("string")], F.lit(1))
            df.repartition(F.col(self.partition), F.pmod(spread, share)).write.partitionBy(self.partition).parquet(path)
        else:
            df.repartition(max(files.values(), default=1), spread).write.parquet(path)
        jvm = self.spark._jvm.org.apache.hadoop.fs
        fs = jvm.Path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        leaves = [f"{name}/{f.getPath().getName()}" for f in fs.listStatus(jvm.Path(path)) if f.isDirectory()] if self.partition else [name]
        found = []
        for leaf in leaves:
            parts = [f.getLen() for f in fs.listStatus(jvm.Path(join_path(self.data, leaf))) if f.getPath().getName().startswith("part-")]
            found.append({"path": leaf, "key": leaf.partition("/")[2].partition("=")[2], "bytes": sum(parts), "files": len(parts)})
        return found

    def _expected_sizes(self, df: DataFrame) -> dict[str, int]:
        """Roughly the stored bytes of each partition of a new batch, so that a large one is written by several tasks.

        Counting the rows reads the batch once more, with all its columns, as Spark cannot prune those of a micro-batch.
        If the whole batch is smaller than a full file, each partition gets one file without a count.
        """
        if not self.partition or _estimated_bytes(df) < FULL_FILE_BYTES:
            return {}
        rows = df.groupBy(F.col(self.partition).cast("string").alias("key")).agg(F.count("*").alias("n")).where("key is not null").collect()
        return {r.key: r.n * BYTES_PER_VALUE * len(self.schema) for r in rows}

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Store micro-batch ``batch_id``; batches come in order, and one that is stored already is skipped."""
        number, version = self._current()
        if batch_id <= version["batch"]:
            return
        folders = version["folders"] + self._write(df, self._expected_sizes(df))
        small: dict[str, list[dict]] = {}
        for f in folders:
            if f["bytes"] < FULL_FILE_BYTES * max(1, f["files"]):
                small.setdefault(f["key"], []).append(f)
        crowded = {key: fs for key, fs in small.items() if len(fs) >= MERGE_AT}
        if crowded:
            merged = [f for fs in crowded.values() for f in fs]
            rows = self._load(merged)
            rows = self.combine(rows) if self.combine else rows
            kept = [f for f in folders if f not in merged]
            folders = kept + self._write(rows, {key: sum(f["bytes"] for f in fs) for key, fs in crowded.items()})
        self.versions.write(f"{number + 1:012d}", {"batch": batch_id, "folders": folders})


def stored_files(table: DataFrame, partition: str) -> DataFrame:
    """Per partition value: the number and total size of the files that a reader opens, with its rows and claims."""
    per_file = table.groupBy(partition, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count("*").alias("rows"), F.sum("total_claim_count").alias("claims")
    )
    return per_file.groupBy(partition).agg(
        F.sum("rows").alias("fact_rows"), F.sum("claims").alias("total_claims"),
        F.count("*").alias("data_files"), F.sum("size").alias("stored_bytes"),
    )
