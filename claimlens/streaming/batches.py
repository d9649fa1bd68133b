"""Idempotent per-micro-batch outputs for ``foreachBatch`` sinks.

A micro-batch may be replayed after a failure or a restart; Spark then hands
``foreachBatch`` the same rows with the same ``batch_id``. Writing each batch
to its own ``batch_id=N`` partition in overwrite mode makes the replay
replace, never duplicate, that batch's output, which gives exactly-once
results on any Hadoop file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.session import join_path

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the output of micro-batch ``batch_id`` under ``path``."""
    df.write.mode("overwrite").parquet(join_path(path, f"{BATCH_COLUMN}={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every batch written under ``path`` (empty, with ``schema``, if none was written yet)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode change logs: each key's row from its latest batch."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__latest")
    )
    return latest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values])

