"""Sums of numpy arrays over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 4096
#: Tasks are merged in this many groups first, so that no task reads an array of every other task.
GROUPS = 64


def pieces(values: np.ndarray) -> pa.RecordBatch:
    """A task's array in numbered pieces, for ``summed``."""
    flat = np.ascontiguousarray(values).ravel()
    cut = range(0, len(flat), PIECE)
    return pa.RecordBatch.from_arrays(
        [pa.array([i // PIECE for i in cut], pa.int32()), pa.array([flat[i : i + PIECE].tobytes() for i in cut], pa.binary())], ["piece", "data"]
    )


PIECES = "piece int, data binary"


def summed(partial: DataFrame, dtype: type) -> np.ndarray | None:
    """The sum of the arrays that the rows of ``partial`` hold in pieces, or None if there is none.

    Arrays of different lengths raise an error. Only the sum reaches Spark's driver.
    """

    def add(table: pa.Table) -> pa.Table:
        total = None
        for data in table.column("data"):
            values = np.frombuffer(data.as_py(), dtype)
            if total is not None and len(total) != len(values):
                raise ValueError("arrays have different lengths")
            total = values.copy() if total is None else total + values
        return pa.table([table.column("piece")[:1], pa.array([total.tobytes()], pa.binary())], names=["piece", "data"])

    grouped = partial.withColumn("part", F.spark_partition_id() % GROUPS)
    rows = grouped.groupBy("piece", "part").applyInArrow(add, PIECES).groupBy("piece").applyInArrow(add, PIECES).collect()
    return np.frombuffer(b"".join(bytes(r.data) for r in sorted(rows, key=lambda r: r.piece)), dtype) if rows else None
