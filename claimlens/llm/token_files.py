"""Token ids in ORC files that many readers can share.

Documents are written in ascending ``doc_id`` order, each row with its ids and the number of
ids before it in the same file. ORC stores the ids with integer run-length encoding
and keeps, for every stripe and every thousand rows, the range of ids and a Bloom filter of
``doc_id``. Readers take whole stripes in parallel, and a lookup of single documents reads only
the row groups that can hold them.

Cases: NULL text is encoded as empty, leaving the end id alone. A NULL ``doc_id`` comes first; rows
that share one keep an arbitrary order among themselves, and each has its own place. An empty
table gives files without rows. Other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlens.llm.library_tokens import PieceEncoder, tokenizer_path
from claimlens.llm.tables import documents, saved
from claimlens.llm.words import text_buffer, text_slices
from claimlens.session import work_dir

END_ID = 2
SLICE_BYTES = 4 << 20
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encode(definition, end_id: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, before = PieceEncoder.shared(definition.value), np.int32(end_id).tobytes(), 0
        for part in text_slices(batches, "text", SLICE_BYTES):
            buf, offsets = text_buffer(part.column(1))
            text = buf.tobytes()
            words = [text[i:j].split() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
            known = encoder.learn_ids(set().union(*words))
            ids = [b"".join(map(known.__getitem__, row)) + end for row in words]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            at = np.concatenate([[0], np.cumsum(sizes)])
            flat = np.frombuffer(b"".join(ids), np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(before + at[:-1]), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(flat))],
                ["doc_id", "ids_before", "ids"],
            )
            before += int(at[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file and write ``doc_id``, ``ids_before`` and ``ids``.

    The tokenizer must drop white space, as its words are encoded one by one.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_encode(definition, end_id), f"doc_id {kind}, ids_before bigint, ids array<int>")
        .write.options(**ORC_OPTIONS).orc(path)
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        ids, at = part.column(3), part.column(3).offsets.to_numpy()
        flat = ids.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(flat[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), part.column(2), pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64())],
            ["file", "doc_id", "ids_before", "n_tokens", "ids_crc32"],
        )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it, over all files), n_tokens and ids_crc32, from the files."""
    files = spark.read.orc(path)
    kind = files.schema["doc_id"].dataType.simpleString()
    rows = saved(
        files.select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids_before", "ids")
        .mapInArrow(_checksums, f"file string, doc_id {kind}, ids_before bigint, n_tokens bigint, ids_crc32 bigint"),
        "token-index",
    )
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    # Spark numbers its part files in the order of the written ranges. There is one row for each file.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("bigint")
    earlier = F.sum("ids").over(Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select(F.col("file"), F.coalesce(earlier, F.lit(0)).alias("base"))
    return rows.join(bases, "file").select("doc_id", (F.col("base") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32")


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The rows of some documents; ORC skips stripes and row groups that cannot hold them."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files say about each document."""
    path = work_dir(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_index(spark, path)
