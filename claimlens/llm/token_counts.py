"""Token counts of documents without encoding them word by word.

The token count of a piece (white space and the characters after it) never depends on its
neighbours, so a document's count is a sum of lengths from tables. The first table holds the corpus's
most frequent pieces: Spark's mergeable top-k sketch finds them over all documents, the driver
encodes them once, and every worker gets the finished lengths (at most ``FREQUENT`` of them). Other pieces are
encoded when a worker meets them and then kept in its own table. No piece is ever
shuffled. The sketch decides only how fast the counts come, never what they are.

Cases: NULL text is empty and has no tokens. Repeated rows are counted alike. An empty table gives an
empty result. Columns other than the id and the text are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.library_tokens import PIECE, PieceEncoder, tokenizer_path
from claimlens.llm.tables import documents
from claimlens.llm.words import text_slices

FREQUENT = 10_000
TRACKED = 30_000
TOKEN_LIMIT = 1024
SLICE_BYTES = 4 << 20


def frequent_lengths(docs: DataFrame, encoder: PieceEncoder) -> dict[str, int]:
    """Token counts of the most frequent words of all texts, each with one blank before it."""
    # Every input task makes a sketch of its own. They are merged in two levels, so that no task gets them all.
    groups = math.isqrt(docs.rdd.getNumPartitions()) + 1
    words = docs.select(F.pmod(F.spark_partition_id(), F.lit(groups)).alias("part"), F.explode(F.split("text", " ")).alias("word")).where("word <> ''")
    sketches = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    merged = sketches.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    top = [r for found in merged.select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top")).collect() for r in found.top]
    pieces = {" " + r[0] for r in top if r[0] is not None and len(PIECE.findall(" " + r[0])) == 1}
    return {piece: len(ids) for piece, ids in encoder.encode(pieces)}


def _count(definition, frequent) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, common = PieceEncoder.shared(definition.value), frequent.value
        for part in text_slices(batches, "text", SLICE_BYTES):
            pieces = [PIECE.findall(text or "") for text in part.column(1).to_pylist()]
            distinct = set().union(*pieces)
            rare = encoder.learn_counts(distinct, common)
            lengths = {p: common[p] if p in common else rare[p] for p in distinct}
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([sum(map(lengths.__getitem__, row)) for row in pieces], pa.int64())], ["row", "n_tokens"]
            )

    return count


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each row of ``docs`` under the tokenizer file."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    context = docs.sparkSession.sparkContext
    common = context.broadcast(frequent_lengths(docs, PieceEncoder.shared(definition)))
    row = F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")).alias("row")
    chosen = docs.select(row, "text")
    return (
        chosen.mapInArrow(_count(context.broadcast(definition), common), chosen.select("row").schema.add("n_tokens", "long"))
        .select("row.*", "n_tokens")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context length."""
    counted = count_tokens(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
