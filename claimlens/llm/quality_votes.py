"""Text quality by the votes of similar labelled texts.

A text is described by the patterns of its characters, so that no vocabulary and no language matter: every
three consecutive characters count as one term after letters became 'a' or 'A' and digits '0'. Further terms count how often
words repeat the one before them, and how often a sequence of three words occurs again.

Latent semantic analysis turns the term counts into short vectors: logarithmic counts are weighted by how rare their term is,
and projected on the leading singular vectors of the labelled texts. The labelled vectors go to every worker. Each
text is compared with all of them, block by block, by exact cosine products, and every
labelled text votes for its label with a weight that grows steeply with its similarity. The score is the share of votes
for good quality.

The model is fitted on at most ``MOST_LABELLED`` labelled texts, chosen by a hash of their id. That bounds both the driver's
work and what the workers receive (below 3 MB); scoring covers every row.

Cases: NULL and empty texts have no terms. No labelled text resembles them, and their score is ``EMPTY_SCORE``. Repeated rows get equal scores. Without any
labels each score is the prior 0.5; an empty table gives an empty result. Of the documents, only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.tables import documents
from claimlens.llm.words import WHITE_SPACE, mix, ngram_hashes, text_buffer, text_slices, within_rows, word_bounds, word_hashes
from claimlens.session import join_path

MOST_LABELLED = 8192
TERMS = 1024
DIMENSIONS = 48
SHARPNESS = 40.0
THRESHOLD = 0.3
EMPTY_SCORE = 0.0
SLICE_BYTES = 4 << 20
_BLOCK = 1024
_ROWS = 2048

_KIND = np.arange(256, dtype=np.uint64)
_KIND[ord("a") : ord("z") + 1] = _KIND[128:] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[WHITE_SPACE] = ord(" ")
_KIND[ord("\n")] = ord("\n")


class Model(NamedTuple):
    """Term weights, projection, and the labelled texts' vectors (rows of length one) and labels."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(text: pa.Array) -> np.ndarray:
    """Terms of each text, as shares of its length and on a logarithmic scale."""
    buf, offsets = text_buffer(text)
    rows = len(offsets) - 1
    counts = np.zeros((rows, TERMS), np.float32)
    if len(buf) >= 3:
        kind = _KIND[buf]
        patterns = mix(kind[:-2] << np.uint64(16) | kind[1:-1] << np.uint64(8) | kind[2:]) % np.uint64(TERMS - 2)
        row = np.repeat(np.arange(rows), np.diff(offsets))
        inside = row[:-2] == row[2:]
        counts = np.bincount(row[:-2][inside] * TERMS + patterns[inside].astype(np.int64), minlength=rows * TERMS).reshape(rows, TERMS).astype(np.float32)
    starts, ends, first = word_bounds(buf, offsets)
    hashes = word_hashes(buf, starts, ends)
    word_row = np.repeat(np.arange(rows), np.diff(first))
    same = (hashes[1:] == hashes[:-1]) & (word_row[1:] == word_row[:-1])
    counts[:, TERMS - 2] = 5 * np.bincount(word_row[1:][same], minlength=rows)
    at = np.flatnonzero(within_rows(first, 3))
    keys = ngram_hashes(hashes, 3)[at] ^ mix(word_row[at].astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    counts[:, TERMS - 1] = 5 * np.bincount(word_row[at[again]], minlength=rows)
    length = np.maximum(np.diff(offsets), 1)[:, None]
    return np.log1p(counts * (1000 / length)).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit(terms: np.ndarray, labels: np.ndarray) -> Model:
    """Latent semantic analysis of labelled texts."""
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(terms * rarity)
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return Model(rarity, axes, _unit(weighted @ axes), labels.astype(np.float32))


def vote(terms: np.ndarray, model: Model) -> np.ndarray:
    """Share of the labelled texts' votes for label 1, by weights exp(sharpness * (cosine - 1))."""
    vectors = _unit(_unit(terms * model.rarity) @ model.axes)
    out = np.empty(len(terms))
    for i in range(0, len(terms), _BLOCK):
        near = vectors[i : i + _BLOCK] @ model.vectors.T
        near -= near.max(axis=1, keepdims=True)
        near *= SHARPNESS
        np.exp(near, out=near)
        out[i : i + _BLOCK] = (near @ model.labels) / near.sum(axis=1)
    return np.clip(out, 0, 1)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", SLICE_BYTES, _ROWS):
        terms = [row.tobytes() for row in term_counts(part.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), part.column(1)], ["terms", "label"])


def _score(model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES, _ROWS):
            terms = term_counts(part.column(1))
            scores = np.where(terms.any(axis=1), vote(terms, model.value), EMPTY_SCORE)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    return score


def fit_labelled(labelled: DataFrame) -> Model | None:
    """Fit the model on the rows (text, label 0 or 1) given; the caller bounds their number. None without rows."""
    rows = labelled.select("text", F.col("label").cast("double")).mapInArrow(_terms, "terms binary, label double").toArrow()
    if not rows.num_rows:
        return None
    terms = np.frombuffer(b"".join(rows.column(0).to_pylist()), np.float32).reshape(-1, TERMS)
    # Sorted, so that the order in which Spark returns the rows does not matter.
    labels = rows.column(1).to_numpy()
    order = np.lexsort((labels, *terms[:, :8].T))
    return fit(terms[order], labels[order])


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` of each row of ``docs``."""
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), f"doc_id {kind}, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """Texts with their label, for at most ``most`` labelled ids outside the held-out fifth."""
    chosen = (
        labels.where(F.col(label).isNotNull() & ~held_out("doc_id")).select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    )
    return docs.select("doc_id", "text").join(chosen, "doc_id").where("text <> ''").select("text", "label")


def held_out(doc_id: str):
    """Whether an id belongs to the fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict for every document, learned from the ``labels`` table."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(join_path(data_dir, "labels.parquet"))
    scored = score_texts(docs, fit_labelled(labelled_sample(docs, labels, "quality")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
