"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that its predecessor kept and the data folder,
and returns a DataFrame that is written as Parquet and read again for the next stage. All but the last return
documents with their columns unchanged, whatever their names are.

A document with a NULL or empty text has no words, so the quality rules reject it. Very long texts pass
through whole. Repeated rows leave one. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.llm import byte_bpe, exact_dedup, host_rules, near_dedup, source_mix
from claimlens.llm.library_tokens import tokenizer_path
from claimlens.llm.tables import documents, saved


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does."""
    return host_rules.documents_passing_rules(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.without_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each class of near-duplicates."""
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: documents repeated or left out so that each source comes near its target; none is cut."""
    return source_mix.mixed_documents(docs, whole=True)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids, with the columns of the document other than its text. A column ``ids`` is replaced."""
    return byte_bpe.encode_texts(docs.drop("ids"), tokenizer_path("byte_bpe_50k.json")).select("row.*", "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last stage's result."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
