"""Reading the corpus and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.session import join_path, work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read again.

    It cuts the lineage: a lost executor re-reads these files instead of
    repeating the work, and several later steps can share the result.
    """
    path = work_dir(df.sparkSession, purpose)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
