"""Clean facts stored for repeated reading: grouped by prescriber, or clustered by state and experience.

Both layouts pay for one shuffle when the facts are stored, so that the jobs that read them afterwards need none,
or skip most of the files. Nothing is overwritten: storing to a table or folder that exists is an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import checkpoint_dir

CROWDED = "_crowded"


def _partitions(spark: SparkSession, number: int | None) -> int:
    return number or int(spark.conf.get("spark.sql.shuffle.partitions"))


def store_by_prescriber(clean: DataFrame, table: str, buckets: int | None = None) -> None:
    """Store clean facts in ``table``, in ``buckets`` (default: the session's shuffle partitions) by prescriber.

    A prescriber with more rows than an average bucket would fill one alone. There are fewer such
    prescribers than buckets; their rows go to a second table, spread evenly.
    """
    spark = clean.sparkSession
    buckets = _partitions(spark, buckets)
    checkpoint_dir(spark)
    rows = clean.groupBy("presc_id").agg(F.count("*").alias("n")).checkpoint()
    total = rows.agg(F.sum("n")).first()[0] or 0
    crowded = F.col("presc_id").isin([r.presc_id for r in rows.where(F.col("n") > total / buckets).collect()])
    (
        clean.where(~crowded).repartition(buckets, "presc_id")
        .write.bucketBy(buckets, "presc_id").sortBy("presc_id").saveAsTable(table, format="parquet")
    )
    clean.where(crowded).write.saveAsTable(table + CROWDED, format="parquet")


def per_prescriber(spark: SparkSession, table: str, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``summarize``, which groups facts by prescriber, over the stored facts; only crowded prescribers' partial results are shuffled."""
    return summarize(spark.table(table)).unionByName(summarize(spark.table(table + CROWDED)))


def prescriber_summary(facts: DataFrame) -> DataFrame:
    """Per prescriber: distinct drugs and states, rows, claims and cost, without a shuffle of facts stored by prescriber.

    Two distinct counts side by side would shuffle the rows. Sets need no shuffle, and the
    numbers of drugs and states bound their sizes.
    """
    distinct = lambda column: F.size(F.collect_set(column)).cast("bigint")
    return facts.groupBy("presc_id").agg(
        distinct("drug_name").alias("drugs"),
        distinct("presc_state").alias("states"),
        F.count("*").alias("fact_rows"),
        F.sum("trx_cnt").alias("total_trx"),
        F.sum("total_drug_cost").alias("total_cost"),
    )


def store_by_state_and_experience(clean: DataFrame, path: str, files: int | None = None) -> None:
    """Store clean facts as Parquet files that each hold a narrow range of states and years of experience.

    Filters on these columns then skip the files and row groups whose statistics rule them out. Further columns break ties, so
    that one large prescriber's rows are spread over several files.
    """
    order = ["presc_state", "years_of_exp"]
    ties = F.xxhash64("presc_id", "drug_name", "total_day_supply", "total_drug_cost")
    number = _partitions(clean.sparkSession, files)
    clean.repartitionByRange(number, *order, ties).sortWithinPartitions(*order).write.parquet(path)
