"""Ranking operators: dense rank within groups and top-k with ties.

Two plans, chosen by what the caller needs:

* ``top_k_with_ties`` keeps ranks 1..k. Spark plans ``dense_rank <= k`` as a
  ``WindowGroupLimit`` on both sides of the shuffle, so each map task only
  ships its own top-k values per group and the exchange stays small even when
  one group holds most rows.
* ``dense_rank_by_value`` ranks *every* row. A window partitioned by a
  low-cardinality key (about fifty states) would sort a whole state in one
  task; instead the distinct (group, value) pairs are ranked — a small table —
  and joined back on the value, which adaptive execution broadcasts when it is
  small and otherwise splits if skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc_nulls_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def top_k_with_ties(df: DataFrame, partition: list[str], order: str, k: int,
                    rank_col: str | None = None) -> DataFrame:
    """Rows whose dense rank by ``order`` (descending, NULL last) within ``partition`` is <= k.

    Ties share a rank, so a group can return more than k rows. If ``rank_col``
    is given the rank is kept under that name, otherwise it is dropped.
    """
    name = rank_col or "__dense_rank"
    w = Window.partitionBy(*partition).orderBy(_desc_nulls_last(order))
    ranked = df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= F.lit(k))
    return ranked if rank_col else ranked.drop(name)


def dense_rank_by_value(df: DataFrame, partition: list[str], value: str, rank_col: str) -> DataFrame:
    """Every row with its dense rank by ``value`` (descending, NULL last) within ``partition``.

    NULL group keys form their own group and NULL values rank after all
    non-NULL ones, matching a window's semantics.
    """
    keys = partition + [value]
    distinct_values = df.select(*keys).distinct()
    w = Window.partitionBy(*partition).orderBy(_desc_nulls_last(value))
    ranks = distinct_values.withColumn(rank_col, F.dense_rank().over(w))
    renamed = ranks.select(*[F.col(k).alias(f"__r_{k}") for k in keys], F.col(rank_col))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    joined = df.join(renamed, on=cond, how="inner")
    return joined.select(*df.columns, rank_col)
