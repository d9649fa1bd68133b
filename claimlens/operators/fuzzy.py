"""Approximate string matching by edit distance, without comparing all pairs.

Two strings within edit distance ``k`` share a string obtainable from each by
deleting at most ``k`` characters (symmetric deletion neighbourhoods). Each
side is expanded into its deletion variants, the sides are joined on
(block key, variant), and only those candidate pairs are verified with
``levenshtein``. A city name of length L has 1 + L + L(L-1)/2 variants for
k = 2, so the expansion grows linearly with the number of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_variants(text: Column, max_deletions: int = 2) -> Column:
    """Distinct strings obtained from ``text`` by deleting up to ``max_deletions`` characters (1 or 2)."""
    n = F.char_length(text)
    positions = F.sequence(F.lit(1), n)
    one = F.transform(positions, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n)))
    parts = [F.array(text), F.when(n > 0, one).otherwise(F.array())]
    if max_deletions >= 2:
        two = F.flatten(F.transform(
            positions,
            lambda i: F.transform(
                F.filter(positions, lambda j: j > i),
                lambda j: F.concat(
                    F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, j - i - 1), F.substring(text, j + 1, n)
                ),
            ),
        ))
        parts.append(F.when(n > 1, two).otherwise(F.array()))
    elif max_deletions != 1:
        raise ValueError("max_deletions must be 1 or 2")
    return F.array_distinct(F.concat(*parts))


def close_matches(left: DataFrame, right: DataFrame, block: str, value: str, max_distance: int = 2) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows in the same ``block`` whose ``value`` differs by 1..max_distance edits.

    ``left`` and ``right`` must hold ``block`` and ``value``; other ``left``
    columns are carried along. Returns left's columns, ``candidate`` (right's
    value) and ``distance``. Distinct right values are matched once.
    """
    r = right.select(F.col(block).alias("__rb"), F.col(value).alias("candidate")).distinct()
    # Longer values cannot match; a corrupt long one would have very many variants.
    longest = r.agg(F.max(F.char_length("candidate"))).first()[0] or 0
    left = left.where(F.char_length(value) <= longest + max_distance)
    r_var = r.select("__rb", "candidate", F.explode(deletion_variants(F.col("candidate"), max_distance)).alias("__v"))
    l_var = left.select("*", F.explode(deletion_variants(F.col(value), max_distance)).alias("__v"))
    joined = l_var.join(r_var, (l_var[block] == r_var["__rb"]) & (l_var["__v"] == r_var["__v"]), "inner")
    keep = [c for c in left.columns]
    pairs = joined.select(*keep, "candidate").distinct()
    scored = pairs.withColumn("distance", F.levenshtein(F.col(value), F.col("candidate")))
    return scored.where((F.col("distance") >= 1) & (F.col("distance") <= max_distance))
