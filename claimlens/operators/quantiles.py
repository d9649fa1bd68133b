"""Exact and approximate per-group percentiles.

Exact percentiles need the values at two sorted positions of each group. A
window ordered within the group would sort a whole group in one task, which
breaks down when one drug carries a large share of all rows. The exact
operator therefore works in two phases:

1. One aggregation computes each group's size and, with Spark's mergeable
   quantile sketch (``percentile_approx``, rank error at most n/accuracy), a
   value bracket around each requested position that provably contains it.
2. Only rows inside a bracket are ranked with a window; the rows below the
   bracket are merely counted by an aggregation, which gives the offset of the
   bracket within the group.

Groups smaller than ``10 * accuracy`` rows skip the bracket and are ranked
whole, which is cheap at that size. The largest group's window holds about
``6 / accuracy`` of its rows instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.session import checkpoint_dir

DEFAULT_ACCURACY = 2000


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Linear-interpolated percentiles of ``value`` per group of ``keys``.

    With the group's n values sorted ascending and h = p * (n - 1), the
    p-percentile is x[floor(h)] + (h - floor(h)) * (x[floor(h) + 1] - x[floor(h)]).
    ``df`` must hold only rows whose ``value`` is neither NULL nor NaN.
    Returns ``keys``, ``n`` and one double column per entry of ``probs``.
    """
    eps = 1.0 / accuracy
    min_bracketed = 10 * accuracy
    items = list(probs.items())
    fractions: list[float] = []
    for _, p in items:
        fractions += [max(0.0, p - 3 * eps), min(1.0, p + 3 * eps)]

    # One struct key per group: struct equality treats NULL fields as equal,
    # so NULL group values survive the internal joins.
    rows = df.select(F.struct(*keys).alias("__g"), F.col(value).alias("__v"))
    # One row per group; checkpointing it means the two later passes over the
    # rows (ranking inside brackets, counting below them) reuse it.
    checkpoint_dir(df.sparkSession)
    stats = rows.groupBy("__g").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", fractions, accuracy).alias("__q"),
    ).withColumn("__bracketed", F.col("n") >= F.lit(min_bracketed)).checkpoint(eager=True)
    joined = rows.join(stats, on="__g", how="inner")

    # Small groups: one bucket (-1) holding all rows, ranked once for every p.
    # Large groups: one bucket per p holding only the rows inside its bracket.
    in_bracket = F.array(*[
        F.when((F.col("__v") >= F.col("__q")[2 * i]) & (F.col("__v") <= F.col("__q")[2 * i + 1]), F.lit(i))
        for i in range(len(items))
    ])
    buckets = F.when(F.col("__bracketed"), F.filter(in_bracket, lambda b: b.isNotNull())).otherwise(F.array(F.lit(-1)))
    candidates = joined.select("__g", "n", "__q", "__v", F.explode(buckets).alias("__b"))
    below_each = F.array(*[
        F.struct(F.lit(i).alias("__b"), (F.col("__v") < F.col("__q")[2 * i]).alias("__lt")) for i in range(len(items))
    ])
    below = (
        joined.where(F.col("__bracketed"))
        .select("__g", F.explode(below_each).alias("__e"))
        .groupBy("__g", F.col("__e.__b").alias("__b"))
        .agg(F.count_if(F.col("__e.__lt")).alias("below"))
    )
    w = Window.partitionBy("__g", "__b").orderBy("__v")
    ranked = candidates.withColumn("__rn", F.row_number().over(w) - 1)
    positioned = ranked.join(below, on=["__g", "__b"], how="left").withColumn(
        "pos", F.coalesce(F.col("below"), F.lit(0)) + F.col("__rn")
    )
    # For each p: the 0-based positions floor(h) and floor(h) + 1, h = p * (n - 1).
    targets = []
    for i, (_, p) in enumerate(items):
        h = F.lit(p) * (F.col("n") - 1)
        r = F.floor(h)
        targets.append((i, h, r))
    needed = None
    for i, _, r in targets:
        mine = (F.col("__b") == -1) | (F.col("__b") == i)
        c = mine & ((F.col("pos") == r) | (F.col("pos") == r + 1))
        needed = c if needed is None else needed | c
    picked = positioned.where(needed)
    aggs = []
    for (name, _), (i, h, r) in zip(items, targets):
        mine = (F.col("__b") == -1) | (F.col("__b") == i)
        x0 = F.max(F.when(mine & (F.col("pos") == r), F.col("__v")))
        x1 = F.max(F.when(mine & (F.col("pos") == r + 1), F.col("__v")))
        frac = F.first(h - r)
        aggs.append(F.when(frac > 0, x0 + frac * (x1 - x0)).otherwise(x0).alias(name))
    out = picked.groupBy("__g", "n").agg(*aggs)
    return out.select(*[F.col("__g")[k].alias(k) for k in keys], "n", *[name for name, _ in items])


def approx_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                       accuracy: int = 10000) -> DataFrame:
    """Percentiles from Spark's quantile sketch; each is a value of the group, rank error <= n/accuracy."""
    names = list(probs)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [probs[k] for k in names], accuracy).alias("__q"),
    )
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])
