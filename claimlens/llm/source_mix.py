"""A training mixture that takes a given number of words from each source.

Each source's documents fall into random blocks of about ``BLOCK_WORDS`` words. A source that the mixture
takes more than once gives all its blocks that often, and then blocks in random order up to the
target; of the last block it gives documents, and of the last document words, until the target is met. So each
source gives its target exactly, up to rounding.

The blocks are dealt to output shards by a splitting tree. Its root holds the number of drawn
blocks of each source. Every node splits its numbers between its two halves of the shards by one draw from the
multivariate hypergeometric distribution, which is what dealing out all blocks at random would
give. A leaf's numbers say how many blocks of each source the shard gets; it takes the next ones in
the source's random order, so no block is drawn twice, and shuffles its documents locally.

All random choices follow from hashes of the seed, so a rerun gives the same mixture. The driver holds one row for
each source and the tree's numbers; documents and blocks stay distributed.

Cases: NULL text has no words and is never taken. NULL is a source of its own, the last one. Rows that share ``doc_id``
and text are taken alike. A source without words has the target 0, and an empty table gives an empty mixture. Other
columns of any name pass through untouched.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimlens.llm.tables import documents, saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_PASSES = 2.0
BLOCK_WORDS = 4096
#: Blocks of one source; in very large sources the blocks are larger instead.
MOST_BLOCKS = 1 << 16
SHARD_WORDS = 2_000_000
#: Output shards; beyond this number they grow instead, so that the tree stays small.
MOST_SHARDS = 100_000

_SOURCES = "source string, number int, source_size bigint, target double, blocks int, passes int, rest bigint"


def targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Share ``total`` by weight; no part exceeds ``most`` times its size, and what is over is shared again by weight."""
    out, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def split_blocks(drawn: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows)."""
    out = np.zeros((shards, len(drawn)), np.int64)

    def deal(numbers: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            out[low] = numbers
            return
        middle = (low + high) // 2
        first = int(numbers.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        part = rng.multivariate_hypergeometric(numbers, first, method="marginals") if first else np.zeros_like(numbers)
        deal(part, low, middle)
        deal(numbers - part, middle, high)

    deal(np.array(drawn, np.int64), 0, shards)
    return out


def _chance(seed: int, *columns: Column | str) -> Column:
    """A number from 0 to 1 that follows from the seed and the columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(2**52)) / float(2**52)


def plan_sources(sized: DataFrame, share: float = SHARE) -> DataFrame:
    """One row for each source, in code point order and NULL last: its size, target and number of blocks and passes."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["size"] for r in rows]
    goals = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(rows))], share * sum(sizes))
    data = []
    for i, (row, size, goal) in enumerate(zip(rows, sizes, goals, strict=True)):
        passes = int(goal // size) if size else 0
        blocks = min(MOST_BLOCKS, max(1, round(size / BLOCK_WORDS)))
        data.append((row.source, i, size, goal, blocks, passes, round(goal) - passes * size))
    return sized.sparkSession.createDataFrame(data, _SOURCES)


def draw_blocks(placed: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """The drawn copies of blocks: number, block, pass, shard, and ``part``, the words to take of a block drawn in part."""
    spark = placed.sparkSession
    blocks = placed.groupBy("number", "block").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("number").orderBy(_chance(seed, F.lit("last pass"), "number", "block"), "block")
    before = F.sum("words").over(order) - F.col("words")
    last = (
        blocks.join(sources.select("number", "passes", "rest"), "number").withColumn("before", before)
        .where("before < rest").select(
            "number", "block", F.col("passes").alias("pass"), F.when(F.col("before") + F.col("words") > F.col("rest"), F.col("rest") - F.col("before")).alias("part"),
        )
    )
    whole = (
        blocks.join(sources.select("number", "passes"), "number").where("passes > 0")
        .select("number", "block", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("pass"), F.lit(None).cast("bigint").alias("part"))
    )
    turn = Window.partitionBy("number").orderBy(_chance(seed, F.lit("shard"), "number", "block", "pass"), "block", "pass")
    drawn = saved(whole.union(last).withColumn("turn", F.row_number().over(turn) - 1), "drawn-blocks")
    counts = {r.number: r["count"] for r in drawn.groupBy("number").count().collect()}
    if not counts:
        return drawn.withColumn("shard", F.lit(0)).drop("turn")
    words = sum(r.target for r in sources.select("target").collect())
    dealt = split_blocks([counts.get(i, 0) for i in range(max(counts) + 1)], min(MOST_SHARDS, max(1, int(words // SHARD_WORDS))), seed)
    shards = spark.createDataFrame([(i, column.tolist()) for i, column in enumerate(dealt.T)], "number int, dealt array<bigint>")
    each = F.flatten(F.transform("dealt", lambda n, shard: F.array_repeat(shard, n.cast("int"))))
    return drawn.join(shards.select("number", F.posexplode(each).alias("turn", "shard")), ["number", "turn"]).drop("turn")


def mixture(docs: DataFrame, source: str = "source", seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The sources' plan, and the mixture: a row for each time that a document is taken.

    Its columns are ``row`` (the document's own columns), number (of the source), size, pass, taken (words), shard and place (in the shard).
    """
    texts = docs.select(F.struct("*").alias("row"))
    size = F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return _mixture(texts.withColumn("size", size), F.col(f"row.{source}"), F.hash("row.text"), seed)


def _mixture(rows: DataFrame, source: Column, tag: Column, seed: int) -> tuple[DataFrame, DataFrame]:
    rows = rows.withColumn("source", source).withColumn("tag", tag).withColumn("order_id", F.col("row.doc_id"))
    sources = saved(plan_sources(rows), "sources")
    placed = (
        rows.join(sources.select(F.col("source").alias("name"), "number", "blocks"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("chance", _chance(seed, F.lit("block"), "order_id", "tag"))
        .withColumn("block", F.floor(F.col("chance") * F.col("blocks")).cast("int"))
    )
    small = saved(placed.select("number", "block", "order_id", "tag", "chance", "size"), "placed")
    drawn = saved(draw_blocks(small, sources, seed), "dealt-blocks")
    # Only one block of each source is taken in part. Its documents give words in random order; rows that are equal share alike.
    within = Window.partitionBy("number", "block").orderBy("chance", "order_id", "tag").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        small.join(drawn.where("part is not null").select("number", "block", "part"), ["number", "block"])
        .withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .groupBy("number", "block", "order_id", "tag")
        .agg(F.avg(F.greatest(F.lit(0), F.least("size", F.col("part") - F.col("before")))).cast("bigint").alias("words"))
        .select(F.col("number").alias("n"), F.col("block").alias("b"), F.col("order_id").alias("o"), F.col("tag").alias("t"), "words")
    )
    same = (F.col("number") == F.col("n")) & (F.col("block") == F.col("b")) & F.col("order_id").eqNullSafe(F.col("o")) & (F.col("tag") == F.col("t")) & F.col("part").isNotNull()
    taken = (
        placed.join(drawn, ["number", "block"]).join(cut, same, "left")
        .withColumn("taken", F.when(F.col("part").isNull(), F.col("size")).otherwise(F.coalesce("words", F.lit(0))))
        .where("taken > 0")
    )
    place = _chance(seed, F.lit("place"), "order_id", "tag", "pass")
    return sources, taken.select("row", "number", "size", "pass", "taken", "shard", place.alias("place"))


def mixed_documents(docs: DataFrame, source: str = "source", seed: int = 1, whole: bool = False) -> DataFrame:
    """The mixture as documents, with the columns of ``docs``, shard by shard in random order.

    A document that is taken in part keeps its first words, joined by blanks. With ``whole`` no text is cut: the last
    document of each source is taken whole or not at all, whichever ends nearer to the target.
    """
    _, mixed = mixture(docs, source, seed)
    if whole:
        mixed = mixed.where(F.col("taken") * 2 >= F.col("size")).withColumn("taken", F.col("size"))
    words = F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0))
    text = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(words, F.lit(1), F.col("taken").cast("int")), " ")).otherwise(F.col("row.text"))
    return (
        mixed.withColumn("text", text).repartition("shard").sortWithinPartitions("shard", "place")
        .select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes from every document, with its source's size and target."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    sized = saved(documents(spark, data_dir).select(F.struct("doc_id", "source", F.hash("text").alias("tag")).alias("row"), size), "sizes")
    sources, mixed = _mixture(sized, F.col("row.source"), F.col("row.tag"), 1)
    taken = mixed.groupBy("row").agg(F.sum("taken").alias("taken"))
    return (
        sized.join(taken, "row", "left")
        .join(sources.select("source", "source_size", "target"), F.col("row.source").eqNullSafe(F.col("source")))
        .select("row.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
