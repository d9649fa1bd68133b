"""How quality filters interact: what each removes, alone and after the others.

Filters seldom act alone. One that rejects a tenth of the corpus may reject
nothing that the others leave, and the order in which filters run decides which
of them gets the credit. This audit counts, for every order of the filters and
every step of it, what the step removes, what is left, and what the step costs in
documents that were labelled as good.

Each document fails a subset of the filters, its mask. Counting the documents of
each mask is the only work that touches the corpus. With five filters each part of
the corpus has at most 32 masks, and all orders follow from the survivors of the
32 subsets of active filters. The subsets are visited in Gray-code order, so that each move
switches one filter on or off. Every mask keeps the number of active filters that it
fails, and the running survivors change only by masks whose number leaves or
reaches zero. A step of an order is the difference of two stored subsets.

Cases:

* NULL text counts as empty. Very long texts are counted whole.
* A document is a repeat if another one with a smaller ``doc_id`` has the same text. A NULL ``doc_id``
  comes before all others. Rows that share the smallest ``doc_id`` are all first ones.
* NULL and empty ``part`` values are one part, the empty string.
* Labels that are NULL or missing are neither good nor toxic. If several label rows name one document, one of them suffices.
* An empty table gives an empty result. Other columns are not read, so their names cannot clash.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.tables import documents, saved
from claimlens.session import join_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ["documents", "good", "toxic"]
#: Parts whose orders are worked out at once (600 rows each with five filters).
PARTS_AT_ONCE = 200

_FIRST = -(2**63)
_STEPS = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """The filters that look at a text alone, by letter; true where the text fails.

    A: under 200 words. B: fewer than half of the words are distinct. C: more than 2% of the characters are
    Latin capitals. D: any of the symbols ``#$%&*|``.
    """
    n = F.array_size(words)
    return {
        "A": n < 200,
        "B": 100 * F.array_size(F.array_distinct(words)) < 50 * n,
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part``, ``mask`` and the number of documents, good ones and toxic ones, for each mask that occurs.

    Bit i of the mask is set if the i-th filter rejects the document: the text filters, then E, the repeats.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
    )
    filters = list(text_filters(F.col("text"), F.col("words")).values())
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters)), F.lit(0))
    seen = saved(
        split.select(
            "doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_FIRST)).alias("order_id"), "part",
            bits.alias("bits"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        ),
        "failed-filters",
    )
    firsts = seen.groupBy("digest").agg(F.min("order_id").alias("order_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(
        *(F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0))).alias(c) for c in ("quality", "toxic"))
    )
    return (
        seen.join(firsts, ["digest", "order_id"], "left").join(marked, "doc_id", "left")
        .groupBy("part", (F.col("bits") + F.when(F.col("first"), 0).otherwise(1 << len(filters))).alias("mask"))
        .agg(F.count("*").alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of active filters; ``cells`` and the result have one row for each of the 2^k subsets."""
    failed = np.zeros(len(cells), int)
    masks = np.arange(len(cells))
    left = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = left
    active = 0
    for turn in range(1, len(cells)):
        toggled = turn & -turn
        active ^= toggled
        hit = masks[masks & toggled > 0]
        if active & toggled:
            left = left - cells[hit[failed[hit] == 0]].sum(axis=0)
            failed[hit] += 1
        else:
            failed[hit] -= 1
            left = left + cells[hit[failed[hit] == 0]].sum(axis=0)
        states[active] = left
    return states


def _orders(letters: str) -> Callable:
    """All steps of all orders of the filters for each part."""
    orders = np.array(list(itertools.permutations(range(len(letters)))))
    names = np.array(["".join(letters[i] for i in order) for order in orders])
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, PARTS_AT_ONCE):
                part = batch.slice(begin, PARTS_AT_ONCE)
                rows = part.num_rows
                lists = part.column(1)
                inner = lists.flatten()
                cells = np.zeros((1 << len(letters), rows, len(MEASURES)), np.int64)
                owner = np.repeat(np.arange(rows), lists.value_lengths().to_numpy())
                cells[inner.field("mask").to_numpy(), owner] = np.stack([inner.field(m).to_numpy() for m in MEASURES], axis=1)
                states = survivors(cells)
                removed = states[before] - states[after]
                alone = 1 << np.arange(len(letters))
                fails = (states[0] - states[alone])[:, :, 0]
                shapley = np.zeros_like(fails)
                np.add.at(shapley, orders, removed[:, :, :, 0])
                columns = [
                    states[after][..., 0], removed[..., 0], fails[orders] - removed[..., 0], cells[alone][:, :, 0][orders],
                    removed[..., 1], removed[..., 2], shapley[orders],
                ]
                size = orders.size
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(np.arange(rows), size))),
                        pa.array(np.tile(np.repeat(names, len(letters)), rows)),
                        pa.array(np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders) * rows)),
                        *(pa.array(c.reshape(size, rows).T.ravel()) for c in columns),
                    ],
                    ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"],
                )

    return steps


def filter_orders(masks: DataFrame, letters: str) -> DataFrame:
    """Every step of every order of the filters named by ``letters``, for each part of ``masks``.

    ``masks`` has part, mask, documents, good and toxic, each part and mask once. A step's row has
    what is kept after it, removed by it, redundant (rejected by its filter, but removed earlier), rejected by
    its filter alone, the good and toxic documents it removes, and its filter's removals summed over all orders.
    """
    cells = masks.groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    return cells.mapInArrow(_orders(letters), _STEPS)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of five document filters in each source, in all 120 orders."""
    labels = spark.read.parquet(join_path(data_dir, "labels.parquet"))
    return filter_orders(failure_masks(documents(spark, data_dir), labels), "ABCDE")
