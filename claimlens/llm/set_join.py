"""Documents linked by the Jaccard similarity of their word sequences, found exactly.

A document is the set of its sequences of four words, lower-cased. Two documents are
linked if the sets' intersection reaches a given percentage of their union, and the
result names the component of linked documents that each belongs to. No link is missed:
candidates come from an index in which every linked pair must meet.

1. Equal sets collapse into one node.
2. The corpus' sequences are counted in a table of fixed size. Each set is ordered
   from rare to frequent, and only its first elements are indexed: linked sets
   share one of them.
3. Index lists are cut into blocks of similar set sizes. An element far back in its set leaves
   too few others for a link with a larger set, so it skips the next block.
4. In every list all sets are compared with one of them, unless the indexed elements alone rule
   a link out. Lists whose other sets are connected after that are answered.
5. The remaining sets of the other lists are compared with each other, family by
   family. A set that resembles the one before it takes over its intersections, and only
   the elements in which the two differ are looked up. Links inside a
   component are already known and are not searched again.

A task never holds more than two blocks of a family, whatever its size, and no pairs are listed: a
comparison returns only links that join two components.

Cases:

* NULL text counts as empty. Documents without words have no set and are alone. Fewer than four words are one sequence.
* A NULL ``doc_id`` comes before all others, so its component has a NULL id. Repeated rows are copies.
* Very long texts are indexed whole.
* An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.sums import PIECES, pieces, summed
from claimlens.llm.tables import documents, saved
from claimlens.llm.words import mix, ngram_hashes, text_buffer, text_slices, within_rows, word_bounds, word_hashes

SHINGLE_WORDS = 4
PERCENT = 85
SLICE_BYTES = 1 << 20
#: Sequences are counted in this many cells. Sharing a cell only changes the order of the elements.
CELLS = 1 << 20
#: Elements of one block of a family.
BLOCK_ELEMENTS = 500_000
#: Lists of chosen sets travel to all tasks up to this many rows (some 160 MB there); longer ones are joined by shuffles.
BROADCAST_ROWS = 2_000_000

_FIRST = -(2**63)
_SETS = "order_id bigint, tag bigint, digest_a bigint, digest_b bigint, size bigint, own array<bigint>, next array<bigint>"


def shingles(text: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each sequence of ``words`` words, repeats included; shorter rows are one sequence."""
    buf, offsets = text_buffer(text)
    buf = np.where((buf >= 65) & (buf <= 90), buf + 32, buf).astype(np.uint8)
    starts, ends, first = word_bounds(buf, offsets)
    hashes = word_hashes(buf, starts, ends)
    counts = np.diff(first)
    inside = within_rows(first, words)
    row = np.repeat(np.arange(len(counts)), counts)[: len(inside)][inside]
    grams = ngram_hashes(hashes, words)[inside]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = [ngram_hashes(hashes[first[r] : first[r + 1]], int(counts[r]))[0] for r in short]
        row, grams = np.append(row, short), np.append(grams, np.array(whole, np.uint64))
    return row, grams


def _distinct(row: np.ndarray, element: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's elements once, in ascending order."""
    order = np.lexsort((element, row))
    row, element = row[order], element[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (element[1:] != element[:-1])
    return row[new], element[new]


def _counts(words: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for part in text_slices(batches, "text", SLICE_BYTES):
            _, grams = shingles(part.column(0), words)
            total += np.bincount((grams % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        if total.any():
            yield pieces(total)

    return count


def size_class(size: np.ndarray, percent: int) -> np.ndarray:
    """Classes of set sizes such that linked sets lie in the same or in neighbouring classes."""
    return np.floor(np.log(np.maximum(size, 1)) / -np.log((percent - 1) / 100)).astype(np.int64)


def _indexed(words: int, percent: int, frequency: np.ndarray) -> Callable:
    """Each set's size and digest, and the index lists it enters among its own size and the next larger."""

    def lists(rows: int, row: np.ndarray, keys: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), keys.view(np.int64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            rows = part.num_rows
            row, grams = shingles(part.column(2), words)
            # Rare sequences first: the top bits hold the cell's count, the others the hash.
            row, element = _distinct(row, frequency[(grams % np.uint64(CELLS)).astype(np.int64)] | grams >> np.uint64(9))
            size = np.bincount(row, minlength=rows)
            digests = []
            for salt in (1, 2):
                sums = np.zeros(rows, np.uint64)
                np.add.at(sums, row, mix(mix(element + np.uint64(salt))))
                digests.append(sums.view(np.int64))
            position = np.arange(len(row)) - (np.cumsum(size) - size)[row]
            s = size[row]
            used = position <= s + (-percent * s) // 100
            row, element, position, s = row[used], element[used], position[used], s[used]
            largest = ((s - position) * (100 + percent) - percent * s) // percent
            own = size_class(s, percent)
            larger = size_class(largest, percent) > own
            key = lambda e, c: mix(mix(e.copy()) + c.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0), part.column(1), pa.array(digests[0]), pa.array(digests[1]), pa.array(size),
                    lists(rows, row, key(element, own)), lists(rows, row[larger], key(element[larger], own[larger] + 1)),
                ],
                ["order_id", "tag", "digest_a", "digest_b", "size", "own", "next"],
            )

    return index


def _elements(words: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            row, element = _distinct(*shingles(part.column(1), words))
            at = np.searchsorted(row, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([element[i:j].tobytes() for i, j in zip(at[:-1], at[1:], strict=True)], pa.binary())],
                ["node", "elements"],
            )

    return sets


def joining_links(sets: list[np.ndarray], component: np.ndarray, asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets that ``asks`` marks and all others, as many as join the same components.

    ``component`` numbers the components that are known before.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(sizes)])
    owner = owner[np.argsort(element, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.bincount(element))])

    def holders(elements: np.ndarray) -> np.ndarray:
        """How many of ``elements`` each set holds."""
        n = begin[elements + 1] - begin[elements]
        where = np.arange(n.sum()) + np.repeat(begin[elements] - np.cumsum(n) + n, n)
        return np.bincount(owner[where], minlength=len(sets))

    least = np.array([s.min() if len(s) else 0 for s in sets], np.uint64)
    component, links = component.copy(), []
    last, common = np.zeros(0, np.int64), np.zeros(len(sets), np.int64)
    for i in np.lexsort((sizes, least)):
        if not asks[i]:
            continue
        own = element[at[i] : at[i + 1]]
        gone, come = np.setdiff1d(last, own, assume_unique=True), np.setdiff1d(own, last, assume_unique=True)
        if len(gone) + len(come) < len(own):
            common = common - holders(gone) + holders(come)
        else:
            common = holders(own)
        last = own
        near = np.flatnonzero((common * (100 + percent) >= percent * (sizes + sizes[i])) & (component != component[i]))
        for j in near:
            if component[j] != component[i]:
                links.append((i, j))
                component[component == component[j]] = component[i]
    return links


def _compared(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside each block of ``groups`` (group, i, j, node, component, asks)."""

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        _, component = np.unique(table.column("component").to_numpy(), return_inverse=True)
        asks = table.column("asks").to_numpy().astype(bool)
        if asks.all():
            # Links of the largest component are found from their other ends.
            asks = component != np.bincount(component).argmax()
        found = joining_links([np.frombuffer(x, np.uint64) for x in table.column("elements").to_pylist()], component, asks, percent)
        a, b = zip(*((nodes[i], nodes[j]) for i, j in found), strict=True) if found else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return groups.join(sets, "node").groupBy("group", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _blocks(groups: DataFrame) -> DataFrame:
    """The number ``n`` of blocks that each group's elements need."""
    return groups.groupBy("group").agg((F.floor(F.sum("size") / BLOCK_ELEMENTS) + 1).cast("int").alias("n"))


def _chosen(rows: DataFrame) -> DataFrame:
    """``rows``, stored, and marked for broadcast if there are few enough."""
    rows = saved(rows, "chosen-sets")
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def linked_documents(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the least ``doc_id`` of the component) of each row of ``docs``."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_FIRST)).alias("order_id"), F.xxhash64("text").alias("tag"), "text")
    counts = summed(docs.select("text").mapInArrow(_counts(words), PIECES), np.int64)
    counts = np.zeros(CELLS, np.int64) if counts is None else counts
    frequency = np.minimum(8 * np.log2(counts + 1), 511).astype(np.uint64) << np.uint64(55)
    signed = saved(texts.mapInArrow(_indexed(words, percent, frequency), _SETS).withColumn("row", F.monotonically_increasing_id()), "indexed-sets")
    digest = ["digest_a", "digest_b"]
    nodes = saved(
        signed.where("size > 0").groupBy(*digest)
        .agg(F.min("row").alias("node"), F.min("order_id").alias("first_id"), F.count("*").alias("copies")),
        "nodes",
    )
    # An entry is the list's key and the node, doubled, with one more if the list is for the node's own size.
    sets = signed.withColumnRenamed("row", "node").join(nodes.select("node"), "node", "left_semi")
    entries = (
        sets.select(F.explode("own").alias("key"), (2 * F.col("node") + 1).alias("entry"))
        .union(sets.select(F.explode("next"), 2 * F.col("node")))
    )
    # One number holds how many sets a list has (below 2^40) and how many of them are of its own size.
    met = entries.groupBy("key").agg(F.sum(1 + (F.col("entry") % 2) * 2**40).alias("n")).where(f"n > {2**40} and n % {2**40} > 1")
    shared = entries.join(met.select("key"), "key", "left_semi")
    shared = saved(
        shared.select("key", F.floor(F.col("entry") / 2).alias("node"), (F.col("entry") % 2 == 1).alias("native"))
        .join(signed.select(F.col("row").alias("node"), "size"), "node").join(nodes.select("node", "copies"), "node"),
        "shared-lists",
    )
    leaders = saved(
        shared.groupBy("key").agg(F.max(F.struct("native", "copies", "node", "size")).alias("leader"))
        .select("key", F.col("leader.node").alias("group"), F.col("leader.size").alias("group_size")),
        "leaders",
    )
    rivals = saved(
        shared.join(leaders, "key")
        .where((F.col("node") != F.col("group")) & (100 * F.least("size", "group_size") >= percent * F.greatest("size", "group_size")))
        .select("group", "node", "size", "group_size", "native").distinct(),
        "rivals",
    )
    # Two sets share at most their common indexed elements and all of the longer rest.
    lists = signed.select(F.col("row").alias("node"), "own", "next")
    first = lists.join(_chosen(rivals.select(F.col("group").alias("node")).distinct()), "node")
    second = lists.join(_chosen(rivals.select("node").distinct()), "node")
    common = F.size(F.array_intersect("indexed", "group_own"))
    rest = F.greatest(F.col("size") - F.size("indexed"), F.col("group_size") - F.size("group_own"))
    stars = saved(
        second.join(rivals, "node").withColumn("indexed", F.when(F.col("native"), F.col("own")).otherwise(F.col("next"))).drop("own", "next")
        .join(first.select(F.col("node").alias("group"), F.col("own").alias("group_own")), "group")
        .where((100 + percent) * (common + rest) >= percent * (F.col("size") + F.col("group_size")))
        .select("group", "node", "size"),
        "stars",
    )

    def elements(chosen: DataFrame) -> DataFrame:
        """The whole sets of the chosen nodes."""
        where = _chosen(signed.select("order_id", "tag", F.col("row").alias("node")).join(chosen.distinct(), "node"))
        rows = texts.join(where, ["order_id", "tag"]).dropDuplicates(["order_id", "tag"])
        return saved(rows.select("node", "text").mapInArrow(_elements(words), "node bigint, elements binary"), "elements")

    none = F.lit(0)
    parts = saved(_blocks(stars), "blocks")
    rays = stars.join(parts, "group").select(
        "group", none.alias("i"), F.pmod(F.hash("node"), "n").alias("j"), "node", F.col("node").alias("component"), F.lit(False).alias("asks")
    )
    centres = parts.select(
        "group", none.alias("i"), F.explode(F.sequence(none, F.col("n") - 1)).alias("j"), F.col("group").alias("node"),
        F.col("group").alias("component"), F.lit(True).alias("asks"),
    )
    links = saved(_compared(rays.union(centres), elements(stars.select(F.explode(F.array("group", "node")).alias("node"))), percent), "star-links")
    found = connected_components(links)

    labelled = saved(
        shared.select("key", "node", "size").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "labelled-lists"
    )
    # A list's first set has been compared with all others, so only they may still be unanswered.
    others = labelled.join(leaders.select("key", "group"), "key").where("node <> group")
    undecided = others.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    # Lists with the same first set form a family, so sets that share many lists meet once and not in each of them.
    families = saved(others.join(undecided, "key").select("group", "node", "size", "component").distinct(), "families")
    own, every = F.pmod(F.hash("node"), "n"), F.explode(F.sequence(none, F.col("n") - 1))
    blocks = (
        families.join(_blocks(families), "group").select("*", own.alias("part"), every.alias("with"))
        .select("group", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"), "node", "component", F.lit(True).alias("asks"))
    )
    more = saved(_compared(blocks, elements(families.select("node")), percent), "further-links")
    found = connected_components(links.union(more)) if not more.isEmpty() else found

    placed = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    real = lambda c: F.when(F.col(c) != _FIRST, F.col(c)).alias(c)
    alone = signed.where("size = 0").select("order_id", "size", F.col("order_id").alias("component_id"))
    return (
        signed.where("size > 0").join(placed.join(least, "component"), digest).select("order_id", "size", "component_id").union(alone)
        .select(real("order_id").alias("doc_id"), F.col("size").alias("n_shingles"), real("component_id"))
    )


def similar_document_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of documents that share at least 85% of their four-word sequences, for every document."""
    return linked_documents(documents(spark, data_dir))
