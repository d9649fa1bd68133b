"""Classes of near-duplicate documents by weighted Jaccard similarity.

A document is the multiset of its sequences of five words (shorter documents are
one sequence). Two documents are linked when their multisets' weighted Jaccard
similarity reaches the threshold, and linked documents form classes.

1. Documents with equal multisets collapse into one node.
2. Each node gets a BagMinHash signature. The weights are cut into the levels
   [0, 1), [1, 2), [2, 4), [4, 8), ...; each pair of a sequence and a level owns
   one Poisson process of points (time, register, weight), the same in every
   document. Points above the sequence's weight are skipped, and each register
   keeps its earliest point. Two signatures agree in a register with a probability
   equal to the weighted similarity. Processes stop once they are later than all
   registers, so a signature takes little more than one point for each sequence.
3. Registers are grouped in bands. In each band, nodes with equal registers are
   compared with one of them, the node with most copies.
4. Nodes that fail this comparison are compared exactly with everything that their
   bands' first nodes are connected to, and with each other. So every pair that
   shares a band is either compared or known to be connected, and no group is
   capped. Only links that join two parts leave a task.

A pair at the threshold 0.8 shares one of the 32 bands with probability 0.99999995.

Cases: NULL text counts as empty; all documents without words form one class. A
NULL ``doc_id`` sorts first. Rows that repeat entirely are copies of each other. An
empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.tables import documents, saved
from claimlens.llm.words import mix, ngram_hashes, text_buffer, text_slices, within_rows, word_bounds, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 32, 4
SLICE_BYTES = 4 << 20
#: Sequences that one comparison task holds on each side.
BLOCK_SHINGLES = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = -(2**63)


def shingle_sets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each row's word sequences, repeats included, and the rows' offsets in them."""
    buf, offsets = text_buffer(text)
    starts, ends, first = word_bounds(buf, offsets)
    hashes = word_hashes(buf, starts, ends)
    inside = within_rows(first, SHINGLE_WORDS)
    grams = ngram_hashes(hashes, SHINGLE_WORDS)
    n_words = np.diff(first)
    counts = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
    at = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(at[-1], np.uint64)
    long = np.repeat(n_words >= SHINGLE_WORDS, counts)
    out[long] = grams[inside]
    for row in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS)):
        out[at[row]] = ngram_hashes(hashes[first[row] : first[row + 1]], int(n_words[row]))[0]
    for i, j in zip(at[:-1], at[1:], strict=True):
        out[i:j].sort()
    return out, at


def _weights(shingles: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of copies of each distinct sequence."""
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    return row[begin], shingles[begin], np.diff(np.append(begin, len(shingles)))


def bag_minhash(row: np.ndarray, item: np.ndarray, weight: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """Earliest point of each register for ``rows`` weighted sets, as 64-bit values."""
    best = np.full(rows * registers, np.inf)
    level_low, level_width, level = 0, 1, 0
    owner, state, low, width, most = [], [], [], [], []
    left = np.arange(len(item))
    while len(left):
        owner.append(row[left])
        state.append(mix(item[left] + np.uint64(level * int(_STEP) % 2**64)))
        low.append(np.full(len(left), level_low, float))
        width.append(np.full(len(left), level_width, float))
        most.append(weight[left].astype(float))
        level_low, level_width, level = level_low + level_width, max(1, level_low + level_width), level + 1
        left = left[weight[left] > level_low]
    if not owner:
        return best.reshape(rows, registers).view(np.uint64)
    owner, state, low, width, most = (np.concatenate(x) for x in (owner, state, low, width, most))
    time = np.zeros(len(owner))
    turn = 0
    while len(owner):
        state = state + _STEP
        draw = mix(state)
        time = time - np.log1p(-((draw >> np.uint64(11)).astype(float) * 2.0**-53)) / width
        draw = mix(draw ^ _STEP)
        register = (draw & np.uint64(0xFFFF)).astype(np.int64) * registers >> 16
        inside = low + (draw >> np.uint64(16)).astype(float) * 2.0**-48 * width < most
        np.minimum.at(best, (owner * registers + register)[inside], time[inside])
        turn += 1
        if turn < 8 or turn % 8 == 0:
            limit = best.reshape(rows, registers).max(axis=1)
            going = time < limit[owner]
            owner, state, low, width, most, time = (x[going] for x in (owner, state, low, width, most, time))
    return best.reshape(rows, registers).view(np.uint64)


def _signatures(bands: int, width: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            shingles, at = shingle_sets(part.column(2))
            row, item, weight = _weights(shingles, at)
            rows = part.num_rows
            registers = bag_minhash(row, item, weight, rows, bands * width)
            keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (rows, 1))
            for i in range(width):
                keys = mix(keys ^ registers.reshape(rows, bands, width)[:, :, i]) + _STEP
            digests = []
            for salt in (1, 2):
                sums = np.zeros(rows, np.uint64)
                np.add.at(sums, row, mix(mix(item + np.uint64(salt)) + weight.astype(np.uint64)))
                digests.append(sums.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0), part.column(1), pa.array(digests[0]), pa.array(digests[1]), pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(np.arange(0, rows * bands + 1, bands, dtype=np.int32), keys.ravel().view(np.int64)),
                ],
                ["order_id", "tag", "digest_a", "digest_b", "shingles", "bands"],
            )

    return sign


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's multiset as a plain set: the second copy of a sequence is an element of its own, and so on."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        shingles, at = shingle_sets(part.column(1))
        _, _, weight = _weights(shingles, at)
        copy = np.arange(len(shingles)) - np.repeat(np.cumsum(weight) - weight, weight)
        elements = np.where(copy > 0, mix(shingles + copy.astype(np.uint64) * _STEP), shingles)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([elements[i:j].tobytes() for i, j in zip(at[:-1], at[1:], strict=True)], pa.binary())],
            ["node", "elements"],
        )


def _linked(threshold: float) -> Callable:
    """Links between the base nodes of a group and its other nodes, as many as connect the same parts."""

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        base = table.column("base").to_numpy().astype(bool)
        sets = [np.frombuffer(x, np.uint64) for x in table.column("elements").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        at = np.concatenate([[0], np.cumsum(sizes)])
        part, links = np.arange(len(nodes)), []
        marks = np.zeros(int(flat.max()) + 1 if len(flat) else 1, np.int8)
        for i in np.flatnonzero(base):
            marks[flat[at[i] : at[i + 1]]] = 1
            common = np.add.reduceat(marks[flat], at[:-1], dtype=np.int64)
            marks[flat[at[i] : at[i + 1]]] = 0
            near = np.flatnonzero(common >= threshold * (sizes + sizes[i] - common) - 1e-9)
            parts, chosen = np.unique(part[near], return_index=True)
            other = parts != part[i]
            if other.any():
                links += [(nodes[i], nodes[near[k]]) for k in chosen[other]]
                part[np.isin(part, parts)] = part[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return compare


def _compared(groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Exact comparison inside ``groups`` (group, i, j, node, base)."""
    return (
        groups.join(sets, "node")
        .groupBy("group", "i", "j").applyInArrow(_linked(threshold), "a bigint, b bigint")
    )


def near_duplicate_nodes(docs: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The signed rows of ``docs``, and for each distinct multiset its class.

    The first has one row per document (row, order_id, tag, digest_a, digest_b), the second
    digest_a, digest_b, class_row (the row that represents the class) and class_size.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_FIRST)).alias("order_id"), F.hash("text").alias("tag"), "text")
    signed = saved(
        texts.mapInArrow(
            _signatures(BANDS, ROWS),
            "order_id bigint, tag int, digest_a bigint, digest_b bigint, shingles bigint, bands array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "signatures",
    )
    copies = (
        signed.groupBy("digest_a", "digest_b", "order_id", "tag").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
        .groupBy("digest_a", "digest_b").agg(F.min(F.struct("order_id", "row")).alias("first"), F.sum("copies").alias("copies"))
        .select("digest_a", "digest_b", F.col("first.row").alias("node"), F.col("first.order_id").alias("first_id"), "copies")
    )
    nodes = saved(copies, "nodes")
    bands = (
        nodes.select("node", "copies").join(signed.select(F.col("row").alias("node"), "bands"), "node")
        .select("node", "copies", F.explode("bands").alias("band"))
    )
    leaders = (
        bands.groupBy("band").agg(F.max(F.struct("copies", "node"))["node"].alias("leader"), F.count("*").alias("n"))
        .where("n > 1").select("band", "leader")
    )
    pairs = saved(bands.join(leaders, "band").where("node <> leader").select("leader", "node").distinct(), "pairs")

    wanted = pairs.select(F.explode(F.array("leader", "node")).alias("row")).distinct()
    where = signed.select("row", "order_id", "tag", "shingles").join(wanted, "row")
    sets = saved(
        texts.join(where, ["order_id", "tag"]).dropDuplicates(["row"]).select(F.col("row").alias("node"), "text")
        .mapInArrow(_elements, "node bigint, elements binary"),
        "shingle-sets",
    )
    sizes = where.select(F.col("row").alias("node"), "shingles")

    def blocks(groups: DataFrame) -> DataFrame:
        """Number of blocks of about BLOCK_SHINGLES sequences for each group."""
        return groups.join(sizes, "node").groupBy("group").agg(
            (F.floor(F.sum("shingles") / BLOCK_SHINGLES) + 1).cast("int").alias("n"), F.count("*").alias("members")
        )

    stars = pairs.select(F.col("leader").alias("group"), "node")
    parts = saved(blocks(stars), "blocks")
    none = F.lit(0)
    members = stars.join(parts, "group").select("group", none.alias("i"), F.pmod(F.hash("node"), "n").alias("j"), "node", F.lit(False).alias("base"))
    first = parts.select("group", none.alias("i"), F.explode(F.sequence(none, F.col("n") - 1)).alias("j"), F.col("group").alias("node"), F.lit(True).alias("base"))
    near = saved(_compared(members.union(first), sets, threshold), "star-links")

    found = saved(connected_components(near), "star-components")
    label = F.coalesce("component", "node")
    labelled = wanted.select(F.col("row").alias("node")).join(found, "node", "left").select("node", label.alias("component"))
    labelled = saved(labelled, "labels")
    failed = saved(
        pairs.join(labelled, "node").withColumnRenamed("component", "own")
        .join(labelled.select(F.col("node").alias("leader"), F.col("component").alias("group")), "leader")
        .where(F.col("own") != F.col("group")).select("group", "node").distinct(),
        "unlinked",
    )
    around = (
        labelled.select(F.col("component").alias("group"), "node").join(failed.select("group").distinct(), "group", "left_semi")
        .withColumn("base", F.lit(False)).union(failed.withColumn("base", F.lit(True)))
    )
    parts = saved(blocks(around.select("group", "node")).where("members > 2"), "blocks")
    block = F.pmod(F.hash("node"), "n").cast("int")
    every = F.explode(F.sequence(none, F.col("n") - 1))
    around = around.join(parts, "group")
    more = saved(
        _compared(
            around.select("group", every.alias("i"), block.alias("j"), "node", F.lit(False).alias("base"))
            .union(around.where("base").select("group", block.alias("i"), every.alias("j"), "node", "base")),
            sets,
            threshold,
        ),
        "further-links",
    )
    found = connected_components(near.union(more)) if not more.isEmpty() else found
    grouped = nodes.join(found, "node", "left").withColumn("component", label)
    classes = grouped.groupBy("component").agg(
        F.min(F.struct("first_id", "node"))["node"].alias("class_row"), F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    return signed, grouped.join(classes, "component").select("digest_a", "digest_b", "class_row", "class_id", "class_size")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, class_size, kept, and tag (a hash of the text).

    ``class_id`` is the least ``doc_id`` of the class, and exactly one row of each class is kept.
    """
    signed, classes = near_duplicate_nodes(docs, threshold)
    real = lambda c: F.when(F.col(c) != _FIRST, F.col(c))
    return signed.join(classes, ["digest_a", "digest_b"]).select(
        real("order_id").alias("doc_id"), real("class_id").alias("class_id"), "class_size", (F.col("row") == F.col("class_row")).alias("kept"), "tag"
    )


def without_near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that stay, one for each class of near-duplicates, with their columns unchanged."""
    found = saved(near_duplicates(docs, threshold).select(F.coalesce("doc_id", F.lit(_FIRST)).alias("order_id"), "tag", "kept"), "near-copies")
    rows_of = found.groupBy("order_id", "tag").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    # A row is found again by its id and text; rows that share both are equal, and one of them stays.
    own = F.struct(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_FIRST)).alias("order_id"), F.hash("text").alias("tag"))
    again = not rows_of.where("kept and n > 1").isEmpty()
    stays = docs.select(own.alias("own"), F.struct("*").alias("row")).join(
        rows_of.where("not kept"), (F.col("own.order_id") == F.col("order_id")) & (F.col("own.tag") == F.col("tag")), "left_anti"
    )
    return (stays.dropDuplicates(["own"]) if again else stays).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and whether it is the one to keep."""
    return near_duplicates(documents(spark, data_dir)).drop("tag")
