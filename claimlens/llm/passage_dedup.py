"""Removal of passages that repeat earlier text, word for word.

The corpus is its own reference, in the manner of relative Lempel-Ziv parsing. It is
split into indexed blocks, and each document is factored against all of them: a factor is a
passage of ``window`` words or more that an earlier place holds as a whole, and it goes on
for as long as the earliest copy does. The index of a block finds the copy by a hash, and the words of
both are compared before anything is removed. The next factor begins at the first window that leaves the
copy, so it overlaps the last one and repeats across the boundary of two factors are found too. The covered words are
exactly those of all repeated windows.

Which block can hold a window follows from the window's words alone (from the least
hash among its six-word sequences, its anchor), so each phrase travels to one block
only. Neighbouring windows mostly share an anchor and travel together, as compressed text.

Earlier means a smaller ``doc_id``, or an earlier start in the same document. Cases:

* NULL text counts as empty; texts shorter than the window lose nothing. Very long texts are read whole.
* A NULL ``doc_id`` comes before all others. Rows that share a ``doc_id`` are
  ordered by a hash of their text; rows equal in both are one document, and each
  gets that document's result.
* An empty table gives an empty result. Columns other than the id and the text are
  neither read nor returned, so their names cannot clash.

Hot passages: each task first removes the repeats inside its slice of input, so a passage
sends one copy for each slice instead of one for each document. Six-word
sequences that begin or end very many different windows (a frequent line) would
overfill a block; their windows are spread over all blocks by their own hash.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.tables import documents
from claimlens.llm.words import ngram_hashes, spaced_words, text_buffer, text_slices, within_rows, word_bounds, word_hashes

ANCHOR_WORDS = 6
SLICE_BYTES = 4 << 20
BLOCK_WINDOWS = 500_000
#: A task reports an anchor that holds at least this share of a slice's windows.
FREQUENT_SHARE = 1 / 1024

#: Runs of windows of one block, column by column and compressed: document, first window and number of windows of each run, and their words.
_TYPES = {"ids": np.int64, "tags": np.int32, "starts": np.int32, "counts": np.int32, "words": np.uint8}
_PHRASES = "block int, runs int, size int, ids binary, tags binary, starts binary, counts binary, words binary"
_SPANS = "doc_id bigint, tag int, start int, length int"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    count, size, least = len(x) - width + 1, 1, x
    if count <= 0:
        return x[:0]
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[:count], least[width - size : width - size + count])


def repeated_windows(words: bytes, begin: np.ndarray, at: np.ndarray, prints: np.ndarray, place: np.ndarray, window: int) -> np.ndarray:
    """Marks the windows that repeat an earlier one word for word.

    Word ``i`` and the space after it are ``words[begin[i]:begin[i + 1]]``. The windows are given in the
    order of the corpus: their first words ``at``, their hashes, and their places. Windows of one place are the same.
    """
    by_print = np.argsort(prints, kind="stable")
    new = np.ones(len(prints), bool)
    new[1:] = prints[by_print[1:]] != prints[by_print[:-1]]
    source = np.empty(len(prints), np.int64)
    source[by_print] = by_print[np.maximum.accumulate(np.where(new, np.arange(len(prints)), 0))]
    repeated = place[source] != place
    chosen = np.flatnonzero(repeated)
    if not len(chosen):
        return repeated
    # A factor goes on while both the text and its earliest copy do.
    target, copy = at[chosen], at[source[chosen]]
    edge = np.ones(len(chosen), bool)
    edge[1:] = (np.diff(chosen) != 1) | (np.diff(target) != 1) | (np.diff(copy) != 1)
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(chosen)) - 1
    bounds = (begin[target[first]], begin[target[last] + window], begin[copy[first]], begin[copy[last] + window])
    unequal = [n for n, (i, j, k, m) in enumerate(zip(*(x.tolist() for x in bounds), strict=True)) if words[i:j] != words[k:m]]
    if unequal:
        # Different windows have equal hashes: the words alone decide about all windows with these hashes.
        factor = np.cumsum(edge) - 1
        doubtful = np.flatnonzero(np.isin(prints, prints[chosen[np.isin(factor, unequal)]]))
        earliest = {}
        for n, i, j in zip(doubtful.tolist(), begin[at[doubtful]].tolist(), begin[at[doubtful] + window].tolist(), strict=True):
            repeated[n] = earliest.setdefault(words[i:j], place[n]) != place[n]
    return repeated


def _anchored(text: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """First word of each window in a slice, its hash, its anchor, the rows' first words, and the words with their starts."""
    buf, offsets = text_buffer(text)
    starts, ends, first = word_bounds(buf, offsets)
    hashes = word_hashes(buf, starts, ends)
    anchor_words = min(ANCHOR_WORDS, window)
    at = np.flatnonzero(within_rows(first, window))
    anchors = _sliding_min(ngram_hashes(hashes, anchor_words), window - anchor_words + 1)
    return at, ngram_hashes(hashes, window)[at], anchors[at], first, *spaced_words(buf, starts, ends)


def _frequent_anchors(window: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            anchors = _anchored(part.column(0), window)[2]
            values, counts = np.unique(anchors, return_counts=True)
            often = counts >= max(8, len(anchors) * FREQUENT_SHARE)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None, *values[often].view(np.int64).tolist()], pa.int64()),
                    pa.array([len(anchors), *counts[often].tolist()], pa.int64()),
                ],
                ["anchor", "windows"],
            )

    return count


def _phrases(window: int, blocks: int, frequent: np.ndarray) -> Callable:
    """Windows of each slice, packed by reference block."""

    def packed(block, ids, tags, starts, counts, words=b""):
        codec = pa.Codec("zstd", compression_level=3)
        columns = [ids, tags, starts.astype(np.int32), counts.astype(np.int32), words]
        return [block, len(ids), len(words), *(codec.compress(bytes(c), asbytes=True) for c in columns)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, tags = part.column(0).to_numpy(), part.column(1).to_numpy()
            order = np.lexsort((tags, ids))
            ids, tags = ids[order], tags[order]
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
            ids, tags = ids[new], tags[new]
            at, prints, anchors, first, words, begins = _anchored(part.column(2).take(pa.array(order[new])), window)
            if not len(at):
                continue
            if len(frequent):
                anchors = np.where(np.isin(anchors, frequent), prints, anchors)
            known = repeated_windows(words, begins, at, prints, at, window)
            row = np.searchsorted(first, at, side="right") - 1
            rows = []

            def runs(chosen, key):
                """Starts and lengths of the runs of consecutive windows of one row and one key."""
                edge = np.ones(len(chosen), bool)
                edge[1:] = (np.diff(at[chosen]) != 1) | (np.diff(row[chosen]) != 0) | (np.diff(key) != 0)
                begin = np.flatnonzero(edge)
                return chosen[begin], np.diff(np.append(begin, len(chosen))), begin

            repeats = np.flatnonzero(known)
            if len(repeats):
                begin, counts, _ = runs(repeats, np.zeros(len(repeats), np.int8))
                rows.append(packed(int(anchors[0] % np.uint64(blocks)), ids[row[begin]], tags[row[begin]], at[begin] - first[row[begin]], counts))
            fresh = np.flatnonzero(~known)
            block = (anchors[fresh] % np.uint64(blocks)).astype(np.int64)
            by_block = np.argsort(block, kind="stable")
            fresh, block = fresh[by_block], block[by_block]
            begin, counts, offset = runs(fresh, block)
            numbers, cuts = np.unique(block[offset], return_index=True)
            cuts = np.append(cuts, len(offset))
            for number, i, j in zip(numbers.tolist(), cuts[:-1], cuts[1:], strict=True):
                b = begin[i:j]
                bounds = zip(begins[at[b]].tolist(), begins[at[b] + counts[i:j] + window - 1].tolist(), strict=True)
                sent = b"".join([words[k:m] for k, m in bounds])
                rows.append(packed(number, ids[row[b]], tags[row[b]], at[b] - first[row[b]], counts[i:j], sent))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] * 3 + [pa.binary()] * 5, strict=True)],
                ["block", "runs", "size", *_TYPES],
            )

    return cut


def _runs(ids: np.ndarray, tags: np.ndarray, position: np.ndarray) -> list[np.ndarray]:
    """Document, first window and length of each run of neighbouring windows."""
    edge = np.ones(len(ids), bool)
    edge[1:] = (np.diff(position) != 1) | (np.diff(ids) != 0) | (np.diff(tags) != 0)
    begin = np.flatnonzero(edge)
    return [ids[begin], tags[begin], position[begin], np.diff(np.append(begin, len(ids))).astype(np.int32)]


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    """The columns of all packets, each joined into one array."""
    runs, size = table.column("runs").to_pylist(), table.column("size").to_pylist()
    out = []
    for name, kind in _TYPES.items():
        bytes_each = size if name == "words" else [n * np.dtype(kind).itemsize for n in runs]
        packets = zip(table.column(name).to_pylist(), bytes_each, strict=True)
        out.append(np.frombuffer(b"".join([pa.decompress(packet, n, "zstd", asbytes=True) for packet, n in packets]), kind))
    return out


def _spans(window: int) -> Callable:
    def match(table: pa.Table) -> pa.Table:
        """Spans of windows that occur earlier in the block, and those found within single slices."""
        local = pc.equal(table.column("size"), 0)
        found = _unpacked(table.filter(local))[:-1]
        table = table.filter(pc.invert(local))
        if table.num_rows:
            ids, tags, starts, counts, buf = _unpacked(table)
            words = buf.tobytes()
            begin, end, _ = word_bounds(buf, np.array([0, len(buf)]))
            prints = ngram_hashes(word_hashes(buf, begin, end), window)
            first = np.cumsum(counts + window - 1) - (counts + window - 1)
            order = np.lexsort((starts, tags, ids))
            ids, tags, starts, counts, first = ids[order], tags[order], starts[order], counts[order], first[order]
            document = np.cumsum(np.append(0, (np.diff(ids) != 0) | (np.diff(tags) != 0)))
            phrase = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
            at, position = first[phrase] + within, (starts[phrase] + within).astype(np.int32)
            again = repeated_windows(words, np.append(begin, len(buf)), at, prints[at], document[phrase] << 32 | position, window)
            found = [np.concatenate(c) for c in zip(found, _runs(ids[phrase[again]], tags[phrase[again]], position[again]), strict=True)]
        return pa.table(found, names=["doc_id", "tag", "start", "length"])

    return match


def _kept_text(window: int) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            buf, offsets = text_buffer(part.column(1))
            data = buf.tobytes()
            spans = part.column(2)
            begin = spans.offsets.to_numpy() if len(spans) else np.zeros(1, np.int32)
            start, length = (spans.values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            totals, removed, texts = [], [], []
            for i in range(part.num_rows):
                words = data[offsets[i] : offsets[i + 1]].split()
                a, b = (begin[i], begin[i + 1]) if spans[i].is_valid else (0, 0)
                totals.append(len(words))
                if b > a:
                    edges = np.zeros(len(words) + 1, np.int32)
                    np.add.at(edges, start[a:b], 1)
                    np.add.at(edges, start[a:b] + length[a:b] + window - 1, -1)
                    kept = np.cumsum(edges[:-1]) == 0
                    words = list(itertools.compress(words, kept.tolist()))
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return keep


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of each row of ``docs``.

    Every word covered by ``window`` consecutive words whose sequence also starts
    earlier in the corpus is removed; the kept words are joined by one space.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("order_id"), F.hash("text").alias("tag"), "text"
    )
    counted = (
        docs.select("text").mapInArrow(_frequent_anchors(window), "anchor bigint, windows bigint")
        .groupBy("anchor").agg(F.sum("windows").alias("windows"))
        .where(F.col("anchor").isNull() | (F.col("windows") >= BLOCK_WINDOWS // 8))
        .collect()
    )
    total = sum(r.windows for r in counted if r.anchor is None)
    frequent = np.sort(np.array([r.anchor for r in counted if r.anchor is not None], np.int64).view(np.uint64))
    blocks = max(1, -(-total // BLOCK_WINDOWS))
    spans = (
        texts.mapInArrow(_phrases(window, blocks, frequent), _PHRASES)
        .groupBy("block").applyInArrow(_spans(window), _SPANS)
        .groupBy(F.col("doc_id").alias("span_id"), F.col("tag").alias("span_tag"))
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    return (
        docs.select("doc_id", "text")
        .join(
            spans,
            (F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))) == F.col("span_id")) & (F.hash("text") == F.col("span_tag")),
            "left",
        )
        .select("doc_id", "text", "spans")
        .mapInArrow(_kept_text(window), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_text string")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeats of earlier text, and a digest of what is kept."""
    kept = remove_repeated_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
