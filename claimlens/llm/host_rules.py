"""Quality rules for documents and for the hosts that publish them.

Each document is measured once. The base rules reject documents with too few words
or with too much repeated text. Two more signs, many symbols and many repeated
lines, count as failures of a host but reject no document by themselves.

The share of failing documents is worked out for each host. Small hosts tell little
about themselves, so their share is drawn towards the usual one: the hosts' shares
are taken as draws from a beta distribution whose two parameters are estimated from all
hosts by the method of moments, and the host's posterior mean is compared with
``max_host_failures``. Documents of a host above it are rejected with the host.

Cases: NULL text has no words and fails. Rows with a NULL host form one host. Repeated
rows are judged alike. An empty table gives an empty result. Other columns of any name
pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.tables import documents, saved
from claimlens.llm.words import WHITE_SPACE, mix, ngram_hashes, text_buffer, text_slices, within_rows, word_bounds, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_REPEATED_LINES = 0.3
MAX_HOST_FAILURES = 0.8
SLICE_BYTES = 4 << 20

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_row(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[at[1:]] - sums[at[:-1]]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", SLICE_BYTES):
        buf, offsets = text_buffer(part.column(1))
        starts, ends, first = word_bounds(buf, offsets)
        triples = ngram_hashes(word_hashes(buf, starts, ends), 3)
        at = np.flatnonzero(within_rows(first, 3))
        row = np.searchsorted(first, at, side="right") - 1
        keys = triples[at] ^ mix(row.astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found = np.concatenate([order[1:][same], order[:-1][same]])
        repeated = np.zeros(len(starts), bool)
        for k in range(3):
            repeated[at[found] + k] = True
        data = buf.tobytes()
        lines = []
        for i, j in zip(offsets[:-1], offsets[1:], strict=True):
            full = [x for x in data[i:j].split(b"\n") if x.strip()]
            lines.append((len(full), len(full) - len(set(full))))
        n_lines, n_dup = np.array(lines, np.int64).T
        letters = ~WHITE_SPACE[buf] & ((buf & 0xC0) != 0x80)
        counts = [np.diff(first), _per_row(letters, offsets), _per_row(_SYMBOL[buf], offsets), n_lines, n_dup, _per_row(repeated, first)]
        yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c, pa.int64()) for c in counts)], ["row", "text", *_COUNTS])


def _measure_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.drop_columns(["text"]) for batch in _measure(batches))


def rule_counts(docs: DataFrame, carried: Column, text: str = "text", keep_text: bool = False) -> DataFrame:
    """The rules' counts for each row of ``docs``, beside the struct column ``carried`` as ``row`` and, on request, ``text``."""
    chosen = docs.select(carried.alias("row"), F.col(text).alias("text"))
    kept = list(chosen.schema) if keep_text else [chosen.schema["row"]]
    schema = T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in _COUNTS)])
    counted = chosen.mapInArrow(_measure if keep_text else _measure_only, schema)
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", base)


def host_verdicts(counted: DataFrame, host: Column, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``host``, ``failure_rate`` (shrunk towards the usual one) and ``host_rejected`` for each host."""
    failed = (
        F.col("base_failed")
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines"))
    )
    hosts = saved(counted.groupBy(host.alias("host")).agg(F.count("*").alias("docs"), F.sum(failed.cast("int")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("docs")
    mean, spread, inverse = hosts.agg(F.sum("failures") / F.sum("docs"), F.var_samp(rate), F.avg(1 / F.col("docs"))).first()
    noise = (mean or 0.0) * (1 - (mean or 0.0))
    between = max((spread or 0.0) - noise * (inverse or 0.0), noise * 1e-4)
    strength = max(noise / between - 1, 0.0) if between else 0.0
    shrunk = (F.col("failures") + strength * (mean or 0.0)) / (F.col("docs") + strength)
    return hosts.select("host", shrunk.alias("failure_rate"), (shrunk > max_failures).alias("host_rejected"))


def judged(counted: DataFrame, host: Column, verdicts: DataFrame) -> DataFrame:
    """``counted`` with ``failure_rate`` of the row's host and the verdict ``kept``."""
    return (
        counted.join(verdicts, host.eqNullSafe(F.col("host")))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )


def documents_passing_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host does, with their columns unchanged.

    The texts are measured twice instead of being shuffled to their verdicts.
    """
    of = F.col(f"row.{host}")
    verdicts = host_verdicts(rule_counts(docs, F.struct(host)), of)
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    kept = judged(rule_counts(docs, others, keep_text=True), of, verdicts).where("kept")
    return kept.select(*("text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' counts and the verdict for every document; a document's host is its source."""
    counted = saved(rule_counts(documents(spark, data_dir), F.struct("doc_id", "source")), "rule-counts")
    of = F.col("row.source")
    return judged(counted, of, host_verdicts(counted, of)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate"
    )
