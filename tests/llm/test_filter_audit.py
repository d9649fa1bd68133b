"""The filter audit against a version that runs every order of the filters over the documents."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from claimlens.llm.filter_audit import failure_masks, filter_interactions, filter_orders
from tests.conftest import data_dir

LABELS = "doc_id long, quality int, toxic int"


def fails(text, repeated):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": repeated,
    }


def brute_force(rows, labels):
    """Every order applied to lists of documents; rows are (doc_id, text, source)."""
    rows = [(float("-inf") if i is None else i, t or "", s or "") for i, t, s in rows]
    first = {}
    for i, t, _ in rows:
        first[t] = min(first.get(t, i), i)
    marks = {}
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (False, False))
        marks[i] = good or quality == 1, bad or toxic == 1
    out = {}
    for part in {s for _, _, s in rows}:
        docs = [(fails(t, i > first[t]), *marks.get(i, (False, False))) for i, t, s in rows if s == part]
        total = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[0][letter]]
                left = [d for d in left if not d[0][letter]]
                total[letter] += len(gone)
                failing = sum(d[0][letter] for d in docs)
                alone = sum(d[0][letter] and sum(d[0].values()) == 1 for d in docs)
                steps.append(("".join(order), step, len(left), len(gone), failing - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone)))
        for order, step, *counts in steps:
            out[part, order, step] = (*counts, total[order[step - 1]])
    return out


def as_dict(df):
    rows = df.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture()
def odd_documents():
    # Made-up texts that fail single filters, several and none.
    plain = " ".join(f"word{i}" for i in range(220))
    dull = "same " * 300
    return [
        (1, plain, "web"), (2, plain, "web"), (3, plain + " #", "web"), (4, dull, "books"), (5, plain.upper(), "books"), (6, None, None),
        (7, "", ""), (None, "", "web"), (8, "short $", "web"), (9, dull + "%", "books"), (9, dull + "%", "books"), (10, "é" * 5_000_000, "web"),
        (11, "\t a\x0bb \n", None),
    ]


def test_every_order_matches_filtering_the_documents(spark, odd_documents):
    docs = spark.createDataFrame(odd_documents, "doc_id long, text string, source string")
    marks = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (8, None, 1), (9, 1, None), (9, 0, 0), (99, 1, 1), (None, 1, 1)]
    clashing = docs.withColumns({c: F.lit("mine") for c in ("part", "mask", "bits", "digest", "order_id", "words", "first", "quality")})
    expected = brute_force(odd_documents, marks)
    assert len(expected) == 3 * 600
    assert as_dict(filter_orders(failure_masks(clashing, spark.createDataFrame(marks, LABELS)), "ABCDE")) == expected


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_orders(failure_masks(docs, spark.createDataFrame([], LABELS)), "ABCDE").count() == 0


def test_whole_table(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert as_dict(filter_interactions(spark, folder)) == brute_force([tuple(r) for r in docs], [tuple(r) for r in labels])
