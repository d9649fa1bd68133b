"""Linked document sets against comparing every pair."""

import random
import re

import numpy as np
import pytest

from claimlens.llm import set_join
from claimlens.llm.set_join import joining_links, linked_documents, similar_document_sets
from tests.conftest import data_dir


def shingle_set(text, n=4):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, percent=85):
    """(doc_id, set size, least linked doc_id) by comparing all pairs of (doc_id, text) rows."""
    sets = [shingle_set(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                common = len(a & b)
                if 100 * common >= percent * (len(a) + len(b) - common):
                    label = [label[i] if x == label[j] else x for x in label]
    first = {}
    for (i, _), x in zip(rows, label):
        first[x] = min(first.get(x, i), i)
    return sorted((i, len(s), first[x]) for (i, _), s, x in zip(rows, sets, label))


def families(seed, groups=12, copies=9):
    """Made-up texts: chains of copies that drift apart word by word, with shared passages and very short ones."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(4000)}"
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(groups):
        words = [word() for _ in range(rng.choice([2, 5, 12, 60, 150, 300]))] + passage * rng.randrange(2)
        for _ in range(copies):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = word()
            if rng.random() < 0.3:
                words.append(word())
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, block", [(1, 1_000_000), (2, 300)])
def test_chains_of_drifting_copies(spark, corpus, seed, block, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_ELEMENTS", block)
    monkeypatch.setattr(set_join, "BROADCAST_ROWS", 0 if block < 1_000 else 1_000)
    rows = families(seed)
    found = sorted(tuple(r) for r in linked_documents(corpus(rows).repartition(4)).collect())
    assert found == brute_force(rows)
    assert len({c for *_, c in found}) < 0.8 * len(rows)


def test_odd_rows(spark, corpus, clash):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (5, "one"), (6, "a b c d e"), (7, "A b\tc d  e"), (8, "É x y z"), (9, "é x y z")]
    found = sorted(tuple(r) for r in linked_documents(clash(corpus(rows))).collect())
    assert found == brute_force(rows)
    assert (7, 2, 6) in found and (9, 1, 9) in found and (2, 0, 2) in found
    assert {tuple(r) for r in linked_documents(corpus([(None, "a b"), (3, "a b")])).collect()} == {(None, 1, None), (3, 1, None)}


def test_no_documents(spark, corpus):
    assert linked_documents(corpus([])).count() == 0


def test_very_long_copies(spark, corpus):
    words = [f"w{i}" for i in range(600_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:550_000])), (3, " ".join(words[:300_000]))]
    assert sorted(tuple(r) for r in linked_documents(corpus(rows)).collect()) == [(1, 599_997, 1), (2, 549_997, 1), (3, 299_997, 3)]


def test_whole_table(spark):
    folder = data_dir("sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in similar_document_sets(spark, folder).collect()) == brute_force(rows)


def test_intersections_taken_over_from_the_set_before():
    rng = np.random.default_rng(3)
    base = rng.permutation(5000)[:400].astype(np.uint64)
    sets = [np.unique(np.where(rng.random(400) < rate, rng.integers(0, 5000, 400).astype(np.uint64), base)) for rate in np.linspace(0, 0.2, 30)]
    links = joining_links(sets, np.arange(30), np.ones(30, bool), 85)
    label = list(range(30))
    for i, j in links:
        common = len(np.intersect1d(sets[i], sets[j]))
        assert 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common)
        assert label[i] != label[j]
        label = [label[i] if x == label[j] else x for x in label]
    for i in range(30):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            assert label[i] == label[j] or 100 * common < 85 * (len(sets[i]) + len(sets[j]) - common)
