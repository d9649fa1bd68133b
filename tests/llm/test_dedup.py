"""Exact copies, near copies and repeated passages against brute-force versions."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import components, exact_dedup, near_dedup, passage_dedup
from claimlens.llm.words import spaced_words, word_bounds
from claimlens.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed=5, vocabulary=40):
    """Random texts with copies, edited copies, shared passages, odd white space, NULL and empty ones (all made up)."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = line(35), line(150)
    out = [None, "", " \n\t", "one", "one two three", "café x \x0b y\r\n" + passage, passage, base, base, "z " * 3000 + base]
    for i in range(40):
        edited = base.split()
        for _ in range(i % 7):
            edited[rng.randrange(150)] = f"new{rng.random()}"
        out += [" ".join(edited), line(rng.randrange(80)) + "\n" + passage + " " + line(rng.randrange(60))]
    return out


def removed_by_brute_force(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                gone[at : at + window] = [True] * window
            seen.add(key)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("window", [3, 20])
def test_repeated_passages(corpus, clash, monkeypatch, window):
    rows = list(enumerate(texts()))
    expected = removed_by_brute_force(rows, window)
    # Small limits, so that the few texts fill several blocks and have frequent anchors.
    monkeypatch.setattr(passage_dedup, "BLOCK_WINDOWS", 500)
    monkeypatch.setattr(passage_dedup, "SLICE_BYTES", 3000)
    got = passage_dedup.remove_repeated_passages(clash(corpus(rows).repartition(4)), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected


def test_repeated_passages_with_repeated_rows_and_empty_table(corpus):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (2, text), (None, text + " x")]
    got = sorted((r.doc_id or 0, r.n_removed) for r in passage_dedup.remove_repeated_passages(corpus(rows)).collect())
    assert got == [(0, 0), (1, 30), (1, 30), (2, 30)]
    assert passage_dedup.remove_repeated_passages(corpus([])).count() == 0


@pytest.mark.parametrize("hashes", [1, 7, 2**40])
def test_words_decide_about_windows_with_equal_hashes(hashes):
    # Made-up words from a small vocabulary, with a copied passage, hashed into very few values.
    rng = random.Random(hashes)
    words = [rng.choice("ab") * rng.randrange(1, 3) for _ in range(300)]
    words[200:260] = words[20:80]
    window = 6
    text, begin = spaced_words(*(lambda b: (b, *word_bounds(b, np.array([0, len(b)]))[:2]))(np.frombuffer("  ".join(words).encode(), np.uint8)))
    at = np.arange(len(words) - window + 1)
    keys = [tuple(words[i : i + window]) for i in at]
    prints = np.array([zlib.crc32(repr(k).encode()) % hashes for k in keys], np.uint64)
    got = passage_dedup.repeated_windows(text, begin, at, prints, at, window)
    assert got.tolist() == [k in keys[:i] for i, k in enumerate(keys)]


def test_long_words_of_regular_letters_are_no_repeats(corpus):
    # Made-up words of 1,024 letters that follow the two halves of a known pattern.
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    rest = " ".join(f"w{i}" for i in range(19))
    got = passage_dedup.remove_repeated_passages(corpus([(1, f"{a} {rest}"), (2, f"{b} {rest}")])).collect()
    assert [r.n_removed for r in got] == [0, 0]


def classes_by_brute_force(rows, threshold=0.8):
    sets = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        sets[i] = collections.Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))
    found = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = sum((sets[i] & sets[j]).values())
            if j < i and common >= threshold * (sum(sets[i].values()) + sum(sets[j].values()) - common) - 1e-9 and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = {k: low if v == high else v for k, v in found.items()}
    return found


def test_near_duplicate_classes(corpus, clash, monkeypatch):
    rows = list(enumerate(texts()))
    expected = classes_by_brute_force(rows)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    docs = clash(corpus(rows))
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == expected
    assert sorted(r.doc_id for r in got if r.kept) == sorted(set(expected.values()))
    kept = near_dedup.without_near_copies(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert near_dedup.near_duplicates(corpus([])).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 50).astype(np.uint64)
    a = rng.integers(1, 9, 50)
    b = np.where(rng.random(50) < 0.6, a, rng.integers(1, 20, 50))
    both = near_dedup.bag_minhash(np.repeat([0, 1], 50), np.tile(items, 2), np.concatenate([a, b]), 2, 8192)
    assert abs((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000)]
    got = collections.defaultdict(set)
    for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        got[r.component].add(r.node)
    assert sorted(map(len, got.values())) == [1, 100, 301]


def test_exact_copies(corpus, clash):
    rows = list(enumerate(texts()))
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    docs = clash(corpus(rows))
    got = {r.order_id: (r.keep_id, r.group_size, r.kept, r.digest) for r in exact_dedup.exact_copies(docs).collect()}
    assert got == expected
    # A digest that many different texts share: the full texts decide.
    weak = exact_dedup.exact_copies(docs, lambda text: F.length(text) % 3).collect()
    assert {r.order_id: (r.keep_id, r.group_size, r.kept) for r in weak} == {i: e[:3] for i, e in expected.items()}
    once = exact_dedup.without_exact_copies(docs.union(docs))
    assert once.columns == docs.columns and sorted(r.doc_id for r in once.collect()) == sorted(map(max, groups.values()))
    assert exact_dedup.exact_copies(corpus([])).count() == 0


def test_record_takes_later_deliveries(spark, corpus):
    record = work_dir(spark, "record")
    exact_dedup.deliver_digests(corpus([(1, "a"), (2, "b")]), record, 0)
    exact_dedup.update_record(spark, record)
    exact_dedup.deliver_digests(corpus([(7, "a"), (3, "c")]), record, 1)
    held = exact_dedup.update_record(spark, record).collect()
    assert sorted((r.keeper.order_id, r.group_size) for r in held) == [(2, 1), (3, 1), (7, 2)]
