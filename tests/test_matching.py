"""Similar prescribers and fuzzy city matches against brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from claimlens import jobs
from claimlens.operators.fuzzy import close_matches
from tests.conftest import data_dir


def brute_similar(sets: dict[int, set[str]], threshold=0.5, k=3):
    out = []
    for a in sets:
        scored = []
        for b in sets:
            if a == b:
                continue
            shared = len(sets[a] & sets[b])
            j = shared / len(sets[a] | sets[b])
            if j >= threshold:
                scored.append((-j, b, shared, j))
        for _, b, shared, j in sorted(scored)[:k]:
            out.append((a, b, shared, j))
    return out


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_close_matches_equal_brute_force(spark):
    # Invented names, including accented letters and very short ones.
    left_names = [("A", "SPRINGFELD"), ("A", "ÖSTRA"), ("A", "X"), ("B", "SPRINGFIELD"), ("A", "PORTLND"), ("A", "")]
    right_names = [("A", "SPRINGFIELD"), ("A", "OSTRA"), ("A", "XY"), ("A", "PORTLAND"), ("A", "PORT"),
                   ("B", "SPRINGFIELD"), ("A", "AB"), ("A", "Y")]
    left = spark.createDataFrame(left_names, "blk string, val string")
    right = spark.createDataFrame(right_names, "blk string, val string")
    got = {(r.blk, r.val, r.candidate, r.distance) for r in close_matches(left, right, "blk", "val").collect()}
    want = {(lb, lv, rv, _lev(lv, rv)) for (lb, lv), (rb, rv) in itertools.product(left_names, right_names)
            if lb == rb and 1 <= _lev(lv, rv) <= 2}
    assert got == want


def test_fuzzy_city_matches_equal_brute_force(spark):
    folder = data_dir("sf0.01")
    got = {tuple(r) for r in jobs.fuzzy_city_matches(spark, folder).collect()}
    clean = jobs.cleaning.clean_rows_without_imputation(jobs._claims(spark, folder))
    norm = lambda s: s.strip(" ").upper() if s is not None else None
    dim = {(norm(r.state_id), norm(r.city)) for r in jobs._cities(spark, folder).collect()
           if r.state_id is not None and r.city is not None}
    counts: dict = {}
    for r in clean.select("presc_state", "presc_city").collect():
        if r.presc_state is not None and r.presc_city is not None:
            counts[(r.presc_state, r.presc_city)] = counts.get((r.presc_state, r.presc_city), 0) + 1
    want = set()
    for (st, city), n in counts.items():
        if (norm(st), norm(city)) in dim:
            continue
        for dst, dcity in dim:
            if dst == norm(st):
                d = _lev(norm(city), dcity)
                if 1 <= d <= 2:
                    want.add((st, city, dcity, d, n))
    assert got == want
