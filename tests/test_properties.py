"""Property tests: column functions agree with plain statements of their rules on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlens.functions import first_digits_int, token_count

ALPHABET = st.sampled_from(list("0123456789 -.=yrs/an") + ["１", "٣", "\t"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=14)), min_size=1, max_size=60)


def expected_years(text):
    if text is None:
        return None
    m = re.search(r"[0-9]+", text, flags=re.ASCII)
    if not m:
        return None
    value = int(m.group(0))
    return value if value <= 2**31 - 1 else None


def expected_tokens(text):
    return None if text is None else len(text.split(" "))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_first_digits_and_token_count_follow_their_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", first_digits_int(F.col("t")).alias("y"), token_count(F.col("t")).alias("n")).collect()
    got = {r.i: (r.y, r.n) for r in rows}
    for i, t in enumerate(texts):
        assert got[i] == (expected_years(t), expected_tokens(t)), repr(t)


LINE_CHARS = st.sampled_from(['a', 'b', ',', '"', ' ', '1', 'é'])
LINES = st.lists(st.text(LINE_CHARS, max_size=16), min_size=1, max_size=60)


GROUPS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=-50, max_value=50).map(float)),
    min_size=1, max_size=400,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(GROUPS)
def test_exact_percentiles_match_sorted_positions(spark, rows):
    import math

    from claimlens.operators.quantiles import exact_percentiles

    df = spark.createDataFrame(rows, "k string, v double")
    # A small accuracy makes groups of 50+ rows take the bracketed path.
    got = {r.k: r for r in exact_percentiles(df, ["k"], "v", {"p25": 0.25, "p90": 0.9}, accuracy=5).collect()}
    groups: dict = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        xs = sorted(values)
        for name, p in (("p25", 0.25), ("p90", 0.9)):
            h = p * (len(xs) - 1)
            lo = math.floor(h)
            want = xs[lo] if h == lo else xs[lo] + (h - lo) * (xs[lo + 1] - xs[lo])
            assert math.isclose(got[k][name], want, rel_tol=1e-12, abs_tol=1e-12), (k, name)


RANKED = st.lists(
    st.tuples(st.sampled_from(["OH", "oh", None]), st.one_of(st.none(), st.integers(min_value=0, max_value=9))),
    min_size=1, max_size=120,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(RANKED)
def test_ranks_and_top_k_match_python(spark, rows):
    from claimlens.operators.ranking import dense_rank_by_value, top_k_with_ties

    df = spark.createDataFrame([(i, s, v) for i, (s, v) in enumerate(rows)], "i int, s string, v int")

    def rank(state, value):
        values = sorted({v for s, v in rows if s == state and v is not None}, reverse=True)
        has_null = any(s == state and v is None for s, v in rows)
        order = values + ([None] if has_null else [])
        return order.index(value) + 1

    ranked = {r.i: r.rk for r in dense_rank_by_value(df, ["s"], "v", "rk").collect()}
    assert ranked == {i: rank(s, v) for i, (s, v) in enumerate(rows)}
    top = sorted(r.i for r in top_k_with_ties(df, ["s"], "v", 3).collect())
    assert top == [i for i, (s, v) in enumerate(rows) if rank(s, v) <= 3]
