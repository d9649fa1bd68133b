"""Words with regular patterns of letters stay apart in everything that hashes words."""

import pytest

from claimlens.llm.near_dedup import near_duplicates
from claimlens.llm.passage_dedup import remove_repeated_passages
from claimlens.llm.set_join import linked_documents


@pytest.fixture()
def patterns():
    """Two words of 1,024 letters in which a and b swap places, laid out so that polynomial hashes modulo 2^64 agree."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_patterned_words_are_not_repeats(spark, corpus, patterns):
    rest = " ".join(f"w{i}" for i in range(19))
    docs = corpus([(1, f"{patterns[0]} {rest}"), (2, f"{patterns[1]} {rest}")])
    assert {r.n_removed for r in remove_repeated_passages(docs).collect()} == {0}


def test_patterned_words_make_different_documents(spark, corpus, patterns):
    docs = corpus(list(enumerate(patterns)))
    assert {r.class_id for r in near_duplicates(docs).collect()} == {0, 1}
    assert {r.component_id for r in linked_documents(docs).collect()} == {0, 1}
