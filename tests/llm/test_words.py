"""Words that differ get different hashes, also when made to collide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from votecast.llm.near_duplicates import near_duplicate_groups
from votecast.llm.words import span_hashes, split_words, text_bytes


def thue_morse(letters: str, doublings: int = 10) -> str:
    """A word and, with the letters swapped, its twin: sums over powers of an odd base cannot tell them apart."""
    a, b = letters
    for _ in range(doublings):
        a, b = a + b, b + a
    return a


def test_crafted_words_are_told_apart():
    one, two = thue_morse("ab"), thue_morse("ba")
    words = split_words(pa.array([f"{one} {two} {one.upper()} short"]))
    assert words.hashes[0] != words.hashes[1] and words.hashes[0] == words.hashes[2]
    data, _ = text_bytes(pa.array([one + two + one.upper()]))
    n = len(one)
    assert len(set(span_hashes(data, np.array([0, n, 2 * n]), np.array([n, 2 * n, 3 * n])).tolist())) == 3


def test_documents_of_crafted_words_are_not_grouped(spark):
    docs = spark.createDataFrame([(1, thue_morse("ab")), (2, thue_morse("ba"))], "doc_id long, text string")
    assert near_duplicate_groups(docs).where("kept").count() == 2
