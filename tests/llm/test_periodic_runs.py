"""Runs and collapsed texts against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from votecast.llm.periodic_runs import collapse, find_runs, periodic_runs, run_summary


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(r):
    """Random words of a small alphabet with repeated and nested stretches put in."""
    words = [r.randint(1, r.choice([1, 2, 3, 30])) for _ in range(r.randint(0, 40))]
    for _ in range(r.randint(0, 4)):
        part = [r.randint(1, 3) for _ in range(r.randint(1, 6))] * r.randint(1, 7)
        at = r.randint(0, len(words))
        words[at:at] = part * r.choice([1, 1, 4]) + part[:r.randint(0, len(part))]
    return words


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_a_plain_search(seed):
    r = random.Random(seed)
    for _ in range(60):
        words = made_up_words(r)
        assert find_runs(np.array(words, np.int64)) == plain_runs(words), words


def test_long_texts():
    assert find_runs(np.ones(300_000)) == [(0, 300_000, 1)]
    period = np.random.default_rng(1).permutation(40_000) + 1
    assert find_runs(np.concatenate([[50_000], np.tile(period, 5), [50_001]])) == [(1, 200_000, 40_000)]
    assert find_runs(np.arange(1, 300_000)) == []


def test_collapse_keeps_one_period():
    words = "so it goes on and on and on and on and on it is".encode().split()
    runs = find_runs(np.unique(words, return_inverse=True)[1] + 1)
    assert runs == [(3, 9, 2)] and b" ".join(collapse(words, runs)) == b"so it goes on and it is"


def test_rows(spark):
    r = random.Random(99)
    texts = [" \t".join(f"wörd{w}" for w in made_up_words(r)) for _ in range(60)]
    rows = [*enumerate(texts), (0, texts[0]), (100, None), (101, " \n "), (None, "la " * 50)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    assert periodic_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]
    texts = dict(rows)
    got = run_summary(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        rest = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()
    assert run_summary(docs.limit(0)).count() == 0
