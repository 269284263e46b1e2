"""Unigram scores against plain Python; the model must predict held-out texts better than single words do."""

from __future__ import annotations

import bisect
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import votecast.llm.language_model as lm


@pytest.mark.parametrize("heavy", [1 << 20, 500])
def test_base_scores(spark, small_dir, monkeypatch, heavy):
    monkeypatch.setattr(lm, "HEAVY", heavy)
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    texts |= {-1: None, -2: " ", -3: "Neverseen neverseen", -4: "the " * 50_000}
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in texts.items()], "doc_id long, text string, score double")
    rows = lm.language_model_scores(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i in texts if not held[i] for w in tokens[i])
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), total)
        assert r.n_known == sum(w in counts for w in own)
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert r.base_score == pytest.approx(want, rel=1e-9)
        assert r.score < 0


@pytest.mark.parametrize("heavy", [0, 50, 1 << 20])
def test_every_pair_counts(spark, monkeypatch, heavy):
    monkeypatch.setattr(lm, "HEAVY", heavy)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(n)}" for n in rng.zipf(1.3, 60) if n < 10**6) for _ in range(200)]
    rows = lm.language_model_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") >= 150).collect()
    lines = [["<start>", *t.split(), "<end>"] for t in texts]
    word, pair = Counter(w for x in lines[:150] for w in x), Counter(p for x in lines[:150] for p in zip(x, x[1:]))
    total = sum(word.values()) - 150 + 1
    # A pair counts as often as the highest of these numbers that it reaches, wherever its count is kept.
    steps = [0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512, 768, 1024, 1536, 2048]
    excess = []
    for r in rows:
        want = 0.0
        for a, b in zip(lines[r.doc_id], lines[r.doc_id][1:]):
            alone, seen = max(word[b], 1) / total, steps[bisect.bisect(steps, pair[a, b]) - 1]
            want += math.log10(0.9 * seen / word[a] + 0.1 * alone if word[a] else alone)
        excess.append(r.score - want)
    # The filter takes few unseen pairs for seen ones, or a count for the next one, which raises a score a little.
    assert min(excess) > -1e-4
    assert np.mean(excess) < 0.5


def test_same_scores_in_many_parts(spark, small_dir, monkeypatch):
    """Neither the number of filter parts nor the share of pairs held by every worker changes what a pair counts."""
    def totals():
        return lm.held_out_scores(spark, small_dir).agg(F.sum("score"), F.sum("base_score"), F.sum("n_known")).first()

    whole = totals()
    monkeypatch.setattr(lm, "PART_TOKENS", 3000)
    monkeypatch.setattr(lm, "HEAVY", 300)
    split = totals()
    assert split[0] == pytest.approx(whole[0], rel=2e-3)
    assert (split[1], split[2]) == (pytest.approx(whole[1], rel=1e-9), whole[2])


def test_better_than_single_words(spark, medium_dir):
    scores = lm.held_out_scores(spark, medium_dir)
    r = scores.where("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert r.score > r.base


def test_filter_never_underestimates():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 2**63, 20_000).astype(np.uint64), rng.integers(1, 5000, 20_000)
    held = lm.CountFilter.of(keys, counts)
    assert (held.counts(keys) > counts / 1.51).all()
    assert (held.counts(keys) <= counts).mean() > 0.98
    assert (held.counts(rng.integers(0, 2**63, 20_000).astype(np.uint64)) > 0).mean() < 0.02


def test_empty_table(spark):
    assert lm.language_model_scores(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
    rows = lm.language_model_scores(spark.createDataFrame([(1, "a")], "doc_id long, text string"), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(2, 0, 0)]
