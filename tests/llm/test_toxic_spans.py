"""The chain's marginals against enumeration, and scores on held-out labels."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from votecast.llm.toxic_spans import ToxicSpanModel, fit_sample, toxicity, toxicity_report


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    model = ToxicSpanModel()
    model.weights = rng.normal(size=64)
    model.bias, model.start, model.step = 0.3, -0.7, rng.normal(size=(2, 2))
    sizes = [7, 0, 1, 9]
    bounds = np.cumsum([0, *sizes])
    slots = rng.integers(0, 64, (5, bounds[-1]))
    got = model.marginals(slots, bounds)
    own = model.weights[slots].sum(axis=0) + model.bias
    for a, b in zip(bounds, bounds[1:]):
        total, toxic = 0.0, np.zeros(b - a)
        for states in itertools.product((0, 1), repeat=int(b - a)):
            states = np.array(states, int)
            value = (own[a:b] * states).sum() + model.step[states[:-1], states[1:]].sum() + (model.start * states[0] if len(states) else 0)
            # The chain enters its first state from "clean", as the messages do.
            total += np.exp(value)
            toxic += np.exp(value) * states
        assert np.allclose(got[a:b], toxic / total)


def test_long_text_equals_short_blocks():
    model = ToxicSpanModel()
    model.weights = np.linspace(-3, 3, 64)
    model.step = np.array([[3.0, -3.0], [-3.0, 3.0]])
    slots = np.random.default_rng(3).integers(0, 64, (5, 3000))
    whole = model.marginals(slots, np.array([0, 3000]))
    assert np.allclose(whole[:200], model.marginals(slots[:, :1100], np.array([0, 1100]))[:200], atol=1e-6)


def test_held_out_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = toxicity_report(spark, medium_dir).where("held_out").join(labels, "doc_id").collect()
    clean, toxic = ([r.predicted for r in rows if r.toxic == t] for t in (0, 1))
    assert sum(clean) <= 0.05 * len(clean) and sum(toxic) >= 0.5 * len(toxic)


def test_odd_rows(spark):
    # Made-up insults in every fourth text.
    rows = [(i, f"quiet words number {i} " + ("you zorgling fool zorglang" if i % 4 == 0 else "and so on")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, " "), (None, "zorgling é zorglung"), (0, rows[0][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    model = fit_sample(docs, labels)
    scored = toxicity(docs.withColumn("toxicity", docs.doc_id), model).collect()
    assert len(scored) == 404
    for r in scored:
        if r.doc_id is not None and r.doc_id < 400:
            assert (r.toxicity > 0.5) == (r.doc_id % 4 == 0)
        found = [(r.text or "").encode()[s.start:s.stop].decode() for s in r.toxic_spans]
        assert bool(found) == ("zorg" in (r.text or "")) and all("zorg" in f for f in found)
    assert toxicity(docs.limit(0), ToxicSpanModel()).count() == 0


def test_rare_toxic_documents_are_learnt(spark):
    # Made-up insults in one of 500 texts, far fewer than a plain sample of 200 rows would hold.
    rows = [(i, f"quiet words number {i} " + ("you zorgling fool" if i % 500 == 0 else "and so on"), int(i % 500 == 0)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity(docs, fit_sample(docs, docs, sample_rows=200)).collect()
    assert all((r.toxicity >= 0.3) == (r.toxic == 1) for r in scored)


def test_nothing_learnt_keeps_documents(spark):
    docs = spark.createDataFrame([(i, f"quiet words number {i}") for i in range(20)], "doc_id long, text string")
    for label in ("0", "1", "null"):
        model = fit_sample(docs, docs.selectExpr("doc_id", f"cast({label} as int) as toxic"))
        assert toxicity(docs, model).where("toxicity < 0.3").count() == 20
