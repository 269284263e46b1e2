"""Distances and favoured terms against a plain count of every term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from votecast.llm.source_divergence import _distances, source_divergence

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, share int, blocks string"


def plain_audit(rows, min_documents, top_terms=50):
    """The same report with dictionaries, one term and one pair of sources at a time."""
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in LETTERS.findall(text or "")]
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang in {key[0] for key in counts}:
        kept = [t for t, n in seen[lang].items() if n >= min_documents]
        groups = {s: c for (la, s), c in counts.items() if la == lang}
        whole = sum(groups.values(), Counter())

        def share(count, t):
            return 1 + 10**9 * (count[t] + 5) // (sum(count[k] for k in kept) + 5 * len(kept))

        for source, count in groups.items():
            pairs = [(sum(abs(share(count, t) - share(c, t)) for t in kept), s) for s, c in groups.items() if s != source]
            terms = [(share(count, t) - share(whole, t), t) for t in kept if count[t] and share(count, t) > share(whole, t)]
            for part, items in (("pair", pairs), ("term", terms)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)
                        if part == "pair" or i < top_terms}
    return out


def odd_rows():
    rng = np.random.default_rng(3)
    words = ["Alpha", "beta", "ÉTÉ", "été", "naïve", "x1y", "don't", "zeta", "gamma delta", "ǅ", "omega"]
    rows = []
    for i in range(300):
        source = ["web", "web", "news", "", None, "forum"][int(rng.integers(6))]
        text = " ".join(rng.choice(words, int(rng.integers(0, 12)), p=np.arange(1, 12) / 66))
        rows.append((text, ["en", "en", None, "de"][int(rng.integers(4))], source, 1, "x"))
    return rows + [(None, "en", "web", 1, "x"), (None, "fr", "solo", 1, "x"), ("one two", "it", "a", 1, "x"), (None, "it", "b", 1, "x"),
                   ("beta " * 30_000, "en", "long", 1, "x")] + rows[:20]


def test_report_equals_plain_counts(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    for least in (2, 30):
        got = [tuple(r) for r in source_divergence(docs, least).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_audit(odd_rows(), least)


def test_few_terms_are_listed_and_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    got = {tuple(r) for r in source_divergence(docs, 2, top_terms=2).collect()}
    assert got == plain_audit(odd_rows(), 2, top_terms=2)
    assert source_divergence(docs.limit(0)).count() == 0


def test_matrix_products_equal_single_differences():
    rng = np.random.default_rng(5)
    for terms, sources in ((0, 3), (1, 1), (700, 7), (5, 2000)):
        shares = rng.integers(1, 40, (terms, sources))
        some = rng.integers(0, sources, 20)
        got = _distances(shares)
        for s in some:
            assert (got[s] == np.abs(shares - shares[:, [s]]).sum(axis=0)).all()
