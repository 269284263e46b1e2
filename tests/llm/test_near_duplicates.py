"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from votecast.llm.near_duplicates import near_duplicate_groups


def brute_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        runs = [tuple(w[k:k + words]) for k in range(len(w) - words + 1)] or ([tuple(w)] if w else [])
        sets[i] = set(runs)
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                lo, hi = sorted((top(a), top(b)))
                group[hi] = lo
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one  TWO"), (5, "one"), (6, "x" * 200_000)]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(20, 300))]
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, component string")
    for words, similarity in ((3, 0.85), (5, 0.8)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
               for r in near_duplicate_groups(docs, words, similarity).collect()}
        assert got == brute_force(rows, words, round(similarity * 100))


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c")], schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in rows) == [(-1, None, True), (4, 4, True), (4, 4, True)]
