"""Row counts, slots and togetherness of balanced shards."""

from __future__ import annotations

import zlib
from collections import defaultdict

from votecast.llm.sharding import balanced_shards, cut_links


def check(rows, texts, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(texts)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    want = sorted((i if i is not None else -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.size, r.text_crc32) for r in rows) == want


def test_balanced_and_together(spark):
    texts = [(i, f"text {i}") for i in range(300)] + [(300 + i, f"copy {i % 40}") for i in range(200)]
    texts += [(500 + i, "one text that a third of all rows share") for i in range(260)]
    texts += [(None, "x"), (5, "text 5"), (5, "text 5"), (900, None), (901, "")]
    placed = balanced_shards(spark.createDataFrame(texts, "doc_id long, text string"), shards=8).cache()
    check(placed.collect(), texts, 8)
    links = cut_links(placed.where("doc_id between 300 and 499")).first()
    assert links.documents == 200 and links.apart <= 20


def test_small_tables(spark):
    schema = "doc_id long, text string, shard int"
    assert balanced_shards(spark.createDataFrame([], schema)).count() == 0
    texts = [(1, "a", 3), (2, None, 4)]
    check(balanced_shards(spark.createDataFrame(texts, schema)).collect(), [t[:2] for t in texts], 16)
