"""Resolved revisits against a plain search over all captures. The captures are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from votecast.llm.revisits import KEPT_HEADERS, canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, address string"


def test_matches_plain_search(spark):
    rng, start = random.Random(4), datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        page = 0 if i % 3 == 0 else rng.randrange(40)
        headers = {"etag": str(rng.randrange(2)), "date": str(i), "content-length": str(i)}
        rows.append((i, f"http://Site.example/{page}?utm_source=a", start + timedelta(minutes=rng.randrange(900)),
                     rng.choice([200, 304, 304, 500]), rng.choice([headers, {"date": str(i)}, None]), "x"))
    rows += [(5000, None, start, 304, None, ""), (5001, "http://site.example/0", None, 304, None, ""),
             (5002, "http://site.example/0", None, 200, None, "")]
    got = {r.record_id: (r.response_id, r.outcome, r.headers)
           for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {}
    for i, url, at, status, headers, _ in rows:
        if status != 304:
            continue
        bases = [] if url is None or at is None else [
            (r[2], r[0], r[4] or {}) for r in rows
            if r[3] == 200 and r[1] and r[2] and r[1].split("/")[3][:3].split("?")[0] == url.split("/")[3][:3].split("?")[0] and r[2] < at]
        headers = headers or {}
        if not bases:
            want[i] = (None, "no_response", None)
            continue
        _, base, stored = max(bases, key=lambda b: b[:2])
        if "etag" in headers and "etag" in stored and headers["etag"] != stored["etag"]:
            want[i] = (None, "changed", None)
        else:
            want[i] = (base, "resolved", stored | {k: v for k, v in headers.items() if k not in KEPT_HEADERS})
    assert got == want


def test_canonical_addresses(spark):
    cases = {"HTTPS://Example.com:443/A/?utm_source=x&b=1&gclid=y#top": "example.com/A/?b=1", "http://example.com/": "example.com",
             "http://example.com?gclid=1": "example.com",
             "http://example.com/f?ref=main": "example.com/f?ref=main", "http://example.com/f?ref=dev": "example.com/f?ref=dev"}
    rows = spark.createDataFrame([(u,) for u in cases], "u string").select("u", canonical_url(F.col("u")))
    assert dict(map(tuple, rows.collect())) == cases


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
