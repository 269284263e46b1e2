"""Secrets under random layers of encoding. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import random
import zlib
from urllib.parse import quote

import pytest

from votecast.llm.secret_scan import find_secrets, scan_secrets, secret_report

KEY = "AKIAMADEUPFORTEST42"
ENCODERS = {
    "percent": lambda s, r: "".join(quote(c, safe="") if r.random() < 0.5 and quote(c, safe="") != c else f"%{ord(c):02X}" if c.isascii() else quote(c) for c in s),
    "backslash": lambda s, r: "".join(f"\\u{ord(c):04x}" if r.random() < 0.7 else f"\\x{ord(c):02x}" if ord(c) < 256 else c for c in s),
    "reference": lambda s, r: "".join(f"&#{ord(c)};" if r.random() < 0.5 else f"&#x{ord(c):x};" for c in s),
    "base64": lambda s, r: base64.b64encode(s.encode()).decode(),
    "url-safe base64": lambda s, r: base64.urlsafe_b64encode(s.encode()).decode().rstrip("="),
    "gzip": lambda s, r: base64.b64encode(gzip.compress(s.encode())).decode(),
    "twice packed": lambda s, r: base64.b64encode(bz2.compress(zlib.compress(s.encode()))).decode(),
}


def kinds(text):
    return {(kind, text[a:b]) for kind, a, b, _ in find_secrets(text)}


def test_secrets_in_plain_sight():
    text = f'é API_Key: "abc/DEF+123=" token=short {KEY}, AKIASHORT {"0af" * 6} and 0123456789abcde'
    assert find_secrets(text) == [("assign", 2, 24, ""), ("access", 38, 57, ""), ("hex", 69, 87, "")]
    assert text[2:24] == 'API_Key: "abc/DEF+123='
    # A match that is too short still takes up its characters.
    assert find_secrets("secret=secret: abcdefghijklmnop") == []


@pytest.mark.parametrize("seed", range(40))
def test_nested_layers_are_unwrapped_and_placed(seed):
    r = random.Random(seed)
    hidden, names = f" {KEY} ", []
    for _ in range(r.randint(1, 4)):
        names.append(r.choice(list(ENCODERS)))
        hidden = ENCODERS[names[-1]](hidden, r)
    text = f"naïve text é {hidden} and more"
    places = [(a, b) for kind, a, b, _ in find_secrets(text) if kind == "access"]
    begin = text.index(hidden)
    assert places and all(begin <= a < b <= begin + len(hidden) for a, b in places), names


def test_places_are_exact_through_escapes():
    for name in ("percent", "backslash", "reference"):
        start = ENCODERS[name]("é ", random.Random(1))
        hidden = ENCODERS[name](KEY, random.Random(2))
        assert ("access", hidden) in kinds(f"x {start}{hidden} y")
    # Begins in plain text and goes on encoded.
    assert ("assign", "password%3Dabcdefgh%69jkl") in kinds("the password%3Dabcdefgh%69jkl end")
    inside = base64.b64encode(f"abc{KEY}xyz".encode()).decode()
    (_, a, b, layers), = find_secrets(f"see {inside} there")
    assert layers == "base64" and base64.b64decode(inside[a - 4:b - 4] + "==") == KEY.encode()


def test_broken_and_hostile_encodings_end():
    assert find_secrets("%25" * 2000 + " &#9999999; \\ud800 %F4%BF%BF%BF \\U99999999") == []
    bomb = base64.b64encode(gzip.compress(b"a" * 30_000_000)).decode()
    (kind, a, b, _), = [s for s in find_secrets(f"x {bomb} {KEY}") if s[0] == "unread"]
    assert (a, b) == (2, 2 + len(bomb.rstrip("=")))
    assert ("access", KEY) in kinds(f"x {bomb} {KEY}")
    cut = base64.b64encode(gzip.compress(KEY.encode() * 30)[:40]).decode()
    find_secrets(cut)


def test_rows(spark, small_dir):
    rows = [(1, KEY, 7), (1, KEY, 7), (2, None, None), (None, "", 1), (3, "word " * 400_000 + KEY, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    found = scan_secrets(docs).select("doc_id", "secrets.kind", "secrets.start").collect()
    assert sorted((r.doc_id or 0, tuple(r.kind), tuple(r.start)) for r in found) == [
        (0, (), ()), (1, ("access",), (0,)), (1, ("access",), (0,)), (2, (), ()), (3, ("access",), (2_000_000,))]
    assert scan_secrets(docs.limit(0)).count() == 0


def test_report_counts_and_digests(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    report = secret_report(spark, small_dir).collect()
    assert len(report) == len(texts)
    for r in report:
        plain = [s for s in find_secrets(texts[r.doc_id]) if s[3] == ""]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in plain) for kind in ("assign", "access", "hex")]
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b, _ in plain)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(r.spans.split(","))
