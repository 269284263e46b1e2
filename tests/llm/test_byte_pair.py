"""Ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from votecast.llm.byte_pair import decode_documents, encode_documents, load_codec

ODD = [None, "", " ", "\n\n  \t x", "aaaaaaaaaaa aaaa", "x" * 50_000, "don't we'll 12345 ½ ² ٣", "a<|endoftext|>b <|endoftext|>",
       "naïve café 你好 👩‍👩‍👧   x \x85y\x1cz \x00", "ab \r\n  cd​﻿e", "!!!???  ### $$$", "it's 's\n's ''s 'start 're'ves's !'s '", "<|endof", "text|>'s", "'", "s", "aaabaaa aabaabaaab", "é ﬁ Ⅷ"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_library(spark, small_dir, tokenizer_file):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    library, codec = Tokenizer.from_file(tokenizer_file), load_codec(tokenizer_file)
    encoded = encode_documents(docs, codec)
    ids = {r.doc_id: list(r.ids) for r in encoded.collect()}
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, codec).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want, text
        assert decoded[i] == library.decode(want, skip_special_tokens=False)


def test_every_character_splits_alike(tokenizer_file):
    library, codec = Tokenizer.from_file(tokenizer_file), load_codec(tokenizer_file)
    texts = ["a" + chr(c) + "1 " + chr(c) + chr(c) + "b" for c in range(0x3400) if not 0xD800 <= c < 0xE000]
    ids, bounds = codec.encode(pa.array(texts))
    wrong = [t for t, a, b, w in zip(texts, bounds, bounds[1:], library.encode_batch(texts, add_special_tokens=False))
             if ids[a:b].tolist() != w.ids]
    assert not wrong, [hex(ord(t[1])) for t in wrong][:50]


def test_broken_utf8_decodes_as_in_library(tokenizer_file):
    library, codec = Tokenizer.from_file(tokenizer_file), load_codec(tokenizer_file)
    ids, _ = codec.encode(pa.array(["👩 é 你"]))
    for cut in range(len(ids)):
        assert codec.decode(ids[cut:]) == library.decode(ids[cut:].tolist(), skip_special_tokens=False)


def test_empty_table(spark, tokenizer_file):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), load_codec(tokenizer_file)).count() == 0
