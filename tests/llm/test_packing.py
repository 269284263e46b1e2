"""Packed pieces restore every document; cuts cost no more than any other chain of cuts."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from votecast.llm.byte_pair import load_codec
from votecast.llm.packing import cheapest_cuts, pack_documents


@pytest.fixture(scope="module")
def codec():
    return load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_pieces(rows, texts, codec, window):
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
        documents[r.doc_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
    padding = 0
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= window
        padding += 0 if end & (end - 1) == 0 else window - end
    for i, text in texts.items():
        ids, _ = codec.encode(pa.array([text], pa.string()))
        pieces = sorted(documents[i], key=lambda r: r.start)
        assert [x for r in pieces for x in r.ids] == [*ids.tolist(), 0]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids) + 1}
    return padding


def test_pieces_restore_documents(spark, small_dir, codec):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    texts |= {-1: None, -2: "", -3: "x1 " * 9000, -4: "Yes. " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for window, share in ((1024, 0.03), (128, 0.2)):
        rows = pack_documents(docs.repartition(2), codec, window, with_ids=True).collect()
        padding = check_pieces(rows, texts, codec, window)
        assert padding < share * sum(r.length for r in rows)


def test_cuts_are_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(30):
        at = np.cumsum(np.append(0, rng.integers(1, 14, 40)))
        penalty = rng.integers(0, 5, len(at))
        cost, _ = cheapest_cuts(at, penalty, 16)
        best = [0]
        for j in range(1, len(at)):
            sizes = [(i, at[j] - at[i]) for i in range(j) if at[j] - at[i] <= 16]
            best.append(penalty[j] + min(best[i] + (0 if n & (n - 1) == 0 else 16 - n) for i, n in sizes))
        assert cost.tolist() == best


def test_empty_table(spark, codec):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), codec).count() == 0
