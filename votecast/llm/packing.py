"""Order-preserving packing of tokenised documents into fixed-size training sequences.

Each task lays the ids of its documents behind one another, in order, and cuts
them into windows of at most ``window`` ids. A cut lies at the end of a
document (free) or of a sentence (a small penalty for splitting a document);
stretches without either get spare cuts at a higher penalty. A window costs its
padding: up to ``window`` ids, none if its length is a power of two. The
cheapest chain of cuts is found by dynamic programming. The minimum over all
window starts in reach comes from a monotone queue, so each possible cut costs
constant time. What is left at the end of a task is cut into powers of two.

The documents are not shuffled: the packing of a partition depends on its own
rows only, and a task that is run again gives the same sequences.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.byte_pair import BytePairCodec, encoded_parts, load_codec

SENTENCE_CUT, SPARE_CUT = 2, 24
BLOCK_IDS = 1 << 19
END_ID = 0
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def sentence_ends(codec: BytePairCodec) -> np.ndarray:
    """For each id, whether a sentence can end with it: a full stop, question or exclamation mark, or line break."""
    pieces = [codec.piece_bytes[a:a + n].tobytes() for a, n in zip(codec.piece_starts, codec.piece_sizes)]
    return np.array([p.endswith((b".", b"!", b"?")) or b"\n" in p for p in pieces])


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, the start included, and the penalty of each.

    Where nothing ends for more than twice ``step`` ids, there is a spare cut every ``step`` ids.
    """
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalty[doc_ends] = penalty[0] = 0
    at = np.flatnonzero(penalty >= 0)
    at = at if at[-1] == len(ids) else np.append(at, len(ids))
    gaps = np.diff(at)
    for i in np.flatnonzero(gaps > 2 * step):
        penalty[at[i] + step:at[i + 1]:step] = SPARE_CUT
    penalty[-1] = max(penalty[-1], 0)
    at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def cheapest_cuts(at: np.ndarray, penalty: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every possible cut: the least cost of reaching it from the first one, and the cut before it."""
    index = np.full(at[-1] + 1, -1, np.int64)
    index[at] = np.arange(len(at))
    exact = []
    for k in range(window.bit_length()):
        to = np.flatnonzero(at >= 1 << k)
        origin = index[at[to] - (1 << k)]
        exact.append(np.stack([to, origin])[:, origin >= 0])
    joined = np.concatenate(exact, axis=1)
    to, origin = joined[:, np.argsort(joined[0], kind="stable")].tolist()
    to.append(len(at))
    places, penalties = at.tolist(), penalty.tolist()
    cost, before, queue, e = [0] * len(at), [0] * len(at), deque([(0, 0, 0)]), 0
    for j in range(1, len(at)):
        place = places[j]
        while queue[0][1] < place - window:
            queue.popleft()
        least, _, source = queue[0]
        least += window - place
        while to[e] == j:
            if cost[origin[e]] < least:
                source = origin[e]
                least = cost[source]
            e += 1
        cost[j] = least = least + penalties[j]
        before[j] = source
        least += place
        while queue and queue[-1][0] >= least:
            queue.pop()
        queue.append((least, place, j))
    return np.array(cost), np.array(before)


def cut_windows(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, window: int, last: bool) -> list[int]:
    """Ends of the windows, in order. Unless ``last``, ids behind the final cut wait for more documents."""
    at, penalty = possible_cuts(ids, doc_ends, ends_sentence, max(1, window // 16))
    cost, before = cheapest_cuts(at, penalty, window)
    near_end = int(np.searchsorted(at, len(ids) - window, "right"))
    j = min(near_end, len(at) - 1) + int(np.argmin(cost[near_end:])) if near_end < len(at) else len(at) - 1
    cuts = []
    while j:
        cuts.append(int(at[j]))
        j = before[j]
    cuts.reverse()
    if last:
        here = cuts[-1] if cuts else 0
        while here < len(ids):
            here += 1 << min((len(ids) - here).bit_length() - 1, window.bit_length() - 1)
            cuts.append(here)
    return cuts


def pack_documents(docs: DataFrame, codec: BytePairCodec, window: int = 1024, with_ids: bool = False) -> DataFrame:
    """Pieces of documents and their places in the packed sequences.

    Every document is its ids followed by id 0; a null or empty text is that id
    alone. ``start`` and ``length`` give the piece within its document of
    ``doc_tokens`` ids, ``sequence_id`` and ``offset`` its place. With
    ``with_ids`` the ids themselves follow. ``window`` is a power of two.
    Repeated ids and rows are packed as separate documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast((codec, sentence_ends(codec)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, ends_sentence = shared.value
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[np.ndarray] = []
        owners: list[tuple[int | None, int, int]] = []  # id, ids already packed, all ids

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequence
            ids = np.concatenate(waiting)
            doc_ends = np.cumsum([whole - gone for _, gone, whole in owners])
            out, d, a = [], 0, 0
            for b in cut_windows(ids, doc_ends, ends_sentence, window, last):
                place = a
                while place < b:
                    doc, gone, whole = owners[d]
                    stop = min(b, int(doc_ends[d]))
                    own = ids[place:stop]
                    out.append((doc, whole - int(doc_ends[d]) + place, stop - place, zlib.crc32(own.tobytes()), whole,
                                sequence, place - a, *([own] if with_ids else [])))
                    place = stop
                    d += stop == doc_ends[d]
                a, sequence = b, sequence + 1
            if d < len(owners):
                doc, gone, whole = owners[d]
                owners[d] = (doc, whole - int(doc_ends[d]) + a, whole)
            del owners[:d]
            waiting[:] = [ids[a:]]
            columns = list(zip(*out)) or [()] * (7 + with_ids)
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                arrays.append(pa.array(columns[7], pa.list_(pa.int32())))
                names.append("ids")
            return pa.RecordBatch.from_arrays(arrays, names=names)

        held = 0
        for batch in batches:
            for rows, ids, bounds in encoded_parts(bpe, batch):
                waiting.append(np.insert(ids, bounds[1:], END_ID).astype("<u4"))
                owners.extend((doc, 0, int(n) + 1) for doc, n in zip(rows.column("doc_id").to_pylist(), np.diff(bounds)))
                held += len(waiting[-1])
                if held >= BLOCK_IDS:
                    yield flush(False)
                    held = len(waiting[0])
        if held:
            yield flush(True)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(pack, PIECES + (", ids array<int>" if with_ids else ""))


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    codec = load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), codec)
