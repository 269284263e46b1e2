"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

``BytePairCodec`` reads a tokenizer file of the ``tokenizers`` library
(byte-level BPE) and gives the same ids. The words of a batch are cut by
character class in one pass over its bytes. New words lie behind one another in
one flat array of symbols; each round merges the lowest-ranked neighbouring
pair of every word at once, with ranks found by binary search over the sorted
pair keys, until no word holds a known pair. Words seen before in the same task
are looked up by their hash instead.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.words import span_hashes, text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WORD_SLOTS = 1 << 20
PART_BYTES = 1 << 20
NO_RANK = np.int64(1) << 40


def _character_classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    characters = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "." for c in range(0x110000))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, characters):
            classes[found.start():found.end()] = kind
    return classes


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code point and first byte of every character of UTF-8 data."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.int32)
    wide = np.flatnonzero(points >= 0x80)
    lead, first = points[wide], at[wide]
    extra = 1 + (lead >= 0xE0) + (lead >= 0xF0)
    value = lead & (0x3F >> extra)
    for i in range(1, 4):
        more = extra >= i
        value[more] = value[more] << 6 | (data[first[more] + i] & 0x3F)
    points[wide] = value
    return points, at


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + size]`` behind one another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class WordMemory:
    """Ids of words met before, found by hash; tasks that run one after another in a worker share it."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.slot_hash, self.slot_entry = np.zeros(WORD_SLOTS, np.uint64), np.zeros(WORD_SLOTS, np.int64)
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)


_memories: dict[str, WordMemory] = {}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary; holds only arrays, so it is small to broadcast."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        # Byte-level vocabularies write bytes as printable characters: printable ones as
        # themselves, all others as the characters from U+0100 on, in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        char_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(char_byte[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_sizes = np.array([len(p) for p in pieces], np.int64)
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in char_byte.items():
            self.byte_ids[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.classes = _character_classes()
        self.fingerprint = hashlib.sha256(tokenizer_json.encode()).hexdigest()
        self._memory = _memories.setdefault(self.fingerprint, WordMemory())

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_memory"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._memory = _memories.setdefault(self.fingerprint, WordMemory())

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First byte of every word of the texts that begin at ``offsets``.

        A word is a run of letters, of numbers or of other characters, with one
        blank before it if there is one, or white space; after an apostrophe
        the ``CONTRACTIONS`` stand alone. No word reaches over two texts, and a
        special token is a word of its own.
        """
        points, at = _code_points(data)
        kind = self.classes[points]
        opens = np.zeros(len(data) + 1, dtype=bool)
        opens[offsets] = True
        whole = []
        for token in map(str.encode, self.special):
            found = data.tobytes().find(token) if len(token) <= len(data) else -1
            while found >= 0:
                end = found + len(token)
                if not opens[found + 1:end].any():
                    whole.append((found, end))
                    opens[[found, end]] = True
                found = data.tobytes().find(token, end)
        opens = opens[at]
        before, after = np.roll(kind, 1), np.roll(kind, -1)
        closes = np.roll(opens, -1)
        start = opens | (kind != before)
        start |= (kind == SPACE) & (after != SPACE) & ~closes
        start &= opens | (kind == SPACE) | (np.roll(points, 1) != 0x20)
        quotes = np.flatnonzero((points == 0x27) & start & ~closes)
        ahead = np.append(points, [0, 0, 0])
        bounds = np.append(opens, [True, True, True])
        for letters in CONTRACTIONS:
            n = len(letters)
            own = quotes[np.logical_and.reduce([(ahead[quotes + 1 + i] == ord(c)) & ~bounds[quotes + 1 + i]
                                                for i, c in enumerate(letters)])]
            start[own + 1] = False
            own = own[own + n + 1 < len(start)]
            start[own + n + 1] |= kind[own + n + 1] == LETTER
        starts = at[start]
        for a, b in whole:
            starts = starts[(starts <= a) | (starts >= b)]
        return starts

    def merge_words(self, joined: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as bytes behind one another, and how many ids each has. No word is empty."""
        symbols, word = self.byte_ids[joined], np.repeat(np.arange(len(lengths)), lengths)
        last = np.append(word[:-1] != word[1:], True)

        def ranks(at: np.ndarray) -> np.ndarray:
            key = symbols[at] << 32 | symbols[np.minimum(at + 1, len(symbols) - 1)]
            found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            return np.where((self.pair_keys[found] == key) & ~last[at], self.pair_ranks[found], NO_RANK)

        rank = ranks(np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, last[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            over = best == NO_RANK
            done.append((word[over], symbols[over]))
            hit = (rank == best) & ~over
            # In a run such as "aaaa" every second pair is merged, from the left.
            touching = np.flatnonzero(hit[1:] & hit[:-1])
            if len(touching):
                places = np.arange(len(hit))
                hit &= (places - np.maximum.accumulate(np.where(hit, -1, places))) % 2 == 1
            merged = np.flatnonzero(hit)
            symbols[merged], last[merged] = self.merged[rank[merged]], last[merged + 1]
            keep = ~over
            keep[merged + 1] = False
            new = hit.copy()
            new[:-1] |= hit[1:]
            symbols, word, last, rank, new = (x[keep] for x in (symbols, word, last, rank, new))
            changed = np.flatnonzero(new)
            rank[changed] = ranks(changed)
        owner = np.concatenate([w for w, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([s for _, s in done])[order].astype(np.int32), np.bincount(owner, minlength=len(lengths))

    def _learn(self, hashes: np.ndarray, joined: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge new words, remember them, and return their places in the word list."""
        ids, sizes = self.merge_words(joined, lengths)
        starts = np.cumsum(sizes) - sizes
        ends = np.cumsum(lengths)
        for token, i in self.special.items():
            for w in np.flatnonzero(lengths == len(token.encode())):
                if joined[ends[w] - lengths[w]:ends[w]].tobytes() == token.encode():
                    ids[starts[w]], sizes[w] = i, 1
        entries = np.arange(len(self._memory.sizes), len(self._memory.sizes) + len(lengths))
        self._memory.starts = np.concatenate([self._memory.starts, starts + len(self._memory.ids)])
        self._memory.ids, self._memory.sizes = np.concatenate([self._memory.ids, ids]), np.concatenate([self._memory.sizes, sizes])
        slots = hashes & np.uint64(WORD_SLOTS - 1)
        self._memory.slot_hash[slots], self._memory.slot_entry[slots] = hashes, entries
        # Two new words can share a slot; the pair of values must be of one of them.
        self._memory.slot_hash[slots] = hashes[self._memory.slot_entry[slots] - entries[0]]
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts behind one another, and where each text begins (one more entry marks the end)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self._memory.sizes) > WORD_SLOTS:
            self._memory.clear()
        starts = self.word_starts(data, offsets)
        lengths = np.diff(starts, append=len(data))
        hashes = span_hashes(data, starts, starts + lengths)
        slots = hashes & np.uint64(WORD_SLOTS - 1)
        entries = self._memory.slot_entry[slots]
        missing = np.flatnonzero(self._memory.slot_hash[slots] != hashes)
        if len(missing):
            new, where, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            where = missing[where]
            entries[missing] = self._learn(new, _gather(data, starts[where], lengths[where]), lengths[where])[which]
        sizes = self._memory.sizes[entries]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return _gather(self._memory.ids, self._memory.starts[entries], sizes), ends[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return _gather(self.piece_bytes, self.piece_starts[ids], self.piece_sizes[ids]).tobytes().decode("utf-8", "replace")


def load_codec(tokenizer_file: str) -> BytePairCodec:
    """The codec of one tokenizer file; read where the job starts and sent to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return BytePairCodec(f.read())


def encoded_parts(codec: BytePairCodec, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batch in parts of about ``PART_BYTES`` of text, each with its ids and their bounds."""
    part = text_bytes(batch.column("text"))[1][:-1] // PART_BYTES
    edges = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        rows = batch.slice(a, b - a)
        yield rows, *codec.encode(rows.column("text"))


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """``doc_id, ids`` for every row; a null or empty text has no ids. One pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, bounds in encoded_parts(shared.value, batch):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], names=["doc_id", "ids"])

    return _texts(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(np.array(x or [], np.int64)) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode every text and keep digests of both results.

    ``n_tokens``; ``ids_sha256`` over the ids as little-endian unsigned 32-bit
    integers; ``decoded_sha256`` over the decoded text in UTF-8. Null counts as
    an empty text; rows that repeat an id are each returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, bounds in encoded_parts(shared.value, batch):
                own = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(bounds)),
                     pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own], pa.string()),
                     pa.array([hashlib.sha256(shared.value.decode(x).encode()).hexdigest() for x in own], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def token_digest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document, to prove that a corpus was encoded without loss."""
    codec = load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return round_trip_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), codec)
