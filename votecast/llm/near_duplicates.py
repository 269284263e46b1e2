"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

Two texts are linked when their sets of word shingles have a Jaccard
similarity of at least a threshold. The work goes in four steps:

1. Each text becomes a signature of 16-bit symbols, each the low bits of one
   MinHash value. Two texts differ in a symbol with probability 1 - similarity.
2. The signature is cut into chunks of four symbols. If two signatures differ
   in at most ``2 * chunks - 1`` symbols, then by the pigeonhole principle some
   chunk holds at most one difference. Every chunk is therefore indexed four
   times, each time without one of its symbols, and such a pair meets under at
   least one key. The number of chunks follows from the similarity, so that a
   pair exactly at the threshold escapes with probability below 1e-7.
3. Texts that meet are confirmed on their full shingle sets.
4. Links are closed into groups, named by their smallest document id.

Texts with equal shingle sets are one node from the start. Within a key, every
text is first compared with the key's most connected text only. Most keys hold
one group of copies and are settled by that. Texts of keys that still hold
several groups are compared across groups through their rarest shingles, which
finds every remaining link, so a group of n copies does not make n * n pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.llm.components import connected_components
from votecast.llm.words import mix, shingles, split_words
from votecast.session import materialize

CHUNK = 4
MISS = 1e-7
SKETCH = "doc_id long, n_shingles long, set_id long, signature array<int>, keys array<long>"
SHINGLE_BLOCK = 1 << 17


def chunks_for(similarity: float) -> int:
    """Chunks needed so that a pair at the threshold shares a key but for a chance of ``MISS``."""
    near = similarity**CHUNK + CHUNK * (1 - similarity) * similarity ** (CHUNK - 1)
    return 1 if near >= 1 else math.ceil(math.log(MISS) / math.log(1 - near))


def _signatures(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """MinHash symbols of every text with shingles, (texts, size), computed in cache-sized blocks of texts."""
    factors = np.random.default_rng(7).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(bounds) - 1, size), np.uint64)
    a = 0
    while a < len(out):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + SHINGLE_BLOCK, "right")) - 1)
        block, at = hashes[bounds[a]:bounds[b]], bounds[a:b] - bounds[a]
        for j, factor in enumerate(factors):
            out[a:b, j] = np.minimum.reduceat(block * factor, at)
        a = b
    return (mix(out) & np.uint64(0xFFFF)).astype(np.int64)


def _chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """One exact 64-bit key per chunk and left-out symbol: chunk, position, and the three other symbols."""
    texts, size = symbols.shape
    chunk = symbols.reshape(texts, size // CHUNK, CHUNK)
    keys = []
    for gone in range(CHUNK):
        key = np.arange(size // CHUNK, dtype=np.int64)[None, :] * CHUNK + gone
        for i in range(CHUNK):
            if i != gone:
                key = key << 16 | chunk[:, :, i]
        keys.append(key)
    return np.concatenate(keys, axis=1)


def _sketcher(words: int, chunks: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                hashes, bounds = shingles(split_words(part.column("text")), words)
                n, total = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.uint64)
                for i in np.flatnonzero(np.diff(bounds)):
                    own = np.unique(hashes[bounds[i]:bounds[i + 1]])
                    n[i], total[i] = len(own), mix(own ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)
                full = np.flatnonzero(n)
                symbols = np.zeros((0, chunks * CHUNK), np.int64)
                if len(full):
                    symbols = _signatures(hashes, np.append(bounds[full], bounds[-1]), chunks * CHUNK)
                keys = _chunk_keys(symbols)
                sizes = np.zeros(part.num_rows + 1, np.int64)
                sizes[full + 1] = 1
                ends = np.cumsum(sizes)
                lists = [pa.ListArray.from_arrays(pa.array(ends * x.shape[1], pa.int32()), pa.array(x.ravel(), kind))
                         for x, kind in ((symbols, pa.int32()), (keys, pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(total.view(np.int64)), *lists],
                    names=["doc_id", "n_shingles", "set_id", "signature", "keys"])
    return sketch


def _shingle_sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                hashes, bounds = shingles(split_words(part.column("text")), words)
                own = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in own])])
                values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(own)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), values], names=["doc_id", "shingles"])
    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Of the pairs (a, b), those whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    whole = F.size("sa") + F.size("sb") - shared
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared.cast("long") >= round(similarity * 100) * whole.cast("long")).select("a", "b"))


def _close(pairs: DataFrame, signatures: DataFrame, most: int) -> DataFrame:
    """Pairs whose signatures differ in at most ``most`` symbols."""
    differing = F.size(F.filter(F.zip_with("ga", "gb", lambda x, y: x != y), lambda x: x))
    return (pairs.join(signatures.toDF("a", "ga"), "a").join(signatures.toDF("b", "gb"), "b")
            .where(differing <= most).select("a", "b"))


def _ordered_pairs(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each set, enough that two similar sets must share one; those of a single set are left out.

    ``left`` counts the shingle and all more frequent ones of its set of ``n``.
    """
    items = sets.select("row", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    shared = items.groupBy("shingle").agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    rarest_first = Window.partitionBy("row").orderBy(F.coalesce("found", F.lit(1)), "shingle")
    return (items.join(shared, "shingle", "left").withColumn("left", F.col("n") - F.row_number().over(rarest_first) + 1)
            .where((F.col("found") > 1) & (100 * F.col("left") >= round(similarity * 100) * F.col("n")))
            .join(sets.select("row", "doc_id", "component"), "row").select("doc_id", "component", "n", "left", "shingle"))


def _pairs_across_groups(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different groups that can still be similar, by the prefix filter over shingle sets.

    Sorted by any one order, two similar sets share one of their first
    ``n - ceil(similarity * n) + 1`` shingles, and from their first shared one on
    both have as many ``left`` as they must share. Rare shingles come first here,
    so copies of one text that each carry their own changes do not meet through what they all share.
    """
    heads = materialize(_rare_shingles(sets, similarity))
    percent = round(similarity * 100)
    x, y = heads.alias("x"), heads.alias("y")
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
                   & ((100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))))
            .select(*_ordered_pairs("x.doc_id", "y.doc_id")).distinct())


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs without ASCII white space, A-Z counting as a-z. A document's
    set holds its distinct ``words``-word shingles; with fewer words, all of
    them as one. ``similarity`` is a whole number of hundredths.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks that document.

    Null and blank texts have no shingles and are linked with nothing. Rows
    that repeat an id count as one document with all its texts' links. A row
    without an id gets no group and is kept. No rows in, no rows out.
    """
    chunks = chunks_for(similarity)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(texts.mapInArrow(_sketcher(words, chunks), SKETCH).withColumn("row", F.monotonically_increasing_id()))

    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    # One row stands for each set. Signatures are looked up afterwards, so that only numbers are grouped.
    first_rows = filled.groupBy("set_id", "n_shingles").agg(F.min_by("row", "doc_id").alias("row")).select("row")
    nodes = materialize(filled.join(first_rows, "row", "left_semi").select("set_id", "n_shingles", "doc_id", "signature", "keys"))
    members = nodes.select(F.explode("keys").alias("key"), "doc_id")
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = materialize(members.join(shared, "key"))

    # The text that meets most others is nearest to what a group of copies has in common.
    reach = met.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    centres = (met.join(reach, "doc_id").groupBy("key")
               .agg(F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("centre")))
    spokes = (met.join(centres, "key").where("doc_id <> centre").select(*_ordered_pairs("doc_id", "centre")).distinct())
    first = materialize(_close(spokes, nodes.select("doc_id", "signature"), 2 * chunks - 1))

    def shingle_sets(ids: DataFrame) -> DataFrame:
        return materialize(texts.join(ids, "doc_id", "left_semi")
                           .mapInArrow(_shingle_sets(words), "doc_id long, shingles array<long>")
                           .withColumn("row", F.monotonically_increasing_id()))

    links = materialize(_confirmed(first, shingle_sets(first.select(F.explode(F.array("a", "b")).alias("doc_id"))
                                                       .distinct()), similarity))
    groups = connected_components(links)

    labelled = (met.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("key"))
    unsettled = materialize(labelled.join(mixed, "key").select("doc_id", "component").distinct())
    sets = shingle_sets(unsettled)
    across = materialize(_pairs_across_groups(sets.join(unsettled, "doc_id"), similarity).join(first, ["a", "b"], "left_anti"))
    more = materialize(_confirmed(across, sets, similarity))
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    by_set = (nodes.select("set_id", "n_shingles", F.col("doc_id").alias("id")).join(groups, "id", "left")
              .select("set_id", "n_shingles", F.coalesce("component", "id").alias("component")))
    labels = (filled.join(by_set, ["set_id", "n_shingles"])
              .groupBy("doc_id").agg(F.min("component").alias("component")))
    return (sketches.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, similarity=0.85)
