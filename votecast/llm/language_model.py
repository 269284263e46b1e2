"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Word and word-pair counts of all training texts are summed by Spark, and every
one of them takes part in the scores. A filter holds, for a pair whose count is
of level q, the entries (pair, 1) to (pair, q), so a count is read back by
membership probes until one fails. Levels begin at the counts 1, 2, 3, 4, 6, 8,
12, 16 and so on, and a pair counts as often as its level's first count says.

The filter is cut by pair into parts of bounded size, whose number grows with
the corpus, and texts send the pairs they ask about to the parts. Only the
``HEAVY`` most frequent words and the pairs above a ``HEAVY``-th of all tokens
are sent to every worker, which answers most questions, and all about pairs that
would crowd one part, without a shuffle. Other words are joined with the full
count table.

A pair's probability is its share of the first word's occurrences, mixed with
the single word's own share of all tokens. As a pair that was never seen adds
nothing to the mix, a text's score is the sum of its single words' parts and of
what each seen pair adds. For comparison every text also gets its exact add-half
unigram score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.words import mix, split_words
from votecast.session import work_dir

HEAVY = 1 << 20
HASHES = 6
BITS_PER_ENTRY = 12
DISCOUNT = 0.9
TEXT_END, TEXT_START = np.uint64(1), np.uint64(2)
# Texts handled at once when scoring and when counting, which bounds a worker's memory.
PART_ROWS, COUNTED_ROWS = 500, 1500
PART_TOKENS = 1 << 21
# Keys entered in a filter at once.
ENTERED_KEYS = 1 << 18


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``TEXT_END``; the token before each; and the texts' bounds."""
    words = split_words(texts)
    tokens = np.insert(words.hashes, words.bounds[1:], TEXT_END)
    bounds = words.bounds + np.arange(len(words.bounds))
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = TEXT_START
    return tokens, before, bounds


def pair_keys(before: np.ndarray, tokens: np.ndarray, parts: int) -> np.ndarray:
    """Keys of word pairs: the upper half tells pairs of one filter part apart, the lower half is the part's number.

    Two pairs of a part share a key about once in ten thousand, far less often than the filter errs.
    """
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & np.uint64(0xFFFFFFFF << 32 | parts - 1)


def _counted(keys: np.ndarray) -> pa.RecordBatch:
    keys, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each run of equal values, and the runs' bounds."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[starts], np.append(starts, len(values))


def _by_part(pairs: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per filter part, with lists of its pairs' upper halves and of their values in the columns."""
    part = pairs.astype(np.uint32).view(np.int32)
    order = np.argsort(part, kind="stable")
    parts, bounds = _runs(part[order])
    columns = {"keys": (pairs >> np.uint64(32)).astype(np.uint32).view(np.int32)} | columns
    lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(c[order])) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(parts), *lists], names=["part", *columns])


def levels(counts: np.ndarray) -> np.ndarray:
    """Level of each count from 1 on: two per power of two, the second from its one and a half on."""
    fraction, power = np.frexp(counts)
    return np.maximum(2 * (power.astype(np.int64) - 1) + (fraction >= 0.75), 1)


def first_counts(level: np.ndarray) -> np.ndarray:
    """The lowest count of each level; 0 for level 0."""
    return np.where(level > 1, np.ldexp(1 + level % 2 / 2, level // 2), level)


class CountFilter:
    """Log-frequency Bloom filter of keys whose level is between ``first`` and ``top``."""

    def __init__(self, bits: np.ndarray, first: int, top: int):
        self.bits, self.first, self.top = bits, first, top

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, least: int = 1) -> CountFilter:
        """Filter of keys that all have a count of ``least`` or more."""
        level, first = levels(counts), int(levels(np.array([least]))[0])
        top = int(level.max(initial=0))
        size = 1024 + int((level - first + 1).sum()) * BITS_PER_ENTRY // 8 * 8
        filled = np.zeros(size, dtype=bool)
        for at in range(0, len(keys), ENTERED_KEYS):
            some, reached = keys[at:at + ENTERED_KEYS], level[at:at + ENTERED_KEYS]
            for q in range(first, int(reached.max()) + 1):
                some, reached = some[reached >= q], reached[reached >= q]
                for h in range(HASHES):
                    filled[cls._slots(some, q, h, size)] = True
        return cls(np.packbits(filled, bitorder="little"), first, top)

    @staticmethod
    def _slots(keys: np.ndarray, level: int, h: int, size: int) -> np.ndarray:
        step = np.uint64((level * HASHES + h + 1) * 0xD6E8FEB86659FD93 % 2**64)
        return (mix(keys + step) % np.uint64(size)).astype(np.int64)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The first count of each key's highest level in the filter; 0 if it is not in the filter."""
        level, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for q in range(self.first, self.top + 1):
            for h in range(HASHES):
                slot = self._slots(keys[alive], q, h, len(self.bits) * 8)
                alive = alive[self.bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1]
            if not len(alive):
                break
            level[alive] = q
        return first_counts(level)


def _filter_part(rows: pa.Table, least: int) -> pa.Table:
    """The filter of one part from its packed counts, and the pairs that reach ``least``."""
    keys = rows["keys"].combine_chunks().flatten().to_numpy().view(np.uint32)
    order = np.argsort(keys)
    keys, n = keys[order], rows["n"].combine_chunks().flatten().to_numpy()[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, n = keys[starts].astype(np.uint64), np.add.reduceat(n.astype(np.int64), starts)
    part, built = rows["part"][0].as_py(), CountFilter.of(keys, n)
    often = n >= least
    pairs = (keys[often] << np.uint64(32) | np.uint64(part % 2**32)).view(np.int64)
    return pa.table({"part": pa.array([part], pa.int32()), "top": pa.array([built.top], pa.int32()),
                     "bits": pa.array([built.bits.tobytes()], pa.binary()),
                     "frequent": pa.array([pairs], pa.list_(pa.int64())),
                     "n": pa.array([n[often]], pa.list_(pa.int64()))})


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the seen pairs add to each text's score. A part's filter comes before the questions to it.

    Texts that stand near each other share a row, so that more parts do not mean a row more for every text.
    """
    held, held_part = None, None
    for batch in batches:
        part = batch.column("part").to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else []
        for a, b in zip(cuts, [*cuts[1:], len(part)]):
            run = batch.slice(a, b - a)
            bits = run.column("bits")[0]
            if bits.is_valid:
                held_part, held = part[a], CountFilter(np.frombuffer(bits.as_py(), np.uint8), 1, run.column("top")[0].as_py())
                run = run.slice(1)
            if held_part != part[a] or not run.num_rows:
                continue
            n = held.counts(run.column("keys").flatten().to_numpy().view(np.uint32).astype(np.uint64))
            rows, place = np.unique(run.column("rows").flatten().to_numpy()[n > 0], return_inverse=True)
            added = np.log10(1 + n * run.column("gain").flatten().to_numpy())[n > 0]
            near, bounds = _runs(rows // PART_ROWS)
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(c)) for c in (rows, np.bincount(place, added, len(rows)))]
            yield pa.RecordBatch.from_arrays([pa.array(near), *lists], names=["near", "rows", "added"])


def _summed(answers: pa.Table) -> pa.Table:
    """What all parts together add to each text of one stretch of texts."""
    rows, place = np.unique(answers["rows"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    return pa.table({"row": rows, "added": np.bincount(place, answers["added"].combine_chunks().flatten().to_numpy(), len(rows))})


def _common(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys and counts of the most frequent words, sorted by key, and the count they all reach.

    That count is the lowest power of two that at most ``HEAVY`` words reach.
    """
    least = 1
    sizes = counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()
    while sum(r["count"] for r in sizes if r.bits >= least.bit_length()) > HEAVY:
        least *= 2
    rows = counts.where(F.col("n") >= least).toArrow()
    keys, n = rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order], least


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet, which takes a third of a checkpoint's room for such long tables."""
    path = work_dir(df.sparkSession, "language-model")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lists(bounds: np.ndarray, chosen: np.ndarray, **columns: np.ndarray) -> pa.ListArray:
    """Per text, a list of structs with the columns' values at the chosen tokens."""
    ends = np.concatenate([[0], np.cumsum(chosen)])[bounds]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns)))


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all texts under a model learnt from those where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are runs without ASCII white space, A-Z counting as a-z, then one end
    per text, so a null or empty text has one token. ``n_known`` counts tokens seen
    in training. Rows that repeat an id are scored each. With no training text
    every token is unknown. ``docs`` is read several times and must give the same
    rows in the same order each time, as a stored table does.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where("not held_out").select("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, COUNTED_ROWS):
            yield _counted(token_stream(batch.column("text"))[0])

    words = _stored(training.mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    total, distinct, starts = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                                        F.coalesce(F.sum(F.when(F.col("key") == int(TEXT_END), F.col("n"))), F.lit(0))).first()
    *common, least = _common(words)
    # At most HEAVY pairs reach this count. As both words of a pair are no less frequent, they are common too.
    least = max(least, total // max(HEAVY, 1) + 1)
    parts = 1 << (total // PART_TOKENS).bit_length()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, COUNTED_ROWS):
            tokens, before, _ = token_stream(batch.column("text"))
            pairs, n = np.unique(pair_keys(before, tokens, parts), return_counts=True)
            yield _by_part(pairs, n=n.astype(np.int32))

    filters = _stored(training.mapInArrow(count_pairs, "part int, keys array<int>, n array<int>")
                      .groupBy("part").applyInArrow(lambda rows: _filter_part(rows, least),
                                                    "part int, top int, bits binary, frequent array<long>, n array<long>"))
    frequent = filters.select(F.explode(F.arrays_zip("frequent", "n")).alias("p")).select("p.*").toArrow()
    shared = spark.sparkContext.broadcast((*common, CountFilter.of(
        frequent["frequent"].to_numpy().view(np.uint64), frequent["n"].to_numpy(), least)))
    # What one occurrence of a pair adds, relative to the single word's part, times the counts of both words.
    gain = DISCOUNT / (1 - DISCOUNT) * (total + 1)

    def looked_up(texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Tokens, those before them, texts' bounds, counts of both (0: not common), pairs and their counts (0: not frequent)."""
        keys, counts, frequent = shared.value
        tokens, before, bounds = token_stream(texts)
        distinct_tokens, place = np.unique(tokens, return_inverse=True)
        n = np.zeros(len(distinct_tokens), np.int64)
        if len(keys):
            found = np.minimum(np.searchsorted(keys, distinct_tokens), len(keys) - 1)
            n = np.where(keys[found] == distinct_tokens, counts[found], 0)
        n = n[place]
        n_before = np.roll(n, 1)
        n_before[bounds[:-1]] = starts
        pair, seen = pair_keys(before, tokens, parts), np.zeros(len(tokens))
        both = (n > 0) & (n_before > 0)
        seen[both] = frequent.counts(pair[both])
        return tokens, before, bounds, n, n_before, pair, seen

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, PART_ROWS):
            tokens, before, bounds, n, n_before, pair, seen = looked_up(part.column("text"))
            both, base, value = (n > 0) & (n_before > 0), np.zeros(len(tokens)), np.zeros(len(tokens))
            base[n > 0] = np.log10(n[n > 0] + 0.5)
            value[both] = np.log10(DISCOUNT * seen[both] / n_before[both] + (1 - DISCOUNT) * n[both] / (total + 1))
            rare = ~both
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), part.column("held_out"),
                 pa.array(np.diff(bounds)), pa.array(np.add.reduceat((n > 0).astype(np.int64), bounds[:-1])),
                 pa.array(np.add.reduceat(base, bounds[:-1])), pa.array(np.add.reduceat(value, bounds[:-1])),
                 _lists(bounds, rare, pair=pair[rare].view(np.int64), word=np.where(n > 0, 0, tokens.view(np.int64))[rare], n=n[rare],
                        before=np.where(n_before > 0, 0, before.view(np.int64))[rare], n_before=n_before[rare])],
                names=["row", "doc_id", "held_out", "n_tokens", "n_common", "common_base", "common_score", "rare"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, PART_ROWS):
            _, _, bounds, n, n_before, pair, seen = looked_up(part.column("text"))
            unsure = (n > 0) & (n_before > 0) & (seen == 0)
            rows = np.repeat(part.column("row").to_numpy(), np.diff(bounds))
            yield _by_part(pair[unsure], rows=rows[unsure], gain=(gain / n[unsure] / n_before[unsure]).astype(np.float32))

    def ask_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pair, n, n_before = (batch.column(name).to_numpy() for name in ("row", "pair", "n", "n_before"))
            yield _by_part(pair.view(np.uint64), rows=row, gain=(gain / n / n_before).astype(np.float32))

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    scored = _stored(numbered.mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_common long, common_base double, common_score double, "
               "rare array<struct<pair:long,word:long,n:long,before:long,n_before:long>>"))

    def with_count(rows: DataFrame, word: str, n: str) -> DataFrame:
        """Fill in ``n`` where it is 0; only those rows are shuffled."""
        counted = words.select(F.col("key").alias("found_key"), F.col("n").alias("found"))
        found = rows.where(F.col(n) == 0).join(counted, F.col(word) == F.col("found_key"), "left")
        return found.withColumn(n, F.coalesce("found", F.lit(0))).drop("found_key", "found").unionByName(rows.where(F.col(n) > 0))

    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.*", (F.col("r.n") == 0).alias("new"))
    rare = _stored(with_count(with_count(rare, "word", "n"), "before", "n_before").select("row", "pair", "new", "n", "n_before"))
    # An unseen word counts as one; after an unseen word only the single word's share is left.
    single = F.greatest("n", F.lit(1))
    by_word = rare.groupBy("row").agg(
        F.sum(F.when(F.col("new"), F.log10(F.col("n") + 0.5)).otherwise(0.0)).alias("rare_base"),
        F.count_if(F.col("new") & (F.col("n") > 0)).alias("n_rare"),
        F.sum(F.log10(F.when(F.col("n_before") > 0, 1 - DISCOUNT).otherwise(1.0) * single / (total + 1))).alias("rare_score"))
    asked = "part int, keys array<int>, rows array<long>, gain array<float>"
    questions = numbered.mapInArrow(ask, asked).union(rare.where("n > 0 and n_before > 0").mapInArrow(ask_rare, asked))
    by_pair = (filters.select("part", "top", "bits").unionByName(questions, allowMissingColumns=True)
               .repartition("part").sortWithinPartitions("part", F.col("bits").isNull())
               .mapInArrow(_answers, "near long, rows array<long>, added array<double>")
               .groupBy("near").applyInArrow(_summed, "row long, added double").withColumnRenamed("added", "pair_score"))
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    part = {name: F.coalesce(name, F.lit(0)) for name in ("n_rare", "rare_base", "rare_score", "pair_score")}
    return (scored.drop("rare").join(by_word, "row", "left").join(by_pair, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_common") + part["n_rare"]).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("common_base") + part["rare_base"] - F.col("n_tokens") * scale).alias("base_score"),
                    (F.col("common_score") + part["rare_score"] + part["pair_score"]).alias("score")))


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, a fifth of which the model has not seen."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), held_out)
