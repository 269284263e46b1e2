"""Toxic spans and document scores from a linear-chain conditional random field.

The chain has two states, clean and toxic, over the words of a text. Its weights
sit on a word's hash and the hashes of its first bytes, and on the step from
one state to the next. Token labels come from document labels: in a toxic
document, the words whose features occur almost only in toxic documents are
toxic. Training uses a bounded sample of labelled documents.

Scoring is one pass over all texts without a shuffle. Forward and backward
messages are kept as odds, which turns each step into one division; long texts
are cut into blocks that run side by side, and the pass is repeated until no
block's incoming message changes, so the marginals are those of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votecast.llm.words import split_words
from votecast.session import materialize

PREFIXES = (4, 5, 6, 7)
WEIGHT_SLOTS = 1 << 22
BLOCK = 128
SEED_SHARE = 0.95
PART_ROWS = 250


def word_features(texts: pa.Array) -> tuple[object, np.ndarray]:
    """The words of the texts, and per word its weight slots: the whole word and its first bytes."""
    words, heads = split_words(texts, PREFIXES)
    slots = np.empty((1 + len(heads), len(words.hashes)), np.int32)
    for row, keys in zip(slots, [words.hashes, *heads]):
        row[:] = keys & np.uint64(WEIGHT_SLOTS - 1)
    return words, slots


def _sample_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of all words and the bounds of each text, read in parts so that little but the slots is held."""
    slots, sizes = [np.empty((1 + len(PREFIXES), 0), np.int32)], [np.zeros(1, np.int64)]
    for at in range(0, len(texts), PART_ROWS):
        words, part = word_features(texts.slice(at, PART_ROWS))
        slots.append(part)
        sizes.append(np.diff(words.bounds))
    return np.concatenate(slots, axis=1), np.cumsum(np.concatenate(sizes))


def _messages(weight: np.ndarray, opens: np.ndarray, start: float, step: np.ndarray) -> np.ndarray:
    """Odds of toxic against clean at every word given all words before it and itself.

    ``weight`` is the word's own odds, ``step[i, j]`` the factor of going from state i to j.
    """
    blocks = -(-len(weight) // BLOCK)
    w, first = np.ones(blocks * BLOCK), np.zeros(blocks * BLOCK, dtype=bool)
    w[:len(weight)], first[:len(weight)] = weight, opens
    w, first = np.ascontiguousarray(w.reshape(blocks, BLOCK).T), np.ascontiguousarray(first.reshape(blocks, BLOCK).T)
    out, incoming = np.empty_like(w), np.ones(blocks)
    while True:
        odds = incoming
        for t in range(BLOCK):
            odds = (step[0, 1] + step[1, 1] * odds) / (step[0, 0] + step[1, 0] * odds)
            odds = w[t] * np.where(first[t], start, odds)
            out[t] = odds
        new = np.append(1.0, odds[:-1])
        if np.allclose(new, incoming, rtol=1e-9, atol=0):
            return out.T.ravel()[:len(weight)]
        incoming = new


class ToxicSpanModel:
    """Weights of the chain, and of the document features that make a score of its marginals.

    Until it is fitted, a model finds no text toxic.
    """

    def __init__(self):
        self.weights = np.zeros(WEIGHT_SLOTS, np.float32)
        self.bias, self.start = -4.0, 0.0
        self.step = np.zeros((2, 2))
        self.document = np.array([-30.0, 0.0, 0.0, 0.0])

    def odds(self, slots: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Own odds of each word, its forward odds, and its backward odds."""
        own = np.exp(np.clip(sum(self.weights[row] for row in slots) + self.bias, -30, 30))
        opens, closes = np.zeros(len(own) + 1, dtype=bool), np.zeros(len(own) + 1, dtype=bool)
        opens[bounds[:-1]], closes[bounds[1:]] = True, True
        step = np.exp(self.step)
        forward = _messages(own, opens[:-1], np.exp(self.start), step)
        behind = _messages(own[::-1], closes[1:][::-1], 1.0, step.T)[::-1]
        return own, forward, behind / own

    def marginals(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each word to be toxic, given the whole text."""
        _, forward, backward = self.odds(slots, bounds)
        return forward * backward / (1 + forward * backward)

    def document_features(self, marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text: 1, the log odds of its most toxic word, and the logs of its expected toxic words and of all its words."""
        sizes = np.diff(bounds)
        top, total = np.full(len(sizes), 1e-6), np.zeros(len(sizes))
        full = np.flatnonzero(sizes)
        if len(full):
            top[full] = np.clip(np.maximum.reduceat(marginals, bounds[full]), 1e-6, 1 - 1e-6)
            total[full] = np.add.reduceat(marginals, bounds[full])
        return np.stack([np.ones(len(sizes)), np.log(top / (1 - top)), np.log(total + 0.01), np.log(sizes + 1.0)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.document @ features, -30, 30)))


def seed_labels(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic words of the toxic documents: one of their features is in several toxic documents and hardly in any other.

    "Several" is so many that chance would give no such feature among all that
    occur. Also returns the slots of features in so many documents; rarer ones get no weight.
    """
    document = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    counts = np.zeros((2, WEIGHT_SLOTS), np.int32)
    for row in slots:
        pairs = np.unique(document * WEIGHT_SLOTS + row)
        for label in (0, 1):
            counts[label] += np.bincount(pairs[toxic[pairs // WEIGHT_SLOTS] == label] % WEIGHT_SLOTS, minlength=WEIGHT_SLOTS)
    both = counts[0] + counts[1]
    enough = max(3, np.log(np.count_nonzero(both) + 1) / -np.log(toxic.mean()))
    telling = (counts[1] >= enough) & (counts[1] >= SEED_SHARE * both)
    return telling[slots].any(axis=0) & (toxic[document] == 1), np.flatnonzero(both >= enough)


def fit(texts: pa.Array, toxic: np.ndarray, passes: int = 30, rate: float = 0.5, penalty: float = 1e-3) -> ToxicSpanModel:
    """Fit the chain by gradient steps on its likelihood, then the document weights by Newton steps."""
    model = ToxicSpanModel()
    slots, bounds = _sample_features(texts)
    if not slots.shape[1] or toxic.min() == toxic.max():
        return model
    labels, used = seed_labels(slots, bounds, toxic)
    labels = labels.astype(np.float64)
    compact = np.zeros(WEIGHT_SLOTS, np.int32)
    compact[used] = np.arange(1, len(used) + 1)
    slots, size = compact[slots], len(used) + 1
    model.weights = np.zeros(size)
    inner = np.ones(len(labels), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    here = np.flatnonzero(inner)
    went = np.array([[((1 - labels[here - 1]) * (1 - labels[here])).sum(), ((1 - labels[here - 1]) * labels[here]).sum()],
                     [(labels[here - 1] * (1 - labels[here])).sum(), (labels[here - 1] * labels[here]).sum()]])
    past, past_step, past_bias = np.full(size, 1e-6), np.full((2, 2), 1e-6), 1e-6
    for _ in range(passes):
        own, forward, backward = model.odds(slots, bounds)
        marginal = forward * backward / (1 + forward * backward)
        error = labels - marginal
        slope = sum(np.bincount(row, error, size) for row in slots) - penalty * model.weights
        slope[0] = 0
        past += slope**2
        model.weights += rate * slope / np.sqrt(past)
        past_bias += error.sum() ** 2
        model.bias += rate * error.sum() / np.sqrt(past_bias)
        before, after, step = forward[here - 1], own[here] * backward[here], np.exp(model.step)
        share = 1 / (step[0, 0] + step[0, 1] * after + before * (step[1, 0] + step[1, 1] * after))
        expected = step * np.array([[share.sum(), share @ after], [share @ before, (share * before) @ after]])
        slope = went - expected - penalty * model.step
        past_step += slope**2
        model.step += 0.1 * rate * slope / np.sqrt(past_step)
    x = model.document_features(model.marginals(slots, bounds), bounds)
    model.document = np.zeros(len(x))
    for _ in range(50):
        p = model.scores(x)
        # Never flatter than at 2 percent, so that no step runs away.
        curve = (x * np.maximum(p * (1 - p), 0.02)) @ x.T + np.eye(len(x))
        model.document = model.document + np.linalg.solve(curve, x @ (toxic - p) - model.document)
    weights, model.weights = model.weights, np.zeros(WEIGHT_SLOTS, np.float32)
    model.weights[used] = weights[1:]
    return model


def fit_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, sample_characters: int = 12_000_000) -> ToxicSpanModel:
    """Fit on at most ``sample_rows`` labelled documents of ``sample_characters`` in all, chosen by a hash of their ids.

    These two bounds limit what reaches the driver. The rows are chosen from ids and lengths; only
    the texts of chosen rows travel. Each label gets half of the
    rows, or more if the other has fewer, so that rare toxic documents are learnt
    from; the scores are then corrected for the shares of the labels among all
    labelled documents. A text longer than a thousandth of ``sample_characters`` is learnt from by as much of it.
    Rows without a text or a 0/1 label are left out. Without
    documents of both labels nothing can be learnt.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    longest = max(1, sample_characters // 1000)
    sizes = docs.select("doc_id", F.least(F.length(F.col("text").cast("string")), F.lit(longest)).alias("size"))
    labelled = materialize(sizes.where("size is not null").join(labels, "doc_id"))
    known = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(known) < 2:
        return ToxicSpanModel()
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("size")]

    def choose(label: int) -> DataFrame:
        rows = labelled.where(F.col("toxic") == label).orderBy(*order).limit(sample_rows - min(known[1 - label], sample_rows // 2))
        # A window over the few rows chosen so far.
        return rows.withColumn("upto", F.sum("size").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))

    chosen = choose(0).union(choose(1)).where(F.col("upto") <= sample_characters // 2).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", F.left(F.col("text").cast("string"), F.lit(longest)).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    toxic = sample["toxic"].to_numpy()
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicSpanModel()
    model = fit(sample["text"].combine_chunks(), toxic)
    model.document[0] += np.log(known[1] / known[0] * (toxic == 0).sum() / (toxic == 1).sum())
    return model


def toxicity(docs: DataFrame, model: ToxicSpanModel) -> DataFrame:
    """All columns of ``docs``, then ``toxicity`` (0 to 1) and ``toxic_spans``.

    ``toxic_spans`` lists the stretches of words more likely toxic than not, as
    ``start`` and ``stop`` in bytes of the UTF-8 text. Null and blank texts have no
    spans and the score of a text without toxic words. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity", "toxic_spans")
    names = docs.columns
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(at, PART_ROWS)
                text = part.column("text").cast(pa.string())
                words, slots = word_features(text)
                marginal = shared.value.marginals(slots, words.bounds)
                result = shared.value.scores(shared.value.document_features(marginal, words.bounds))
                hit = np.flatnonzero(marginal > 0.5)
                owner = np.searchsorted(words.bounds, hit, "right") - 1
                new = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(owner, prepend=-1) > 0))
                last = np.append(new[1:], len(hit))[:len(new)] - 1
                sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in text.cast(pa.binary())], np.int64)
                base = (np.cumsum(sizes) - sizes)[owner[new]]
                spans = pa.StructArray.from_arrays([pa.array(words.starts[hit[new]] - base), pa.array(words.ends[hit[last]] - base)],
                                                   fields=list(span))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[new], np.arange(part.num_rows + 1)), pa.int32()), spans)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(result), lists], names=[*names, "toxicity", "toxic_spans"])

    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType()),
                                                T.StructField("toxic_spans", spans)]))


def labelled_for_training() -> Column:
    """Documents whose label may be learnt from; the other quarter measures the model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2


def toxicity_report(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels the model never saw."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(labelled_for_training())
    return (toxicity(docs, fit_sample(docs, labels))
            .select("doc_id", (~labelled_for_training()).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= threshold).cast("int").alias("predicted"), "toxic_spans"))
