"""How far the sources of a corpus differ in their use of words, per language.

A term's smoothed frequency in a source depends only on how often it occurs
there: its count level. So the distance of two sources is known once it is known
how many terms stand at level i in one and level j in the other. These joint
tables, of all pairs of sources at once, are the product of a 0/1 matrix (terms
by levels of every source) with its own transpose. The matrix is cut into blocks
of terms, whose products are priced level by level and added up in integers.

The terms are counted in one pass over the texts, combined per task, and
shuffled once by term. Blocks are dealt out by a hash of the term, so neither a
common term nor a large source meets in one task. A task holds one number for
every two sources of a language, which is the size of the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.session import materialize

UNIT = 1_000_000_000
BLOCK_TERMS = 2048
MATRIX_COLUMNS = 1536
FLUSH_TERMS = 500_000

# Letters are kept, A-Z as a-z; every other ASCII character ends a term; bytes of other characters belong to it.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, added up until ``FLUSH_TERMS`` terms are held."""
    found, held = defaultdict(lambda: (Counter(), Counter())), 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            n = len(occurrences)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                 pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                 pa.array(list(occurrences.values()), pa.int64()),
                 pa.array([documents[t] for t in occurrences], pa.int64())],
                names=["lang", "source", "term", "count", "documents"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2)):
            terms = Counter(text.as_py().encode().translate(_TERM_BYTES).split())
            occurrences, documents = found[lang, source]
            held -= len(occurrences)
            occurrences.update(terms)
            documents.update(terms.keys())
            held += len(occurrences)
            if held >= FLUSH_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def term_counts(docs: DataFrame, min_documents: int = 30) -> DataFrame:
    """``count`` per (lang, source, term) and ``lang_count`` over all sources, for terms in enough documents of the language."""
    counted = docs.select(_text("lang"), _text("source"), _text("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, count long, documents long")
    # Dealt by language and term, which serves the sums per source and per language alike.
    sums = (counted.repartition(F.col("lang"), F.col("term")).groupBy("lang", "term", "source")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    everywhere = Window.partitionBy("lang", "term")
    return (sums.withColumns({"lang_count": F.sum("count").over(everywhere), "documents": F.sum("documents").over(everywhere)})
            .where(F.col("documents") >= min_documents).select("lang", "term", "source", "count", "lang_count"))


def _share(count: str, total: str, terms: str, prior: int) -> Column:
    """1 + floor(UNIT * smoothed share), in whole numbers of up to 38 digits."""
    return F.expr(f"1 + cast({UNIT} * (cast({count} as decimal(27,0)) + {prior}) div "
                  f"(cast({total} as decimal(27,0)) + {prior} * cast({terms} as decimal(20,0))) as bigint)")


def _distances(shares: np.ndarray) -> np.ndarray:
    """Sum over terms (rows) of the absolute difference of every two sources (columns)."""
    sources = shares.shape[1]
    total = np.zeros((sources, sources), np.int64)
    height = max(1, MATRIX_COLUMNS // max(1, min(sources, MATRIX_COLUMNS)))
    width = max(1, MATRIX_COLUMNS // height)
    for top in range(0, len(shares), height):
        rows = shares[top:top + height]
        levels, marks = [], []
        for s in range(sources):
            values, place = np.unique(rows[:, s], return_inverse=True)
            one_hot = np.zeros((len(rows), len(values)), np.float32)
            one_hot[np.arange(len(rows)), place] = 1
            levels.append(values)
            marks.append(one_hot)
        for a in range(0, sources, width):
            for b in range(a, sources, width):
                left, right = slice(a, a + width), slice(b, b + width)
                joint = np.concatenate(marks[left], axis=1).T @ np.concatenate(marks[right], axis=1)
                p, q = np.concatenate(levels[left]), np.concatenate(levels[right])
                priced = joint.astype(np.int64) * np.abs(p[:, None] - q[None, :])
                cuts = [np.cumsum([0] + [len(x) for x in levels[part]])[:-1] for part in (left, right)]
                part = np.add.reduceat(np.add.reduceat(priced, cuts[0], axis=0), cuts[1], axis=1)
                total[left, right] += part
                if a != b:
                    total[right, left] += part.T
    return total


def _block_distances(block: pa.Table) -> pa.Table:
    """Distances over one block of terms. A row without a term names a source and its share for terms it lacks."""
    term = block["term"].combine_chunks()
    is_source = term.is_null().to_numpy(zero_copy_only=False)
    source, share = block["source"].combine_chunks(), block["share"].to_numpy()
    names = source.filter(pa.array(is_source))
    rows = np.flatnonzero(~is_source)
    place = {name: i for i, name in enumerate(names.to_pylist())}
    terms = term.take(pa.array(rows)).dictionary_encode()
    shares = np.tile(share[is_source], (len(terms.dictionary), 1))
    shares[terms.indices.to_numpy(), [place[x] for x in source.take(pa.array(rows)).to_pylist()]] = share[rows]
    n, distances = len(names), _distances(shares)
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({"lang": pa.array([block["lang"][0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)),
                     "item": names.take(pa.array(b)), "value": distances[a, b]})


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50, prior: int = 5) -> DataFrame:
    """Distance of every source to each other source of its language, and the terms it favours most.

    ``docs`` has ``lang``, ``source`` and ``text``; other columns are not read. A null in
    one of the three counts as an empty text, and a repeated row as a further
    document. Terms are runs of letters, A-Z as a-z, that occur in at least
    ``min_documents`` documents of the language. Shares are in units of 1e-9, with
    ``prior`` occurrences added to every term.

    Rows with part ``pair`` give the summed difference of all shares to another
    source (0 if the language has no terms); rows with part ``term`` the
    ``top_terms`` terms whose share most exceeds that in the whole language. Ranks
    run from the largest value, ties from the smaller name. An empty table gives no rows.
    """
    counts = materialize(term_counts(docs, min_documents))
    sources = docs.select(_text("lang"), _text("source")).distinct()
    of_source = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    of_lang = counts.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    totals = materialize(sources.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
                         .fillna(0, ["total", "lang_total", "terms"])
                         .withColumn("blocks", F.ceil(F.greatest(F.col("terms"), F.lit(1)) / BLOCK_TERMS).cast("int")))
    shares = (counts.join(totals, ["lang", "source"])
              .withColumns({"share": _share("count", "total", "terms", prior), "usual": _share("lang_count", "lang_total", "terms", prior)}))

    absent = F.when(F.col("terms") > 0, _share("0", "total", "terms", prior)).otherwise(0)
    members = totals.select("lang", "source", F.lit(None).cast("string").alias("term"), absent.alias("share"),
                            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"))
    pairs = (members.unionByName(dealt).groupBy("lang", "block")
             .applyInArrow(_block_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item"))
    favoured = (shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
                .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    ranked = pairs.withColumn("rank", F.row_number().over(by_value))
    return ranked.withColumn("part", F.lit("pair")).unionByName(favoured.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")


def source_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of the ``documents`` table, and the terms each source favours."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
