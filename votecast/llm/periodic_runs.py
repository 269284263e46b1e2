"""Passages that repeat themselves: word sequences with a short period.

A run of period q is a stretch in which words q apart are equal and which no
neighbouring word extends. Seen from its first word, the text q words later reads
the same for the length of the run less q, and the words before the two places
differ: the two places are a maximal pair. The converse holds too, so a pair needs
no extension. All pairs come from the tree of common beginnings of a text's
suffixes, walked from the longest beginnings to the shortest. Every node keeps its
places in order, each with its class, the word on its left. When two nodes merge,
each place of the smaller one is compared with its two neighbours: of the
places of a run, the first two are always neighbours somewhere in the tree.

Only places whose next few words recur in the text enter the tree, which are few in most texts.
Texts are handled one by one inside Arrow batches, without a shuffle. The work
grows with the number of words, times its logarithm.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHUNK = 1024


class Places:
    """Word numbers in ascending order, in chunks, so that adding one to very many stays cheap."""

    def __init__(self, first: int):
        self.chunks, self.lowest, self.size = [[first]], [first], 1

    def __iter__(self) -> Iterator[int]:
        for chunk in self.chunks:
            yield from chunk

    def _chunk(self, place: int) -> int:
        return max(bisect_right(self.lowest, place) - 1, 0)

    def around(self, place: int) -> tuple[int | None, int | None]:
        """The nearest places before and after one that is not held."""
        c = self._chunk(place)
        chunk = self.chunks[c]
        i = bisect_left(chunk, place)
        after = chunk[i] if i < len(chunk) else self.lowest[c + 1] if c + 1 < len(self.chunks) else None
        return chunk[i - 1] if i else None, after

    def add(self, place: int) -> None:
        c = self._chunk(place)
        chunk = self.chunks[c]
        chunk.insert(bisect_left(chunk, place), place)
        self.lowest[c] = chunk[0]
        self.size += 1
        if len(chunk) > CHUNK:
            half = chunk[CHUNK // 2:]
            del chunk[CHUNK // 2:]
            self.chunks.insert(c + 1, half)
            self.lowest.insert(c + 1, half[0])


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Rank of every pair, from 1; equal pairs share one."""
    keys = first * (int(second.max(initial=0)) + 1) + second
    return np.unique(keys, return_inverse=True)[1] + 1


def _recurring(words: np.ndarray, size: int) -> np.ndarray:
    """Places whose next ``size`` words occur again somewhere in the text."""
    ranks = words[:max(0, len(words) - size + 1)]
    for i in range(1, size):
        ranks = _ranks(ranks, words[i:len(words) - size + 1 + i])
    return np.flatnonzero(np.bincount(ranks)[ranks] > 1) if len(ranks) else np.zeros(0, np.int64)


def _common_beginnings(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in the order of the texts that begin there, and how many words each shares with the next one."""
    n, step = len(words), 1
    # levels[k] ranks all stretches of 2^k words; 0 stands for beyond the end.
    levels = [np.append(words, 0).astype(np.int32)]
    while step < n and len(np.unique(levels[-1][places])) < len(places):
        low = levels[-1].astype(np.int64)
        high = np.zeros(n + 1, np.int64)
        high[:n + 1 - step] = low[step:]
        ranks = _ranks(low, high)
        ranks[n] = 0
        levels.append(ranks.astype(np.int32))
        step *= 2
    order = places[np.argsort(levels[-1][places], kind="stable")]
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = np.minimum(a + shared, n), np.minimum(b + shared, n)
        same = (levels[k][x] == levels[k][y]) & (np.maximum(x, y) + (1 << k) <= n)
        shared += same * (1 << k)
    return order, shared


def find_runs(words: np.ndarray, times: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` words and ``times`` periods, by start and period.

    ``words`` holds a positive number per word, equal for equal words. The period is the smallest
    one of the stretch. ``times`` must be at least 3.
    """
    words = words.astype(np.int64)
    # A pair of period q shares length - q words: never fewer than this.
    least = min(max(shortest, times * q) - q for q in range(1, shortest + 1))
    places = _recurring(words, least)
    if not len(places):
        return []
    order, shared = _common_beginnings(words, places)
    left = [0, *words.tolist()]
    node = list(range(len(order)))
    held: list[Places | None] = [Places(p) for p in order.tolist()]
    runs: dict[tuple[int, int], int] = {}

    def root(i: int) -> int:
        while node[i] != i:
            node[i] = node[node[i]]
            i = node[i]
        return i

    def pair(a: int | None, b: int | None, common: int) -> None:
        if a is None or b is None or left[a] == left[b] and a > 0:
            return
        period = b - a
        length = common + period
        if length >= times * period and length >= shortest:
            runs[a, length] = min(period, runs.get((a, length), period))

    merges = np.argsort(-shared, kind="stable")
    for i, common in zip(merges.tolist(), shared[merges].tolist()):
        if common < least:
            break
        a, b = root(i), root(i + 1)
        if held[a].size < held[b].size:
            a, b = b, a
        into, moved = held[a], list(held[b])
        for place in moved:
            before, after = into.around(place)
            pair(before, place, common)
            pair(place, after, common)
        for place in moved:
            into.add(place)
        node[b], held[b] = a, None
    return sorted((start, length, period) for (start, length), period in runs.items())


def _numbered(words: list[bytes]) -> np.ndarray:
    """A positive number per word, equal for equal words."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays."""
    if not runs:
        return words
    cover = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        cover[start + period] += 1
        cover[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


@F.arrow_udf(from_arrow_type(_RESULT))
def _runs_and_rest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        runs, rest = [], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            found = find_runs(_numbered(words))
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            rest.append(b" ".join(collapse(words, found)))
        yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), pa.array(rest, pa.binary()).cast(pa.string())], fields=list(_RESULT))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, then ``runs`` and ``collapsed``.

    ``runs`` lists every stretch of at least six words and four periods by its first word
    (numbered from 0), its length and its period in words. ``collapsed`` is the text with
    one period of each run, its words joined by single spaces. Words are what stands between
    ASCII white space. A null or blank text has no runs and an empty ``collapsed``. Repeated
    rows are each handled for themselves; columns of these two names are replaced.
    """
    found = docs.withColumn("runs", _runs_and_rest(F.col("text").cast("string")))
    return found.withColumns({"collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")})


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    The strongest run has the greatest exact ratio of length to period; ties go to the smaller
    start, then period. Without runs its columns are null.
    """
    found = periodic_runs(docs.select("doc_id", "text"))

    def stronger(a, b):
        # Ratios are compared by cross products, which stay whole numbers; runs come by start and period.
        return F.when(a.isNull() | (b.length * a.period > a.length * b.period), b).otherwise(a)

    nothing = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (found.withColumn("top", F.aggregate("runs", nothing, stronger))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
