"""Awarding 3-2-1 votes within each match and ranking season totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votecast.functions.constants import VOTES_BY_PLACE


def award_top_places(df: DataFrame, group: Sequence[str], score: str, tie_break: Sequence[Column | str],
                     votes_col: str = "votes", votes: Sequence[int] = VOTES_BY_PLACE) -> DataFrame:
    """Keep the best ``len(votes)`` rows per group by score (descending), giving them 3, 2, 1.

    A match with two rows gives 3 and 2. Ties in the score fall to the
    tie-break columns. Spark plans the rank filter as a window group limit, so
    each task keeps only the leaders of its matches before and after the shuffle.
    """
    order = [F.col(score).desc_nulls_last()] + [F.col(c) if isinstance(c, str) else c for c in tie_break]
    w = Window.partitionBy(*group).orderBy(*order)
    places = F.array(*[F.lit(v) for v in votes])
    return (df.withColumn("_place", F.row_number().over(w))
            .where(F.col("_place") <= len(votes))
            .withColumn(votes_col, F.element_at(places, F.col("_place")))
            .drop("_place"))


def expected_votes(p1: str = "pred_1", p2: str = "pred_2", p3: str = "pred_3") -> Column:
    """pred_1 + 2 pred_2 + 3 pred_3: the expected number of votes from class probabilities."""
    return F.col(p1) + 2 * F.col(p2) + 3 * F.col(p3)


def top_totals(totals: DataFrame, order: Sequence[Column], n: int = 15) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` is planned as a distributed top-N: every partition
    keeps its own best ``n`` rows and only those meet in one task.
    """
    top = totals.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
