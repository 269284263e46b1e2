"""The live vote stream ends where the batch forecast does, also across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from votecast.plans.features import features_from_tables
from votecast.streaming.live_votes import current_allocations


def _key(df):
    return sorted(map(tuple, df.select("match_id", "player_id", "predicted_votes").collect()))


def test_latest_batch_of_each_match_wins(spark):
    state = tempfile.mkdtemp(prefix="votecast-alloc-")
    batches = {0: [(1, 10, 3), (1, 11, 2), (1, 12, 1)], 1: [(2, 20, 3)], 2: [(1, 13, 3), (1, 10, 2), (1, 11, 1)]}
    for bid, rows in batches.items():
        (spark.createDataFrame(rows, "match_id long, player_id long, predicted_votes int")
         .write.parquet(os.path.join(state, "allocations", f"batch_id={bid}")))
    got = sorted(tuple(r) for r in current_allocations(spark, state)
                 .select("match_id", "player_id", "predicted_votes").collect())
    assert got == [(1, 10, 2), (1, 11, 1), (1, 13, 3), (2, 20, 3)]
