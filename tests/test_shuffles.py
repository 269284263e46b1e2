"""What jobs read and shuffle: a few columns where a few will do, whole records at most once."""

from __future__ import annotations

import datetime
import re

import pytest
from votecast.plans import features, formula_models


@pytest.fixture
def plan(spark):
    """The whole physical plan with the columns of each step, as for tables too large to broadcast."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.maxMetadataStringLength": "10000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield lambda df: spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    for k, v in before.items():
        spark.conf.set(k, v)


def shuffled_widths(text):
    return [int(n) for n in re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]", text)]


def test_accuracy_reads_only_its_columns(spark, small_dir, plan):
    text = plan(formula_models.accuracy_metric(spark, small_dir))
    assert "tackles" in text and "hitouts" not in text and "venue" not in text


def test_leaderboard_rows_carry_only_their_columns(spark, small_dir, plan):
    rows = formula_models.blended_scoring_rows(spark, small_dir, ["match_id", "player_id", "player_name", "player_team"])
    assert 0 < max(shuffled_widths(plan(rows))) < 25


def test_features_shuffle_whole_records_once(spark, small_dir, plan):
    widths = shuffled_widths(plan(features.features_from_tables(spark, small_dir)))
    assert len([n for n in widths if n > 15]) == 1
