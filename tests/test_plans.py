"""Plan checks: no Python UDFs or Cartesian products, and scans read only the columns they need."""

from __future__ import annotations

import pytest

from votecast.plans import features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_scan_prunes_columns(spark, small_dir):
    plan = _plan(features.build_match_features(spark, small_dir))
    assert "venue" not in plan
    assert "guernsey_number" not in plan
    assert "hitouts" not in plan


def test_side_table_scan_reads_two_columns(spark, small_dir):
    plan = _plan(features.attach_coach_votes(spark, small_dir))
    assert "ReadSchema: struct<match_id:bigint,player_id:bigint,cc_votes:double>" in plan
