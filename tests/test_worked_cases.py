"""Small hand-worked cases for the rules the jobs apply, on rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from votecast.functions import columns as C
from votecast.functions.constants import FEED_STATISTICS, MEDIA_VOTE_LEVELS
from votecast.operators import metrics as M
from votecast.operators.allocation import award_top_places
from votecast.operators.scaling import scale_within_groups
from votecast.plans.features import backfill_fantasy, patch_labels, prior_season_rates
from votecast.sources.schemas import PLAYER_MATCH_STATS


def test_whole_number_rounds(spark):
    df = spark.createDataFrame([("1",), ("Grand Final",), (None,), ("1.5",), (" 7 ",)], "r string")
    got = [r[0] for r in df.select(C.whole_number("r")).collect()]
    assert got == [1, None, None, None, 7]


def test_name_outcome_margin(spark):
    df = spark.createDataFrame(
        [("A", None, "X", "X", "X", 12), ("B", "C", "Y", "X", "X", 12), ("D", "E", "Draw", "X", "Y", 12),
         ("F", "G", None, "X", "Y", 12)],
        "first string, last string, winner string, team string, home string, margin int")
    rows = df.select(C.full_name("first", "last").alias("n"), C.game_outcome("winner", "team").alias("o"),
                     C.signed_margin("margin", "team", "home").alias("m")).collect()
    assert [r.n for r in rows] == ["A NA", "B C", "D E", "F G"]
    assert [r.o for r in rows] == ["Win", "Loss", "Loss", None]
    assert [r.m for r in rows] == [12, 12, -12, -12]


def test_media_levels(spark):
    df = spark.createDataFrame([("W3",), ("D1",), ("w3",), (" W1",)], "v string")
    assert [r[0] for r in df.select(C.in_levels("v", MEDIA_VOTE_LEVELS)).collect()] == ["W3", None, None, None]


def test_prior_season_rate_skips_gaps_and_propagates_missing(spark):
    rows = [(2016, 1, 3), (2016, 1, 0), (2018, 1, 1), (2018, 1, 1), (2019, 1, 2), (2019, 1, None), (2020, 1, 0)]
    df = spark.createDataFrame(rows, "season int, player_id bigint, award_votes int")
    got = {r.season: r.lag_award_votes for r in prior_season_rates(df).collect()}
    assert got == {2018: 1.5, 2019: 1.0, 2020: 0.0}


def test_backfill_keeps_feed_value_first(spark):
    rows = spark.createDataFrame([(1, 1, "80", "80"), (1, 2, "NA", ""), (1, 3, None, " x")],
                                 "match_id bigint, player_id bigint, afl_fantasy_score string, supercoach_score string")
    fb = spark.createDataFrame([(1, 1, 90.0, 90.0), (1, 2, 90.0, 90.0), (1, 3, None, None)],
                               "match_id bigint, player_id bigint, sc_new double, af_new double")
    got = {r.player_id: (r.afl_fantasy_score, r.supercoach_score) for r in backfill_fantasy(rows, fb).collect()}
    assert got == {1: (80.0, 80.0), 2: (90.0, 90.0), 3: (None, None)}


def test_patch_labels(spark):
    schema = "season int, match_round int, match_home_team string, match_away_team string, player_id bigint, award_votes int"
    rows = spark.createDataFrame([(2020, 1, "H", "A", 1, 0), (2020, 1, "H", "A", 2, 1), (2019, 1, "H", "A", 3, 0)], schema)
    fixes = spark.createDataFrame([(3, "H", "A", 1, 2020, 1), (3, "H", "A", 1, 2019, 3)],
                                  "votes int, match_home_team string, match_away_team string, match_round int, season int, player_id bigint")
    got = {r.player_id: r.award_votes for r in patch_labels(rows, fixes).collect()}
    assert got == {1: 3, 2: 1, 3: 0}
    zero = {r.player_id: r.award_votes for r in patch_labels(rows, fixes, unmatched=0).collect()}
    assert zero == {1: 3, 2: 0, 3: 0}


def test_group_scaling(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, 30.0), (2, 5.0), (2, 5.0)], "g int, x double")
    got = sorted((r.g, r.x) for r in scale_within_groups(df, ["x"], ["g"]).collect())
    assert got[:3] == [(1, 0.0), (1, 0.5), (1, 1.0)]
    assert [x for g, x in got if g == 2] == [None, None]


def test_top_three_with_ties(spark):
    df = spark.createDataFrame([(1, 7, 2.0), (1, 4, 2.0), (1, 9, 1.0), (1, 2, 1.0), (2, 5, 1.0), (2, 6, 0.5)],
                               "match_id int, player_id int, score double")
    got = {(r.match_id, r.player_id): r.votes
           for r in award_top_places(df, ["match_id"], "score", [F.col("player_id").asc()]).collect()}
    assert got == {(1, 4): 3, (1, 7): 2, (1, 2): 1, (2, 5): 3, (2, 6): 2}


# Eight scored rows with known metric values, counted by hand.
METRIC_EXAMPLE = [
    (0, 0.7, 0.1, 0.1, 0.1), (0, 0.4, 0.3, 0.2, 0.1), (0, 0.2, 0.5, 0.2, 0.1), (1, 0.3, 0.4, 0.2, 0.1),
    (1, 0.4, 0.3, 0.2, 0.1), (2, 0.1, 0.2, 0.4, 0.3), (2, 0.1, 0.1, 0.2, 0.6), (3, 0.1, 0.1, 0.3, 0.5),
]
PROB_SCHEMA = "award_votes int, pred_0 double, pred_1 double, pred_2 double, pred_3 double"


def test_metric_example(spark):
    df = spark.createDataFrame(METRIC_EXAMPLE, PROB_SCHEMA).withColumn("model", F.lit("m"))
    assert M.accuracy(df, ["model"]).first()["accuracy"] == pytest.approx(5 / 8)
    assert M.macro_sensitivity(df, ["model"]).first()["sensitivity"] == pytest.approx(2 / 3)
    assert M.macro_specificity(df, ["model"]).first()["specificity"] == pytest.approx(733 / 840)
    assert M.hand_till_auc(df, ["model"]).first()["roc_auc"] == pytest.approx(13 / 16)
    assert M.approx_hand_till_auc(df, ["model"]).first()["roc_auc"] == pytest.approx(13 / 16, abs=0.002)


def _brute_auc(rows):
    labels = sorted({r[0] for r in rows})
    vals = []
    for i, j in itertools.permutations(labels, 2):
        pi = [r[1 + i] for r in rows if r[0] == i]
        pj = [r[1 + i] for r in rows if r[0] == j]
        s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pi for b in pj)
        vals.append(s / (len(pi) * len(pj)))
    return sum(vals) / len(vals)


def _random_rows(seed, n, ties):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        w = [rnd.randint(1, 4) if ties else rnd.random() + 0.01 for _ in range(4)]
        s = sum(w)
        out.append((rnd.choice([0, 0, 0, 1, 2, 3]), *[x / s for x in w]))
    return out


@pytest.mark.parametrize("seed,ties", [(1, True), (2, False), (3, True)])
def test_auc_and_roc_match_brute_force(spark, seed, ties):
    rows = _random_rows(seed, 60, ties)
    df = spark.createDataFrame(rows, PROB_SCHEMA).withColumn("model", F.lit("m"))
    assert M.hand_till_auc(df, ["model"], buckets=8).first()["roc_auc"] == pytest.approx(_brute_auc(rows))
    roc = M.roc_curve(df, ["model"], buckets=8).where("threshold IS NOT NULL").collect()
    for r in roc:
        k, t = r["class"], r["threshold"]
        pos = [x for x in rows if x[0] == k]
        neg = [x for x in rows if x[0] != k]
        assert r.sensitivity == pytest.approx(sum(x[1 + k] >= t for x in pos) / len(pos))
        assert r.specificity == pytest.approx(sum(x[1 + k] < t for x in neg) / len(neg))


def test_auc_of_crowded_scores(spark):
    """Nearly all scores below 0.00001: exact counts and the histogram still tell them apart."""
    rnd = random.Random(12)
    rows = []
    for i in range(300):
        p = [10 ** rnd.uniform(-12, -5) if i % 100 else 0.2 for _ in range(3)]
        rows.append((rnd.choice([0, 1, 2, 3]), 1 - sum(p), *p))
    df = spark.createDataFrame(rows, PROB_SCHEMA).withColumn("model", F.lit("m"))
    assert M.hand_till_auc(df, ["model"]).first()["roc_auc"] == pytest.approx(_brute_auc(rows))
    assert M.approx_hand_till_auc(df, ["model"]).first()["roc_auc"] == pytest.approx(_brute_auc(rows), abs=0.002)
    for r in M.roc_curve(df, ["model"]).where("threshold IS NOT NULL AND class = 3").collect():
        pos = [x for x in rows if x[0] == 3]
        assert r.sensitivity == pytest.approx(sum(x[4] >= r.threshold for x in pos) / len(pos))


def _feed_row(**over):
    base = {f.name: None for f in PLAYER_MATCH_STATS.fields}
    base.update({s: 1.0 for s in FEED_STATISTICS + ["spoils"]})
    base.update({"match_id": 1, "player_id": 1, "match_round": "3", "kicks": 2.0, "handballs": 3.0, "disposals": 5.0,
                 "time_on_ground_percentage": 80.0, "disposal_efficiency_percentage": 70.0,
                 "afl_fantasy_score": "NA", "supercoach_score": "-12",
                 "ingested_at": dt.datetime(2021, 4, 1)})
    base.update(over)
    return tuple(base[f.name] for f in PLAYER_MATCH_STATS.fields)
