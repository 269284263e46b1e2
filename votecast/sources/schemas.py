"""Declared schemas of the raw inputs, so no job depends on type inference."""

from __future__ import annotations

from pyspark.sql import types as T

from votecast.functions.constants import FEED_STATISTICS

_D = T.DoubleType()

PLAYER_MATCH_STATS = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("match_round", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("match_home_team", T.StringType()),
        T.StructField("match_away_team", T.StringType()),
        T.StructField("match_winner", T.StringType()),
        T.StructField("match_margin", T.IntegerType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_first_name", T.StringType()),
        T.StructField("player_last_name", T.StringType()),
        T.StructField("player_team", T.StringType()),
        T.StructField("guernsey_number", T.IntegerType()),
        T.StructField("award_votes", T.IntegerType()),
    ]
    + [T.StructField(s, _D) for s in FEED_STATISTICS]
    + [
        T.StructField("afl_fantasy_score", T.StringType()),
        T.StructField("supercoach_score", T.StringType()),
        T.StructField("spoils", _D),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MEDIA_VOTES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("aflvotes", T.StringType()),
    ]
)

COACH_VOTES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("cc_votes", _D),
        T.StructField("total", _D),
    ]
)

FANTASY_SCORES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("sc_new", _D),
        T.StructField("af_new", _D),
    ]
)

VOTE_CORRECTIONS = T.StructType(
    [
        T.StructField("votes", T.IntegerType()),
        T.StructField("match_home_team", T.StringType()),
        T.StructField("match_away_team", T.StringType()),
        T.StructField("match_round", T.IntegerType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("player_id", T.LongType()),
    ]
)

REVIEWED_VOTES = T.StructType(
    [
        T.StructField("round", T.IntegerType()),
        T.StructField("match_home_team", T.StringType()),
        T.StructField("match_away_team", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("pred_0", _D),
        T.StructField("pred_1", _D),
        T.StructField("pred_2", _D),
        T.StructField("pred_3", _D),
        T.StructField("expected_votes", _D),
        T.StructField("predicted_votes", T.IntegerType()),
    ]
)

TEAM_LOGOS = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("logo", T.StringType()),
    ]
)

SCHEMAS = {
    "player_match_stats": PLAYER_MATCH_STATS,
    "feed_batch": PLAYER_MATCH_STATS,
    "media_votes": MEDIA_VOTES,
    "coach_votes": COACH_VOTES,
    "fantasy_scores": FANTASY_SCORES,
    "vote_corrections": VOTE_CORRECTIONS,
    "reviewed_votes": REVIEWED_VOTES,
    "team_logos": TEAM_LOGOS,
}
