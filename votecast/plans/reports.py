"""Season reports: model-free votes, reviewed votes, averages, logos and the leaderboard.

* ``allocate_votes_by_score`` awards 3-2-1 per 2021 match from scaled disposals
  plus Supercoach score, and ``stat_score_leaderboard`` ranks its totals.
* ``resolve_reviewed_votes`` attaches player ids and teams to the hand-reviewed
  votes by name and match teams; ``export_final_votes`` writes them as CSV.
* ``season_leaderboard`` ranks the top 15 reviewed totals with team logo and
  season averages from the feature table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.functions.columns import full_name
from votecast.functions.constants import DEFAULT_LOGO, FIRST_FEATURE_SEASON, SCORING_SEASON
from votecast.operators.allocation import award_top_places, top_totals
from votecast.operators.scaling import scale_within_groups
from votecast.plans.features import (
    attach_coach,
    attach_media,
    backfill_fantasy,
    feature_table,
    match_minmax_scaling,
    patch_2020_labels,
    regular_season,
)
from votecast.session import input_fingerprint, materialize, stable_dir
from votecast.sources.sinks import read_csv_folder, write_csv_folder
from votecast.sources.tables import ROW_KEY, read_current_feed, read_table

GROUP = ["player_id", "player_name", "player_team"]


# --- model-free allocation ---------------------------------------------------------------------

def score_votes(rows: DataFrame) -> DataFrame:
    """3-2-1 per match by scaled disposals plus scaled Supercoach score (a NULL scale reads 0)."""
    kept = rows.dropna(subset=["disposals", "supercoach_score"])
    scaled = scale_within_groups(kept, ["disposals", "supercoach_score"], ["match_id"])
    scored = scaled.withColumn("score", F.coalesce("disposals", F.lit(0.0)) +
                               F.coalesce("supercoach_score", F.lit(0.0)))
    return award_top_places(scored, ["match_id"], "score", [F.col("player_id").asc()])


def _scored_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = regular_season(read_current_feed(spark, tables_dir, [SCORING_SEASON]))
    rows = feed.where(F.col("season") == SCORING_SEASON).select(
        "match_id", "player_id", "match_date", "player_team", "disposals", "supercoach_score",
        "afl_fantasy_score")
    rows = backfill_fantasy(rows, read_table(spark, tables_dir, "fantasy_scores"))
    return score_votes(rows)


def allocate_votes_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Without a model: 3-2-1 in each 2021 match to the best scaled disposals plus Supercoach score."""
    return _scored_2021(spark, tables_dir).select("match_id", "player_id", "score", "votes")


def stat_score_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 players with the most model-free 2021 votes; team of their latest awarded match."""
    awarded = _scored_2021(spark, tables_dir)
    totals = awarded.groupBy("player_id").agg(
        F.sum("votes").cast("long").alias("total"),
        F.max_by("player_team", F.struct("match_date", "match_id")).alias("player_team"))
    order = [F.col("total").desc(), F.col("player_id").asc()]
    return top_totals(totals, order).select("rank", "player_id", "player_team", "total")


# --- reviewed votes ----------------------------------------------------------------------------

RESOLVED_COLUMNS = ["match_round", "match_home_team", "match_away_team", "player_team", "player_id",
                    "player_name", "pred_0", "pred_1", "pred_2", "pred_3", "expected_votes", "predicted_votes"]


def season_identities(current: DataFrame, season: int = SCORING_SEASON) -> DataFrame:
    """Distinct (name, id, team, home team, away team) of a season's current home-and-away rows."""
    rows = regular_season(current).where(F.col("season") == season)
    return rows.select(full_name().alias("player_name"), "player_id", "player_team",
                       "match_home_team", "match_away_team").distinct()


def resolve_votes(reviewed: DataFrame, identities: DataFrame, default_player_id: int | None = None,
                  default_team: str | None = None) -> DataFrame:
    """Every reviewed row, with id and team from identities matched on name and both teams.

    Unmatched rows keep NULL id and team unless defaults are given; a name
    matching several identities yields one row per identity. Names must match exactly.
    """
    keys = ["player_name", "match_home_team", "match_away_team"]
    out = reviewed.join(identities, keys, "left").withColumnRenamed("round", "match_round")
    if default_player_id is not None:
        out = out.withColumn("player_id", F.coalesce("player_id", F.lit(default_player_id).cast("long")))
    if default_team is not None:
        out = out.withColumn("player_team", F.coalesce("player_team", F.lit(default_team)))
    return out.select(*RESOLVED_COLUMNS)


def resolved_reviewed_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_votes(read_table(spark, tables_dir, "reviewed_votes"),
                         season_identities(read_current_feed(spark, tables_dir, [SCORING_SEASON])))


def resolve_reviewed_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-reviewed 2021 votes with player id and team attached by name and match teams."""
    return resolved_reviewed_votes(spark, tables_dir)


MOST_EDITS = 2


def repaired_names(reviewed: DataFrame, current: DataFrame, season: int = SCORING_SEASON) -> DataFrame:
    """Every distinct reviewed row with the one player of its match whose name is nearest, within ``MOST_EDITS`` edits.

    Names are compared in lower case with single spaces. When two players are equally near, or none is
    near enough, id, team and edits stay NULL for a person to settle. The players of a match, a few
    dozen, travel as one array, so each reviewed row joins one row.
    """
    def plain(name: Column) -> Column:
        return F.regexp_replace(F.trim(F.lower(name)), " +", " ")

    match = ["match_round", "match_home_team", "match_away_team"]
    players = (regular_season(current).where(F.col("season") == season).groupBy(*match)
               .agg(F.collect_list(F.struct(plain(full_name()).alias("name"), "player_id", "player_team")).alias("_players")))
    rows = reviewed.distinct().withColumnRenamed("round", "match_round").join(players, match, "left")
    near = F.transform("_players", lambda p: F.struct(F.levenshtein("_plain", p["name"]).alias("edits"), p["player_id"].alias("player_id"),
                                                      p["player_team"].alias("player_team")))
    # One row each; without the explode, a filter on the result would have every name compared again for each player.
    rows = rows.withColumn("_plain", plain(F.col("player_name"))).withColumn("_near", F.explode(F.array(F.array_sort(near))))
    best, next_best = F.get("_near", F.lit(0)), F.get("_near", F.lit(1))
    found = F.when((best["edits"] <= MOST_EDITS) & ~F.coalesce(best["edits"] == next_best["edits"], F.lit(False)), best)
    return (rows.withColumn("_found", found)
            .select(*match, "player_name", "_found.player_id", "_found.player_team", "_found.edits", "predicted_votes"))


def repair_reviewed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player meant by each hand-reviewed 2021 vote, misspelt names included."""
    return repaired_names(read_table(spark, tables_dir, "reviewed_votes"), read_current_feed(spark, tables_dir, [SCORING_SEASON]))


def count_by_round(votes: DataFrame) -> DataFrame:
    """Every player's votes, running total, place and gap to the lead after each round.

    ``votes`` has ``player_id``, ``match_round`` and ``predicted_votes``. Places come from the numbers of
    players per total, a short table, so no task ranks all players.
    """
    # Read four times below, and finding the players again each time would cost far more than these rows.
    given = materialize(votes.groupBy("player_id", "match_round").agg(F.sum("predicted_votes").cast("long").alias("round_votes")))
    # A season has a few dozen rounds.
    rounds = [r.match_round for r in given.select("match_round").distinct().collect()]
    every = given.select("player_id").distinct().withColumn("match_round", F.explode(F.lit(rounds).cast("array<int>")))
    so_far = Window.partitionBy("player_id").orderBy("match_round")
    totals = (every.join(given, ["player_id", "match_round"], "left").fillna(0, ["round_votes"])
              .withColumn("total_votes", F.sum("round_votes").over(so_far)))
    ahead = Window.partitionBy("match_round").orderBy(F.col("total_votes").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = totals.groupBy("match_round", "total_votes").agg(F.count(F.lit(1)).alias("n")).select(
        "match_round", "total_votes", (1 + F.coalesce(F.sum("n").over(ahead), F.lit(0))).cast("int").alias("place"),
        (F.max("total_votes").over(Window.partitionBy("match_round")) - F.col("total_votes")).alias("behind"))
    # Most players share a few low totals, so the short table of places goes to them.
    return totals.join(F.broadcast(places), ["match_round", "total_votes"]).select(
        "match_round", "player_id", "round_votes", "total_votes", "place", "behind")


def vote_count_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count of the reviewed 2021 votes round by round."""
    return count_by_round(repair_reviewed_names(spark, tables_dir).where("player_id is not null"))


def backtest_without_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the votes of 2017 to 2020 coaches, media or plain statistics alone would have found.

    The three highest scores of a match get 3, 2 and 1 votes; rows without a score get none.
    """
    labels = patch_2020_labels(spark, tables_dir).where(F.col("season").between(FIRST_FEATURE_SEASON, SCORING_SEASON - 1))
    rows = attach_coach(attach_media(labels, read_table(spark, tables_dir, "media_votes")), read_table(spark, tables_dir, "coach_votes"))
    scaled = match_minmax_scaling(spark, tables_dir).select(
        *ROW_KEY, (F.coalesce("disposals", F.lit(0.0)) + F.coalesce("supercoach_score", F.lit(0.0))).alias("statistics"))
    scores = {"coaches": F.col("cc_votes"), "media": F.substring("aflvotes", 2, 1).cast("double"), "statistics": F.col("statistics")}
    by_method = rows.join(scaled, ROW_KEY, "left").select(
        "season", *ROW_KEY, "award_votes",
        F.inline(F.array(*[F.struct(F.lit(method).alias("method"), score.alias("score")) for method, score in scores.items()])))
    best = Window.partitionBy("method", "match_id").orderBy(F.col("score").desc_nulls_last(), "player_id")
    votes = F.when(F.col("score").isNotNull(), F.greatest(4 - F.row_number().over(best), F.lit(0))).otherwise(0)
    return (by_method.withColumn("given", votes).groupBy("method", "season")
            .agg(F.count_distinct("match_id").alias("n_matches"),
                 F.count_distinct(F.when((F.col("given") == 3) & (F.col("award_votes") == 3), F.col("match_id"))).alias("top_found"),
                 F.sum(F.least("given", "award_votes")).cast("long").alias("votes_found"), F.sum("award_votes").alias("votes_real")))


def export_votes(votes: DataFrame, path: str) -> DataFrame:
    """Write the votes as a CSV folder (header, NULL as NA, replacing earlier output) and read it back."""
    write_csv_folder(votes, path)
    return read_csv_folder(votes.sparkSession, path, votes.schema)


EXPORT_INPUTS = ["player_match_stats", "reviewed_votes"]


def export_final_votes(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the resolved 2021 votes as CSV and return the rows read back from the files.

    Without ``path`` they go to one folder per set of input files, which a later run replaces.
    """
    return export_votes(resolved_reviewed_votes(spark, tables_dir),
                        path or stable_dir(spark, f"final-votes-{input_fingerprint(spark, tables_dir, EXPORT_INPUTS)}"))


def vote_totals(votes: DataFrame) -> DataFrame:
    """Sum of predicted votes per (player_id, player_name, player_team); NULLs group together."""
    return votes.groupBy(*GROUP).agg(F.sum("predicted_votes").cast("long").alias("total"))


def season_vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's total of resolved reviewed 2021 votes."""
    return vote_totals(resolved_reviewed_votes(spark, tables_dir))


def _strict_avg(c: str):
    """Mean that is NULL when any value is NULL."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def player_averages(features: DataFrame, season: int = SCORING_SEASON) -> DataFrame:
    """Mean match-scaled disposals and Supercoach score per player and team in one season."""
    return (features.where(F.col("season") == season).groupBy(*GROUP)
            .agg(_strict_avg("disposals").alias("average_disposals"),
                 _strict_avg("supercoach_score").alias("average_supercoach")))


def season_player_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average scaled disposals and Supercoach score of each 2021 player and team."""
    return player_averages(feature_table(spark, tables_dir))


def logos_for(teams: DataFrame, logos: DataFrame, team_col: str = "team", default: str = DEFAULT_LOGO) -> DataFrame:
    """Attach a logo per team from the lookup, or the default when the lookup has none."""
    lookup = logos.dropDuplicates(["team"]).withColumnRenamed("team", team_col)
    return (teams.join(lookup, team_col, "left")
            .withColumn("logo", F.coalesce(F.col("logo"), F.lit(default))))


def team_logo_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team with 2021 feed rows and its logo address, or the default."""
    feed = read_table(spark, tables_dir, "player_match_stats")
    teams = (feed.where(F.year("match_date") == SCORING_SEASON)
             .select(F.col("player_team").alias("team")).distinct())
    return logos_for(teams, read_table(spark, tables_dir, "team_logos")).select("team", "logo")


LEADERBOARD_COLUMNS = ["rank", "player_name", "logo", "team", "average_disposals", "average_supercoach",
                       "total_predicted_votes"]
# Display names of the leaderboard columns after rank.
DISPLAY_NAMES = {"player_name": "Player Name", "logo": "logo", "team": "Team",
                 "average_disposals": "Average Disposals", "average_supercoach": "Average Supercoach",
                 "total_predicted_votes": "Total Predicted Votes"}


def leaderboard(totals: DataFrame, averages: DataFrame, logos: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` totals with team logo and season averages, ranked 1..n.

    The top-N is cut before the joins, so the averages and logos are joined to
    at most ``n`` rows.
    """
    order = [F.col("total").desc_nulls_last(), F.col("player_id").asc_nulls_last(),
             F.col("player_name").asc_nulls_last(), F.col("player_team").asc_nulls_last()]
    top = top_totals(totals, order, n)
    a = averages.select(*[F.col(c).alias(f"_a_{c}") for c in GROUP], "average_disposals", "average_supercoach")
    cond = None
    for c in GROUP:
        e = top[c].eqNullSafe(a[f"_a_{c}"])
        cond = e if cond is None else cond & e
    joined = top.join(a, cond, "left")
    with_logo = logos_for(joined.withColumnRenamed("player_team", "team"), logos)
    return with_logo.select(F.col("rank").cast("int"), "player_name", "logo", "team", "average_disposals",
                            "average_supercoach", F.col("total").alias("total_predicted_votes"))


def display_leaderboard(board: DataFrame) -> DataFrame:
    """The leaderboard with its display column names."""
    return board.withColumnsRenamed(DISPLAY_NAMES)


def season_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 players with the most reviewed 2021 votes, with team, logo and season averages."""
    return leaderboard(season_vote_totals(spark, tables_dir), season_player_averages(spark, tables_dir),
                       read_table(spark, tables_dir, "team_logos")).orderBy("rank")
