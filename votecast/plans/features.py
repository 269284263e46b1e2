"""From the raw feed and side tables to one scaled feature row per player per match.

The feature table has one row per player per home-and-away match of seasons
2017 to 2021. Its steps, each also exposed as its own job:

1. keep the latest delivery of each (match, player) record;
2. keep whole-number rounds (finals drop out) and take the season from the date;
3. derive the player's name, result and margin from their side of the match;
4. attach the prior observed season's votes per game (2016 feeds 2017);
5. attach media codes, coach votes and fallback fantasy scores;
6. drop incomplete rows, blank media codes outside the eight valid levels,
   and correct the 2020 labels from the hand-entered corrections;
7. scale twenty statistics to 0..1 within each match.

Plan shape: whole records are shuffled once, by match. The latest delivery and the
scaling both need the rows of one match together, so they share that partitioning. The prior season's votes and the corrected labels have other keys;
they and the side tables are joined on a few columns, whose values then reach the records by match. Match
scaling is one window per match, which holds at most a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.functions import columns as C
from votecast.functions.constants import (
    DROPPED_NAME_FRAGMENTS,
    DROPPED_STATISTICS,
    FIRST_FEATURE_SEASON,
    FIRST_SEASON,
    MEDIA_VOTE_LEVELS,
    PATCHED_SEASON,
    SCORING_SEASON,
    STATISTICS_RANGE,
)
from votecast.operators.scaling import scale_within_groups
from votecast.session import input_fingerprint, package_fingerprint, stored_table
from votecast.sources.sinks import write_parquet
from votecast.sources.tables import ROW_KEY, current_rows, emptied_outside, one_row_per_key, read_current_feed, read_table

MATCH_COLUMNS = ["season", "match_round", "match_id", "match_date", "match_home_team",
                 "match_away_team", "game_outcome", "game_margin"]
PLAYER_COLUMNS = ["player_id", "player_name", "player_team"]
LABEL = "award_votes"


def kept_statistics(statistics: list[str] | None = None) -> list[str]:
    """Statistics of the range that survive the drops by name and by fragment, in order."""
    stats = statistics or STATISTICS_RANGE
    dropped = set(DROPPED_STATISTICS)
    return [s for s in stats
            if s not in dropped and not any(f in s.lower() for f in DROPPED_NAME_FRAGMENTS)]


# The twenty columns scaled within each match: kept statistics, then coach votes.
SCALED_COLUMNS = kept_statistics() + ["cc_votes"]
FEATURE_COLUMNS = MATCH_COLUMNS + PLAYER_COLUMNS + [LABEL, "lag_award_votes", "aflvotes"] + SCALED_COLUMNS


# --- row-level steps -------------------------------------------------------------------------

def regular_season(current: DataFrame) -> DataFrame:
    """Rows of whole-number rounds, with match_round as an int and the season from the date."""
    return (current
            .withColumn("match_round", C.whole_number("match_round"))
            .where(F.col("match_round").isNotNull())
            .withColumn("season", C.season_of("match_date")))


def with_player_view(rows: DataFrame) -> DataFrame:
    """Add player_name, game_outcome and game_margin, seen from the player's side."""
    return rows.withColumns({
        "player_name": C.full_name(),
        "game_outcome": C.game_outcome(),
        "game_margin": C.signed_margin(),
    })


def season_vote_rates(regular: DataFrame) -> DataFrame:
    """Votes per game per (season, player_id); missing if any of the season's labels is missing."""
    return (regular.groupBy("season", "player_id")
            .agg(F.when(F.count(LABEL) == F.count(F.lit(1)),
                        F.sum(LABEL).cast("double") / F.count(F.lit(1))).alias("rate")))


def prior_season_rates(regular: DataFrame, first_season: int = FIRST_SEASON,
                       seasons: tuple[int, int] = (FIRST_FEATURE_SEASON, SCORING_SEASON)) -> DataFrame:
    """Each player's votes per game in their latest earlier season with rows, else 0.

    Gaps are skipped: the lag runs over the seasons the player has rows in. The
    window is partitioned by player over an aggregate of one row per player and
    season, so no partition holds more than one player's few seasons.
    """
    rates = season_vote_rates(regular.where(F.col("season").between(first_season, seasons[1])))
    w = Window.partitionBy("player_id").orderBy("season")
    return (rates
            .withColumn("lag_award_votes", F.lag("rate").over(w))
            .where(F.col("season").between(*seasons))
            .select("season", "player_id",
                    F.coalesce("lag_award_votes", F.lit(0.0)).alias("lag_award_votes")))


def attach_media(rows: DataFrame, media: DataFrame, valid_only: bool = True) -> DataFrame:
    """Left-join the media code; with ``valid_only`` a code outside the eight levels becomes NULL."""
    m = one_row_per_key(media.select(*ROW_KEY, "aflvotes"))
    out = rows.join(m, ROW_KEY, "left")
    return out.withColumn("aflvotes", C.in_levels("aflvotes", MEDIA_VOTE_LEVELS)) if valid_only else out


def attach_coach(rows: DataFrame, coach: DataFrame) -> DataFrame:
    return rows.join(one_row_per_key(coach.select(*ROW_KEY, "cc_votes")), ROW_KEY, "left")


def backfill_fantasy(rows: DataFrame, fantasy: DataFrame) -> DataFrame:
    """Feed scores as numbers; a missing or non-numeric one takes the fallback table's value."""
    f = one_row_per_key(fantasy.select(*ROW_KEY, "sc_new", "af_new"))
    return (rows.join(f, ROW_KEY, "left")
            .withColumns({
                "afl_fantasy_score": F.coalesce(C.lenient_double("afl_fantasy_score"), F.col("af_new")),
                "supercoach_score": F.coalesce(C.lenient_double("supercoach_score"), F.col("sc_new")),
            })
            .drop("af_new", "sc_new"))


def patch_labels(rows: DataFrame, corrections: DataFrame, season: int = PATCHED_SEASON,
                 unmatched=None) -> DataFrame:
    """Replace the labels of one season by hand-entered corrections.

    Corrections match on season, round, both teams and player. In the patched
    season a matched correction wins; an unmatched row keeps its stored label,
    or takes ``unmatched`` when given. Other seasons keep their stored label.
    """
    keys = ["season", "match_round", "match_home_team", "match_away_team", "player_id"]
    fix = one_row_per_key(corrections.where(F.col("season") == season).select(*keys, "votes"), keys)
    fallback = F.col(LABEL) if unmatched is None else F.lit(unmatched).cast("int")
    return (rows.join(fix, keys, "left")
            .withColumn(LABEL, F.when(F.col("season") == season, F.coalesce("votes", fallback))
                        .otherwise(F.col(LABEL)))
            .drop("votes"))


def all_present(rows: DataFrame, required: list[str]):
    """True when none of the columns is NULL, nor NaN for a floating-point column."""
    cond = F.lit(True)
    for c in required:
        present = F.col(c).isNotNull()
        if rows.schema[c].dataType.typeName() in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        cond = cond & present
    return cond


def complete_rows(rows: DataFrame, required: list[str]) -> DataFrame:
    """Rows with no NULL (or NaN) in any required column."""
    return rows.dropna(how="any", subset=required)


# --- the feature table -------------------------------------------------------------------------

def feature_rows(feed: DataFrame, media: DataFrame, coach: DataFrame, fantasy: DataFrame,
                 corrections: DataFrame, patch_before_lag: bool = False, deduplicated: bool = False) -> DataFrame:
    """The scaled feature table, columns in ``FEATURE_COLUMNS`` order.

    With ``patch_before_lag`` the prior-season rate uses the corrected 2020
    labels; by default it uses the labels as stored. ``deduplicated`` says the
    feed already holds only the latest delivery of each record.
    """
    def current(table: DataFrame) -> DataFrame:
        return regular_season(table if deduplicated else current_rows(table))

    # What needs other keys than the match is worked out on a few columns.
    in_range = F.col("season").between(FIRST_FEATURE_SEASON, SCORING_SEASON)
    patched = patch_labels(current(feed), corrections, unmatched=0)
    lag = prior_season_rates(patched if patch_before_lag else current(feed))
    scores = ["afl_fantasy_score", "supercoach_score"]
    attached = patched.where(in_range).select("season", *ROW_KEY, LABEL, *scores).join(lag, ["season", "player_id"], "left")
    attached = backfill_fantasy(attach_coach(attach_media(attached, media, valid_only=False), coach), fantasy)
    values = [LABEL, "lag_award_votes", "aflvotes", "cc_votes", *scores]
    # A match has a few dozen players, so its values travel as one array.
    players = attached.groupBy("match_id").agg(F.collect_list(F.struct("player_id", *values)).alias("_players"))

    records = emptied_outside(feed, C.season_of("match_date").between(FIRST_FEATURE_SEASON, SCORING_SEASON))
    rows = (with_player_view(current(records.repartition("match_id")).where(in_range))
            .select(*MATCH_COLUMNS, *PLAYER_COLUMNS, *[s for s in kept_statistics() if s not in scores]))
    own = F.filter("_players", lambda p: p["player_id"] == F.col("player_id"))
    rows = (rows.join(players, "match_id").withColumn("_own", F.explode(own)).drop("_players")
            .withColumns({c: F.col(f"_own.{c}") for c in values}).drop("_own"))
    required = [c for c in FEATURE_COLUMNS if c not in (LABEL, "aflvotes")]
    rows = complete_rows(rows, required)
    rows = rows.withColumn("aflvotes", C.in_levels("aflvotes", MEDIA_VOTE_LEVELS))
    rows = scale_within_groups(rows, SCALED_COLUMNS, ["season", "match_id"])
    return rows.select(*FEATURE_COLUMNS)


INPUT_TABLES = ["player_match_stats", "media_votes", "coach_votes", "fantasy_scores", "vote_corrections"]


def read_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in INPUT_TABLES}


def features_from_tables(spark: SparkSession, tables_dir: str, patch_before_lag: bool = False) -> DataFrame:
    t = read_inputs(spark, tables_dir)
    return feature_rows(t["player_match_stats"], t["media_votes"], t["coach_votes"],
                        t["fantasy_scores"], t["vote_corrections"], patch_before_lag=patch_before_lag)


def write_features(features: DataFrame, path: str) -> None:
    """Write the feature table as Parquet partitioned by season, so season filters prune files."""
    write_parquet(features, path, partition_by=["season"])


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of these inputs, built once and read back from the shared folder.

    The table is named by the input files' sizes and modification times and by
    the package source, so a changed input or changed code builds a new one. It
    is written partitioned by season; later jobs read it with season pruning
    and column pruning instead of rebuilding the chain from the raw feed.
    """
    name = f"features-{input_fingerprint(spark, tables_dir, INPUT_TABLES)}-{package_fingerprint()}"
    return stored_table(spark, name, lambda: features_from_tables(spark, tables_dir), partition_by=["season"])


# --- jobs of (spark, tables_dir) ---------------------------------------------------------------

def build_match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scaled feature row per player per home-and-away match, seasons 2017 to 2021."""
    return feature_table(spark, tables_dir)


def latest_feed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record once, as last delivered, finals included."""
    return read_current_feed(spark, tables_dir)


def regular_season_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current home-and-away rows with the round as a number and the season from the date."""
    return regular_season(read_current_feed(spark, tables_dir)).select(
        "season", "match_round", "match_id", "player_id", "player_team")


def player_match_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current home-and-away row's player name, game result and signed margin."""
    return with_player_view(regular_season(read_current_feed(spark, tables_dir))).select(
        "season", "match_id", "player_id", "player_name", "player_team", "game_outcome", "game_margin")


def prior_season_vote_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and season 2017 to 2021: votes per game in the previous observed season."""
    feed = read_current_feed(spark, tables_dir, range(FIRST_SEASON, SCORING_SEASON + 1))
    return prior_season_rates(regular_season(feed))


def _regular_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regular_season(read_current_feed(spark, tables_dir))


def attach_media_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current home-and-away row with its media code, NULL when absent or not a valid level."""
    rows = _regular_keys(spark, tables_dir).select(*ROW_KEY)
    return attach_media(rows, read_table(spark, tables_dir, "media_votes")).select(*ROW_KEY, "aflvotes")


def attach_coach_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current home-and-away row with its coach votes, NULL when the coach table has no row."""
    rows = _regular_keys(spark, tables_dir).select(*ROW_KEY)
    return attach_coach(rows, read_table(spark, tables_dir, "coach_votes")).select(*ROW_KEY, "cc_votes")


def backfill_fantasy_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric fantasy and Supercoach scores for every current row, finals included."""
    rows = read_current_feed(spark, tables_dir).select(*ROW_KEY, "afl_fantasy_score", "supercoach_score")
    return backfill_fantasy(rows, read_table(spark, tables_dir, "fantasy_scores")).select(
        *ROW_KEY, "afl_fantasy_score", "supercoach_score")


def patch_2020_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award votes of current home-and-away rows with the 2020 corrections applied."""
    rows = _regular_keys(spark, tables_dir).select(
        "season", "match_round", "match_home_team", "match_away_team", *ROW_KEY, LABEL)
    patched = patch_labels(rows, read_table(spark, tables_dir, "vote_corrections"))
    return patched.select("season", *ROW_KEY, LABEL)


def match_minmax_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disposals and Supercoach score scaled to 0..1 within each match over current home-and-away rows."""
    rows = _regular_keys(spark, tables_dir).select(*ROW_KEY, "disposals", "supercoach_score", "afl_fantasy_score")
    rows = backfill_fantasy(rows, read_table(spark, tables_dir, "fantasy_scores"))
    rows = rows.select(*ROW_KEY, "disposals", "supercoach_score").dropna(subset=["disposals", "supercoach_score"])
    return scale_within_groups(rows, ["disposals", "supercoach_score"], ["match_id"])


# Columns whose NULL makes a row incomplete, before the feature table is scaled.
COMPLETENESS_COLUMNS = ["match_winner", "aflvotes", "cc_votes",
                        "afl_fantasy_score", "supercoach_score"] + [
    s for s in kept_statistics() if s not in ("afl_fantasy_score", "supercoach_score")]


def complete_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season 2017 to 2021: current home-and-away rows and how many pass the complete-case rule."""
    t = read_inputs(spark, tables_dir)
    rows = regular_season(read_current_feed(spark, tables_dir, range(FIRST_FEATURE_SEASON, SCORING_SEASON + 1))).where(
        F.col("season").between(FIRST_FEATURE_SEASON, SCORING_SEASON))
    rows = rows.select("season", *ROW_KEY, "match_winner", *kept_statistics())
    rows = attach_media(rows, t["media_votes"], valid_only=False)
    rows = attach_coach(rows, t["coach_votes"])
    rows = backfill_fantasy(rows, t["fantasy_scores"])
    complete = all_present(rows, COMPLETENESS_COLUMNS)
    return (rows.groupBy("season")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(complete, 1)).alias("n_complete")))


def history_scoring_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows counted per season as labelled history (2017 to 2020) or 2021 rows to score."""
    features = feature_table(spark, tables_dir)
    is_history = F.col("season") != SCORING_SEASON
    return (features.withColumn("set", F.when(is_history, "history").otherwise("score"))
            .groupBy("season", "set")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count(F.when(F.col(LABEL) == k, 1)).alias(f"_n_{k}") for k in range(4)])
            .select("season", "set", "n_rows",
                    *[F.when(F.col("set") == "history", F.col(f"_n_{k}")).alias(f"n_{k}") for k in range(4)]))


def history_rows(features: DataFrame) -> DataFrame:
    """Labelled history: every feature row of a season other than the scored one."""
    return features.where(F.col("season") != SCORING_SEASON)


def scoring_rows(features: DataFrame) -> DataFrame:
    """Rows to score: the scored season without its label."""
    return features.where(F.col("season") == SCORING_SEASON).drop(LABEL)
