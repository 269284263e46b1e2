"""Stand-in models: class probabilities from a fixed formula over match statistics.

Three pretend models (a, b, c) turn four statistics each into class weights;
dividing by the weights' sum gives four-class probabilities. They let the
metric, weighting, blending and allocation jobs run and be checked without
training anything. Rows are current home-and-away rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.functions.columns import full_name
from votecast.functions.constants import SCORING_SEASON
from votecast.operators import metrics as M
from votecast.operators.allocation import award_top_places, expected_votes, top_totals
from votecast.operators.ensemble import blend_wide, share_weights, weights_as_dict
from votecast.plans.features import LABEL, regular_season
from votecast.session import input_fingerprint, package_fingerprint, stored_table
from votecast.sources.tables import read_current_feed

# Class weights of the stand-in models: a constant for 0 votes, then 1 + a statistic for 1, 2, 3.
FORMULA_MODELS = {
    "a": (4, "tackles", "clearances", "goals"),
    "b": (6, "marks", "inside_fifties", "score_involvements"),
    "c": (5, "contested_possessions", "stoppage_clearances", "shots_at_goal"),
}
EVALUATION_SEASONS = (2017, 2019)


def formula_class_probabilities(rows: DataFrame, model: str) -> list:
    const, s1, s2, s3 = FORMULA_MODELS[model]
    w = [F.lit(float(const)), 1 + F.col(s1), 1 + F.col(s2), 1 + F.col(s3)]
    total = w[0] + w[1] + w[2] + w[3]
    return [(wk / total).alias(f"pred_{k}") for k, wk in enumerate(w)]


def formula_probabilities_long(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (model, input row): all three models in one explode, so rows are read once."""
    per_model = F.array(*[F.struct(F.lit(m).alias("model"), *formula_class_probabilities(rows, m))
                          for m in FORMULA_MODELS])
    return (rows.select(*keep, F.explode(per_model).alias("_m"))
            .select("_m.model", *keep, *[f"_m.pred_{k}" for k in range(4)]))


def formula_probabilities_wide(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row with ``<model>_pred_k`` columns for every model."""
    cols = []
    for m in FORMULA_MODELS:
        cols += [c.alias(f"{m}_pred_{k}") for k, c in enumerate(formula_class_probabilities(rows, m))]
    return rows.select(*keep, *cols)


def current_regular_rows(spark: SparkSession, tables_dir: str, seasons: tuple[int, int]) -> DataFrame:
    """Current home-and-away rows of the seasons from ``seasons[0]`` to ``seasons[1]``; other years are not read."""
    years = range(seasons[0], seasons[1] + 1)
    return regular_season(read_current_feed(spark, tables_dir, years)).where(F.col("season").between(*seasons))


def evaluation_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in probabilities of 2017 to 2019.

    They are not written: three rows for each player-match take more room than the few columns they come from.
    """
    rows = current_regular_rows(spark, tables_dir, EVALUATION_SEASONS)
    return formula_probabilities_long(rows, ["season", "match_id", "player_id", LABEL])


def formula_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in probabilities of models a, b and c for current home-and-away rows of 2017 to 2019."""
    return evaluation_probabilities(spark, tables_dir)


def accuracy_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows whose most probable class is the label, per stand-in model."""
    return M.accuracy(evaluation_probabilities(spark, tables_dir), ["model"])


def macro_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted class mean of recall, per stand-in model."""
    return M.macro_sensitivity(evaluation_probabilities(spark, tables_dir), ["model"])


def macro_specificity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted class mean of specificity, per stand-in model."""
    return M.macro_specificity(evaluation_probabilities(spark, tables_dir), ["model"])


def hand_till_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Hand-Till multiclass AUC per stand-in model."""
    return M.hand_till_auc(evaluation_probabilities(spark, tables_dir), ["model"])


def approx_hand_till_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-Till AUC per stand-in model from bounded-size score histograms."""
    return M.approx_hand_till_auc(evaluation_probabilities(spark, tables_dir), ["model"])


def season_score_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored summary per season: the score histogram of each stand-in model."""
    name = f"score-histograms-{input_fingerprint(spark, tables_dir, ['player_match_stats'])}-{package_fingerprint()}"
    return stored_table(spark, name, lambda: M.score_histogram(evaluation_probabilities(spark, tables_dir), ["model", "season"]),
                        partition_by=["season"])


def span_auc(histograms: DataFrame, seasons: range) -> DataFrame:
    """Rows and Hand-Till AUC per model over every span of ``seasons``, from summaries of single seasons alone."""
    spans = [F.struct(F.lit(a).alias("first_season"), F.lit(b).alias("last_season")) for a in seasons for b in seasons if a <= b]
    within = F.filter(F.array(*spans), lambda s: F.col("season").between(s["first_season"], s["last_season"]))
    keys = ["model", "first_season", "last_season"]
    merged = (histograms.select("*", F.explode(within).alias("span")).select("*", "span.*")
              .groupBy(*keys, "cls", "score").agg(*[F.sum(f"c_{c}").alias(f"c_{c}") for c in M.CLASSES]))
    rows = merged.where("cls = 0").groupBy(*keys).agg(F.sum(sum(F.col(f"c_{c}") for c in M.CLASSES)).alias("n_rows"))
    return rows.join(M.auc_from_histogram(merged, keys), keys, "left").select(*keys, "n_rows", "roc_auc")


def auc_by_season_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each stand-in model ranks votes over any span of the seasons 2017 to 2019."""
    return span_auc(season_score_histograms(spark, tables_dir), range(EVALUATION_SEASONS[0], EVALUATION_SEASONS[1] + 1))


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest ROC points per stand-in model and class."""
    return M.roc_curve(evaluation_probabilities(spark, tables_dir), ["model"])


def resample_metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, count and standard error of the four metrics over the seasons 2017, 2018 and 2019."""
    per_season = M.all_metrics(evaluation_probabilities(spark, tables_dir), ["model", "season"])
    return M.summarize_metrics(per_season, ["model"])


def stand_in_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    auc = M.hand_till_auc(evaluation_probabilities(spark, tables_dir), ["model"])
    return share_weights(auc)


def model_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stand-in model's share of the summed Hand-Till AUC over 2017 to 2019."""
    return stand_in_weights(spark, tables_dir)


def _scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_regular_rows(spark, tables_dir, (SCORING_SEASON, SCORING_SEASON))


def blended_scoring_rows(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    """2021 rows with the stand-in models blended by their AUC weights."""
    weights = weights_as_dict(stand_in_weights(spark, tables_dir))
    wide = formula_probabilities_wide(_scoring_rows(spark, tables_dir).withColumn("player_name", full_name()), keep)
    preds = [f"pred_{k}" for k in range(4)]
    return blend_wide(wide, weights).select(*keep, *preds)


def blended_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted soft vote of the three stand-in models for every 2021 current home-and-away row."""
    return blended_scoring_rows(spark, tables_dir, ["match_id", "player_id"])


def expected_votes_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected votes (pred_1 + 2 pred_2 + 3 pred_3) of each blended 2021 row."""
    return blended_probabilities(spark, tables_dir).select(
        "match_id", "player_id", expected_votes().alias("expected_votes"))


def allocate_blended_votes(blended: DataFrame) -> DataFrame:
    """Expected votes per row, then 3-2-1 to the best three of each match (ties to lower player_id)."""
    scored = blended.withColumn("expected_votes", expected_votes())
    return award_top_places(scored, ["match_id"], "expected_votes", [F.col("player_id").asc()],
                            votes_col="predicted_votes")


BLENDED_VOTE_COLUMNS = ["match_id", "player_id", "player_name", "player_team", "pred_0", "pred_1",
                        "pred_2", "pred_3", "expected_votes", "predicted_votes"]


def blend_and_allocate_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blend the stand-in models for 2021 rows and award 3-2-1 in each match."""
    keep = ["match_id", "player_id", "player_name", "player_team"]
    weights = weights_as_dict(stand_in_weights(spark, tables_dir))
    base = _scoring_rows(spark, tables_dir).withColumn("player_name", full_name())
    blended = blend_wide(formula_probabilities_wide(base, keep), weights).select(
        *keep, *[f"pred_{k}" for k in range(4)])
    return allocate_blended_votes(blended).select(*BLENDED_VOTE_COLUMNS)


def formula_forecast_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 players with the most 2021 votes awarded from the blended stand-in models."""
    votes = blend_and_allocate_votes(spark, tables_dir)
    totals = votes.groupBy("player_id", "player_name", "player_team").agg(
        F.sum("predicted_votes").cast("long").alias("total"))
    order = [F.col("total").desc(), F.col("player_id").asc_nulls_last(),
             F.col("player_name").asc_nulls_last(), F.col("player_team").asc_nulls_last()]
    return top_totals(totals, order).select("rank", "player_id", "player_name", "player_team", "total")
