"""Keep each 2021 match's 3-2-1 allocation current as feed records stream in.

The feed arrives as files of player-match records (new matches, late records
and corrected re-deliveries). Each micro-batch:

1. lands its raw records under ``<state>/landed/batch_id=N/match_year=Y``
   (rewritten, not appended, so a replayed batch after a restart leaves the
   same files; the year folders let the scored season be read alone);
2. finds the 2021 matches it touches: matches of its records, and every 2021
   match of a player whose history it changes (a late earlier-season record
   moves that player's prior-season rate);
3. rebuilds the feature rows of exactly those matches from everything landed so
   far: latest delivery per record, prior-season rate from the players' full
   history, side tables, complete-case rule and scaling within the match;
4. scores them with the fixed fitted models, blends by the fixed weights and
   awards 3-2-1 per match, writing ``<state>/allocations/batch_id=N``.

The current allocation of a match is the one from the latest batch that touched
it, so a match never mixes rows of two batches and never holds two 3s, 2s or 1s.
The stream's checkpoint records which files each batch consumed.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votecast.functions.constants import SCORING_SEASON
from votecast.plans.features import feature_rows, regular_season
from votecast.plans.forecast import forecast_votes
from votecast.plans.models import Workflow
from votecast.sources.schemas import PLAYER_MATCH_STATS
from votecast.sources.tables import current_rows, read_table


# Folder column of the landed records: the calendar year of the match date.
LANDED_YEAR = "match_year"


def _landed(spark: SparkSession, state_dir: str, years: list[int] | None = None) -> DataFrame:
    """Every landed record; with ``years``, only the folders of those match years are read."""
    schema = T.StructType([*PLAYER_MATCH_STATS.fields, T.StructField("batch_id", T.IntegerType()),
                           T.StructField(LANDED_YEAR, T.IntegerType())])
    rows = spark.read.schema(schema).parquet(os.path.join(state_dir, "landed"))
    if years is not None:
        rows = rows.where(F.col(LANDED_YEAR).isin(years))
    return rows.drop("batch_id", LANDED_YEAR)


def rescore_touched_matches(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                            side: Mapping[str, DataFrame], workflows: Mapping[str, Workflow],
                            weights: Mapping[str, float]) -> None:
    """Land one micro-batch and rewrite the allocations of every 2021 match it touches."""
    (batch.withColumn(LANDED_YEAR, F.year("match_date"))
     .write.mode("overwrite").partitionBy(LANDED_YEAR)
     .parquet(os.path.join(state_dir, "landed", f"batch_id={batch_id}")))
    landed = _landed(spark, state_dir)
    # The season is the match year, so the scored season's rows sit in one year's folders.
    landed_scored = _landed(spark, state_dir, [SCORING_SEASON])

    batch_players = batch.select("player_id").distinct()
    player_rows = landed_scored.join(batch_players, "player_id", "left_semi")
    touched = (regular_season(current_rows(player_rows))
               .where(F.col("season") == SCORING_SEASON).select("match_id").distinct())
    match_rows = landed_scored.join(touched, "match_id", "left_semi")
    players = match_rows.select("player_id").distinct()
    history = landed.join(players, "player_id", "left_semi")

    features = feature_rows(history, side["media_votes"], side["coach_votes"], side["fantasy_scores"],
                            side["vote_corrections"])
    scoring = features.where(F.col("season") == SCORING_SEASON).join(touched, "match_id", "left_semi").drop(
        "award_votes")
    probs = None
    for family, wf in workflows.items():
        p = wf.predict(scoring).withColumn("family", F.lit(family))
        probs = p if probs is None else probs.unionByName(p)
    votes = forecast_votes(probs, weights, scoring)
    votes.write.mode("overwrite").parquet(os.path.join(state_dir, "allocations", f"batch_id={batch_id}"))


def current_allocations(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each match's rows from the latest batch that rewrote it."""
    alloc = spark.read.parquet(os.path.join(state_dir, "allocations"))
    latest = alloc.groupBy("match_id").agg(F.max("batch_id").alias("batch_id"))
    return alloc.join(latest, ["match_id", "batch_id"], "left_semi").drop("batch_id")


def start_vote_stream(spark: SparkSession, source_dir: str, tables_dir: str, workflows: Mapping[str, Workflow],
                      weights: Mapping[str, float], state_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = 1, available_now: bool = True):
    """Start the streaming query over feed files in ``source_dir``; returns the ``StreamingQuery``."""
    side = {n: read_table(spark, tables_dir, n)
            for n in ("media_votes", "coach_votes", "fantasy_scores", "vote_corrections")}
    stream = (spark.readStream.schema(PLAYER_MATCH_STATS)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: rescore_touched_matches(spark, df, bid, state_dir, side, workflows,
                                                                    weights))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_match_votes(spark: SparkSession, source_dir: str, tables_dir: str, workflows: Mapping[str, Workflow],
                       weights: Mapping[str, float], state_dir: str, checkpoint_dir: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over every file present, then return the current allocations."""
    q = start_vote_stream(spark, source_dir, tables_dir, workflows, weights, state_dir, checkpoint_dir,
                          files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return current_allocations(spark, state_dir)
