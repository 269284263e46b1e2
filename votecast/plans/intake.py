"""Taking deliveries into the stored tables: new feed records, and side tables sent as CSV files.

``latest_deliveries`` merges a new batch into the feed. Each player-match counts as
it was last delivered; a record that breaks a validation rule is kept apart with
its reasons and no earlier delivery takes its place. Both kinds are stored side by
side, so the stored records can stand for the feed the next time: merging the
same batch again changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.plans.audits import broken_rules
from votecast.session import input_fingerprint, package_fingerprint, stored_table
from votecast.sources.schemas import SCHEMAS
from votecast.sources.sinks import write_parquet
from votecast.sources.tables import ROW_KEY, one_row_per_key, read_table


def latest_deliveries(feed: DataFrame, batch: DataFrame) -> DataFrame:
    """Each player-match of both tables once, as last delivered, with ``season``, ``reasons`` and ``accepted``.

    On equal arrival times the batch wins. All feed columns are kept. One shuffle on the
    row key, before which Spark cuts each task's rows to the latest of every key.
    """
    columns = SCHEMAS["player_match_stats"].fieldNames()
    both = feed.select(*columns, F.lit(0).alias("_new")).unionByName(batch.select(*columns, F.lit(1).alias("_new")))
    newest = Window.partitionBy(*ROW_KEY).orderBy(F.col("ingested_at").desc_nulls_last(), F.col("_new").desc())
    latest = both.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place", "_new")
    return (latest.withColumns({"season": F.year("match_date").cast("int"), "reasons": broken_rules()})
            .withColumn("accepted", F.size("reasons") == 0))


def ingested_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with the waiting batch merged in, stored once per pair of inputs; accepted and rejected records are in folders apart."""
    names = ["player_match_stats", "feed_batch"]
    return stored_table(spark, f"intake-{input_fingerprint(spark, tables_dir, names)}-{package_fingerprint()}",
                        lambda: latest_deliveries(*[read_table(spark, tables_dir, n) for n in names]), partition_by=["accepted", "season"])


def ingest_player_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the waiting batch into the feed; which player-matches were accepted, with their latest arrival."""
    return ingested_feed(spark, tables_dir).select(*ROW_KEY, "ingested_at", "season", "accepted")


SIDE_TABLES = ["media_votes", "coach_votes", "fantasy_scores", "vote_corrections"]


def import_side_tables(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Read the side tables from CSV folders or files, write them typed, and join them to one record per player-match.

    Columns are found by their header name. A missing column stops the job before anything is written;
    others are ignored. ``vote_corrections`` names no match id, so it is only written.
    """
    tables = {name: read_table(spark, csv_dir, name, fmt="csv") for name in SIDE_TABLES}
    for name, table in tables.items():
        write_parquet(table, os.path.join(out_dir, f"{name}.parquet"))
    media, coach, fantasy = (one_row_per_key(read_table(spark, out_dir, name)) for name in SIDE_TABLES[:3])
    return (media.select(*ROW_KEY, "aflvotes").join(coach.select(*ROW_KEY, "cc_votes"), ROW_KEY, "full")
            .join(fantasy.select(*ROW_KEY, "sc_new", "af_new"), ROW_KEY, "full"))
