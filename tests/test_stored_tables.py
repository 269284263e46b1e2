"""Stored derived tables: same rows as the plan they replace, reused while inputs stay the same."""

from __future__ import annotations

import os
import tempfile

from votecast.plans.features import feature_table, features_from_tables
from votecast.session import path_exists, publish_folder, size_shuffle_partitions


def _same(a, b) -> None:
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_feature_table_equals_the_built_features(spark, odd_dir):
    _same(feature_table(spark, odd_dir), features_from_tables(spark, odd_dir))


def test_publish_keeps_the_first_copy(spark):
    root = tempfile.mkdtemp(prefix="votecast-publish-")
    final, staged = os.path.join(root, "table"), os.path.join(root, "table.staged-1")
    spark.range(3).write.parquet(final)
    spark.range(5).write.parquet(staged)
    publish_folder(spark, staged, final)
    assert spark.read.parquet(final).count() == 3
    assert not path_exists(spark, staged)


def test_shuffle_partitions_follow_input_size(spark, small_dir):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.files.maxPartitionBytes"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        size = os.path.getsize(os.path.join(small_dir, "player_match_stats.parquet"))
        assert size_shuffle_partitions(spark, small_dir, ["player_match_stats"]) == \
            spark.sparkContext.defaultParallelism
        n = size_shuffle_partitions(spark, small_dir, ["player_match_stats", "no_such_table"], target_bytes=1024)
        assert n == max(spark.sparkContext.defaultParallelism, -(-size * 4 // 1024))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(n)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
