"""From raw documents to packed training sequences, one written table per stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)`` and
returns the documents it keeps, with the columns of ``documents``; the last one
returns packed sequences. ``run`` writes every stage as Parquet to the shared folder and
reads it back for the next one, so a lost executor or a failed stage never
repeats the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.byte_pair import load_codec
from votecast.llm.near_duplicates import near_duplicate_groups
from votecast.llm.packing import pack_documents
from votecast.llm.quality_rules import passes, quality_ledger
from votecast.llm.toxic_spans import fit_sample, toxicity
from votecast.session import materialize, work_dir

TOXIC_FROM = 0.3


def _own_names(docs: DataFrame) -> DataFrame:
    """``docs`` with a prefix before every column name, so that no name a stage adds can be among them."""
    return docs.toDF(*[f"own_{c}" for c in docs.columns])


def _given_names(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return rows.select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose toxicity, learnt from the labels, is below ``TOXIC_FROM``.

    Null and blank texts have the score of a text without toxic words and stay.
    """
    model = fit_sample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity(_own_names(docs).withColumnRenamed("own_text", "text"), model)
    return _given_names(scored.where(F.col("toxicity") < TOXIC_FROM).withColumnRenamed("text", "own_text"), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules for texts of any length; null and blank texts are judged as texts without words."""
    kept = quality_ledger(docs.select(F.struct(*docs.columns).alias("doc_id"), "text")).where(passes("any_length"))
    return kept.select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of every group of near-duplicates.

    Rows are told apart by all their columns, so copies that repeat an id or have
    none are found too. Of rows equal in every column one is kept. Null and blank texts are no
    duplicates of anything. Rows are named by a 64-bit hash; should different ones share it, all of them are kept.
    """
    keyed = _own_names(docs).withColumn("row", F.xxhash64(*[f"own_{c}" for c in docs.columns]))
    other = F.hash(*[f"own_{c}" for c in docs.columns])
    rows = keyed.groupBy("row").agg(F.first("own_doc_id").alias("id"), F.count(F.lit(1)).alias("times"), (F.min(other) < F.max(other)).alias("several"))
    groups = near_duplicate_groups(keyed.select(F.col("row").alias("doc_id"), F.col("own_text").alias("text")))
    named = groups.select(F.col("doc_id").alias("row"), "component_id").distinct().join(rows, "row")
    best = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "times")).alias("best"))
    kept = best.select("best.row", "best.times").union(named.where("several").select("row", "times")).distinct()
    found = keyed.join(materialize(kept), "row")
    return _given_names(found.where("times = 1").union(found.where("times > 1").dropDuplicates()), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens; the pieces carry their token ids."""
    codec = load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(docs, codec, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(place))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
