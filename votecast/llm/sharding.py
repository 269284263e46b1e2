"""Shards of equal row counts that keep linked documents together: balanced label propagation.

Documents with equal texts are linked through their text. In each round every
text takes the shard that most of its documents are in, and its documents then
ask to move there. A shard accepts its linked documents first, up to its quota;
documents beyond the quota fill the free places of the other shards, texts still
side by side. After every round all shards are full to their quotas, so their
row counts differ by one at most. Everything is made of Spark joins and
aggregates over small columns; texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.session import materialize

TEXT_BUCKETS, DOC_BUCKETS = 64, 1024


def _with_places(rows: DataFrame, shard: str) -> DataFrame:
    """Add ``place``: the row's number from 0 within its shard, documents with links first.

    Rows are counted per bucket of text and document hashes (a bounded number of
    buckets); a bucket's offset plus the place within the bucket is the place in
    the shard. So neither a large shard nor a text with very many documents is
    sorted in one task.
    """
    bucket = [shard, "alone", "text_bucket", "doc_bucket"]
    counts = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(shard).orderBy(*bucket[1:]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*bucket).orderBy("text_key", "doc_id")
    return (rows.withColumn("inside", F.row_number().over(inside)).join(offsets, bucket)
            .withColumn("place", F.col("offset") + F.col("inside") - 1).drop("inside", "offset"))


def _within_quotas(rows: DataFrame, shards: int) -> DataFrame:
    """Give every row the shard in ``wish`` while its quota lasts, and the others the free places that remain."""
    placed = materialize(_with_places(rows, "wish"))
    wished = {r["wish"]: r["count"] for r in placed.groupBy("wish").count().collect()}
    total = sum(wished.values())
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    over, skipped, free_end = F.lit(None).cast("long"), 0, 0
    moved: Column | None = None
    for s in range(shards):
        over = F.when((F.col("wish") == s) & (F.col("place") >= quota[s]), F.col("place") - quota[s] + skipped).otherwise(over)
        skipped += max(0, wished.get(s, 0) - quota[s])
    for s in range(shards):
        free_end += max(0, quota[s] - wished.get(s, 0))
        here = F.col("over") < free_end
        moved = F.when(here, s) if moved is None else moved.when(here, s)
    return (placed.withColumn("over", over)
            .withColumn("shard", F.when(F.col("over").isNull(), F.col("wish")).otherwise(moved).cast("int"))
            .drop("over", "wish", "place"))


def balanced_shards(docs: DataFrame, shards: int = 16, rounds: int = 3) -> DataFrame:
    """``doc_id, size, text_crc32, text_key, shard, slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` numbers the rows of a
    shard from 0. Null texts count as equal empty texts with ``size`` 1; rows that repeat
    an id are placed each. With fewer rows than shards, the last shards stay empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(
        docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
        .withColumns({"text_bucket": F.pmod(F.xxhash64("text_key"), F.lit(TEXT_BUCKETS)).cast("int"),
                      "doc_bucket": F.pmod(F.xxhash64("doc_id"), F.lit(DOC_BUCKETS)).cast("int"),
                      "shard": F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(shards)).cast("int")}))
    linked = materialize(rows.groupBy("text_key").count().where("count > 1").select("text_key"))
    rows = rows.join(linked.withColumn("linked", F.lit(True)), "text_key", "left").withColumn("alone", F.col("linked").isNull())
    rows = _within_quotas(rows.drop("linked").withColumn("wish", F.col("shard")), shards)
    for _ in range(rounds):
        votes = rows.where("not alone").groupBy("text_key", "shard").count()
        favourites = votes.groupBy("text_key").agg(F.max_by("shard", F.struct("count", -F.col("shard"))).alias("favourite"))
        rows = _within_quotas(rows.join(favourites, "text_key", "left")
                              .withColumn("wish", F.coalesce("favourite", "shard")).drop("favourite", "shard"), shards)
    return (_with_places(rows, "shard")
            .select("doc_id", "size", "text_crc32", "text_key", "shard", F.col("place").cast("long").alias("slot")))


def cut_links(placed: DataFrame) -> DataFrame:
    """How well texts stay together: ``documents`` that share their text, and how many are outside its main shard."""
    per_shard = placed.groupBy("text_key", "shard").count()
    per_text = per_shard.groupBy("text_key").agg(F.sum("count").alias("n"), F.max("count").alias("together")).where("n > 1")
    return per_text.agg(F.sum("n").alias("documents"), F.sum(F.col("n") - F.col("together")).alias("apart"))


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document for training readers that expect equal row counts."""
    return (balanced_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
