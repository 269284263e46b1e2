"""Every stage's decisions take effect, and only the last changes the columns."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    columns, texts = docs.columns, dict(docs.select("doc_id", "text").collect())
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, medium_dir).cache()
        assert docs.columns == columns, name
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after < before
        clean = [i for i in before if labels.get(i) == (1, 0)]
        if name != "near-duplicates":
            assert sum(i in after for i in clean) >= 0.97 * len(clean)
    kept = [texts[i] for i in after]
    assert len(set(kept)) == len(kept)


def test_copies_with_one_id_or_none(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(3, text, "a"), (3, text, "a"), (3, text, "b"), (None, text, "a"), (None, text, "c"), (5, text, "a"),
            (None, "another text without an id", "a"), (None, "another text without an id", "a"), (7, "the last one", "a"), (8, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, text), rows[6][:2], rows[8][:2], rows[9][:2]]))


def test_run_packs_what_is_kept(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).select("doc_id", "length", "doc_tokens").collect()
    assert rows and sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())


def test_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_stages_keep_columns_with_any_name(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").limit(300)
    names = ["toxicity", "toxic_spans", "row", "times", "_row", "_times", "component_id", "score"]
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names]).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, medium_dir)
        assert kept.columns == docs.columns
        assert kept.count() > 0 and kept.exceptAll(docs).count() == 0


def test_stages_take_empty_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    assert all(stage(spark, docs, small_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)
