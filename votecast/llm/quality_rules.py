"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a new policy (a set of rules) is applied, and
the effect of each rule in it is counted, by bit operations on the ledger
without reading a text again. Everything is made of Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.columns import computed_once

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
RUN = 3

# Name and condition of each rule; the place in the list is its bit. Append new rules, never move old ones.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
    ("no_words", "n_words = 0"),
]
BASE_RULES = ("few_words", "repeated_words")

# Versions of the policy: the rules a kept document must pass.
POLICIES = {
    "length_and_repeats": BASE_RULES,
    "standard": tuple(name for name, _ in RULES),
    "any_length": ("repeated_words", "many_symbols", "repeated_lines", "no_words"),
}


def rule_bits(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {name: i for i, (name, _) in enumerate(RULES)}
    return sum(1 << places[n] for n in names)


def _with_repeated_run_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words that lie in a run of ``RUN`` words found at least twice in the text.

    Run hashes are sorted together with their places, in one long each, so equal
    runs end up side by side; a match is confirmed on the whole hashes. Each
    step is a column of its own, computed once per row.
    """
    zero = F.lit(0).cast("long")
    bits = F.length(F.bin(F.size("_runs").cast("long")))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def like(x: Column, y: Column) -> Column:
        """Whether two sorted entries agree in all but their places."""
        return F.coalesce(F.call_function("shiftrightunsigned", x.bitwiseXOR(y), F.col("_bits")) == 0, F.lit(False))

    def run_at(i: Column) -> Column:
        return F.get("_runs", F.get("_near", i).bitwiseAND(F.col("_place")).cast("int"))

    return (rows
            .withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("_runs", F.transform(
                F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (RUN - 1), F.lit(0))),
                lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, RUN)))))
            .withColumns({"_bits": bits, "_place": place})
            .withColumn("_order", F.sort_array(F.transform("_runs", lambda h, i: F.coalesce(
                F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long")), zero))))
            .withColumn("_near", F.filter("_order", lambda x, i: like(x, F.get("_order", i + 1)) | like(
                x, F.get("_order", i - 1))))
            .withColumn("_places", F.sort_array(F.transform(F.filter("_near", lambda x, i: F.coalesce(
                run_at(i) == run_at(i + 1), F.lit(False)) | F.coalesce(run_at(i) == run_at(i - 1), F.lit(False))),
                lambda x: x.bitwiseAND(F.col("_place")))))
            .withColumn("n_repeat_words", F.aggregate(
                F.transform("_places", lambda x, i: F.least(F.lit(RUN).cast("long"), F.get("_places", i + 1) - x)),
                zero, lambda total, x: total + x)))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed_rules`` (one bit per failed rule) of every document, beside ``doc_id``.

    Words are runs without ASCII white space; a null text has none. Rows with
    a repeated or null id are measured like all others.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measured = (docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines")))
    measured = (_with_repeated_run_words(measured)
                .select("doc_id", *computed_once(
                        F.size("words").cast("long").alias("n_words"),
                        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                        F.size("lines").cast("long").alias("n_lines"),
                        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                        F.col("n_repeat_words"))))
    failed = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)), F.lit(0))
    return measured.withColumn("failed_rules", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy version."""
    return F.col("failed_rules").bitwiseAND(rule_bits(POLICIES[policy])) == 0


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only this rule rejects.

    Documents are first counted per combination of failed rules, so what is
    counted per rule is small whatever the size of the ledger.
    """
    whole = rule_bits(POLICIES[policy])
    combinations = (ledger.groupBy(F.col("failed_rules").bitwiseAND(whole).alias("failed"))
                    .agg(F.count(F.lit(1)).alias("documents")))
    rules = F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(rule_bits((n,))).cast("long").alias("bit"))
                      for n in POLICIES[policy]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (combinations.select("failed", "documents", F.explode(rules).alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(hit, F.col("documents")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("only_this_rule")))


def quality_report(spark: SparkSession, tables_dir: str, policy: str = "standard") -> DataFrame:
    """Quality measurements of every document and whether the policy keeps it."""
    ledger = quality_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = F.col("failed_rules").bitwiseAND(rule_bits(BASE_RULES)) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & passes(policy)).alias("kept"), "failed_rules")
