"""Measurements against plain Python, and policies against the rules they name."""

from __future__ import annotations

import re
from collections import Counter

from votecast.llm.quality_rules import POLICIES, RULES, passes, policy_ablation, quality_ledger, quality_report, rule_bits


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, r in enumerate(zip(words, words[1:], words[2:])) if runs[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measurements(spark, small_dir):
    texts = [None, "", " \n ", "a", "a b", "a b c a b c", "a a a a a", "x\x0by\x85z w 👩 é\r\nx\n\nx", "a b c\n" * 5000,
             "q" * 300_000, "a b a b a b c d a b a"]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r[0]: tuple(r[1:]) for r in quality_ledger(docs).select("doc_id", *columns).collect()}
    assert got == {i: measure(t) for i, t in enumerate(texts)}


def test_policies_and_ablation(spark, small_dir):
    ledger = quality_ledger(spark.read.parquet(f"{small_dir}/documents.parquet")).cache()
    masks = [r.failed_rules for r in ledger.select("failed_rules").collect()]
    for policy, rules in POLICIES.items():
        bits = rule_bits(rules)
        assert ledger.where(passes(policy)).count() == sum(m & bits == 0 for m in masks)
        got = {r.rule: (r.failing, r.only_this_rule) for r in policy_ablation(ledger, policy).collect()}
        assert got == {n: (sum(m >> i & 1 for m in masks), sum(m & bits == 1 << i for m in masks))
                       for i, (n, _) in enumerate(RULES) if n in rules}


def test_keeps_good_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality_report(spark, medium_dir).where("not base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_empty_table(spark):
    assert quality_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
