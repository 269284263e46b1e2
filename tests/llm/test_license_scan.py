"""Fixed phrases against plain Python, and suppression on worked cases."""

from __future__ import annotations

import re

from votecast.llm.license_scan import FIXED_PHRASES, license_mentions, license_report, signature_rules


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    at = [(i, label) for label, _, phrase in FIXED_PHRASES for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in at]
    return (len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))


def test_fixed_phrases(spark, small_dir, tmp_path):
    texts = [None, "", "mit", "Under THE\n-- MIT_license!", "cc-by-nc cc by nc-nd", "x" * 100_000, "cc by nc " * 3000,
             "Under the KKit mit license", "\x00cc\x00by\x00nc", "éunder the mit license", "Apache License, Version 2.0", " \x01 cc "]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r[1:6]) for r in license_report(spark, str(tmp_path)).collect()}
    assert got == {i: base(t) for i, t in enumerate(texts)}


def test_suppression(spark):
    cases = {"licensed under the CC BY-SA": "cc-by-sa",
             "This is released under the GNU General Public License version 3.": "gpl-3",
             "GNU General Public License": "gpl", "cc by nc sa": "cc-by-nc,cc-by-nc-sa",
             "MIT License or Apache License 2.0": "apache-2,mit", "a mit": ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, line string")
    assert [",".join(r.labels) for r in license_mentions(docs).orderBy("doc_id").collect()] == list(cases.values())
    assert len(signature_rules()) > 300
    assert license_mentions(docs.limit(0)).count() == 0


def test_common_mentions(spark):
    cases = {"SPDX-License-Identifier: Apache-2.0": "apache-2", "SPDX-License-Identifier: MIT": "mit", "GPL-3.0-or-later": "gpl-3",
             "BSD-3-Clause": "bsd-3-clause", "CC BY 4.0": "cc-by", "Apache-2.0 OR MIT": "apache-2,mit",
             "LGPL-2.1+": "lgpl-2.1", "AGPLv3": "agpl-3",
             "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
             "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of": "boost",
             "Redistribution and use in source and binary forms, with or without": "bsd",
             "you may not use this file except in compliance with the License.": "apache-2",
             "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "A fair report on ruby prices from MIT.": "",
             "SPDX-License-Identifier: EPL-2.0": "epl", "Eclipse Public License 2.0": "epl",
             "SPDX-License-Identifier: Artistic-2.0": "artistic", "A score of 0 or MIT graduates": ""}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [",".join(r.labels) for r in license_mentions(docs).orderBy("doc_id").collect()] == list(cases.values())


def test_every_rule_finds_its_phrase(spark):
    rules = signature_rules()
    assert len({phrase for _, _, phrase, *_ in rules}) == len(rules)
    # The first character of each set stands for the set.
    texts = [(i, re.sub(r"\[(.).*?\]", r"\1", rule[2])) for i, rule in enumerate(rules)]
    found = {r.doc_id: r.labels for r in license_mentions(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [rules[i][:3] for i in found if rules[i][0] not in found[i]] == []
