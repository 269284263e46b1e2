"""License mentions in documents, found by ordered signature rules.

A rule is a phrase of words with a label, a priority and a keyword: a telling
sentence of a license text, an identifier or short name, or a full name. Texts
without any keyword are only counted. In the others each rule whose keyword
occurs is matched as a regular expression over the text's words; a detection
that lies within a longer one, or in the same place as one of higher priority,
is suppressed. Everything is made of Spark SQL functions in one pass.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.columns import computed_once

# Words are letters A-Z in either case, digits and everything outside ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that are always counted and never suppressed: label, keyword, words.
FIXED_PHRASES = [
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "cc", "cc by nc"),
]

# License names: label, keyword, name as a regular expression over single words.
NAMES = [
    ("mit", "mit", "mit licen[sc]e"),
    ("apache-2", "apache", "apache licen[sc]e 2 0"),
    ("apache-2", "apache", "apache licen[sc]e version 2 0"),
    ("apache-1.1", "apache", "apache licen[sc]e version 1 1"),
    ("bsd-2-clause", "bsd", "bsd 2 clause licen[sc]e"),
    ("bsd-3-clause", "bsd", "bsd 3 clause licen[sc]e"),
    ("bsd", "bsd", "bsd licen[sc]e"),
    ("gpl-2", "gnu", "gnu general public licen[sc]e version 2"),
    ("gpl-3", "gnu", "gnu general public licen[sc]e version 3"),
    ("gpl", "gnu", "gnu general public licen[sc]e"),
    ("gpl-2", "gplv2", "gplv2"),
    ("gpl-3", "gplv3", "gplv3"),
    ("lgpl-2.1", "gnu", "gnu lesser general public licen[sc]e version 2 1"),
    ("lgpl-3", "gnu", "gnu lesser general public licen[sc]e version 3"),
    ("lgpl", "gnu", "gnu lesser general public licen[sc]e"),
    ("agpl-3", "gnu", "gnu affero general public licen[sc]e"),
    ("gfdl", "gnu", "gnu free documentation licen[sc]e"),
    ("mpl-2", "mozilla", "mozilla public licen[sc]e version 2 0"),
    ("mpl-2", "mozilla", "mozilla public licen[sc]e 2 0"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("epl", "eclipse", "eclipse public licen[sc]e"),
    ("eupl", "european", "european union public licen[sc]e"),
    ("artistic", "artistic", "artistic licen[sc]e"),
    ("boost", "boost", "boost software licen[sc]e"),
    ("isc", "isc", "isc licen[sc]e"),
    ("zlib", "zlib", "zlib licen[sc]e"),
    ("unlicense", "unlicense", "unlicense"),
    ("cc0", "cc0", "cc0"),
    ("cc-by", "commons", "creative commons attribution licen[sc]e"),
    ("cc-by", "commons", "creative commons attribution [234] 0"),
    ("cc-by-sa", "commons", "creative commons attribution sharealike"),
    ("cc-by-nc", "commons", "creative commons attribution noncommercial"),
    ("cc-by-nd", "commons", "creative commons attribution noderivatives"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
]

# Short names and identifiers that tell a license wherever they stand: label, then phrases that begin with their keyword.
SHORT_NAMES = {
    "apache-2": ["apache 2 0", "apache 2", "apache v2", "apache2", "asl 2 0"],
    "apache-1.1": ["apache 1 1"],
    "apache-1.0": ["apache 1 0"],
    "mit": ["mit licensed", "mit or apache", "mit x11", "expat licen[sc]e"],
    "0bsd": ["0bsd"],
    "bsd-2-clause": ["bsd 2 clause", "bsd 2", "freebsd licen[sc]e", "simplified bsd"],
    "bsd-3-clause": ["bsd 3 clause", "bsd 3", "revised bsd", "modified bsd"],
    "bsd-4-clause": ["bsd 4 clause"],
    "bsd": ["bsd licensed", "bsd style licen[sc]e"],
    "gpl-1": ["gpl 1 0"],
    "gpl-2": ["gpl 2 0 or later", "gpl 2 0 only", "gpl 2 0", "gpl v2", "gpl version 2", "gpl2"],
    "gpl-3": ["gpl 3 0 or later", "gpl 3 0 only", "gpl 3 0", "gpl v3", "gpl version 3", "gpl3"],
    "gpl": ["gpl licen[sc]e", "gpl licensed", "gnu gpl"],
    "lgpl-2": ["lgpl 2 0"],
    "lgpl-2.1": ["lgpl 2 1 or later", "lgpl 2 1 only", "lgpl 2 1", "lgpl v2 1", "lgplv2 1"],
    "lgpl-3": ["lgpl 3 0 or later", "lgpl 3 0 only", "lgpl 3 0", "lgpl v3", "lgplv3"],
    "lgpl": ["lgpl licen[sc]e", "gnu lgpl"],
    "agpl-3": ["agpl 3 0 or later", "agpl 3 0 only", "agpl 3 0", "agpl v3", "agplv3"],
    "gfdl": ["gfdl 1 [123]", "gfdl"],
    "mpl-1.1": ["mpl 1 1"],
    "mpl-2": ["mpl 2 0", "mplv2"],
    "cddl": ["cddl 1 [01]", "cddl"],
    "eupl": ["eupl 1 [012]", "eupl"],
    "ofl": ["ofl 1 [01]"],
    "odbl": ["odbl 1 0", "odbl"],
    "wtfpl": ["wtfpl"],
    "cc-by": ["cc by [1-4] [05]"],
    "cc-by-sa": ["cc by sa [1-4] [05]"],
    "cc-by-nd": ["cc by nd [1-4] [05]"],
    "cc-by-nc": ["cc by nc [1-4] [05]"],
    "cc-by-nc-sa": ["cc by nc sa [1-4] [05]"],
    "cc-by-nc-nd": ["cc by nc nd [1-4] [05]"],
    "cc0": ["cc0 1 0"],
}

# Identifiers that are ordinary words, or too short to tell a license without the tag "SPDX-License-Identifier".
TAGGED = """
    AAL Abstyles Adobe-2006 Adobe-Glyph ADSL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 Afmparse Aladdin AMDPLPA AML AMPAS
    ANTLR-PD APAFML APL-1.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0 Artistic-1.0 Artistic-2.0 Bahyph Barr Beerware
    BitTorrent-1.0 BitTorrent-1.1 blessing BlueOak-1.0.0 Borceux BSL-1.0 BUSL-1.1 bzip2-1.0.6 Caldera CATOSL-1.1
    CDLA-Permissive-1.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C ClArtistic CNRI-Jython
    CNRI-Python Condor-1.1 CPAL-1.0 CPL-1.0 CPOL-1.02 Crossword CrystalStacker CUA-OPL-1.0 Cube curl D-FSL-1.0 diffmark DOC
    Dotseqn DSDP dvipdfm ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 eGenix Entessa EPL-1.0 EPL-2.0 ErlPL-1.1 EUDatagrid Eurosym Fair
    Frameworx-1.0 FreeImage FSFAP FSFUL FSFULLR FTL GL2PS Glide Glulxe gnuplot gSOAP-1.3b HaskellReport HPND IBM-pibs ICU
    IJG ImageMagick iMatix Imlib2 Info-ZIP Intel Intel-ACPI Interbase-1.0 IPA IPL-1.0 ISC JasPer-2.0 JSON LAL-1.2 LAL-1.3
    Latex2e Leptonica LiLiQ-P-1.1 Libpng libtiff LPL-1.0 LPL-1.02 LPPL-1.3a LPPL-1.3c MakeIndex MirOS MIT MIT-0 MITNFA
    Motosoto mpich2 MS-PL MS-RL MTLL MulanPSL-1.0 MulanPSL-2.0 Multics Mup NASA-1.3 Naumen NBPL-1.0 NCSA Net-SNMP NetCDF
    Newsletr NGPL NLPL Nokia NOSL Noweb NPL-1.0 NPL-1.1 NPOSL-3.0 NRL NTP OCLC-2.0 ODC-By-1.0 OGTSL OLDAP-2.8 OML OpenSSL
    OPL-1.0 OSET-PL-2.1 OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 Plexus PostgreSQL psfrag psutils
    Python-2.0 Qhull QPL-1.0 Rdisc RHeCos-1.1 RPL-1.1 RPL-1.5 RPSL-1.0 RSA-MD RSCPL Ruby Saxpath SCEA Sendmail SGI-B-2.0
    SimPL-2.0 SISSL Sleepycat SMLNJ SMPPL SNIA SPL-1.0 SWL TCL TCP-wrappers TMate TORQUE-1.1 TOSL UPL-1.0 Vim VOSTROM
    VSL-1.0 W3C Watcom-1.0 Wsuipa X11 Xerox XFree86-1.1 xinetd Xnet xpp XSkat YPL-1.1 Zed Zend-2.0 Zimbra-1.3 Zlib ZPL-2.0
    ZPL-2.1""".split()

# Sentences of the license texts themselves, their links, and a choice of two licenses: label, keyword, words.
SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge"),
    ("boost", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("mit", "mit", "2 0 or mit"),
    ("mit", "sublicense", "use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("isc", "fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("isc", "fee", "permission to use copy modify and distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse", "contributors may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("apache-2", "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("gpl", "redistribute", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "redistribute", "this library is free software you can redistribute it and or modify it"),
    ("gpl-2", "gnu", "gnu general public licen[sc]e as published by the free software foundation either version 2"),
    ("gpl-3", "gnu", "gnu general public licen[sc]e as published by the free software foundation either version 3"),
    ("lgpl-2.1", "gnu", "gnu lesser general public licen[sc]e as published by the free software foundation either version 2 1"),
    ("lgpl-3", "gnu", "gnu lesser general public licen[sc]e as published by the free software foundation either version 3"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    ("mpl-2", "mozilla", "this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "waived", "has waived all copyright and related or neighboring rights"),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1-4] [05]"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd [1-4] [05]"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer in return"),
]


def signature_rules() -> list[tuple[str, str, str, int, int, bool]]:
    """Label, keyword, pattern, words, priority (1 to 100) and whether always counted, of every rule in order."""
    # An identifier of a license that also has a full name gets the label of that name, whatever its version.
    named = {label for label, *_ in NAMES}
    bare = {name: re.sub(r"-[0-9.]+$", "", name.lower()) for name in TAGGED}
    tagged = [(bare[name] if bare[name] in named else name.lower(), "spdx", "spdx license identifier " + name.lower().replace("-", " ").replace(".", " ")) for name in TAGGED]
    short = [(label, phrase.split()[0], phrase) for label, phrases in SHORT_NAMES.items() for phrase in phrases]
    return [(label, key, phrase, len(phrase.split()), priority, priority == 100)
            for priority, rules in ((100, FIXED_PHRASES), (95, tagged), (90, SENTENCES), (80, NAMES), (70, short))
            for label, key, phrase in rules]


def _any_keyword() -> str:
    """Regular expression for a whole word that is a keyword, by first letter so that few are tried at each word."""
    endings: dict[str, set[str]] = {}
    for _, key, *_ in signature_rules():
        endings.setdefault(key[0], set()).add(key[1:])
    keys = "|".join(f"{first}(?:{'|'.join(sorted(rest))})" for first, rest in sorted(endings.items()))
    return f"(?i)(?<!{WORD[:-1]})(?:{keys})(?!{WORD[:-1]})"


def _rule_array() -> Column:
    return F.array(*(F.struct(F.lit(label).alias("label"), F.lit(key).alias("key"),
                              F.lit(f" (?={phrase} )").alias("pattern"), F.lit(size).alias("size"),
                              F.lit(priority).alias("priority"), F.lit(fixed).alias("fixed"))
                     for label, key, phrase, size, priority, fixed in signature_rules()))


def _places(line: Column, pattern: Column) -> Column:
    """Numbers of the words where the pattern begins: each is marked, then the marked words are picked."""
    marked = F.split(F.substring(F.regexp_replace(line, pattern, F.lit(" \x01")), 2, 2**31 - 1), F.lit(" "))
    return F.filter(F.transform(marked, lambda w, i: F.when(w.startswith("\x01"), i).otherwise(-1)), lambda i: i >= 0)


def license_mentions(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, detections, labels`` of every document.

    ``detections`` holds all matches (``first``, ``stop`` in words from 0,
    ``priority``, ``label``, ``fixed``) in order of place; ``labels`` those left after
    suppression and of the fixed phrases, distinct and sorted. Null and empty
    texts have no words and no detections; repeated rows are scanned each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    suspect = text.rlike(_any_keyword())
    line = F.when(suspect, F.concat(F.lit(" "), F.lower(F.regexp_replace(text, BETWEEN, " ")), F.lit(" ")))
    scanned = docs.select("doc_id", *computed_once(F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                                                   F.regexp_replace(line, "  +", " ").alias("line")))
    rules = F.filter(_rule_array(), lambda r: F.contains(F.col("line"), F.concat(F.lit(" "), r["key"], F.lit(" ")))
                     & F.regexp_like(F.col("line"), r["pattern"]))
    found = F.flatten(F.transform(rules, lambda r: F.transform(_places(F.col("line"), r["pattern"]), lambda at: F.struct(
        at.cast("long").alias("first"), (-(at + r["size"])).cast("long").alias("minus_stop"),
        (-r["priority"]).alias("minus_priority"), r["label"].alias("label"), r["fixed"].alias("fixed")))))
    ordered = scanned.select("doc_id", *computed_once(F.col("n_words"), F.sort_array(F.coalesce(
        found, F.array().cast("array<struct<first:bigint,minus_stop:bigint,minus_priority:int,label:string,fixed:boolean>>")
    )).alias("found")))

    def outermost(seen: Column, d: Column) -> Column:
        """Add the label of a detection that reaches further than all that began before it."""
        new = (d["minus_stop"] < seen["minus_stop"]) | d["fixed"]
        return F.struct(F.least(seen["minus_stop"], d["minus_stop"]).alias("minus_stop"),
                        F.when(new, F.array_union(seen["labels"], F.array(d["label"]))).otherwise(seen["labels"]).alias("labels"))

    start = F.struct(F.lit(0).cast("long").alias("minus_stop"), F.array().cast("array<string>").alias("labels"))
    return ordered.select(
        "doc_id", "n_words",
        F.transform("found", lambda d: F.struct(d["first"].alias("first"), (-d["minus_stop"]).alias("stop"),
                                                (-d["minus_priority"]).alias("priority"), d["label"].alias("label"),
                                                d["fixed"].alias("fixed"))).alias("detections"),
        F.array_sort(F.aggregate("found", start, outermost, lambda seen: seen["labels"])).alias("labels"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the places of the fixed phrases and a confidence."""
    mentions = license_mentions(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = F.filter("detections", lambda d: d["fixed"])
    return mentions.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["first"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda d: d["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        (F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0)) / 100).alias("score"))
