"""Licence notices in documents, by the word shingles that they share with known wordings.

A text that holds any five-word shingle of a known notice is a candidate.  Candidates are
confirmed by the share of the notice's shingles that the text contains; a notice with a
version number must be there as a whole, so one version is never taken for another.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm.common import stored

WORDS = 5
BETWEEN = r"[\x00-/:-@\[-`{-\x7F]+"  # ASCII characters other than letters and digits

# Sentences of the licences themselves, and notices that their texts recommend.
SENTENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
]
GNU = {"GPL": ("General", ("1", "2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Noncommercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Noncommercial-No Derivative Works"],
}
# names too short to be told from other text without the words before them
SHORT_NAMES = {
    "MIT": ["the MIT License", "an MIT License", "the MIT/Expat License", "the Expat License"],
    "ISC": ["the ISC License", "an ISC License"],
    "BSD": ["the BSD License", "a BSD License", "a BSD-style License", "the 2-Clause BSD License", "the 3-Clause BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"],
    "Unlicense": ["the Unlicense License", "the Unlicense"],
    "Zlib": ["the zlib License"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0"],
}
GRANTS = ["licensed under", "released under", "distributed under", "available under", "published under", "provided under", "offered under", "shared under", "the terms of", "is under", "are under"]


def usual_notices() -> list[tuple[str, str]]:
    """Pairs of licence and wording: the sentences above and the ways in which users name a licence."""
    found = list(SENTENCES)
    for name, (kind, versions) in GNU.items():
        for v in versions:
            full = v if "." in v else f"{v}.0"
            label = f"{name}-{full}"
            found += [(label, f"GNU {kind} Public License {w}") for w in (f"version {v}", f"v{v}", f"v{full}", f"v. {v}", full, f"({name}) version {v}", f"({name}) v{v}")]
            found += [(label, f"GNU {kind} Public License as published by the Free Software Foundation, {w}") for w in (f"version {v}", f"either version {v}")]
            found += [(label, f"{g} the {w}") for g, w in product(GRANTS, (f"{name} version {v}", f"{name} v{v}", f"{name}v{v}", f"{name}-{full}", f"GNU {name} v{v}", f"GNU {name} version {v}"))]
        found += [(name, f"under the GNU {kind} Public License"), (name, f"the terms of the GNU {kind} Public License")]
    for code, titles in CREATIVE_COMMONS.items():
        for v in ("2.0", "2.5", "3.0", "4.0"):
            found += [(f"CC-{code}-{v}", f"Creative Commons {t} {v}") for t in titles]
            found += [(f"CC-{code}-{v}", f"under {a}CC {code} {v}") for a in ("", "a ", "the ")]
    found += [("Apache-2.0", f"under the {w}") for w in ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License")]
    found += [("MPL-2.0", f"Mozilla Public License{w} 2.0") for w in ("", ", version", ", v.")] + [("MPL-2.0", "under the Mozilla Public License v2.0")]
    return found + [(name, f"{g} {w}") for name, ways in SHORT_NAMES.items() for g, w in product(GRANTS, ways)]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles_of(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run, one without words has none."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (WORDS - 1), F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(WORDS))))).otherwise(F.array().cast("array<long>"))

    return _once(F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), BETWEEN), ""), runs)


def _known(notices: list[tuple[str, str]], spark: SparkSession) -> DataFrame:
    """``notice, license, versioned, hash``: a row for each shingle of each notice."""
    words = [(i, name, re.sub(BETWEEN, " ", text.lower()).split()) for i, (name, text) in enumerate(notices)]
    # notices of fewer words than a shingle are never a shingle of a longer text
    runs = [(i, name, w[k : k + WORDS]) for i, name, w in words for k in range(max(1, len(w) - WORDS + 1)) if w]
    versioned = {i for i, _, w in words if any(c.isdigit() for c in "".join(w))}
    rows = [(i, name, run, i in versioned) for i, name, run in runs]
    known = spark.createDataFrame(rows, "notice int, license string, run array<string>, versioned boolean")
    return known.select("notice", "license", F.xxhash64("run").alias("hash"), "versioned").distinct()


def scan(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licences named in each document: ``doc_id, license, contained, shingle``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``notices`` are pairs of
    licence and wording; without them the usual ones are sought.  ``contained`` is the greatest share of a notice's shingles that the
    text holds, at least ``least``; ``shingle`` is the word number where the first one begins.
    Case and punctuation do not matter.  A licence family such as ``GPL`` is reported only
    where no version of it is found.  Documents without a notice, null and empty texts
    give no row; repeated rows give a row each.
    """
    known = _known(notices or usual_notices(), docs.sparkSession).toPandas()
    every = F.expr(f"array({', '.join(f'{h}L' for h in sorted(set(known.hash)))})")
    # the hashes held are kept with their place, so candidates stay small
    held = _once(shingles_of(F.col("text")), lambda s: F.transform(F.array_intersect(s, every), lambda h: F.struct(h.alias("hash"), F.array_position(s, h).alias("at"))))
    rows = docs.select("doc_id", held.alias("held")).where(F.size("held") > 0)
    candidates = stored(rows.withColumn("row", F.monotonically_increasing_id()), "license-candidates")
    wording = docs.sparkSession.createDataFrame(known.assign(wanted=known.groupby("notice").hash.transform("size")))
    each = candidates.select("row", "doc_id", F.explode("held").alias("h")).select("row", "doc_id", "h.*").join(F.broadcast(wording), "hash")
    each = each.groupBy("row", "doc_id", "notice", "license", "wanted", "versioned").agg(F.count("*").alias("n"), F.min("at").alias("shingle"))
    each = each.where(F.col("n") >= F.when(F.col("versioned"), 1.0).otherwise(least) * F.col("wanted"))
    found = each.groupBy("row", "doc_id", "license").agg(F.max(F.col("n") / F.col("wanted")).alias("contained"), F.min("shingle").alias("shingle"))
    named = found.groupBy("row", "doc_id").agg(F.collect_list(F.struct("license", "contained", "shingle")).alias("all"))
    exact = F.filter("all", lambda x: ~F.exists("all", lambda y: F.startswith(y["license"], F.concat(x["license"], F.lit("-")))))
    return named.select("doc_id", F.explode(exact).alias("x")).select("doc_id", "x.*")
