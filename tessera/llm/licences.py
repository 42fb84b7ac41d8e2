"""Licence scan of a file tree: notices found by TF-IDF similarity, then inherited down the folders.

Every sentence or line of a file is compared with the notices of known licences. A file
without a notice of its own takes the licence that the nearest folder above it declares
in a licence file.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Identifier of texts that grant no licence.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Licence identifiers and passages by which files and licence texts state them.
STATED = [
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.0", "GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (RESERVED, "All rights reserved"),
]
#: All notices: the passages above and one machine-readable line for each licence.
NOTICES = STATED + [(licence, f"SPDX-License-Identifier: {licence}") for licence in sorted({name for name, _ in STATED} - {RESERVED})]
#: Least cosine between a sentence and a notice.
SIMILAR = 0.75
#: Names of files that declare the licence of their folder.
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([._-].*)?$"


def terms(text: Column) -> Column:
    """Lower-case runs of letters or digits; version numbers such as 2.0 stay whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}0-9]+(?:\.[0-9]+)*"), F.lit(0))


def sentences(text: Column) -> Column:
    """Parts of a text cut behind full stops, question and exclamation marks, once at line ends too and once across them.

    Notices are often wrapped. Lines without a letter or digit end a passage in any case.
    """
    wrapped = F.filter(F.split(text, r"\n[^\p{L}\p{N}\n]*\n|(?<=[.!?])\s+"), lambda s: s.contains("\n"))
    return F.concat(F.split(text, r"\n|(?<=[.!?])\s+"), wrapped)


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of constants that Spark plans as a literal."""
    names = [c.split()[0] for c in schema.split(", ")]
    data = json.dumps([dict(zip(names, r, strict=True)) for r in rows])
    fields = ", ".join(c.replace(" ", ": ", 1) for c in schema.split(", "))
    return spark.range(1).select(F.inline(F.from_json(F.lit(data), f"array<struct<{fields}>>")))


def document_frequencies(files: DataFrame, text_col: str = "text") -> DataFrame:
    """``(term, files)`` for every term that at least two files have; their other terms have one file each."""
    own = files.select(F.explode(F.array_distinct(terms(F.col(text_col)))).alias("term"))
    return own.groupBy("term").agg(F.count(F.lit(1)).alias("files")).where("files > 1")


def extracts(words: Column, starts: list[str], lengths: list[int]) -> Column:
    """All ``words`` of a passage, and its runs that begin with one of ``starts`` and have one of ``lengths``."""
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(starts), i + 1)), lambda i: i.isNotNull())
    runs = F.transform(places, lambda i: F.transform(F.array(*map(F.lit, lengths)), lambda n: F.slice(words, i, n)))
    return F.array_distinct(F.concat(F.array(words), F.flatten(runs)))


def best_notice() -> Column:
    """``(reserved, score, licence)`` of the best notice of a group, with the score negated.

    Many licence texts reserve all rights first and grant some next, so a licence goes before reserved rights.
    """
    return F.min(F.struct((F.col("licence") == RESERVED).alias("reserved"), (-F.col("score")).alias("score"), "licence"))


def find_notices(
    files: DataFrame, id_col: str, text_col: str = "text", notices: list[tuple[str, str]] = NOTICES, similar: float = SIMILAR
) -> DataFrame:
    """``(id, licence, score)`` of the best notice in each file that has one; ties go to the first by name.

    Reserved rights count only in files without a licence. A sentence is compared as a whole
    and from each word on that begins a notice, cut to the notices' lengths. So a project's
    name or other rare words around a notice don't hide it. A notice's numbers and the words of
    its licence's identifier must all occur: another version or an unknown name is no match.
    """
    spark = files.sparkSession
    texts = files.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    split = _table(spark, notices, "licence string, notice string").select(
        "licence", terms(F.col("notice")).alias("terms"), terms(F.col("licence")).alias("name")
    ).collect()
    n = texts.count()
    frequencies = cut_lineage(document_frequencies(texts))
    vocabulary = sorted({t for row in split for t in row["terms"]})
    found = {r["term"]: r["files"] for r in frequencies.where(F.col("term").isin(vocabulary)).collect()}
    weight = {t: math.log((n + 1) / (found.get(t, 1) + 1)) + 1 for t in vocabulary}
    rows, anchors = [], set()
    for nth, row in enumerate(split):
        size = {t: row["terms"].count(t) * weight[t] for t in row["terms"]}
        norm = math.sqrt(sum(v * v for v in size.values()))
        needed = {t for t in size if t[0].isdigit() or t in row["name"]}
        rows += [(nth, row["licence"], len(needed), t, v / norm, int(t in needed)) for t, v in size.items()]
        # A sentence without any of the heaviest terms can't be similar enough.
        rest = 1.0
        for t in sorted(size, key=lambda t: (-size[t], t)):
            if rest < similar * similar:
                break
            anchors.add(t)
            rest -= (size[t] / norm) ** 2
    starts = sorted({t for row in split for t in row["terms"][:1]})
    lengths = sorted({len(row["terms"]) for row in split})
    notice_terms = _table(spark, rows, "notice int, licence string, needed int, term string, part double, need int")
    word = r"[\p{L}\p{M}0-9]"
    likely = f"(?i)(?<!{word})(?:" + "|".join(a.replace(".", r"\.") for a in sorted(anchors)) + f")(?!{word})"
    passages = texts.select("id", F.explode(F.filter(sentences(F.col("text")), lambda s: s.rlike(likely))).alias("passage"))
    sized = (
        passages.select("id", terms(F.col("passage")).alias("terms"))
        .select("id", F.explode(extracts(F.col("terms"), starts, lengths)).alias("terms"))
        .select("id", F.xxhash64("terms").alias("passage"), "terms")
        .distinct()
        .select("id", "passage", F.explode("terms").alias("term"))
        .groupBy("id", "passage", "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(frequencies, "term", "left")
        .withColumn("size", F.col("n") * (F.log(F.lit(n + 1) / (F.coalesce("files", F.lit(1)) + 1)) + 1))
    )
    norms = sized.groupBy("id", "passage").agg(F.sqrt(F.sum(F.col("size") * F.col("size"))).alias("norm"))
    shared = (
        sized.join(F.broadcast(notice_terms), "term")
        .groupBy("id", "passage", "notice", "licence", "needed")
        .agg(F.sum(F.col("size") * F.col("part")).alias("dot"), F.sum("need").alias("met"))
        .where("met = needed")
    )
    scores = shared.join(norms, ["id", "passage"]).withColumn("score", F.round(F.col("dot") / F.col("norm"), 12)).where(F.col("score") >= similar)
    return scores.groupBy("id").agg(best_notice().alias("best")).select(F.col("id").alias(id_col), "best.licence", (-F.col("best.score")).alias("score"))


def inherited(folders: DataFrame, declared: DataFrame) -> DataFrame:
    """``(folder, licence, declared_in)`` from the nearest of a folder and those above it that declares one.

    ``folders`` holds distinct paths; ``declared`` has one ``(declared_in, licence)`` a folder.
    """
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    paths = folders.select("folder", F.explode(F.array_distinct(above)).alias("declared_in"))
    nearest = F.max(F.struct(F.length("declared_in").alias("depth"), "declared_in", "licence"))
    return paths.join(declared, "declared_in").groupBy("folder").agg(nearest.alias("n")).select("folder", "n.licence", "n.declared_in")


def scan_licences(
    files: DataFrame,
    path_col: str = "path",
    text_col: str = "text",
    notices: list[tuple[str, str]] = NOTICES,
    similar: float = SIMILAR,
) -> DataFrame:
    """``(path_col, licence, origin, score, declared_in)`` for every file.

    ``origin`` is ``notice`` if the file itself states the licence, ``folder`` if a licence
    file (LICENSE, COPYING, NOTICE and the like) of the nearest folder does, else null.
    The best notice of a folder's licence files counts. A file that reserves all rights has the
    licence ``RESERVED`` and inherits none. Paths are cut at ``/``. Null texts
    have no notice but inherit; a null path neither inherits nor declares. Files that share
    a path share their notices.
    """
    names = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = cut_lineage(find_notices(names.where("path IS NOT NULL"), "path", "text", notices, similar))
    folder = F.regexp_replace(F.regexp_replace("path", "[^/]*$", ""), "/$", "")
    licence_files = own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)).withColumn("declared_in", folder)
    declared = licence_files.groupBy("declared_in").agg(best_notice().alias("best")).select("declared_in", "best.licence")
    places = names.select("path", folder.alias("folder"))
    # Both tables are stored, so that Spark can split the rows of a folder that holds most files.
    from_folder = cut_lineage(
        inherited(places.select("folder").where("folder IS NOT NULL").distinct(), declared)
        .select("folder", F.col("licence").alias("folder_licence"), "declared_in")
    )
    stated = F.col("licence").isNotNull()
    return (
        places.join(own, "path", "left")
        .join(from_folder, "folder", "left")
        .select(
            F.col("path").alias(path_col),
            F.coalesce("licence", "folder_licence").alias("licence"),
            F.when(stated, "notice").when(F.col("folder_licence").isNotNull(), "folder").alias("origin"),
            "score",
            F.when(~stated, F.col("declared_in")).alias("declared_in"),
        )
    )
