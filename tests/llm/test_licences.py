"""Licence notices and their inheritance in a small file tree."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm.licences import NOTICES, RESERVED, SIMILAR, find_notices, scan_licences

# File contents are made up for the tests; licence names and sentences are the public ones.
FILES = [
    ("a/LICENSE", "Apache License\nApache License Version 2.0, January 2004"),
    ("a/x.txt", "nothing here"),
    ("a/b/y.txt", "Some words. Released under the MIT License. More words"),
    ("a/b/c/z.txt", None),
    ("a/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("a/d/e/deep.txt", ""),
    ("ab/other.txt", "licensed driver of the general public"),
    ("top.txt", "word " * 30_000 + ". Licensed under CC BY-NC 4.0."),
    ("a/x.txt", "nothing here"),
    (None, "Released under the MIT License"),
]


def test_notices_and_folders(spark):
    files = spark.createDataFrame([(*f, "x") for f in FILES], "path string, text string, licence string")
    got = sorted((r.path or "", r.licence, r.origin, r.declared_in) for r in scan_licences(files).collect())
    assert got == [
        ("", None, None, None),
        ("a/LICENSE", "Apache-2.0", "notice", None),
        ("a/b/c/z.txt", "Apache-2.0", "folder", "a"),
        ("a/b/y.txt", "MIT", "notice", None),
        ("a/d/COPYING.txt", "GPL-3.0", "notice", None),
        ("a/d/e/deep.txt", "GPL-3.0", "folder", "a/d"),
        ("a/x.txt", "Apache-2.0", "folder", "a"),
        ("a/x.txt", "Apache-2.0", "folder", "a"),
        ("ab/other.txt", None, None, None),
        ("top.txt", "CC-BY-NC-4.0", "notice", None),
    ]


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "path string, text string")).collect() == []


@pytest.mark.parametrize("size", [1_000, 100_000])
def test_notices_inside_ordinary_sentences(spark, size):
    """One file in ten has the words around the notices, and one in a hundred a notice of its own."""
    text = (
        F.when(F.col("id") % 100 == 1, "Released under the MIT License.")
        .when(F.col("id") % 100 == 2, "Licensed under the Apache License, Version 2.0.")
        .when(F.col("id") % 10 == 3, "This file is part of a project.")
        .otherwise("The cat sleeps under the table.")
    )
    stated = [
        (-1, "This project is released under the MIT License."),
        (-2, "This file is licensed under the Apache License, Version 2.0."),
        (-3, "Zorbo Quux, like Frobnitz, is released under the MIT License unless stated otherwise."),
    ]
    files = spark.range(size).select("id", text.alias("text")).union(spark.createDataFrame(stated, "id long, text string"))
    got = {r.id: r.licence for r in find_notices(files, "id").where("id < 0 or id % 10 = 3").collect()}
    assert got == {-1: "MIT", -2: "Apache-2.0", -3: "MIT"}


def test_reserved_rights_stop_inheritance_but_not_a_licence(spark):
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/own.txt", "Copyright 2020 Zorbo. All rights reserved."),
        ("a/plain.txt", "nothing here"),
        ("b/LICENSE", f"Copyright 2020 Zorbo. All rights reserved.\n{grant}"),
        ("b/NOTICE", "All rights reserved."),
        ("b/plain.txt", "nothing here"),
    ]
    got = {r.path: (r.licence, r.origin) for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "notice"),
        "a/own.txt": (RESERVED, "notice"),
        "a/plain.txt": ("MIT", "folder"),
        "b/LICENSE": ("BSD-3-Clause", "notice"),
        "b/NOTICE": (RESERVED, "notice"),
        "b/plain.txt": ("BSD-3-Clause", "folder"),
    }


GNU_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {name} as published by
# the Free Software Foundation; either version {version} of the License, or
# (at your option) any later version.
"""


def test_real_titles_headers_and_identifiers(spark):
    """Openings of licence texts and usual file headers, wrapped as their authors wrap them."""
    stated = [
        ("GPL-2.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989"),
        ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"),
        ("LGPL-2.1", "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n\n Copyright"),
        ("LGPL-3.0", "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright"),
        ("GPL-2.0", GNU_HEADER.format(name="General Public License", version=2)),
        ("GPL-3.0", GNU_HEADER.format(name="General Public License", version=3)),
        ("LGPL-2.1", GNU_HEADER.format(name="Lesser General Public License", version=2.1)),
        (None, GNU_HEADER.format(name="General Public License", version=1)),
        ("MPL-1.1", " * The contents of this file are subject to the Mozilla Public License Version\n * 1.1 (the \"License\"); you may not use"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Mozilla Public License Version 2.0"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided"),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files"),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\nint main;"),
        ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        (None, "# SPDX-License-Identifier: Zlib"),
    ]
    plain = [(-n, "The cat sleeps under the table.") for n in range(1, 200)]
    files = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(stated)] + plain, "id long, text string")
    got = {r.id: r.licence for r in find_notices(files, "id").collect()}
    assert [got.pop(n, None) for n in range(len(stated))] == [licence for licence, _ in stated] and not got


def test_scores_equal_a_plain_cosine(spark):
    """Single sentences of notice words and others, made up for the test, compared in all cuts with all notices."""

    def split(text):
        return re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower())

    draw = random.Random(8)
    texts = []
    for _ in range(120):
        words = split(draw.choice(NOTICES)[1])
        for _ in range(draw.randrange(4)):
            words.insert(draw.randrange(len(words) + 1), draw.choice(["cat", "table", "under", "license", "2.0"]))
        texts.append(" ".join(words))
    df = Counter(t for text in texts for t in set(split(text)))

    def sizes(words):
        return {t: n * (math.log((len(texts) + 1) / (max(df[t], 1) + 1)) + 1) for t, n in Counter(words).items()}

    def cosine(a, b):
        return sum(a[t] * b.get(t, 0) for t in a) / math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))

    notices = [(name, split(text), {t for t in split(text) if t[0].isdigit() or t in split(name)}) for name, text in NOTICES]
    starts, lengths = {words[0] for _, words, _ in notices}, {len(words) for _, words, _ in notices}
    expected = {}
    for n, text in enumerate(texts):
        words = split(text)
        cuts = [words] + [words[i : i + size] for i, w in enumerate(words) if w in starts for size in lengths]
        found = [
            (name == RESERVED, -round(cosine(sizes(cut), sizes(notice)), 9), name)
            for cut in cuts for name, notice, needed in notices if needed <= set(cut)
        ]
        best = min((f for f in found if -f[1] >= SIMILAR), default=None)
        if best:
            expected[n] = -best[1]
    got = find_notices(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id").collect()
    assert {r.id: pytest.approx(r.score, abs=1e-8) for r in got} == expected
