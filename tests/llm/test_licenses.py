import hashlib
import math
import re
from collections import Counter

from firnline.llm.licenses import TEMPLATES, match_notices, scan_licenses
from tests.conftest import spark

MIT, GPL = "Released under the MIT License.", "# this work is licensed under the gnu general public license, VERSION 3"
FILES = [
    ("a/LICENSE", f"{MIT}\n\nMore words."), ("a/x.py", "code"), ("a/b/y.py", f"header\n{GPL}\ncode"), ("a/b/z.py", None),
    ("a/b/c/COPYING.txt", GPL), ("a/b/c/d/e.py", ""), ("ab/f.py", "A licence to talk about something quite different"),
    ("top.py", "x"), (None, MIT), (None, "x"), ("a/x.py", "code"), ("a/long.py", "licensed words " * 20_000),
]


def test_own_and_inherited_licences(spark):
    files = spark.createDataFrame(FILES, "path string, text string").selectExpr("*", "'old' AS License", "1 AS line")
    found = scan_licenses(files)
    assert found.columns == ["path", "line", "license", "similarity", "stated_in"]
    rows = [(r.path, r.license, r.stated_in) for r in found.collect()]
    assert len(rows) == len(FILES)
    assert {r for r in rows if r[0]} == {
        ("a/LICENSE", "MIT", "a/LICENSE"), ("a/x.py", "MIT", "a/LICENSE"), ("a/b/y.py", "GPL-3.0", "a/b/y.py"),
        ("a/b/z.py", "MIT", "a/LICENSE"), ("a/b/c/COPYING.txt", "GPL-3.0", "a/b/c/COPYING.txt"),
        ("a/b/c/d/e.py", "GPL-3.0", "a/b/c/COPYING.txt"), ("ab/f.py", None, None), ("top.py", None, None),
        ("a/long.py", "MIT", "a/LICENSE")}
    assert scan_licenses(files.where("false")).count() == 0


# The usual openings of these licence files and headers, with made-up holders.
ORDINARY = {
    "mit/LICENSE": ("MIT", """MIT License

Copyright (c) 2021 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""),
    "gpl/COPYING": ("GPL-3.0", """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>"""),
    "old/COPYING": ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nPreamble"),
    "apache/LICENSE.txt": ("Apache-2.0", """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    "bsd/LICENSE": ("BSD-3-Clause", """Copyright 2020 Somebody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""),
    "mpl/LICENSE": ("MPL-2.0", "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions"),
    "x/spdx.c": ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\nint x;"),
    "x/later.c": ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
    "x/header.py": ("Apache-2.0", """# Copyright 2019 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
import os"""),
    "x/other.c": (None, "// SPDX-License-Identifier: ISC"),
    "x/talk.txt": (None, "Whoever drives needs a driving licence, and the general public knows that."),
}


def test_ordinary_licence_files_and_headers(spark):
    files = spark.createDataFrame([(path, text) for path, (_, text) in ORDINARY.items()], "path string, text string")
    assert {r["path"]: r["license"] for r in scan_licenses(files).collect()} == {p: name for p, (name, _) in ORDINARY.items()}


def test_similarity_is_the_cosine_of_weighted_terms(spark):
    notices = [(name, Counter(re.findall("[a-z0-9]+", t.lower()))) for name, held in TEMPLATES.items() for t in held]
    used = Counter(t for _, terms in notices for t in terms)
    lines = [text for _, text in ORDINARY.values()] + ["license", "MIT", "gnu gnu gnu public license 3"]

    def weigh(terms):
        return {t: n * math.log((1 + len(notices)) / used.get(t, 1)) for t, n in terms.items()}

    expected = {}
    for line in lines:
        own = weigh(Counter(re.findall("[a-z0-9]+", line.lower())))
        size = math.hypot(*own.values())
        best = min((-round(sum(v * own.get(t, 0) for t, v in weigh(terms).items()) / size / math.hypot(*weigh(terms).values()), 9), name)
                   for name, terms in notices)
        if -best[0] >= 0.3:
            expected[hashlib.md5(line.encode()).hexdigest()] = best[1]
    got = match_notices(spark.createDataFrame([(x,) for x in lines], "line string"), TEMPLATES, 0.3).collect()
    assert {r["notice"]: r["license"] for r in got} == expected
