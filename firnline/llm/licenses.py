"""Finds the licence of every file in a tree, with DataFrame functions only.

Lines and paragraphs that speak of a licence or copyright, in source headers as
in whole licence files, are compared with templates of usual notices, headers
and licence texts by the cosine of their TF-IDF vectors, kept as rows of terms
that the join with the templates' terms makes sparse. A licence file (LICENSE, COPYING, NOTICE)
speaks for its directory. A file without a licence of its own takes that of the
nearest directory above it, found by joining its ancestor paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.text_arrays import without
from firnline.storage import checkpoint_dir

#: Notices, headers, titles and telling paragraphs by which files usually state these licences.
#: A BSD text counts as the three-clause one, whose paragraphs include those of the shorter one.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0"),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International",
        "Creative Commons Attribution 4.0 International Public License",
        "SPDX-License-Identifier: CC-BY-4.0"),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
        "SPDX-License-Identifier: CC-BY-NC-4.0"),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "SPDX-License-Identifier: GPL-3.0",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "MIT": (
        "Released under the MIT License",
        "MIT License",
        "Licensed under the MIT License",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "SPDX-License-Identifier: MIT"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0"),
}
_SPEAKS = r"(?i)licen[sc]|copyright|spdx|redistribution"
_BLANK = r"\n[^\p{L}\p{N}\n]*\n"    # also comment marks alone on a line
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.\w+)?$"


def _terms(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{N}]+"), 0)


def template_vectors(templates: Mapping[str, Sequence[str]]) -> tuple[dict[str, float], list[tuple[int, str, str, float]]]:
    """Return each term's weight and, as (number, license, term, value), the templates' vectors of length one."""
    counts = [(name, Counter(re.findall(r"[^\W_]+", notice.lower()))) for name, notices in templates.items() for notice in notices]
    used = Counter(term for _, terms in counts for term in terms)
    weights = {term: math.log((1 + len(counts)) / n) for term, n in used.items()}
    vectors = []
    for number, (name, terms) in enumerate(counts):
        norm = math.sqrt(sum((n * weights[t]) ** 2 for t, n in terms.items()))
        vectors += [(number, name, t, n * weights[t] / norm) for t, n in terms.items()]
    return weights, vectors


def match_notices(lines: DataFrame, templates: Mapping[str, Sequence[str]], cutoff: float) -> DataFrame:
    """Return ``notice`` (MD5 of the line), ``license`` and ``similarity`` of each distinct line that resembles a template.

    Terms that few templates use weigh more; terms of no template weigh as
    much as those of one. Equal similarities go to the name that sorts first.
    """
    spark = lines.sparkSession
    weights, vectors = template_vectors(templates)
    known = spark.createDataFrame([*weights.items()], "term string, weight double").coalesce(1)
    vectors = spark.createDataFrame(vectors, "number int, license string, term string, value double").coalesce(1)
    # Whole paragraphs are long: their terms travel with a digest instead.
    digest = F.md5("line").alias("notice")
    terms = lines.select(digest, F.explode(_terms(F.col("line"))).alias("term")).groupBy("notice", "term").count()
    weight = F.col("count") * F.coalesce("weight", F.lit(math.log(1 + sum(map(len, templates.values())))))
    terms = terms.join(F.broadcast(known), "term", "left").select("notice", "term", weight.alias("own"))
    lengths = terms.groupBy("notice").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"))
    dots = (terms.join(F.broadcast(vectors), "term").groupBy("notice", "number", "license")
            .agg(F.sum(F.col("own") * F.col("value")).alias("dot")))
    found = dots.join(lengths, "notice").withColumn("similarity", F.round(F.col("dot") / F.col("length"), 9))
    best = found.where(F.col("similarity") >= cutoff).groupBy("notice").agg(
        F.min(F.struct((-F.col("similarity")).alias("against"), F.col("license"))).alias("best"))
    return best.select("notice", "best.license", (-F.col("best.against")).alias("similarity"))


def scan_licenses(files: DataFrame, *, templates: Mapping[str, Sequence[str]] = TEMPLATES, cutoff: float = 0.75,
                  path: str = "path", text: str = "text") -> DataFrame:
    """Return every file's other columns with ``license``, ``similarity`` and ``stated_in``.

    ``stated_in`` is the path of the file that states the licence: the file
    itself, or a licence file in the nearest directory above that has one. A
    file with several notices takes the most similar one (ties: the name that
    sorts first). Files without any licence have nulls, as have null paths
    without a notice. The text is not returned; columns with the new names are
    replaced. Rows with the same path count as one file and all get its
    licence.
    """
    checkpoint_dir(files.sparkSession)
    files = without(files, ["license", "similarity", "stated_in"])
    whole = F.when(F.col(text).rlike(_SPEAKS), F.col(text)).otherwise("")
    parts = F.concat(F.split(whole, "\n"), F.split(whole, _BLANK))
    line = F.explode(F.filter(parts, lambda part: part.rlike(_SPEAKS)))
    lines = files.select(F.struct(path).alias("_file"), line.alias("line"))
    notices = match_notices(lines.select("line").distinct(), templates, cutoff)
    order = F.struct((-F.col("similarity")).alias("against"), F.col("license"))
    stated = (lines.select("_file", F.md5("line").alias("notice")).join(notices, "notice").groupBy("_file").agg(F.min(order).alias("_own"))
              .select("_file", F.col("_own.license").alias("_license"), (-F.col("_own.against")).alias("_similarity"))
              .checkpoint())

    name = F.col(f"_file.{path}")
    folders = (stated.where(name.rlike(_LICENCE_FILE))
               .groupBy(F.regexp_replace(name, "[^/]*$", "").alias("_folder"))
               .agg(F.min(F.struct(name.alias("path"), F.col("_license"), F.col("_similarity"))).alias("_from")))
    parts = F.split(F.col(path), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.when(n == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))))
    directory = F.regexp_replace(F.col(path), "[^/]*$", "")
    directories = files.where(F.col(path).isNotNull()).select(directory.alias("_directory"), above.alias("_above")).distinct()
    inherited = (directories.withColumn("_folder", F.explode("_above")).join(folders, "_folder")
                 .groupBy("_directory").agg(F.max(F.struct(F.length("_folder").alias("depth"), F.col("_from"))).alias("_nearest"))
                 .select("_directory", "_nearest._from"))
    out = (files.drop(text).withColumns({"_file": F.struct(path), "_directory": directory})
           .join(stated, "_file", "left").join(inherited, "_directory", "left"))
    own = F.col("_license").isNotNull()
    return out.select(
        *[c for c in files.columns if c != text],
        F.coalesce("_license", "_from._license").alias("license"),
        F.coalesce("_similarity", "_from._similarity").alias("similarity"),
        F.when(own, F.col(path)).otherwise(F.col("_from.path")).alias("stated_in"))
