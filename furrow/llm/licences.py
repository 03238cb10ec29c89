"""Licences of files, from notices in their text or from the nearest licence file above them.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.storage import stored

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public "
    "License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more "
    "details. You should have received a copy of the GNU {0}General Public License along with this program."
)
_GNU = {
    "GPL-2.0": ("", "gpl", "2"), "GPL-3.0": ("", "gpl", "3"), "LGPL-2.1": ("Lesser ", "lgpl", "2.1"),
    "LGPL-3.0": ("Lesser ", "lgpl", "3"), "AGPL-3.0": ("Affero ", "agpl", "3"),
}
_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Notices by which files name their licence, each with the words that a text must have to match.
NOTICES = (
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache", "This file is licensed under the Apache License 2.0"),
    (
        "Apache-2.0", "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "mit", "This file is licensed under the MIT License"),
    ("MIT", "mit", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
    ("MIT", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "bsd", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "bsd", "This file is licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "bsd 2", "This file is licensed under the BSD 2-Clause License"),
    ("ISC", "isc", "This file is licensed under the ISC License"),
    ("MPL-2.0", "mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "MPL-2.0", "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    *(
        (licence, f"gnu {kind} general public {version}".lower(), notice)
        for licence, (kind, _, version) in _GNU.items()
        for notice in (
            f"Licensed under the GNU {kind}General Public License, version {version}",
            f"This work is licensed under the GNU {kind}General Public License, version {version}",
            _GPL_HEADER.format(kind, version),
        )
    ),
    *((licence, f"{short}v{version}", f"Licensed under the {short}v{version}") for licence, (_, short, version) in _GNU.items()),
    *((f"CC-{terms}-4.0", f"cc {terms}".lower(), f"Licensed under CC {terms} 4.0") for terms in _COMMONS),
    *(
        (f"CC-{terms}-4.0", name.lower(), f"This work is licensed under a Creative Commons {name} 4.0 International License")
        for terms, name in _COMMONS.items()
    ),
)
#: Names of the files that license a whole directory.
LICENCE_FILES = r"(?i)^(?:licen[cs]e|copying)(?:\.\w+)?$"
LEAST_COSINE = 0.7
#: What marks a line as part of a notice, a line as a comment, and a text that opens with a block comment.
TELLING = r"(?i)licen[cs]e|permission is hereby|permission to use|terms of the|governed by|redistribut|[al]?gplv\d|\bcc by"
COMMENT_LINE = r"^\s*(?:$|#|//|\*|--|;|%|\.\.|rem\b)"
COMMENT_BLOCK = r"(?s)^(?:#![^\n]*\n)?\s*(?:/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?''')"
#: A tag that names the licence outright, by an identifier or an expression of several.
TAG = r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]+\)?)*)"
#: Lines around a telling one that are read together with it, since notices are wrapped: first and last.
SPANS = ((0, 0), (0, 1), (-1, 0), (-1, 1), (0, 2), (-1, 2), (0, 3))


def full_texts() -> list[tuple[str, str, str]]:
    """Whole licences, in the form of `NOTICES`."""
    folder = resources.files("furrow.llm") / "licence_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}
    # But for one section the Affero licence is the general one under its own name.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return [(licence, "", text) for licence, text in sorted(texts.items())]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda word: word != "")


def _header(text: Column) -> Column:
    """The comment that opens a text, or else its first paragraph."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: F.lower(line).rlike(COMMENT_LINE)), False).cast("int")
    comment = F.when(code == 0, text).otherwise(F.array_join(F.slice(lines, 1, F.greatest(code - 1, F.lit(0))), "\n"))
    block = F.regexp_extract(text, COMMENT_BLOCK, 0)
    return F.when(block != "", block).when(F.trim(comment) != "", comment).otherwise(F.substring_index(text, "\n\n", 1))


def _passages(text: Column, path: Column) -> Column:
    """What may be a notice in a text: lines with those around them, the header, and a licence file as a whole."""
    lines = F.split(text, "\n")
    at = F.filter(F.transform(lines, lambda line, n: F.when(line.rlike(TELLING), n.cast("int"))), lambda n: n.isNotNull())

    def spans(n: Column) -> Column:
        return F.array(*(
            F.array_join(F.slice(lines, F.greatest(n + first, F.lit(0)) + 1, F.lit(last + 1) + n - F.greatest(n + first, F.lit(0))), "\n")
            for first, last in SPANS
        ))

    parts = F.array_append(F.flatten(F.transform(at, spans)), _header(text))
    is_file = F.coalesce(F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILES), F.lit(False))
    whole = F.when(is_file, F.array(F.struct(F.lit(False).alias("part"), text.alias("passage")))).otherwise(F.array())
    return F.concat(F.transform(F.array_distinct(parts), lambda passage: F.struct(F.lit(True).alias("part"), passage.alias("passage"))), whole)


def _terms(texts: DataFrame, text: str, *by: str) -> DataFrame:
    return texts.select(*by, F.explode(_words(F.col(text))).alias("word")).groupBy(*by, "word").agg(F.count("*").alias("n"))


def _templates(spark: SparkSession, notices: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """`notice, licence, needs, word, n, needed`: how often each word occurs in each template."""
    rows = [(number, *notice) for number, notice in enumerate(notices)]
    table = spark.createDataFrame(rows, "notice int, licence string, names string, template string")
    table = table.withColumn("names", F.array_distinct(_words(F.col("names"))))
    return _terms(table, "template", "notice", "licence", "names").select(
        "notice", "licence", F.size("names").alias("needs"), "word", "n", F.array_contains("names", F.col("word")).cast("int").alias("needed")
    )


def scan_licences(files: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES) -> DataFrame:
    """Per file `path, licence, cosine, licensed_by`.

    `files` holds `path` (parts joined by "/") and `text`. The header of a text, each line that may
    belong to a notice, with the lines around it, and licence files as a whole are compared with
    `notices` and full licence texts by the cosine of their TF-IDF vectors; words weigh by the
    number of texts that hold them. The nearest template from `LEAST_COSINE` on names the licence
    (ties: the first name); what a licence file says as a whole goes before its lines, and an SPDX
    tag, taken as written, before both. A file without any takes the licence of the licence file
    in the nearest directory above it, its own included, whose path is then `licensed_by`.

    Null and empty texts have no notice, and a null path inherits nothing. Where a directory has
    several licence files the likeliest, then the first path, counts. Repeated rows stay repeated.
    """
    spark = files.sparkSession
    templates = stored(_templates(spark, (*notices, *full_texts())), "licence-templates")
    rows = files.select("path", F.xxhash64("path", "text").alias("row"), "text")
    telling = rows.where(F.col("text").rlike(TELLING))
    passages = stored(
        telling.select("row", F.explode(_passages(F.col("text"), F.col("path"))).alias("of")).select(
            "row", "of.part", F.xxhash64("of.passage").alias("id"), "of.passage"
        ).where(F.col("passage").rlike(TELLING)),
        "licence-passages",
    )
    # Equal passages of many files are compared once.
    terms = stored(_terms(passages.groupBy("id").agg(F.first("passage").alias("passage")), "passage", "id"), "licence-terms")

    total = files.agg(F.count("text")).first()[0]
    asked = terms.select("word").union(templates.select("word")).distinct()
    holding = files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    weights = stored(
        asked.join(holding, "word", "left").select("word", (1 + F.log((1 + F.lit(total)) / (1 + F.coalesce("texts", F.lit(0))))).alias("weight")),
        "word-weights",
    )

    def weighed(table: DataFrame) -> DataFrame:
        return table.join(weights, "word").withColumn("value", F.col("n") * F.col("weight"))

    length = F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
    vectors = weighed(templates)
    vectors = vectors.join(vectors.groupBy("notice").agg(length), "notice").withColumn("share", F.col("value") / F.col("length"))
    values = weighed(terms)
    cosines = (
        values.join(F.broadcast(vectors.select("notice", "licence", "needs", "needed", "word", "share")), "word")
        .groupBy("id", "notice", "licence", "needs")
        .agg(F.sum(F.col("value") * F.col("share")).alias("dot"), F.sum("needed").alias("named"))
        .where("named = needs")
        .join(values.groupBy("id").agg(length), "id")
        .withColumn("cosine", F.round(F.col("dot") / F.col("length"), 6))
        .where(F.col("cosine") >= LEAST_COSINE)
    )
    nearest = cosines.groupBy("id").agg(F.min(F.struct((-F.col("cosine")).alias("cosine"), "licence")).alias("nearest"))
    best = passages.select("row", "part", "id").join(nearest, "id").groupBy("row").agg(
        F.min(F.struct("part", "nearest.cosine", "nearest.licence")).alias("best")
    )
    tagged = rows.withColumn("tag", F.nullif(F.regexp_extract("text", TAG, 1), F.lit(""))).drop("text")
    own = stored(
        tagged.join(best, "row", "left").select(
            "path",
            F.coalesce("tag", "best.licence").alias("own"),
            F.when(F.col("tag").isNotNull(), 1.0).otherwise(-F.col("best.cosine")).alias("own_cosine"),
        ),
        "licences",
    )
    return _inherited(own)


def _inherited(own: DataFrame) -> DataFrame:
    folders = F.expr("slice(split(path, '/'), 1, size(split(path, '/')) - 1)")
    name = F.element_at(F.split("path", "/"), -1)
    licensed = (
        own.where(F.col("own").isNotNull() & name.rlike(LICENCE_FILES))
        .groupBy(F.array_join(folders, "/").alias("folder"))
        .agg(F.min(F.struct((-F.col("own_cosine")).alias("order"), "path", F.col("own").alias("licence"))).alias("file"))
    )
    places = own.where("path IS NOT NULL AND own IS NULL").select(F.array_join(folders, "/").alias("place")).distinct()
    above = places.select(
        "place", F.explode(F.expr("transform(sequence(0, size(split(place, '/'))), n -> array_join(slice(split(place, '/'), 1, n), '/'))")).alias("folder")
    ).distinct()
    nearest = above.join(licensed, "folder").groupBy("place").agg(F.max_by("file", F.length("folder")).alias("file"))
    return own.withColumn("place", F.when(F.col("own").isNull(), F.array_join(folders, "/"))).join(nearest, "place", "left").select(
        "path",
        F.coalesce("own", "file.licence").alias("licence"),
        F.coalesce("own_cosine", -F.col("file.order")).alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("file.path")).alias("licensed_by"),
    )
