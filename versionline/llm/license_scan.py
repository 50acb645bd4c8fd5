"""Find licence notices in documents by the Dice coefficient of word bigrams.

A passage is any run of words, across sentences, lines and paragraphs.  With a
pairs of consecutive words in it, b in a licence template and c of them shared,
each as often as both have it, their similarity is 2 c / (a + b).  It can only
reach `s` if c is at least s / (2 - s) times b, and a at most (2 - s) / s times
b.  The first bound rules out most documents and templates before any passage is
formed; the second ends each passage.  A best passage starts and ends with a
shared pair, so only these are tried.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionline.llm.common import read_table
from versionline.sources.sinks import materialize

SIMILARITY = 0.8

#: Well-known licence notices, by SPDX identifier and form.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."
    ),
    "MIT notice": "Released under the MIT License.",
    "MIT licensed": "This project is licensed under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        'of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS "
        "BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies."
    ),
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
        "met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution."
    ),
    "BSD-3-Clause notice": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "Unlicense text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    "LGPL-2.1-or-later header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ),
    "AGPL-3.0-or-later header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0 notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}


def _pairs(text: Column) -> Column:
    """All pairs of consecutive lower-case words of a text, in order."""
    found = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_compact(F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b)))


def _known_pairs(spark: SparkSession, templates: Mapping[str, str]) -> DataFrame:
    """(license, pair, times, n): how often each pair occurs in a template, which
    has n pairs."""
    rows = spark.createDataFrame(list(templates.items()), "license string, text string")
    pairs = rows.select("license", F.explode(_pairs(F.col("text"))).alias("pair"))
    return pairs.groupBy("license", "pair").agg(F.count("*").alias("times")).withColumn("n", F.sum("times").over(Window.partitionBy("license")))


def _promising(docs: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """(row, doc_id, pairs) of the documents that share enough pairs with some
    template, wherever these are."""
    per_template = known.groupBy("license").agg(F.collect_list("pair").alias("pairs"), F.max("n").alias("n"), (F.max("n") - F.count("*")).alias("repeated"))
    found = [(row["pairs"], least * row["n"] - row["repeated"]) for row in per_template.collect()]
    every = sorted({pair for pairs, _ in found for pair in pairs})
    listed = lambda pairs: F.array(*map(F.lit, sorted(pairs)))
    paired = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.explode(F.array(_pairs(F.col("text")))).alias("pairs"))
    shared = paired.select("*", F.explode(F.array(F.array_intersect("pairs", listed(every)))).alias("shared"))
    enough = F.lit(False)
    for pairs, needed in found:
        enough |= F.size(F.array_intersect("shared", listed(pairs))) >= needed
    return shared.where((F.size("shared") > 0) & enough).drop("shared")


def _passages(shared: DataFrame, similarity: float) -> DataFrame:
    """The best passage from each shared pair on, if it is similar enough.

    `shared` has row, doc_id, license, n, at (the pair's place in the text) and
    before (the place from which on the template has no use for it, as it then
    occurs too often).
    """
    least, most = similarity / (2 - similarity), (2 - similarity) / similarity
    onwards = Window.partitionBy("row", "license", "n").orderBy("at")
    # Whether enough shared pairs follow at all, before any are gathered.
    reach = F.floor(most * F.col("n")) - 1
    needed = F.greatest(F.lit(1), F.ceil(least * F.col("n")))
    rank = shared.withColumn("rank", F.row_number().over(onwards))
    nth = rank.select("row", "license", (F.col("rank") - needed + 1).alias("rank"), F.col("at").alias("nth_at"))
    starts = rank.join(nth, ["row", "license", "rank"]).where(F.col("nth_at") - F.col("at") <= reach)
    starts = starts.select("row", "license", F.col("at").alias("start"))
    inside = (F.col("at") >= F.col("start")) & (F.col("at") - F.col("start") <= reach)
    # Starts and pairs of a text meet by stretches as long as a passage can be.
    stretch = lambda place: F.floor(place / (reach + 1))
    widths = shared.select("license", "n").distinct()
    begun = starts.join(F.broadcast(widths), "license").select("row", "license", "start", F.explode(F.array(stretch(F.col("start")), stretch(F.col("start")) + 1)).alias("stretch"))
    met = begun.join(shared.withColumn("stretch", stretch(F.col("at"))), ["row", "license", "stretch"]).where(inside)
    counted = F.coalesce(F.col("before"), F.lit(-1)) < F.col("start")
    grown = Window.partitionBy("row", "license", "start").orderBy("at")
    common = F.sum(counted.cast("int")).over(grown)
    length = F.col("at") - F.col("start") + 1
    runs = met.select("row", "doc_id", "license", "start", F.col("at").alias("end"), common.alias("common"), (2.0 * common / (length + F.col("n"))).alias("similarity"))
    runs = runs.where(F.col("similarity") >= similarity)
    return runs.groupBy("row", "doc_id", "license", "start").agg(F.max(F.struct("similarity", "common", F.col("end"))).alias("best")).select("row", "doc_id", "license", "start", "best.*")


def _one_per_place(passages: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Of passages in a group that overlap, directly or through others, the one
    that is greatest in `order`; of equal ones, the first by name and start."""
    in_text = Window.partitionBy(*group).orderBy("start", "end", "license")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = passages.withColumn("apart", F.coalesce(reached < F.col("start"), F.lit(True)).cast("int"))
    numbered = apart.withColumn("place", F.sum("apart").over(in_text))
    key = F.struct(*[-F.col(name) for name in order], "license", "start")
    return numbered.groupBy(*group, "place").agg(F.min_by(F.struct(*passages.columns), key).alias("best")).select("best.*")


def licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """Licence notices that documents (doc_id, text) contain.

    Returns (doc_id, license, similarity, passages): per document and template
    the best similarity, from `similarity` up, and the number of places.
    Passages that overlap, directly or through others, are one place.  It counts
    for the template that shares most pairs with its best passage there, then the
    most similar, then the first by name.  Templates
    of fewer than two words, and documents without text, match nothing.  Rows
    with one doc_id, or none, are counted together.
    """
    spark = docs.sparkSession
    known = _known_pairs(spark, templates)
    # One row per pair of a template, so the size is known.
    known = spark.createDataFrame(known.collect(), known.schema)
    promising = _promising(docs, known, similarity / (2 - similarity))
    pairs = promising.select("row", "doc_id", F.posexplode("pairs").alias("at", "pair")).join(F.broadcast(known), "pair")
    # Within a passage, the pair is of use as often as the template has it.
    same = Window.partitionBy("row", "license", "pair").orderBy("at")
    times = sorted({row["times"] for row in known.select("times").distinct().collect()})
    before = F.coalesce(*[F.when(F.col("times") == n, F.lag("at", n).over(same)) for n in times], F.lit(None).cast("int"))
    shared = materialize(pairs.select("row", "doc_id", "license", "n", "at", before.alias("before")))
    found = _passages(shared, similarity)
    # First one passage per template and place, then one template per place.
    best = _one_per_place(found, ["row", "license"], ["similarity", "common"])
    named = _one_per_place(best, ["row"], ["common", "similarity"])
    return named.groupBy("doc_id", "license").agg(F.max("similarity").alias("similarity"), F.count("*").alias("passages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses(read_table(spark, tables_dir, "documents"))
