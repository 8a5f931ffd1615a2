"""Finding licence texts by digest lookup of their canonical form.

A text and a known licence match if their canonical forms are equal: lower
case, without copyright lines and punctuation, equivalent spellings made one,
white space squeezed. Only the digests are compared, in a hash join. Whole
documents are looked up, and so are their paragraphs and lines, since pages
often quote a licence among other text. A text of several paragraphs is quoted
where all of them are found.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence, each with the one that replaces it.
EQUIVALENT = {
    "licence": "license", "sub-license": "sublicense", "non-commercial": "noncommercial",
    "organisation": "organization", "favour": "favor", "copyright owner": "copyright holder",
    "per cent": "percent", "wilful": "willful", "fulfil ": "fulfill ", "http:": "https:",
}
# A line of running text may begin with the word "copyright", too.
COPYRIGHT_LINE = (r"(?m)^[ \t]*(copyright\b(?! (?:notice|holder|owner|licen[cs]e|law|and|or|on|in|to|interest|"
                  r"statement|treaty|permission|disclaimer)s?\b)|\(c\)|©|all rights reserved).*$")
# A title line such as "The MIT License (MIT)" above a text, in canonical form.
TITLE_LINE = r"^\s*(?:[a-z0-9]+ +){0,6}license(?: +[a-z0-9]+){0,4} *\n(?=(?s:.{200}))"
TEXTS = Path(__file__).with_name("licence_texts")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Notices by which works say that a licence applies, in their usual paragraphs.
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GNU_NOTICE = ("{subject} is free software: you can redistribute it and/or modify it under the terms of the GNU"
              " {kind}General Public License as published by the Free Software Foundation{comma} {version}")
MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def notices() -> list[tuple[str, str]]:
    """SPDX identifiers with the paragraphs that works put at their top."""
    found = [("Apache-2.0", APACHE_NOTICE), ("Apache-2.0", APACHE_NOTICE.split("\n\n")[0]), ("MPL-2.0", MPL_NOTICE)]
    for short, kind, numbers in (("GPL", "", "23"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")):
        for number in numbers:
            for end, version in (("or-later", f"either version {number} of the License, or (at your option) any later version."),
                                 ("only", f"version {number} of the License."), ("only", f"version {number}.")):
                found += [(f"{short}-{number}.0-{end}", GNU_NOTICE.format(
                    subject=subject, kind=kind, comma=comma, version=version))
                    for subject in ("This program", "This file", "This software", "This library", "It")
                    for comma in (",", ";")]
    for terms, name in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            full = f"Creative Commons {name} {version} {scope}"
            found += [(f"CC-{terms}-{version}", f"{opening}{full}{end}")
                      for opening in ("", "Licensed under a ", "Licensed under the ", "This work is licensed under a ",
                                      "This work is licensed under the ", "This article is licensed under a ",
                                      "Except where otherwise noted, this work is licensed under a ")
                      for end in ("", " License", " (CC {}) License".format(f"{terms} {version}"))]
    return found


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifiers with entire licence texts, also without the advice on use that follows some."""
    texts = [("MIT", MIT), ("ISC", ISC)]
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts += [(path.stem, t) for t in dict.fromkeys((text, terms + end, terms))]
    regents = (TEXTS / "BSD-3-Clause.txt").read_text(encoding="utf-8")
    for owner, liable, name in (
            ("COPYRIGHT HOLDERS AND CONTRIBUTORS", "COPYRIGHT HOLDER OR CONTRIBUTORS", "copyright holder"),
            ("COPYRIGHT HOLDERS AND CONTRIBUTORS", "COPYRIGHT OWNER OR CONTRIBUTORS", "copyright holder"),
            ("COPYRIGHT HOLDERS AND CONTRIBUTORS", "COPYRIGHT HOLDERS OR CONTRIBUTORS", "copyright holder"),
            ("REGENTS AND CONTRIBUTORS", "REGENTS OR CONTRIBUTORS", "University")):
        three = (regents.replace("REGENTS AND CONTRIBUTORS", owner).replace("REGENTS OR CONTRIBUTORS", liable)
                 .replace("name of the University", f"name of the {name}"))
        if name != "University":
            three = three.replace("names of its contributors\n", "names of its\ncontributors ")
        two = re.sub(r"3\. Neither.*?permission\.\n", "", three, flags=re.S)
        for licence, text in (("BSD-3-Clause", three), ("BSD-2-Clause", two)):
            texts += [(licence, text), (licence, re.sub(r"\n(?=[123]\. )", "\n\n", text))]
    return texts


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifiers with texts or notices by which works name their licence."""
    names = {
        "MIT": "MIT License", "Apache-2.0": "Apache License, Version 2.0", "ISC": "ISC License",
        "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
        "MPL-2.0": "Mozilla Public License, version 2.0", "CC0-1.0": "CC0 1.0",
        "GPL-2.0-only": "GNU General Public License, version 2",
        "GPL-3.0-only": "GNU General Public License, version 3",
        "LGPL-3.0-only": "GNU Lesser General Public License, version 3",
        "AGPL-3.0-only": "GNU Affero General Public License, version 3",
    }
    for terms in CREATIVE_COMMONS:
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{terms}-{version}"] = f"CC {terms} {version}"
    texts = full_texts() + notices()
    texts += [(later, f"SPDX-License-Identifier: {later}") for later in (
        "GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later")]
    for licence, name in names.items():
        for article in ("", "the "):
            texts.append((licence, article + name))
            for opening in ("Licensed under", "Released under", "Distributed under", "Available under",
                            "This work is licensed under", "This software is licensed under",
                            "This project is licensed under", "This file is licensed under"):
                texts.append((licence, f"{opening} {article}{name}"))
        texts.append((licence, f"SPDX-License-Identifier: {licence}"))
    return texts


def _plain(text: Column) -> Column:
    """The canonical form, but for line ends."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for other, one in EQUIVALENT.items():
        text = F.replace(text, F.lit(other), F.lit(one))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digest(plain: Column) -> Column:
    return F.md5(F.trim(F.regexp_replace(plain, r"\s+", " ")))


def _untitled(plain: Column) -> Column:
    return F.regexp_replace(plain, TITLE_LINE, "")


def licence_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Digests by which a text is known, by default those of ``known_texts``.

    Each row has a ``digest``, its ``licence``, and the ``text`` that is found
    once ``parts`` different digests of it are: one for a text as a whole, or
    those of its paragraphs. Headings and other short paragraphs don't count.
    """
    rows = spark.createDataFrame(known_texts() if texts is None else texts, "licence string, text string")
    plain = rows.select("licence", _plain(F.col("text")).alias("plain"))
    whole = (plain.select("licence", _digest(_untitled(F.col("plain"))).alias("digest"))
             .groupBy("digest").agg(F.min("licence").alias("licence"))
             .select("digest", "licence", F.col("digest").alias("text"), F.lit(1).alias("parts")))
    long = F.filter(F.split("plain", r"\n\s*\n"), lambda p: F.length(F.trim(p)) >= 60)
    sets = plain.select("licence", F.array_distinct(F.transform(long, _digest)).alias("digests")).filter(
        F.size("digests") > 1)
    quoted = sets.select(F.explode("digests").alias("digest"), "licence",
                         F.md5(F.concat_ws(" ", "digests")).alias("text"), F.size("digests").alias("parts"))
    return whole.union(quoted.distinct())


def scan_licences(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """Per document the licence that its whole text is, and all that its parts are.

    Returns ``doc_id``, ``whole_text`` (null if the text is no licence) and
    ``licences``, sorted and without repeats, empty for most documents and
    for null texts; a licence text as a whole is only itself. Rows that repeat a doc_id are one document,
    and so are all rows without one. ``digests``
    is the list of known licences, which is small and is sent to every task.
    """
    plain = documents.select("doc_id", _plain(F.col("text")).alias("plain"))
    lines = F.transform(F.split("plain", "\n"), lambda p: F.struct(F.lit(0).alias("whole"), p.alias("part")))
    paragraphs = F.transform(F.split("plain", r"\n\s*\n"),
                             lambda p: F.struct(F.lit(0).alias("whole"), p.alias("part")))
    whole = F.array(F.struct(F.lit(1).alias("whole"), _untitled(F.col("plain")).alias("part")))
    # A paragraph of one line, or a text of one paragraph, is looked up once.
    many = F.filter(paragraphs, lambda p: F.contains(p["part"], F.lit("\n")) & (p["part"] != F.col("plain")))
    parts = plain.filter("plain is not null").select(
        "doc_id", F.explode(F.concat(whole, many, lines)).alias("p")).select(
        "doc_id", "p.whole", _digest(F.col("p.part")).alias("digest"))
    texts = (parts.join(F.broadcast(digests), "digest").groupBy("doc_id", "licence", "text", "parts")
             .agg(F.max("whole").alias("whole"), F.size(F.collect_set("digest")).alias("seen"))
             .filter("seen = parts"))
    found = texts.groupBy("doc_id").agg(
        F.max(F.when((F.col("whole") == 1) & (F.col("parts") == 1), F.col("licence"))).alias("whole_text"),
        F.collect_set(F.when(F.col("parts") == 1, F.col("licence"))).alias("named"),
        F.collect_set(F.when(F.col("parts") > 1, F.col("licence"))).alias("quoted"))
    # The paragraphs of the three-clause BSD licence include all of the two-clause one.
    quoted = F.when(F.array_contains("quoted", "BSD-3-Clause"), F.array_remove("quoted", "BSD-2-Clause")).otherwise(
        F.col("quoted"))
    # A licence's text may hold notices for its users to copy, which say nothing about the text itself.
    licences = F.when(F.col("whole_text").isNotNull(), F.array("whole_text")).otherwise(
        F.sort_array(F.array_union("named", quoted)))
    found = found.select("doc_id", "whole_text", licences.alias("licences"))
    found = found.withColumnRenamed("doc_id", "_id")
    return (documents.select("doc_id").distinct().join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "whole_text", F.coalesce("licences", F.array().cast("array<string>")).alias("licences")))
