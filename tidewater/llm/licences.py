"""Find licence texts by the digest of their canonical form.

A text and each of its lines are brought to a canonical form (case, punctuation, spacing,
copyright lines and equivalent spellings do not matter) and looked up whole among the digests of
known licences.  Everything runs as column expressions; the known digests are a small table.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word, British or older form first.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "favour": "favor",
    "honour": "honor",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
}

# Whole texts, in files named by SPDX identifier, and the titles that those without one of their own go by.
TEXTS = Path(__file__).with_name("licence_texts")
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "The BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "The BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License", "BSD License", "The BSD License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
# What follows this line in a licence tells how to apply it and is often left out.
END = "END OF TERMS AND CONDITIONS"

# Known licences by SPDX identifier: short notices, and two whole texts with a title.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    (
        "MIT",
        """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
]

# A copyright statement, in lower case: the word or sign followed by a sign or a year, or by a place
# for one.  Licences also have lines that begin with "copyright holders" or with "(c)" as a number.
_YEAR = r"[\x20\t:]*[<\[{]?(?:[0-9]{4}|year|yyyy)"
STATEMENT = rf"(?m)^[^\p{{L}}\n©(]*(?:copyright[\x20\t:]*(?:©|\(c\))|copyright{_YEAR}|©|\(c\)(?:[\x20\t]*copyright)?{_YEAR}|\(c\)[\x20\t]*copyright\b|all rights reserved[^\p{{L}}\n]*$).*$"


def _spelled(line: Column) -> Column:
    """A line of plain words in the spelling of SPELLINGS; most lines have none of them."""
    words = F.transform(F.split(line, " "), lambda w: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in SPELLINGS.items() for x in pair]), w), w))
    return F.when(line.rlike("|".join(SPELLINGS)), F.concat_ws(" ", words)).otherwise(line)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form; blank lines and copyright statements become empty."""
    plain = F.regexp_replace(F.lower(text), STATEMENT, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(plain, "\n"), lambda line: _spelled(F.trim(line)))


def _whole(lines: Column) -> Column:
    return F.concat_ws(" ", F.filter(lines, lambda x: x != ""))


def usual_texts() -> list[tuple[str, str]]:
    """Identifier and text of every known notice, and of every whole licence in its usual forms.

    A licence may come with any of its titles or none, its clauses numbered or not, its links
    with ``http`` or ``https``, and without its appendix.
    """
    whole = [(name, text.split("\n", 1)[1]) for name, text in KNOWN if "\n" in text]
    whole += [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    out = set(KNOWN)
    for name, text in whole:
        forms = {text, text.split(END)[0] + END} if END in text else {text}
        if name.startswith("BSD"):
            forms.add(re.sub(r"(?m)^[0-9]\. ", "* ", text))
        forms |= {form.replace("https:", "http:") for form in forms} | {re.sub("https?:", "https:", form) for form in forms}
        out |= {(name, f"{title}\n{form}") for title in ["", *TITLES.get(name, [])] for form in forms}
    return sorted(out)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence, digest`` for pairs of an identifier and a text, by default :func:`usual_texts`."""
    rows = spark.createDataFrame(usual_texts() if texts is None else texts, "licence string, text string").select("licence", canonical_lines(F.col("text")).alias("lines"))
    return rows.select("licence", F.md5(_whole(F.col("lines"))).alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(documents: DataFrame, known: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Texts and lines that are a known licence: ``<key>, line, licence``.

    ``line`` counts from 1 and is 0 where the whole text is the licence; a text of one line is
    reported as both.  ``known`` has ``digest,
    licence`` from :func:`known_licences`.  Null and blank texts match nothing.
    """
    lines = documents.select(F.col(key), canonical_lines(F.col(text)).alias("lines"))
    parts = lines.select(key, F.posexplode(F.concat(F.array(_whole(F.col("lines"))), "lines")).alias("line", "part")).filter("part <> ''")
    found = parts.withColumn("digest", F.md5("part")).join(known, "digest")
    return found.select(key, F.col("line").cast("int"), "licence")
