"""Licence texts found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the copyright
line and British or American spelling.  The canonical form has none of these, so
equal licences have equal digests, and a join by digest with the known licences
finds them among any number of texts.  The same lookup for each single line
finds notices such as "Licensed under the ..." in a text of another kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
    "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
    "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)

_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies. " + _AS_IS
)
_0BSD = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted. " + _AS_IS
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _bsd_forms(text: str) -> tuple[str, ...]:
    """With numbers or bullets before the conditions, and with either word for who is not liable."""
    forms = text, re.sub(r"\b[123]\. ", "* ", text)
    return *forms, *(x.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR") for x in forms)


# Short licences: the forms of their text, and the titles that may stand above it.
_SHORT: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "MIT": ((_MIT,), ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)")),
    "ISC": ((_ISC, _ISC.replace("and/or", "and"), _ISC.replace("THE AUTHOR", "THE COPYRIGHT HOLDER")), ("ISC License", "The ISC License", "ISC License (ISC)")),
    "0BSD": ((_0BSD,), ("BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License", "BSD Zero Clause License (0BSD)")),
    "BSD-2-Clause": (
        _bsd_forms(f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
        ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License", "The BSD License"),
    ),
    "BSD-3-Clause": (
        _bsd_forms(f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
        ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License", "The BSD License"),
    ),
}
# Published texts in the folder license_texts; what follows "_" tells editions of one licence apart.
_LONG = (
    "Apache-2.0", "CC-BY-SA-4.0", "CC0-1.0", "GFDL-1.2-only", "GFDL-1.3-only", "GPL-1.0-only", "GPL-2.0-only", "GPL-2.0-only_web",
    "GPL-3.0-only", "GPL-3.0-only_2007", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-2.1-only_web", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0",
)
# What notices call a licence.
_CALLED = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", 'the Apache License, Version 2.0 (the "License")', "the Apache License 2.0"),
    "GPL-2.0-only": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0-only": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "LGPL-2.1-only": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0-only": ("the GNU Lesser General Public License, version 3",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "the Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"),
}
_NOTICES = ("Licensed under", "Released under", "Distributed under", "This work is licensed under", "This project is licensed under")


def _long_forms(file: str) -> Iterator[str]:
    """The published text, and its terms without the advice on their use that may follow."""
    text = files(__package__).joinpath("license_texts", f"{file}.txt").read_text("utf-8")
    yield text
    terms, end, advice = text.partition("END OF TERMS AND CONDITIONS")
    if advice:
        yield from (terms, terms + end)


# Public licence texts with their SPDX identifiers.
KNOWN_LICENSES: tuple[tuple[str, str], ...] = (
    *((name, text) for name, (texts, _) in _SHORT.items() for text in texts),
    *((name, f"{title}\n\n{text}") for name, (texts, titles) in _SHORT.items() for title in titles for text in texts),
    *((file.partition("_")[0], text) for file in _LONG for text in _long_forms(file)),
)
# Common lines that name a licence without being one.
KNOWN_NOTICES: tuple[tuple[str, str], ...] = (
    *((name, f"{notice} {called}.") for name, names in _CALLED.items() for called in names for notice in _NOTICES),
    *((name, f"SPDX-License-Identifier: {name}") for name in sorted({*_SHORT, *_CALLED, *(file.partition("_")[0] for file in _LONG)})),
)

# Words after "copyright" in sentences of licences; a wrapped line that begins so is part of the text.
_IN_SENTENCES = (
    "also|and|are|disclaimer|doctrines|holders?|if|including|interest|laws?|licen[sc]e|like|lines?|notices?|on|or|owners?|ownership|patent|"
    "permission|resulting|statement|the (?:library|program|software)|then|those|treaty"
)
# A line that only says who holds the rights, and since when.
_COPYRIGHT_LINE = (
    rf"^[^\p{{L}}\p{{N}}]*(?:copyright\b(?![^\p{{L}}\p{{N}}]*(?:$|(?:{_IN_SENTENCES})\b))|(?:\(c\)|©)[^\p{{L}}\p{{N}}]*(?:copyright\b|\d{{4}}\b)|©)"
    r"|^[^\p{L}\p{N}]*all rights reserved[^\p{L}\p{N}]*$"
)
# Spellings that mean the same, and what both become.
_SPELLINGS = (
    (r"\blicenc(?=e|ing)", "licens"),
    (r"(?<=\b(?:author|recogn|organ|util|item|custom)i)z(?=e|i|a)", "s"),
    (r"\b(fav|hon|behavi|lab|endeav)our", "$1or"),
    (r"\b(acknowledg|judg)ement", "$1ment"),
    (r"\b(non|sub)-(?=\p{L})", "$1"),
    (r"\bhttps(?=://)", "http"),
)


def canonical_lines(text: Column) -> Column:
    """Each line's lower-case words, in one spelling and with single spaces between; copyright lines are empty."""

    def canonical(line: Column) -> Column:
        words = line
        for pattern, replacement in _SPELLINGS:
            words = F.regexp_replace(words, pattern, replacement)
        words = F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "))
        return F.when(line.rlike(_COPYRIGHT_LINE), "").otherwise(words)

    return F.transform(F.split(F.lower(text), "\n"), canonical)


def canonical_digest(lines: Column) -> Column:
    """SHA-256 in hex of the words of canonical ``lines``; null where there are none."""
    words = F.array_join(F.filter(lines, lambda line: line != ""), " ")
    return F.sha2(F.nullif(words, F.lit("")).cast("binary"), 256)


def _known_digests(spark: SparkSession, known: tuple[tuple[str, str], ...]) -> dict[str, str]:
    """License of each digest of the known texts; equal digests under two names keep the first name."""
    table = spark.createDataFrame(list(known), "license string, text string")
    digests = table.groupBy(canonical_digest(canonical_lines(F.col("text"))).alias("digest")).agg(F.min("license").alias("license"))
    return {row["digest"]: row["license"] for row in digests.where(F.col("digest").isNotNull()).collect()}


def scan_licenses(
    docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN_LICENSES, notices: tuple[tuple[str, str], ...] = KNOWN_NOTICES
) -> DataFrame:
    """Licences of every row of ``docs`` (doc_id, text), as pairs of name and text in ``known`` and ``notices``.

    Returns doc_id, digest (of the canonical text), license (the licence in ``known``
    that the entire text is, or null) and notices (sorted names of the licences and
    notices that stand on a line of their own, or an empty array).  A text that is only
    a notice is no licence.  Every row gives one row, repeated ones too; a null or empty
    text has neither.
    """
    spark = docs.sparkSession
    by_digest = _known_digests(spark, known)
    on_lines = _known_digests(spark, notices) | by_digest
    lines = docs.select("doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    found = F.array().cast("array<string>")
    if on_lines:
        lookup = F.create_map(*(F.lit(x) for pair in sorted(on_lines.items()) for x in pair))
        found = F.transform("lines", lambda line: F.try_element_at(lookup, F.sha2(line.cast("binary"), 256)))
    scanned = lines.select(
        "doc_id", canonical_digest(F.col("lines")).alias("digest"), F.array_sort(F.array_distinct(F.array_compact(found))).alias("notices")
    )
    # As many rows as there are known texts.
    names = spark.createDataFrame(sorted(by_digest.items()), "digest string, license string")
    return scanned.join(F.broadcast(names), "digest", "left").select("doc_id", "digest", "license", "notices")
