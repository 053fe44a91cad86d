"""Licence texts and notices in documents, found by the digest of their canonical form.

Two copies of a licence rarely agree character by character: case, punctuation, line
breaks, spelling and the copyright line differ. The canonical form drops all that, so an
entire text is a known licence exactly when its digest is in the list of known digests.
Longer licences lie as text files in ``license_texts``, each named for its licence.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_BROADCAST = 100_000  # known digests that every executor holds; longer lists are shuffled

# Spellings that mean the same, after lower-casing, and the one that stands for them.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sub-license": "sublicense", "non-commercial": "noncommercial",
    "organisation": "organization", "authorised": "authorized", "favour": "favor", "whilst": "while",
    "copyright owner": "copyright holder", "https": "http",
}
_GRANT = "ermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
# Titles that a copy of a licence may have, or leave out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"],
}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
# Name and text: whole licences without title, and notices that stand on a line of their own.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""P{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.

{_ISC_DISCLAIMER}"""),
    ("0BSD", f"P{_GRANT}.\n\n{_ISC_DISCLAIMER}"),
    ("BSD-2-Clause", _BSD + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_DISCLAIMER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


# Lines that name a holder: those with a year, and those with the word and the sign.
COPYRIGHT_LINE = (r"(?m)^[ \t#*/]*(?:(?:copyright|\(c\)|©)[^\n]*\d{4}|copyright[ \t]+(?:\(c\)|©)|©"
                  r"|all rights reserved\b)[^\n]*$")


def canonical_text(text: Column) -> Column:
    """Lower case, no copyright lines, one spelling, words parted by single spaces."""
    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for other, spelling in EQUIVALENT.items():
        out = F.replace(out, F.lit(other), F.lit(spelling))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def known_texts() -> list[tuple[str, str]]:
    """Name and text of every known licence and notice, with each of its titles and without."""
    files = [f for f in resources.files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    titled = [(name, f"{title}\n\n{text}") for name, text in KNOWN if "\n" in text for title in TITLES.get(name, [])]
    return KNOWN + titled + [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files]


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, license) of the known texts; texts alike in canonical form count once."""
    return (spark.createDataFrame(known_texts() if known is None else known, "license string, text string")
            .groupBy(F.sha2(canonical_text(F.col("text")), 256).alias("digest")).agg(F.min("license").alias("license")))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Entire texts, and entire lines, of ``docs`` that are known licence texts.

    One row per finding: doc_id, line (0 for the whole text, else counted from 1),
    license and digest. ``known`` has digest and license. Null and empty texts have no
    findings; repeated rows give repeated findings; a text of one line that is known is
    reported whole and as its line. Texts of any length count whole. Other columns are
    ignored.
    """
    if known.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    text = F.coalesce("text", F.lit(""))
    parts = F.concat(F.array(text), F.split(text, "\n"))
    return (docs.select("doc_id", F.posexplode(parts).alias("line", "part"))
            .where("part <> ''").select("doc_id", "line", F.sha2(canonical_text(F.col("part")), 256).alias("digest"))
            .join(known, "digest").select("doc_id", "line", "license", "digest"))
