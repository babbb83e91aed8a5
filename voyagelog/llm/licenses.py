"""Licence texts in a corpus, found by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, title, copyright lines,
the publisher's address and the spelling of a few words. All of these are normalised away,
in the documents and in the known texts alike. What is left is hashed, and an equality join finds whole
documents that are a licence. The lines of a document are looked up the same way, which
finds the one-line notices that state a document's own licence.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import blake2b
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.llm.text import packed_columns
from voyagelog.session import load_table

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ZERO_BSD_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted."""

_AUTHOR_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_HEAD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_TAIL = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""



def _bsd_forms(text: str) -> list[str]:
    """``text`` as it stands for holders, authors and regents, each with and without numbers before the conditions."""
    named = [text, *(text.replace("COPYRIGHT HOLDERS AND", f"{who} AND").replace("COPYRIGHT HOLDER OR", f"{who} OR")
                     for who in ("AUTHOR", "AUTHORS", "REGENTS")),
             text.replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "AUTHOR").replace("COPYRIGHT HOLDER OR CONTRIBUTORS", "AUTHOR")]
    return [form for x in named for form in (x, re.sub(r"(?m)^\d\. ", "", x))]


#: Short licences by SPDX identifier and the usual one-line notices; ``full_texts`` has the long ones.
KNOWN_TEXTS = [
    ("MIT", _MIT_GRANT),
    ("ISC", f"{_ISC_GRANT}\n\n{_AUTHOR_DISCLAIMER}"),
    ("0BSD", f"{_ZERO_BSD_GRANT}\n\n{_AUTHOR_DISCLAIMER}"),
    *(("BSD-2-Clause", x) for x in _bsd_forms(f"{_BSD_HEAD}\n\n{_BSD_TAIL}")),
    *(("BSD-3-Clause", x) for x in _bsd_forms(f"{_BSD_HEAD}\n\n{_BSD_THIRD}\n\n{_BSD_TAIL}")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

#: Spellings that count as one.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized", "favour": "favor",
    "https": "http", "judgement": "judgment", "licence": "license", "licences": "licenses", "licenced": "licensed",
    "organisation": "organization", "owner": "holder", "owners": "holders", "sublicence": "sublicense",
}

_WORD = re.compile(r"[^\W_]+")
#: Lines that differ between copies: copyright with a year, a sign or a blank to fill in, and the Free Software Foundation's addresses.
_COPYRIGHT = re.compile(r"\W*((copyright|©|\(c\)).*\d{4}|copyright\s*(\(c\)|[©\[{<])|©|all rights reserved\W*$"
                        r"|51 franklin st|59 temple pl|675 mass ave|https?://(www\.)?fsf\.org)")
#: A line of nothing but these and numbers, before any other text, is a title.
TITLE_WORDS = frozenset("""the a gnu lesser library general public free documentation mozilla apache artistic creative commons
legal code cc0 universal mit expat x11 isc bsd 0bsd zero two three clause simplified new revised modified license version
january february march june november september http www org licenses txt""".split())
_ENDORSERS = re.compile("neither the name of [^\n]{1,200}? nor the names of")
#: What follows in a long licence tells how to use it; many copies leave that out.
_END_OF_TERMS = re.compile(r"(?m)^\s*(END OF TERMS AND CONDITIONS|(?=ADDENDUM: ))")


def full_texts() -> list[tuple[str, str]]:
    """The long licences by SPDX identifier, with and without the instructions behind their terms."""
    found = []
    for file in sorted(files("voyagelog.llm").joinpath("license_texts").iterdir(), key=lambda x: x.name):
        text, name = file.read_text("utf-8"), file.name.removesuffix(".txt")
        end = _END_OF_TERMS.search(text)
        found += [(name, x) for x in ((text, text[:end.end()], text[:end.start()]) if end else (text,))]
    return found


def canonical_lines(text: str) -> list[str]:
    """Each line in lower case, as words between single blanks, in unified spelling. A copyright line is empty."""
    return ["" if _COPYRIGHT.match(line) else " ".join(SPELLINGS.get(w, w) for w in _WORD.findall(line))
            for line in text.lower().split("\n")]


def canonical_text(lines: list[str]) -> str:
    """Canonical lines as one text, without the titles and copyright lines at its head unless there is nothing else."""
    lines = list(filter(None, lines))
    head = 0
    while head < len(lines) and (lines[head].startswith("copyright ")
                                 or all(w in TITLE_WORDS or w.isdigit() for w in lines[head].split(" "))):
        head += 1
    return _ENDORSERS.sub("neither the name of the holder nor the names of", " ".join(lines[head:] or lines))


def digest(canonical: str) -> str:
    return blake2b(canonical.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def text_digest(text: str) -> str:
    """Digest of the whole text; line breaks don't count."""
    return digest(canonical_text(canonical_lines(text)))


def digests(text: Column) -> Column:
    """Struct of ``whole`` and ``lines``: digests of a text column and of its lines; null or empty without letters and digits."""

    @F.pandas_udf("whole string, lines array<string>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for x in texts:
            lines = list(filter(None, canonical_lines(x or "")))
            rows.append((digest(canonical_text(lines)) if lines else None, [digest(line) for line in lines]))
        return pd.DataFrame(rows, columns=["whole", "lines"])

    return hashed(text)


def scan_licenses(docs: DataFrame, text_col: str = "text", output: str = "licenses",
                  known: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with a struct column ``output``, which replaces one of that name: ``license`` and ``notices``.

    ``license`` names the licence that the whole text is a copy of, else null.
    ``notices`` lists, in alphabetical order, the licences that lines of the text are copies of. A
    text without a letter or digit, or a null one, matches nothing. All rows and columns are kept.
    ``known`` (licence, text) stands in for the texts that come with this module.
    """
    names = {text_digest(text): name for name, text in (known or [*KNOWN_TEXTS, *full_texts()])}
    table = docs.sparkSession.createDataFrame(sorted(names.items()), "digest string, license string")
    by_digest = F.create_map(*(F.lit(x) for item in sorted(names.items()) for x in item))
    packed = docs.select(F.struct("*").alias("doc"), digests(F.col(text_col)).alias("digests"))
    notices = F.filter(F.transform("digests.lines", lambda x: F.element_at(by_digest, x)), lambda x: x.isNotNull())
    return (packed.join(F.broadcast(table), F.col("digests.whole") == F.col("digest"), "left")
            .select(*packed_columns(docs, output), F.struct("license", F.array_sort(F.array_distinct(notices)).alias("notices")).alias(output)))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return scan_licenses(load_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
