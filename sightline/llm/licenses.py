"""License scan: whole texts are looked up among known licences by a digest of their canonical form.

Canonical form: lower case, copyright lines removed, equivalent spellings unified, and every run of
other signs than letters and digits taken as one space. All steps are built-in SQL functions.
"""

from __future__ import annotations

import itertools
import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word, as (pattern, replacement) on lower-case text.
EQUIVALENT_SPELLINGS = (
    (r"\blicence(s|d|e|es)?\b", "license$1"),
    (r"\blicencing\b", "licensing"),
    (r"\bsub-?licen[cs]e\b", "sublicense"),
    (r"\bmerchantibility\b", "merchantability"),
    (r"\bnon-?infringement\b", "noninfringement"),
    (r"\bnon-?commercial\b", "noncommercial"),
    (r"\bwhilst\b", "while"),
    (r"\bfulfil\b", "fulfill"),
    (r"\bcopyright\s+owner\b", "copyright holder"),
    (r"\bhttps:", "http:"),
    (r"&", " and "),
    (  # the BSD licences name their own holder here
        r"(?s)\b(?:neither\s+the\s+names?\s+of\s.{1,200}?\snor\s+the\s+names\s+of\s+(?:its|any|their)\s+contributors\s+may"
        r"|the\s+name\s+of\s+the\s+author\s+may\s+not)\s+be\s+used\b",
        "neither the name of the copyright holder nor the names of its contributors may be used",
    ),
)

# Within one line throughout: a match that runs on over blank lines would start anew at each of them.
_COPYRIGHT_LINE = (
    r"(?m)^[^\w\r\n]*(?:(?:copyright|\(c\)|©)[^\w\r\n]*(?:\(c\)|©|\d{4}).*|all rights reserved[^\w\r\n]*)$"
)

_PERMISSION = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted"
)
_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL'
    " IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,"
    " INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN"
    " AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR"
    " PERFORMANCE OF THIS SOFTWARE."
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
    " disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission.",
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,'
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
    " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
    " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
    " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE"
    " OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _bsd(conditions: int, numbered: bool) -> str:
    marks = [f"{k + 1}. " if numbered else "* " for k in range(conditions)]
    return " ".join([_BSD_START, *map("".join, zip(marks, _BSD_CONDITIONS, strict=False)), _BSD_END])


#: Public licence texts and notices that stand for a whole licence, by SPDX identifier.
KNOWN_LICENSES = (
    ("0BSD", f"{_PERMISSION}. {_AS_IS}"),
    (
        "ISC",
        f"{_PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies. {_AS_IS}",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
        " to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above"
        " copyright notice and this permission notice shall be included in all copies or substantial portions of the"
        ' Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT'
        " LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT"
        " SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION"
        " OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER"
        " DEALINGS IN THE SOFTWARE.",
    ),
    *((f"BSD-{n}-Clause", _bsd(n, numbered)) for n in (2, 3) for numbered in (True, False)),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
)

#: Titles that published files put above these texts.
_TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "0BSD"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
        "BSD License",
    ),
}
#: Long texts in ``license_texts``: how many lines are the title, and what begins the part on how to apply them.
_LONG_TEXTS = {
    "Apache-2.0": (3, "APPENDIX: How to apply"),
    "CC0-1.0": (2, None),
    "GPL-2.0-only": (2, "How to Apply These Terms"),
    "GPL-3.0-only": (2, "How to Apply These Terms"),
    "LGPL-2.1-only": (2, "How to Apply These Terms"),
    "LGPL-3.0-only": (2, None),
    "MPL-2.0": (2, None),
}
#: What differs between published editions of the long texts, with white space taken as one space.
_EDITIONS = (
    ("Copyright [yyyy] [name of copyright owner]", ""),
    ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),
    ("GNU Lesser General Public License instead of this License.", "GNU Library General Public License instead of this License."),
    ("gnu.org/licenses/why-not-lgpl.html", "gnu.org/philosophy/why-not-lgpl.html"),
)
#: Notices that the long texts tell to put into files: the licence they name, the text, and their first and last words.
_NOTICES = (
    ("Apache-2.0", "Apache-2.0", "Licensed under the Apache License", "limitations under the License."),
    ("GPL-2.0-or-later", "GPL-2.0-only", "This program is free software; you can", "02110-1301 USA"),
    ("GPL-3.0-or-later", "GPL-3.0-only", "This program is free software: you can", "gnu.org/licenses/>."),
    ("LGPL-2.1-or-later", "LGPL-2.1-only", "This library is free software; you can", "02110-1301 USA"),
    ("MPL-2.0", "MPL-2.0", "This Source Code Form is subject to", "mozilla.org/MPL/2.0/."),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _creative_commons_notices() -> list[tuple[str, str]]:
    found = []
    for code, name in _CREATIVE_COMMONS.items():
        see = (
            f" To view a copy of this license, visit http://creativecommons.org/licenses/{code.lower()}/4.0/",
            " or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
        )
        texts = [f"Licensed under CC {code} 4.0.", f"This work is licensed under CC {code} 4.0."]
        for article, more in itertools.product(("a", "the"), ("", see[0], "".join(see))):
            texts.append(f"This work is licensed under {article} Creative Commons {name} 4.0 International License.{more}")
        found += [(f"CC-{code}-4.0", text) for text in texts]
    return found


def _long_text(name: str) -> str:
    return resources.files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")


def _without_copyright_lines(text: str) -> str:
    """The text on one line, without the lines that the canonical form leaves out."""
    return " ".join(re.sub(_COPYRIGHT_LINE, " ", text, flags=re.IGNORECASE).split())


def _editions(text: str) -> list[str]:
    texts = [text]
    for old, new in _EDITIONS:
        texts += [t.replace(old, new) for t in texts if old in t]
    return texts


def known_licenses() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all licences and notices known here, in the forms they are published in.

    Texts are there with and without their title, and with and without the part on how to apply them.
    """
    found = [*KNOWN_LICENSES, *_creative_commons_notices()]
    found += [(name, f"{title}\n{text}") for name, text in KNOWN_LICENSES for title in _TITLES.get(name, ())]
    for name, (title_lines, appendix) in _LONG_TEXTS.items():
        lines = [line for line in _long_text(name).splitlines() if line.strip()]
        for first in (0, title_lines):
            text = _without_copyright_lines("\n".join(lines[first:]))
            parts = [text] if appendix is None else [text, text[: text.rindex(appendix)]]
            found += [(name, edition) for part in parts for edition in _editions(part)]
    for name, source, start, end in _NOTICES:
        text = " ".join(_long_text(source).split())
        lo = text.index(start)
        found += [(name, edition) for edition in _editions(text[lo : text.index(end, lo) + len(end)])]
    return list(dict.fromkeys(found))


def canonical_text(text: Column) -> Column:
    """The text's canonical form; NULL stays NULL."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    for pattern, replacement in EQUIVALENT_SPELLINGS:
        out = F.regexp_replace(out, pattern, replacement)
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def license_digest(text: Column) -> Column:
    """SHA-256 of the canonical form; NULL for texts without a letter or digit."""
    return F.sha2(F.encode(F.nullif(canonical_text(text), F.lit("")), "UTF-8"), 256)


def match_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, license_id) for every row of ``docs`` (doc_id, text).

    ``known`` (license_id, text) holds the licences to look for. ``license_id`` is NULL where the whole
    text is none of them, as for NULL and empty texts. Of several known licences with one canonical
    form, the smallest id is reported.
    """
    digests = known.select(license_digest(F.col("text")).alias("digest"), "license_id").filter("digest IS NOT NULL")
    names = digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    rows = docs.select("doc_id", license_digest(F.col("text")).alias("digest"))
    return rows.join(names, "digest", "left").select("doc_id", "digest", "license_id")
