"""Licence scans: digests of canonical texts looked up among known ones.

A text and each of its lines are brought to a canonical form: lower case, no
copyright lines, one spelling for words that licences spell in several ways,
and single spaces for punctuation. What has the digest of a known licence or
notice then is that licence, whatever its layout.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.session import stored

#: Names by which notices call a licence.
NAMES = {
    "Apache-2.0": ("apache license version 2.0", "apache license 2.0", "apache 2.0 license", "apache-2.0"),
    "BSD-2-Clause": ("bsd 2-clause license", "simplified bsd license", "bsd-2-clause"),
    "BSD-3-Clause": ("bsd 3-clause license", "new bsd license", "modified bsd license", "bsd-3-clause"),
    "CC-BY-4.0": ("cc by 4.0", "creative commons attribution 4.0 international license", "cc-by-4.0"),
    "CC-BY-NC-4.0": ("cc by-nc 4.0", "creative commons attribution-noncommercial 4.0 international license"),
    "CC-BY-SA-4.0": ("cc by-sa 4.0", "creative commons attribution-sharealike 4.0 international license"),
    "CC0-1.0": ("cc0 1.0", "creative commons zero v1.0 universal", "cc0-1.0"),
    "GPL-2.0": ("gnu general public license version 2", "gpl version 2", "gplv2"),
    "GPL-3.0": ("gnu general public license version 3", "gpl version 3", "gplv3"),
    "LGPL-3.0": ("gnu lesser general public license version 3", "lgpl version 3", "lgplv3"),
    "AGPL-3.0": ("gnu affero general public license version 3", "agpl version 3", "agplv3"),
    "ISC": ("isc license", "isc"),
    "MIT": ("mit license", "mit"),
    "MPL-2.0": ("mozilla public license version 2.0", "mozilla public license 2.0", "mpl 2.0"),
}
#: Names that also mean something else, such as a university, unless a notice says that they are licences.
AMBIGUOUS = ("mit", "isc")
NOTICES = ("{}", "license {}", "licensed under {}", "released under {}", "distributed under {}", "available under {}",
           "this work is licensed under {}", "this project is licensed under {}", "this file is licensed under {}",
           "this software is released under {}", "this program is distributed under {}")

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole licences short enough to stand here; callers add others.
TEXTS = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "BSD-2-Clause": """BSD 2-Clause License

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

""" + _BSD_DISCLAIMER,
    "BSD-3-Clause": """BSD 3-Clause License

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

""" + _BSD_DISCLAIMER,
}

#: Digests of the canonical forms of longer licences, with and without what some
#: of them put before or after their terms.
DIGESTS = {
    "Apache-2.0": ("c068996ddb0007e4659fd2a58bd82eb70fcb64bb217e968a0e14e5fa22cfe597",
        "96eda4a18fc5021d3b6546ae11fb2a3d9b7b85bcecab5e9a54d405256832a691"),
    "CC-BY-SA-4.0": ("54942f06e46f2c503b5820fef535b7f455816c641ee2df5ba24d5ac1bf408b35",
        "22012ef829a1a150b9699fea295ef1c0b2ef55c0a408fca157c8218258b30327"),
    "CC0-1.0": ("fcb6f46b778a9c24862a0dbb36261d716a062a6a4d6a91def87de52f9edf764b",),
    "GPL-2.0": ("80be6dc84cb59ee967dd9a18715bd4aa8fd25bc9f0965903e68e684efc416711",
        "baa321375e1d02b78f9db026c06052779346d13b8f2a8b06cc80bde61599fb38"),
    "GPL-3.0": ("f3cb1bc4bfc0fe984d2f5472c49efc46ba7938edc8e1f1522691806547e6ed6d",
        "6f6788a0b0d0e03effb45e811060b3d3e0d24f9801e04f18cb86171138ec4c66"),
    "LGPL-3.0": ("d7d876a9c28b2d07ecb610ebf2325f2fe91a3f24e8c3d3a1d842af7abd66b21e",),
    "MPL-2.0": ("7bda28da29c8f6ea3340bb43947315eca1fd1c8815ce33ca52ee26cb0273ee36",),
}

#: Spellings that count as the same word, written as patterns.
SPELLINGS = {
    r"licen[cs]e": "license", r"sub[ -]licens": "sublicens", r"non[ -]commercial": "noncommercial",
    r"non[ -]infringement": "noninfringement", r"acknowledgement": "acknowledgment", r"authorisation": "authorization",
    r"favour": "favor", r"fulfilment": "fulfillment", r"organisation": "organization", r"programme": "program",
    r"&": " and ", r"https://": "http://", r"\bversion ": "v", r"\bv(?:er)?\. ?(?=\d)": "v", r"\bthe ": "",
}
_COPYRIGHT = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)(?![^\n]{0,3}(?:notice|holder|owner|law))[^\n]*(?:\d{4}|©|\(c\))"
              r"[^\n]*$")


def canonical(text: Column) -> Column:
    """The canonical form, line by line: letters and digits between single spaces."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT, "")
    for pattern, word in SPELLINGS.items():
        out = F.regexp_replace(out, pattern, word)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(text, r"\s+", " ")), 256)


def _layouts(text: str) -> set[str]:
    """A licence with and without its title, a line that reserves all rights, and
    numbers before its conditions."""
    title, _, body = text.partition("\n\n")
    return {re.sub(r"(?m)^\d\. ", mark, f"{head}\n{rights}\n{body}") if mark else f"{head}\n{rights}\n{body}"
            for head in (title, "") for rights in ("All rights reserved.", "") for mark in ("", "* ")}


def known_licenses(spark: SparkSession, texts: dict[str, str] = TEXTS,
                   digests: dict[str, Sequence[str]] = DIGESTS) -> DataFrame:
    """``digest`` and ``license`` of the known texts and notices."""
    notices = [(name, notice.format(call)) for name, calls in NAMES.items() for call in calls for notice in NOTICES
               if notice != "{}" or call not in AMBIGUOUS]
    notices.append(("all-rights-reserved", "all rights reserved"))
    whole = [(name, form) for name, text in texts.items() for form in sorted({text} | _layouts(text))]
    known = spark.createDataFrame([*whole, *notices], "license string, text string")
    listed = spark.createDataFrame([(d, name) for name, ds in digests.items() for d in ds], "digest string, license string")
    return (known.select(_digest(canonical(F.col("text"))).alias("digest"), "license").union(listed)
            .groupBy("digest").agg(F.min("license").alias("license")))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``text_license``, what the whole
    text is, ``notices``, what its lines are, in order of name, and ``digest``
    of the canonical text. Null and blank texts match nothing. Rows alike in
    id and text get the same answer.

    The known digests are as many as the caller lists, so Spark may send them
    to every task; the documents' digests stay where they are.
    """
    form = docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "text").alias("row_key"),
                       canonical(F.coalesce("text", F.lit(""))).alias("form"))
    lines = F.array_distinct(F.transform(F.filter(F.split("form", "\n"), lambda x: F.trim(x) != ""), _digest))
    units = stored(form.select("doc_id", "row_key", _digest(F.col("form")).alias("digest"), lines.alias("lines")),
                   "license-digests")
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("digest").alias("digest"))),
                     F.transform("lines", lambda d: F.struct(F.lit(False).alias("whole"), d.alias("digest"))))
    hits = (units.select("row_key", F.explode(parts).alias("p")).select("row_key", "p.*").join(known, "digest")
            .groupBy("row_key").agg(F.max(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
                                    F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices")))
    return units.join(hits, "row_key", "left").select(
        "doc_id", "text_license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"), "digest")
