"""Find licence notices in texts by conditional compression.

The text around each licence word is a candidate block. It is compressed alone
and with each licence template whose words it holds as a raw zstandard dictionary:
the template that saves most knows the block best. They are confirmed by comparing
the exact wording, so that each finding says how many words are missing or added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table

BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
GNU_NOTICE = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
#: Public licence notices as they are commonly written, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 License.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License v3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License v2.0",
        GNU_NOTICE.format(work="program", kind="General", version="2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; version 2 of the License.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        BSD + BSD_NAMES + BSD_DISCLAIMER,
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", BSD + BSD_DISCLAIMER],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License v3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License v3.0",
        GNU_NOTICE.format(work="library", kind="Lesser General", version="3"),
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU Lesser General Public License v2.1",
        GNU_NOTICE.format(work="library", kind="Lesser General", version="2.1"),
    ],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "all-rights-reserved": ["All rights reserved."],
}
SIGNS = re.compile(r"licen[sc]e|licensed|rights\s+reserved|permission|redistribut|public\s+domain|\bcc\s+by\b", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Words that tell licences apart by name, version or clause: a notice has exactly those of its template.
TELLING = re.compile(
    r"(?:v|version-?)?\d+(?:\.\d+)*|\d-clause|apache|mit|isc|bsd|gnu|affero|lesser|library|general|mozilla|cc|by(?:-(?:nc|nd|sa))+"
    r"|attribution.*|neither|endorse|advertising"
)
#: Licences whose identifier may end in "-only" or "-or-later" in the tags of source files.
WITH_ENDING = {"GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0"}
#: Words of a template that a block must hold, in order, to count as that licence.
LEAST_SHARE = 0.8


def _compressor(dictionary: str = "") -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=12, dict_data=raw if dictionary else None, write_content_size=False)


def _notices() -> Iterator[tuple[str, str]]:
    for name, texts in TEMPLATES.items():
        yield from ((name, text) for text in texts)
        for ending in ("", "-only", "-or-later") if name in WITH_ENDING else ("",):
            yield name, f"SPDX-License-Identifier: {name}{ending}"


@cache
def _templates() -> list[tuple[str, int, list[str], frozenset[str], zstandard.ZstdCompressor]]:
    split = [(name, text, WORD.findall(text.lower())) for name, text in _notices()]
    return [(name, len(text), words, frozenset(words), _compressor(text)) for name, text, words in split]


@cache
def _plain() -> zstandard.ZstdCompressor:
    return _compressor()


def _wording(template: list[str], words: list[tuple[str, int, int]]) -> tuple[int, int, int, int]:
    """Words of the template found in order, words added between them, and the characters they span."""
    runs = SequenceMatcher(None, template, [w for w, _, _ in words], autojunk=False).get_matching_blocks()[:-1]
    if not runs:
        return 0, 0, 0, 0
    same, first, last = sum(r.size for r in runs), runs[0].b, runs[-1].b + runs[-1].size
    return same, last - first - same, words[first][1], words[last - 1][2]


def _telling(words: list[str]) -> list[str]:
    # Clauses may be numbered or not.
    return [w for w in words if TELLING.fullmatch(w) and not (len(words) > 100 and w.isdigit())]


def find_notices(text: str | None) -> list[tuple[str, int, int, int, int]]:
    """Licence, start, end (in characters, end exclusive), words missing and words added of each notice."""
    text, found, done = text or "", [], 0
    reach = max(size for _, size, *_ in _templates())
    for sign in SIGNS.finditer(text):
        if sign.start() < done:
            continue
        nearby = [(m[0].lower(), m.start(), m.end()) for m in WORD.finditer(text, max(done, sign.start() - reach), sign.end() + reach)]
        held, ranked = {w for w, _, _ in nearby}, []
        for name, size, template, distinct, compressor in _templates():
            # Each distinct word that the text lacks is one missing word at least.
            if len(template) - len(distinct - held) < LEAST_SHARE * len(template):
                continue
            start, end = max(done, sign.start() - size), sign.end() + size
            block = text[start:end].encode("utf-8", "surrogatepass")
            saved = 1 - len(compressor.compress(block)) / len(_plain().compress(block))
            ranked.append((saved, name, template, [x for x in nearby if start <= x[1] and x[2] <= end]))
        best = None
        for saved, name, template, words in sorted(ranked, key=lambda x: -x[0]):
            same, added, first, last = _wording(template, words)
            # Words in between count against a notice as missing ones do.
            notice = [w for w, a, b in words if first <= a and b <= last]
            if same >= LEAST_SHARE * max(len(template), same + added) and _telling(notice) == _telling(template):
                closeness = (same - added - 2 * (len(template) - same), saved, name)
                best = max(best or (closeness,), (closeness, (name, first, last, len(template) - same, added)))
        if best:
            found.append(best[1])
            done = best[1][2]
    return found


def find_licenses(documents: DataFrame, result: str = "licenses", text_column: str = "text") -> DataFrame:
    """``documents`` with an array column of the licence notices in each text.

    Rows are scanned one by one, so repeated rows repeat their notices. A NULL
    or empty text has none.
    """
    types = "array<struct<license: string, start: int, end: int, missing: int, added: int>>"

    @F.pandas_udf(types)
    def scan(texts: pd.Series) -> pd.Series:
        names = ["license", "start", "end", "missing", "added"]
        return texts.map(lambda x: [dict(zip(names, notice)) for notice in find_notices(x)])

    return documents.withColumn(result, scan(F.col(f"`{text_column}`")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences each document names, and the notices with their place and changed wording."""
    found = F.col("licenses")
    notice = "concat_ws(':', x.license, x.start, x.end, x.missing, x.added)"
    return find_licenses(table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.size(found).cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct(found["license"])), ",").alias("licenses"),
        F.expr(f"array_join(transform(licenses, x -> {notice}), ',')").alias("notices"),
    )
