"""Licences in texts by the Dice coefficient over word bigrams with templates.

A text is compared as a whole, by paragraphs, lines and sentences, and by windows
as long as a template wherever they lie, after case, punctuation and spacing are
levelled.  Two sets of bigrams can only reach a similarity if their sizes are
close and they share enough, so most texts are left after one look at the
bigrams they share with all templates.  Machine-readable SPDX lines are read as
they stand.  All of it is one column expression per row, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

from periodclose.llm.common import free_name, text_or_empty

LEAST_SIMILARITY = 0.8
RESERVED = "All-Rights-Reserved"  # many licences begin with this line, so any other licence is the better match
_LONG = 200  # shared bigrams from which on a template is only looked for in texts of that size

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_BSD_2_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _full_text(license_id: str) -> tuple[str, str]:
    return license_id, (Path(__file__).with_name("license_texts") / f"{license_id}.txt").read_text("utf-8")


# Licence ids with the notices and texts that stand for them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + " " + _MIT_REST),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
     in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
     an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
     specific language governing permissions and limitations under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Released under the GNU General Public License v3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
     option) any later version."""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Released under the GNU General Public License v2."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
     option) any later version."""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-3-Clause", f"{_BSD_2_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_REST}"),
    ("BSD-2-Clause", f"{_BSD_2_CLAUSES} {_BSD_REST}"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
     was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
     General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
     option) any later version."""),
    ("LGPL-3.0", """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
     option) any later version."""),
    (RESERVED, "All rights reserved."),
    *map(_full_text, ("Apache-2.0", "MPL-2.0", "LGPL-2.1", "LGPL-3.0")),
)
_SPDX_ID = "[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*[+]?"
_SPDX_LINE = rf"(?i)SPDX-License-Identifier:[ \t(]*({_SPDX_ID}(?:[ )]+(?:AND|OR|WITH)[ (]+{_SPDX_ID})*)"


def _bigrams(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:], strict=False)))


def size_bounds(size: int, least: float) -> tuple[int, int]:
    """Least and greatest number of bigrams that can reach the similarity with ``size``."""
    return math.ceil(size * least / (2 - least) - 1e-9), math.floor(size * (2 - least) / least + 1e-9)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _word_list(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """Each word with the next one, in order."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                      lambda a, b: F.concat_ws(" ", a, b))


def _literal(bigrams) -> Column:
    return F.split(F.lit("|".join(bigrams)), "[|]")


def _template(license_id: str, text: str, least: float) -> Column:
    bigrams = _bigrams(text)
    low, high = size_bounds(len(bigrams), least)
    length = len(re.findall("[a-z0-9]+", text.lower())) - 1
    return F.struct(F.lit(license_id).alias("id"), _literal(bigrams).alias("bigrams"), F.lit(length).alias("length"),
                    F.lit(len(bigrams)).alias("size"), F.lit(low).alias("low"), F.lit(high).alias("high"))


def _windows(pairs: Column, template: Column) -> Column:
    """Every run of as many word pairs as the template has that begins with one of its
    pairs and holds enough of them to reach the similarity."""
    places = F.array_compact(F.transform(pairs, lambda p, i: F.when(F.array_contains(template["bigrams"], p), i + 1)))
    last = F.greatest(F.lit(1), F.size(pairs) - template["length"] + 1)
    return _with(places, lambda at: F.transform(
        F.array_distinct(F.transform(
            F.filter(at, lambda p, k: F.get(at, k + template["low"] - 1) < p + template["length"]),
            lambda p: F.least(p, last))),
        lambda start: F.array_distinct(F.slice(pairs, start, template["length"]))))


def _spdx_ids(text: Column, known: list[str]) -> Column:
    """Ids in SPDX lines, without exceptions and without "only" or "or later"; spelled as in ``known``."""
    lines = F.regexp_extract_all(text, F.lit(_SPDX_LINE), F.lit(1))
    ids = F.flatten(F.transform(lines, lambda e: F.split(
        F.regexp_replace(e, rf"(?i)[ )]+WITH[ (]+{_SPDX_ID}", ""), "(?i)[ )]+(?:AND|OR)[ (]+")))
    names = F.array(*[F.lit(k) for k in known])
    return F.transform(F.transform(ids, lambda i: F.regexp_replace(i, "(?i)(-only|-or-later|[+])$", "")), lambda i: F.coalesce(
        F.get(F.filter(names, lambda k: F.lower(k) == F.lower(i)), F.lit(0)), i))


def find_licenses(docs: DataFrame, text_col: str = "text", templates=TEMPLATES,
                  least: float = LEAST_SIMILARITY) -> DataFrame:
    """``docs`` with ``licenses``, the ids of the licences found, sorted, and the id and
    ``similarity`` of the best match (ties: the smallest id; reserved rights only
    where there is no licence).

    A null, empty or other text without a licence has no id, similarity 0 and an
    empty list.  Where ``docs`` has a column of such a name, the new one gets an
    underscore.  All of a text counts, whatever its length and that of its lines.
    """
    text = text_or_empty(text_col)
    entry = lambda distance, license_id: F.struct((license_id == RESERVED).alias("reserved"), distance.alias("distance"),
                                                  license_id.alias("id"))
    sized = [(size_bounds(len(_bigrams(t)), least)[0], license_id, t) for license_id, t in templates if _bigrams(t)]
    pools = [pool for pool in ([s for s in sized if s[0] < _LONG], [s for s in sized if s[0] >= _LONG]) if pool]

    def possible(distinct: Column, pool: list[tuple[int, str, str]]) -> Column:
        """Templates of which the text has enough bigrams."""
        shared = F.array_intersect(distinct, _literal(dict.fromkeys(b for _, _, t in pool for b in _bigrams(t))))
        shared = F.when(F.size(distinct) >= min(low for low, _, _ in pool), shared).otherwise(F.array().cast("array<string>"))
        known = F.array(*[_template(license_id, t, least) for _, license_id, t in pool])
        return _with(shared, lambda s: F.filter(known, lambda t: (F.size(s) >= t["low"]) & (
            F.size(F.array_intersect(s, t["bigrams"])) >= t["low"])))

    def compared(pairs: Column, found: Column) -> Column:
        parts = F.array_distinct(F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n"),
                                          F.split(text, r"(?<=[.!?])\s+")))
        parts = F.transform(parts, lambda p: _with(_word_list(p), lambda w: F.array_distinct(_pairs(w))))
        dice = lambda p, t: 2 * F.size(F.array_intersect(p, t["bigrams"])) / (F.size(p) + t["size"])
        # Versions of a licence differ in a word or two, so only the best template of a place counts.
        best = lambda p, t, alike: F.when((alike >= least) & ~F.exists(found, lambda u: (u["id"] != t["id"]) & (dice(p, u) > alike)), -alike)
        return _with(parts, lambda parts: F.flatten(F.transform(found, lambda t: F.transform(
            F.filter(F.concat(parts, _windows(pairs, t)), lambda p: F.size(p).between(t["low"], t["high"])),
            lambda p: entry(F.coalesce(_with(dice(p, t), lambda alike: best(p, t, alike)), F.lit(0.0)), t["id"])))))

    nothing = F.array().cast("array<struct<reserved:boolean,distance:double,id:string>>")
    matches = _with(_word_list(text), lambda words: _with(_pairs(words), lambda pairs: _with(
        _with(F.array_distinct(pairs), lambda distinct: F.concat(*[possible(distinct, pool) for pool in pools])),
        lambda found: F.when(F.size(found) > 0, compared(pairs, found)).otherwise(nothing))))
    stated = F.transform(_spdx_ids(text, sorted({license_id for license_id, _ in templates})), lambda i: entry(F.lit(-1.0), i))
    found = F.array_sort(F.concat(F.filter(matches, lambda m: m["distance"] <= -least), stated))
    known = docs.select(F.struct("*").alias("row"), found.alias("found"))
    first = F.get("found", F.lit(0))
    return known.select("row.*", first["id"].alias(free_name(docs, "license_id")),
                        F.coalesce(-first["distance"], F.lit(0.0)).alias(free_name(docs, "similarity")),
                        F.array_sort(F.array_distinct(F.transform("found", lambda m: m["id"]))).alias(free_name(docs, "licenses")))
