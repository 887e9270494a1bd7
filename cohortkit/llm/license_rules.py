"""Licences stated in texts, recognised sentence by sentence.

Known sentences of licence texts and notices have short names. A text is cut into
sentences, each normalised and looked up; the names that are found, in their
order, are then held against ordered rules. Different wordings of a notice share
a name, so that the rules stay few.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence -> its names in notices such as "Licensed under the ...", normalised.
TITLES = {
    "Apache-2.0": ["apache license version 2 0", "apache license version 2 0 the license", "apache license 2 0", "apache 2 0 license"],
    "MIT": ["mit license"],
    "ISC": ["isc license"],
    "BSD-2-Clause": ["bsd 2 clause license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "new bsd license"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2 0", "gnu gpl v2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3 0", "gnu gpl v3"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "gnu lesser general public license v3 0"],
    "AGPL-3.0": ["gnu affero general public license version 3", "gnu affero general public license v3 0"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0"],
    "EPL-2.0": ["eclipse public license 2 0", "eclipse public license version 2 0"],
    "BSL-1.0": ["boost software license version 1 0"],
    "OFL-1.1": ["sil open font license version 1 1"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal"],
}
# Parts of Creative Commons licences, as in their short and in their long names.
COMMONS = {
    "BY": "attribution",
    "BY-SA": "attribution sharealike",
    "BY-ND": "attribution noderivatives",
    "BY-NC": "attribution noncommercial",
    "BY-NC-SA": "attribution noncommercial sharealike",
    "BY-NC-ND": "attribution noncommercial noderivatives",
}
for _short, _long in COMMONS.items():
    _names = [f"cc {_short.lower().replace('-', ' ')} 4 0", f"creative commons {_long} 4 0 international license"]
    TITLES[f"CC-{_short}-4.0"] = _names

# Identifiers that stand in no notice of their own but after "SPDX-License-Identifier:".
IDENTIFIERS = [f"{name}-{kind}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for kind in ("only", "or-later")]
IDENTIFIERS += ["0BSD", "BSD-4-Clause", "Unlicense", "Zlib"]

# Normalised sentence of a licence text or header -> name. Versions are part of the sentence; see normalised().
SENTENCES = {
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-copy",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache-title",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-keep",
    "the software is provided as is without warranty of any kind express or implied": "as-is",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "as-is",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "0bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "neither the name of the university nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "gnu general public license version 2 june 1991": "gpl-2.0-title",
    "gnu general public license version 3 29 june 2007": "gpl-3.0-title",
    "gnu lesser general public license version 2 1 february 1999": "lgpl-2.1-title",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3.0-title",
    "gnu affero general public license version 3 19 november 2007": "agpl-3.0-title",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-terms",
    "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0": "mpl-2.0-copy",
    "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0": "mpl-2.0-copy",
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at https www eclipse org legal epl 2 0": "epl-terms",
    "boost software license version 1 0 august 17th 2003": "boost-title",
    "this font software is licensed under the sil open font license version 1 1": "ofl-terms",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "the origin of this software must not be misrepresented": "zlib-origin",
    "altered source versions must be plainly marked as such and must not be misrepresented as being the original software": "zlib-altered",
}

# Licence -> the sentences that state it, in this order; other known sentences may stand between them.
RULES = [
    ("Apache-2.0", ["apache-compliance", "apache-copy"]),
    ("Apache-2.0", ["apache-title"]),
    ("MIT", ["mit-keep", "as-is"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("BSD-2-Clause", ["bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("GPL-2.0", ["gpl-2.0-title"]),
    ("GPL-3.0", ["gpl-3.0-title"]),
    ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("LGPL-3.0", ["lgpl-3.0-title"]),
    ("AGPL-3.0", ["agpl-3.0-title"]),
    ("MPL-2.0", ["mpl-terms", "mpl-2.0-copy"]),
    ("EPL-2.0", ["epl-terms"]),
    ("BSL-1.0", ["boost-title"]),
    ("OFL-1.1", ["ofl-terms"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Zlib", ["zlib-origin", "zlib-altered"]),
]

# The headers of the GNU licences differ in the family and the version only; some end the sentence before the version.
for _id, _family, _versions in (("GPL", "general", ["2", "3"]), ("LGPL", "lesser general", ["2.1", "3"]), ("AGPL", "affero general", ["3"])):
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_family} public license as published by the free software foundation"
    SENTENCES[_terms] = f"{_id.lower()}-terms"
    for _version in _versions:
        _later = f"either version {_version.replace('.', ' ')} of the license or at your option any later version"
        _name = f"{_id}-{_version if '.' in _version else _version + '.0'}-or-later"
        SENTENCES[_later] = f"version-{_version}-or-later"
        SENTENCES[f"{_terms} {_later}"] = f"{_name.lower()}-terms"
        RULES += [(_name, [f"{_id.lower()}-terms", f"version-{_version}-or-later"]), (_name, [f"{_name.lower()}-terms"])]

for _license, _titles in TITLES.items():
    SENTENCES |= {f"under {title}": f"{_license.lower()}-notice" for title in _titles}
    RULES.append((_license, [f"{_license.lower()}-notice"]))
for _license in [*TITLES, *IDENTIFIERS]:
    SENTENCES["spdx license identifier " + re.sub("[^a-z0-9]+", " ", _license.lower())] = f"{_license.lower()}-identifier"
    RULES.append((_license, [f"{_license.lower()}-identifier"]))

# The many ways to begin a notice, all read as "under".
NOTICE = r"(?m)^ ?(this (work|project|software|program|library|file|code|document) is )?(licensed|released|distributed|published|made available) under (the terms of )?(the |an? )?"


def telling_words(sentences: dict[str, str]) -> list[str]:
    """A few words of which every known sentence has one, so that texts without any of them need no closer look."""
    left, chosen = [set(s.split()) for s in sentences], []
    while left := [words for words in left if words.isdisjoint(chosen)]:
        # Short words stand in nearly every text.
        counts = Counter(w for words in left for w in words if len(w) > 4 or len(w) == max(map(len, words)))
        chosen.append(min(counts, key=lambda w: (-counts[w], w)))
    return chosen


def stated_licenses(chain: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Licences whose sentences stand in ``chain`` (names as ``|name|``), in order.

    Where a rule has all sentences of a shorter one and more, the sentences it used
    up are taken away before the shorter one is tried.
    """
    found = []
    for license, parts in sorted(rules, key=lambda rule: -len(rule[1])):
        names = [re.escape(f"|{part}|") for part in parts]
        between = f"((?:(?!{names[0]}).)*?)"
        pattern = between.join(names)
        found.append(F.when(chain.rlike(pattern), license))
        if any(set(other) < set(parts) for _, other in rules):
            chain = F.regexp_replace(chain, pattern, "".join(f"${i}" for i in range(1, len(parts))))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))


def normalised(text: Column) -> Column:
    """Text in lower-case words with one blank between them, one sentence a line.

    A sentence ends at a mark followed by white space, or at a line without letters
    and digits, such as an empty one or the bare ``#`` of a comment. Single line
    breaks do not end it, as notices are wrapped, nor does the colon before a
    licence identifier. All openings of a notice become "under".
    """
    ended = F.regexp_replace(F.lower(text), r"(?<!license-identifier)[.;:!?]+[\"')]*\s+|\n[^a-z0-9\n]*\n", "\u0001")
    words = F.regexp_replace(F.regexp_replace(ended, r"[^a-z0-9\u0001]+", " "), " ?\u0001 ?", "\n")
    return F.regexp_replace(words, NOTICE, "under ")


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: dict[str, str] | None = None,
    rules: list[tuple[str, list[str]]] | None = None,
) -> DataFrame:
    """The id, ``sentences`` (names of the known sentences, in order) and ``licenses`` (sorted) of every text.

    ``sentences`` and ``rules`` replace the built-in catalogue; sentences are given as
    ``normalised`` leaves them. A line of a text that is a known sentence by itself
    counts as well, whatever stands around it. Null and empty texts have neither. Each row is judged by
    itself. Other columns are not read.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    known = F.create_map(*(F.lit(x) for pair in sentences.items() for x in pair))
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A notice may stand on a line of its own between lines without an end mark.
    telling = "|".join(telling_words(sentences))
    lines = F.regexp_replace(text, f"(?im)^(.*(?:{telling}).*)$", "\n\n$1\n\n")
    hint = text.rlike(f"(?i){telling}")
    nothing = F.array().cast("array<struct<place:int,name:string>>")

    def found(reading: Column) -> Column:
        """Known sentences and how many letters and digits stand before each, which is the same in every reading."""

        def step(seen: Column, unit: Column) -> Column:
            name = F.try_element_at(known, F.trim(unit))
            hit = F.array(F.struct(seen["place"].alias("place"), name.alias("name")))
            place = seen["place"] + F.length(F.replace(unit, F.lit(" "), F.lit("")))
            return F.struct(place.alias("place"), F.when(name.isNotNull(), F.concat(seen["hits"], hit)).otherwise(seen["hits"]).alias("hits"))

        start = F.struct(F.lit(0).alias("place"), nothing.alias("hits"))
        return F.aggregate(F.split(normalised(reading), "\n"), start, step, lambda seen: seen["hits"])

    # Wrapped sentences are found in the whole text, lone lines in the cut one; what both find counts once.
    both = F.array_sort(F.array_union(found(text), found(lines)))
    names = F.when(hint, F.transform(both, lambda hit: hit["name"]))
    scanned = docs.select(F.col(id_col), F.coalesce(names, F.array().cast("array<string>")).alias("sentences"))
    chain = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    return scanned.withColumn("licenses", stated_licenses(chain, rules))
