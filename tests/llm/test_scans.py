"""Licence and secret scans; all licence notices and credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from cohortkit.llm.license_rules import scan_licenses
from cohortkit.llm.secret_scan import labelled_samples, scan_secrets, train_ratio

ASSIGN = r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def known_spans(text):
    out = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(s, e, k) for s, _, e, k in sorted(out)]


def test_known_forms_match_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["password", "PassWd", "api_key", "APIKEY", "token", "=", ": ", '"', "'", "secret", "AKIA", "A1B2C3D4E5F6", "0a1b2c3d4e5f6789", " ", "\n", "é", "😀", "x.y"]
    texts = [None, "", "token=secret: abcdefghijk", 'api-key token="abcdefgh"'] + ["".join(rng.choices(parts, k=rng.randint(3, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    out = scan_secrets(docs, [0.0] * 69 * 69).collect()
    assert {r.doc_id: [(s.start, s.end, s.kind) for s in r.secrets] for r in out} == {i: known_spans(t or "") for i, t in enumerate(texts)}


def test_random_strings_are_told_from_identifiers(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    ratio = train_ratio(labelled_samples(docs))
    secrets = ["q7Zk2Vb9XwLr4TnY8sDf", "9xKq-2LmZ_84vTnRwQ1bYc7", "Zm9vYmFyMTIzNDU2Nzg5MGFi"]
    ordinary = ["getUserAccountSettings", "maximum_number_of_retries", "internationalisation", "DEFAULT_REQUEST_TIMEOUT", "the-other-interesting-thing"]
    rows = [(i, f"see {s} here") for i, s in enumerate(secrets + ordinary)]
    out = {r.doc_id: [(s.start, s.kind) for s in r.secrets] for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratio).collect()}
    assert out == {i: [(4, "random")] if i < len(secrets) else [] for i in range(len(rows))}
    assert scan_secrets(docs.limit(0), ratio).count() == 0


def test_identifiers_come_from_whole_texts_in_any_order(spark):
    rows = [(i, "start " + "word " * 500 + ("early" if i < 200 else "late")) for i in range(400)]
    drawn = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string")
        words = labelled_samples(docs, sample_rows=40).filter("string in ('early', 'late')").groupBy("string").count()
        drawn.append({r[0]: r[1] for r in words.collect()})
    assert drawn[0] == drawn[1] and set(drawn[0]) == {"early", "late"}


def test_licenses_need_their_sentences_in_order(spark):
    bsd = [
        "Redistributions of source code must retain the above copyright\n notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ]
    texts = {
        1: ("Some words.\nReleased under the MIT License.\nMore words", ["MIT"]),
        2: ("no mark before it\nLicensed under the Apache License, Version 2.0.\nnor after it", ["Apache-2.0"]),
        3: (" ".join(bsd), ["BSD-2-Clause"]),
        4: (" ".join(reversed(bsd)), []),
        5: ("We spoke of the MIT License. It is short.", []),
        6: ("Licensed under CC BY-NC 4.0.\n\nThis work is licensed under the GNU General Public License, version 3.", ["CC-BY-NC-4.0", "GPL-3.0"]),
        7: (None, []),
        8: ("", []),
        9: ("Licensed under the Apache License,\nVersion 2.0.\nReleased under the MIT License\nMore words", ["Apache-2.0", "MIT"]),
    }
    docs = spark.createDataFrame([(i, t, 0) for i, (t, _) in texts.items()], "doc_id long, text string, licenses int")
    assert {r.doc_id: r.licenses for r in scan_licenses(docs).collect()} == {i: x for i, (_, x) in texts.items()}
    assert scan_licenses(docs.limit(0)).count() == 0


MIT = """The MIT License (MIT)

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
GPL = """Copyright (C) 2020 A. Writer

This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
APACHE = """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""


def test_published_texts_and_headers(spark):
    texts = {
        MIT: ["MIT"],
        GPL.format(":", ",", 3): ["GPL-3.0-or-later"],
        GPL.format(";", ";", 2): ["GPL-2.0-or-later"],
        GPL.format(";", ";", 3): ["GPL-3.0-or-later"],
        APACHE: ["Apache-2.0"],
    }
    texts |= {re.sub("(?m)^", mark, text): licenses for text, licenses in texts.items() for mark in ("# ", " * ")}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
{0}. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
   This product includes software developed by A. Writer.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted{0}

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE.
"""
ISC_TERMS = ", provided that the above\ncopyright notice and this permission notice appear in all copies."
LESSER = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""
AFFERO = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
ECLIPSE = """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/
"""
ZLIB = """1. The origin of this software must not be misrepresented; you must not
   claim that you wrote the original software.
2. Altered source versions must be plainly marked as such, and must not be
   misrepresented as being the original software.
"""


def test_catalogue_of_licenses(spark):
    cases = [
        (BSD, ["BSD-2-Clause"]),
        (BSD + BSD_NAMES.format(3), ["BSD-3-Clause"]),
        (BSD + BSD_ADVERTISING + BSD_NAMES.format(4), ["BSD-4-Clause"]),
        # Two licences in one file, the shorter one first and last.
        (BSD + "\n" + BSD + BSD_NAMES.format(3), ["BSD-2-Clause", "BSD-3-Clause"]),
        (BSD + BSD_NAMES.format(3) + "\n" + BSD, ["BSD-2-Clause", "BSD-3-Clause"]),
        (ISC.format(ISC_TERMS), ["ISC"]),
        (ISC.format("."), ["0BSD"]),
        (LESSER, ["LGPL-2.1-or-later"]),
        (AFFERO, ["AGPL-3.0-or-later"]),
        (MOZILLA, ["MPL-2.0"]),
        (ECLIPSE, ["EPL-2.0"]),
        (ZLIB, ["Zlib"]),
        ("This is free and unencumbered software released into the public domain.\n", ["Unlicense"]),
        ("Distributed under the Boost Software License, Version 1.0. (See the file beside this one.)", ["BSL-1.0"]),
        ("This Font Software is licensed under the SIL Open Font License, Version 1.1.\n", ["OFL-1.1"]),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright", ["LGPL-3.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("// SPDX-License-Identifier: GPL-3.0-or-later\nint main() {", ["GPL-3.0-or-later"]),
        ("# SPDX-License-Identifier: GPL-2.0-only\n\nimport os", ["GPL-2.0-only"]),
        ("/* SPDX-License-Identifier: BSD-3-Clause */\n", ["BSD-3-Clause"]),
        ("x\n" * 200_000 + "Released under the MIT License.\n" + "y " * 200_000, ["MIT"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)] * 2, "doc_id long, text string")
    assert [(r.doc_id, r.licenses) for r in scan_licenses(docs).orderBy("doc_id").collect()] == [(i, x) for i, (_, x) in enumerate(cases) for _ in range(2)]


def test_own_catalogue_of_short_sentences(spark):
    docs = spark.createDataFrame([(1, "Go on. Free beer!\nAsk me."), (2, "free beer for all")], "doc_id long, text string")
    out = scan_licenses(docs, sentences={"free beer": "beer", "ask me": "ask"}, rules=[("Beer", ["beer", "ask"])]).orderBy("doc_id")
    assert [(r.sentences, r.licenses) for r in out.collect()] == [(["beer", "ask"], ["Beer"]), ([], [])]
