"""Licence passages in small made-up texts, against a search of every passage by plain counting."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ordkit.llm.licence_texts import TEMPLATES
from ordkit.llm.licences import compile_templates, find_licences, scan_licences


def plain(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_score(text, template):
    """The highest Dice coefficient of any passage of the text."""
    own, wanted = plain(text), Counter(zip(plain(template), plain(template)[1:]))
    best = 0.0
    for i in range(len(own) - 1):
        for j in range(i + 2, len(own) + 1):
            passage = Counter(zip(own[i:j], own[i + 1 : j]))
            best = max(best, 2 * (passage & wanted).total() / (passage.total() + wanted.total()))
    return best


@pytest.mark.parametrize("least", [0.5, 0.8, 0.9, 1.0])
def test_scores_equal_brute_force(least):
    rng = random.Random(int(least * 10))
    words = ["of", "the", "licence", "work", "free", "use"]
    template = " ".join(rng.choice(words) for _ in range(9))
    texts = []
    for _ in range(150):
        noisy = [w if rng.random() > 0.15 else rng.choice(words) for w in template.split()] * rng.choice([0, 1, 1, 2])
        texts.append(rng.choice([" ", ", ", "\n# "]).join([*rng.choices(words, k=rng.randint(0, 12)), *noisy, *rng.choices(words, k=rng.randint(0, 12))]))
    compiled = compile_templates([("x", template)])
    for text, found in zip(texts, find_licences(pa.array(texts), compiled, least)):
        best = best_score(text, template)
        assert bool(found) == (best >= least)
        if found:
            assert max(f["score"] for f in found) == pytest.approx(best)
            assert all(a["first_word"] + a["n_words"] <= b["first_word"] for a, b in zip(found, found[1:]))


def test_every_template_is_found_in_its_place():
    before = "Copyright (c) 2020 Somebody\n\n"
    texts = [before + "/* " + text.replace("\n", "\n * ") + " */ end" for _, text in TEMPLATES]
    for (licence, text), found in zip(TEMPLATES, find_licences(pa.array(texts), compile_templates(TEMPLATES), 0.9)):
        assert [(f["licence"], f["score"], f["first_word"], f["n_words"]) for f in found] == [(licence, 1.0, 4, len(plain(text)))]


def test_odd_rows_and_similar_notices(spark):
    rows = [(1, None), (2, ""), (3, "MIT"), (4, "Released under the MIT License.\n" * 3), (4, "Released under the MIT License.\n" * 3),
            (5, "Licensed under the Apache License, Version 1.1."), (6, "Licensed under CC BY-NC 4.0.\nAll rights reserved."),
            (None, "word " * 200_000 + "all RIGHTS reserved"), (7, "all rights"), (8, "reserved")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, licences string").coalesce(1)
    got = scan_licences(docs).collect()
    names = [(r["doc_id"], [f["licence"] for f in r["licences"]]) for r in got]
    assert names == [(1, []), (2, []), (3, []), (4, ["MIT"] * 3), (4, ["MIT"] * 3), (5, []), (6, ["CC-BY-NC-4.0", "all-rights-reserved"]),
                     (None, ["all-rights-reserved"]), (7, []), (8, [])]
    assert scan_licences(docs.limit(0)).count() == 0
    assert scan_licences(docs, []).where("size(licences) > 0").count() == 0


@pytest.mark.parametrize("licence, name, version, work", [
    ("GPL-2.0", "General", "2", "program"), ("GPL-3.0", "General", "3", "program"), ("AGPL-3.0", "Affero General", "3", "program"),
    ("LGPL-2.0", "Library General", "2", "library"), ("LGPL-2.1", "Lesser General", "2.1", "library"), ("LGPL-3.0", "Lesser General", "3", "program")])
def test_gnu_notices_are_told_apart(licence, name, version, work):
    rest = f"""This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details."""
    start = f"Foo, a tool.\nThis {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
    publisher = "as published by the Free Software Foundation"
    texts = [f"{start} {publisher}; either version {version} of the License, or (at your option) any later version.\n{rest}",
             f"{start} {publisher}; either version {version}, or (at your option) any later version.\n{rest}",
             f"{start} {publisher}; version {version} of the License.\n{rest}", f"{start} {publisher}; version {version}.\n{rest}",
             f"{start} version {version} {publisher}.\n{rest}"]
    found = find_licences(pa.array(texts), compile_templates(TEMPLATES), 0.9)
    assert [[f["licence"] for f in own] for own in found] == [[f"{licence}-or-later"]] * 2 + [[f"{licence}-only"]] * 3


@pytest.mark.parametrize("licence, notice", [
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""),
    ("EPL-2.0", """ * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License 2.0
 * which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("GPL-2.0-only", "// SPDX-License-Identifier: GPL-2.0-only"), ("LGPL-2.1-or-later", "# SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("MIT", "/* SPDX-License-Identifier: MIT */"), ("Apache-2.0", "   Apache License\n   Version 2.0, January 2004"),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-NC-ND-4.0", "licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("CC-BY-3.0", "Text under CC BY 3.0."),
])
def test_usual_notices_name_their_licence(licence, notice):
    found = find_licences(pa.array(["#!/bin/sh\n" + notice + "\nimport os"]), compile_templates(TEMPLATES), 0.9)
    assert [f["licence"] for f in found[0]] == [licence]
