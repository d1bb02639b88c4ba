import random

import numpy as np
import pytest

from rechargeflow.llm.licenses import TEMPLATES, WORDINGS, find_licenses
from rechargeflow.llm.quality import grade_documents, train_quality_model


def test_grades_of_unseen_documents(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]

    def text(grade):
        found = [rng.choice(words) for _ in range(60)]
        return " ".join(found[: 60 - 4 * (3 - grade)] + ["awful"] * 2 * (grade == 1) + ["splendid"] * 2 * (grade == 3))

    truth = {k: rng.choice([1, 2, 3]) for k in range(900)}
    rows = [(k, text(g)) for k, g in truth.items()] + [(2000, None), (2001, ""), (None, text(3)), (2000, "again " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = spark.createDataFrame([(k, g) for k, g in truth.items() if k < 600] + [(5, truth[5]), (7, None), (None, 2), (9999, 1)], "doc_id long, grade int")
    model = train_quality_model(docs, ratings)
    assert list(model.grades) == [1, 2, 3] and (np.diff(model.thresholds) >= 0).all()
    got = grade_documents(docs, model, select_from=3).collect()
    assert len(got) == len(rows)
    unseen = [r for r in got if r["doc_id"] is not None and 600 <= r["doc_id"] < 900]
    assert np.mean([r["selected"] == (truth[r["doc_id"]] == 3) for r in unseen]) > 0.95
    assert np.mean([abs(r["expected_grade"] - truth[r["doc_id"]]) for r in unseen]) < 0.35
    unrated = grade_documents(docs, train_quality_model(docs, ratings.limit(0)), select_from=3).collect()
    assert {(r["expected_grade"], r["selected"]) for r in unrated} == {(None, False)}


def test_licences_by_wording(spark):
    rows = [(k, f"Some words here.\n{notice}\nMore words.") for k, notice in enumerate(TEMPLATES.values())]
    rows += [
        (100, "this work is LICENSED under the gnu general public license version 3"),
        (101, "word " * 30_000 + TEMPLATES["MIT"] + " word" * 30_000),
        (102, "She has a driving license and lives in the public domain of gossip."),
        (103, None), (104, ""), (None, TEMPLATES["Apache-2.0"] + "\n" + TEMPLATES["MIT"]),
    ]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((str(r["doc_id"]), r["license"]) for r in got)
    expected = [(str(k), name) for k, name in enumerate(TEMPLATES)] + [("100", "GPL-3.0"), ("101", "MIT"), ("None", "Apache-2.0"), ("None", "MIT")]
    assert found == sorted(expected)
    texts = dict(rows)
    assert all(texts[r["doc_id"]][r["start"] :].startswith(r["block"]) for r in got)


@pytest.mark.parametrize("text", ["license " * 1000, "copyright" * 5000])
def test_cues_without_a_licence(spark, text):
    assert find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).count() == 0


def licences(spark, texts):
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[r["license"] for r in sorted(got, key=lambda r: r["start"]) if r["doc_id"] == k] for k in range(len(texts))]


def test_licence_texts_headers_and_tags(spark):
    mit = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
    third = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    gpl = """# This program is free software%s you can redistribute it and/or modify
# it under the terms of the GNU %s Public License as published by
# the Free Software Foundation, either version %s of the License, or
# (at your option) any later version."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file */"""
    texts = {
        "This project is licensed under the MIT License": ["MIT"], mit: ["MIT"],
        bsd % third: ["BSD-3-Clause"], bsd % "": ["BSD-2-Clause"], mpl: ["MPL-2.0"],
        gpl % (":", "General", "3"): ["GPL-3.0"], gpl % (";", "General", "2"): ["GPL-2.0"], gpl % (":", "Affero General", "3"): ["AGPL-3.0"], gpl % (":", "General", "1"): [],
        "// SPDX-License-Identifier: MIT": ["MIT"], "SPDX-License-Identifier: ISC and more words": ["ISC"], "SPDX-License-Identifier: +": [], "SPDX-License-Identifier: NONE": [],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR Apache-2.0) */": ["GPL-2.0", "Apache-2.0"],
    }
    assert licences(spark, texts) == list(texts.values())


def test_every_notice_of_a_long_line(spark):
    both = f"{TEMPLATES['MIT']} {TEMPLATES['Apache-2.0']}"
    texts = [both, *("word " * 500 + "copyright " + "x" * n + " " + both + " word" * 500 for n in range(150, 2500, 47)), "copyright words " * 400 + both]
    assert licences(spark, texts) == [["MIT", "Apache-2.0"]] * len(texts)


def test_long_wordings_are_found_whole(spark):
    wording = "This licence " + " ".join(f"clause{n} applies," for n in range(200)) + " and ends here."
    docs = spark.createDataFrame([(1, f"Before. {wording} After.")], "doc_id long, text string")
    found = find_licenses(docs, wordings=[("Long-1.0", wording)]).collect()
    assert [(r.license, r.changed_words) for r in found] == [("Long-1.0", 0)] and found[0].block.endswith("ends here")


def test_short_notices(spark):
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""
    texts = {
        "License: MIT": ["MIT"], "The tool is MIT licensed.": ["MIT"], "released under GPLv3": ["GPL-3.0"], "Distributed under the BSD 3-Clause License.": ["BSD-3-Clause"],
        isc: ["ISC"], "released under pressure, by licence of the mit": [],
    }
    assert licences(spark, texts) == list(texts.values())


def test_every_wording_among_others(spark):
    """Each text holds three wordings between other words; the right licences come out, in their order."""
    rng = random.Random(8)
    words = "the of and river house data model quick paper shows result under terms work this is".split()
    prose = lambda: " ".join(rng.choices(words, k=rng.randrange(20, 200)))
    planted = [[wording, *rng.choices(WORDINGS, k=2)] for wording in WORDINGS]
    texts = [prose() + ".\n" + "\n".join(f"{text}\n{prose()}." for _, text in three) for three in planted]
    assert licences(spark, texts) == [[name for name, _ in three] for three in planted]
