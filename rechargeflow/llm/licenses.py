"""Licence notices in texts, recognised by wording and conditional compression.

A text that shares its wording with a licence compresses much better when the
compressor knows the licence. The surroundings of each cue are compressed with every
template as a raw dictionary, and templates are ranked by the bytes they save. The first
whose wording is there, with few enough words changed, names the licence; what lies before
and after it is ranked anew. Licence tags name their licences exactly and are read as they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: SPDX identifiers and the notices by which texts name these licences.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
}
#: Versions of the GNU licences with the words of their names and the date in their titles.
GNU = {
    "GPL-3.0": ("General", "3", "29 June 2007"), "GPL-2.0": ("General", "2", "June 1991"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"), "LGPL-2.1": ("Lesser General", "2.1", "February 1999"), "LGPL-2.0": ("Library General", "2", "June 1991"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Short names of licences, as used in phrases such as "MIT licensed".
SHORT_NAMES = [
    ("MIT", "MIT"), ("ISC", "ISC"),
    ("Apache-2.0", "Apache 2.0"), ("Apache-2.0", "Apache-2.0"), ("Apache-2.0", "Apache License 2.0"), ("MPL-2.0", "MPL 2.0"), ("MPL-2.0", "MPL-2.0"),
    ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-2-Clause", "BSD-2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"), ("BSD-3-Clause", "BSD-3-Clause"),
    *((f"{kind}-{version}.0", form.format(kind, version)) for kind, version in [("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3)] for form in ("{}v{}", "{} v{}", "{}-{}.0")),
]
PHRASES = ["License: {}", "{} licensed", *(f"{verb} under {the}{{}}" for verb in ("licensed", "released", "distributed") for the in ("", "the "))]
#: More wordings: standard file headers, and from the licences' own texts the title or the passage that tells them apart.
WORDINGS = [
    *TEMPLATES.items(),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. This software is provided by the copyright holders and contributors \"as is\""),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    *((name, f"GNU {kind} Public License Version {version}, {date}") for name, (kind, version, date) in GNU.items()),
    *((name, f"licensed under the GNU {kind} Public License, version {version}") for name, (kind, version, _) in GNU.items()),
    *(
        (name, f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License")
        for name, (kind, version, _) in GNU.items()
    ),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code in CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International") for code, name in CREATIVE_COMMONS.items()),
    *((name, phrase.format(short)) for name, short in SHORT_NAMES for phrase in PHRASES),
]
#: Every template has one of these words.
CUES = ["license", "licence", "public domain", "copyright", "written permission", "released under", "distributed under", "creative commons"]
CUE = re.compile("|".join(CUES), re.IGNORECASE)
WORDS = re.compile(r"[\w.+-]*\w")
VERSION = re.compile(r"v?(\d+)(\.0)?")
#: A tag and its expression, such as "(MIT OR Apache-2.0)".
TAG = re.compile(r"(?i:SPDX-License-Identifier):[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.ASCII)
TAG_PART = re.compile(r"(WITH[ \t]+\(*)?([A-Za-z0-9](?:[\w.+-]*[\w+])?)", re.ASCII)
#: Letters on either side of a cue hold any template around it, with comment marks and indents: at least these, and
#: three times the longest template.
LEAST_REACH = 600


class Notice(NamedTuple):
    start: int
    end: int
    license: str
    saved: int
    changes: int
    words: int


class Template(NamedTuple):
    license: str
    words: np.ndarray
    every: set[int]
    #: Versions and dates tell licences apart, so they can't differ.
    fixed: set[int]
    most_changes: int
    primed: zstandard.ZstdCompressor


def as_word(text: str) -> str:
    """In lower case; v2.0, 2.0 and 2 are the same version."""
    version = VERSION.fullmatch(text := text.lower())
    return version[1] if version else text


def as_bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass")


def words_of(text: str) -> list[str]:
    return [as_word(w) for w in WORDS.findall(text)]


def changes_by_end(template: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each place in ``words``, the fewest words to change, drop or add so that the template ends there."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for k, word in enumerate(template, 1):
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (words != word))
        best[0] = k
        row = np.minimum.accumulate(best - steps) + steps
    return row


class Templates:
    """Finds the templates' wordings in a block of text."""

    def __init__(self, wordings: list[tuple[str, str]], most_changes: float):
        self.alone = zstandard.ZstdCompressor(level=3)
        self.ids: dict[str, int] = {}
        self.all: list[Template] = []
        for name, text in wordings:
            words = words_of(text)
            ids = np.array([self.ids.setdefault(w, len(self.ids)) for w in words])
            fixed = {self.ids[w] for w in words if w[0].isdigit()}
            self.all.append(Template(name, ids, set(ids.tolist()), fixed, int(most_changes * len(ids)), self.primed(text)))

    @staticmethod
    def primed(text: str) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def saved(self, text: str, primed: zstandard.ZstdCompressor) -> int:
        data = as_bytes(text)
        return len(self.alone.compress(data)) - len(primed.compress(data))

    def notices(self, block: str) -> Iterator[Notice]:
        """All places in the block where a template's wording stands."""
        places = list(WORDS.finditer(block))
        words = np.array([self.ids.get(as_word(m[0]), -1) for m in places], np.int64)

        def winner(low: int, high: int) -> tuple[Template, int, int, int] | None:
            """The confirmed template that saves most, its place and its changed words."""
            there = set(words[low:high].tolist())
            # Without these words the wording can't be confirmed, so there is no need to compress.
            possible = [t for t in self.all if len(t.every - there) <= t.most_changes and t.fixed <= there]
            if possible:
                data = as_bytes(block[places[low].start() : places[high - 1].end()])
                for template in sorted(possible, key=lambda t: len(t.primed.compress(data))):
                    if place := self.confirm(template, words[low:high]):
                        return template, low + place[0], low + place[1], place[2]
            return None

        parts = [(0, len(words))]
        while parts:
            low, high = parts.pop()
            if not (found := winner(low, high)):
                continue
            # Ranked again on its own, since a template also saves bytes of other notices nearby.
            template, start, end, changes = winner(found[1], found[2]) or found
            first, last = places[start].start(), places[end - 1].end()
            yield Notice(first, last, template.license, self.saved(block[first:last], template.primed), changes, len(template.words))
            parts += [(low, start), (end, high)]

    @staticmethod
    def confirm(template: Template, words: np.ndarray) -> tuple[int, int, int] | None:
        """Where the template stands with the fewest changed words, and how many, if those are few enough."""
        row = changes_by_end(template.words, words)
        end, changes = int(row.argmin()), int(row.min())
        if changes > template.most_changes:
            return None
        start = end - int(changes_by_end(template.words[::-1], words[:end][::-1]).argmin())
        return (start, end, changes) if template.fixed <= set(words[start:end].tolist()) else None

    def tags(self, text: str) -> Iterator[Notice]:
        """The licences that tags name, without "only" or "or later"."""
        for tag in TAG.finditer(text):
            for part in TAG_PART.finditer(text, tag.start(1), tag.end(1)):
                if not part[1] and part[2] not in ("AND", "OR", "NONE", "NOASSERTION"):
                    name = re.sub(r"(-only|-or-later|\+)$", "", part[2])
                    yield Notice(part.start(2), part.end(2), name, self.saved(part[2], self.primed(name)), 0, 1)


def blocks(text: str, reach: int = LEAST_REACH) -> Iterator[tuple[int, str]]:
    """Blocks with their positions. They overlap, so that each cue has its whole surroundings in one."""
    lower = text.lower()
    if not any(cue in lower for cue in CUES):
        return
    start = end = -1
    for cue in CUE.finditer(text):
        if start >= 0 and cue.end() + reach > start + 4 * reach:
            yield start, text[start:end]
            start = -1
        if start < 0:
            start = max(0, cue.start() - reach)
        end = cue.end() + reach
    if start >= 0:
        yield start, text[start:end]


def ranked(found: set[Notice]) -> list[Notice]:
    """Of notices that overlap, the one whose template saves most bytes, then the one with the fewest changed words."""
    kept: list[Notice] = []
    for n in sorted(found, key=lambda n: (-n.saved, n.changes, n)):
        at = bisect_left(kept, n)
        if (not at or kept[at - 1].end <= n.start) and (at == len(kept) or n.end <= kept[at].start):
            kept.insert(at, n)
    return kept


def find_licenses(docs: DataFrame, wordings: list[tuple[str, str]] = WORDINGS, most_changes: float = 0.15) -> DataFrame:
    """Find licence notices in the whole text of every document.

    Returns one row for each notice: doc_id, license, start (in code points), block
    (the notice as it stands), saved_bytes and changed_words. A notice is confirmed if at
    most ``most_changes`` of the template's words differ. Documents without a notice,
    and null texts, give no row.
    """
    names = ["doc_id", "license", "start", "block", "saved_bytes", "changed_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(wordings, most_changes)
        reach = max([LEAST_REACH, *(3 * len(text) for _, text in wordings)])
        for b in batches:
            found = []
            for k, value in enumerate(b.column(1)):
                text = value.as_py() or ""
                notices = set(known.tags(text))
                for start, block in blocks(text, reach):
                    notices.update(n._replace(start=start + n.start, end=start + n.end) for n in known.notices(block))
                found += [(k, n.license, n.start, text[n.start : n.end], n.saved, n.changes) for n in ranked(notices)]
            rows, *columns = zip(*found) if found else [()] * 6
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, license string, start long, block string, saved_bytes long, changed_words long")
