"""Licence notices and licence texts inside documents, by Dice similarity of word bigrams.

A template of ``n`` bigrams is compared with passages of ``n`` bigrams.  Size bounds prune
first: two texts of ``a`` and ``b`` bigrams reach at most ``2 * min(a, b) / (a + b)``, so a
document with too few bigrams, or with too few that the template knows, is never compared.

Licences of one family have notices that differ in a word or two.  A passage with a pair of words
that marks another member of the family, such as "version 1", is no match for this one.

The full texts of the longer licences lie in ``licence_texts``, one file each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .words import batches, shingles, split_words

DICE = 0.8

_GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU "
        "{2}General Public License as published by the Free Software Foundation, either version {3} of the "
        "License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: 1. Redistributions of source code must retain the "
        "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
        "binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
              "endorse or promote products derived from this software without specific prior written permission.")
_BSD_END = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
_CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."

# Notices as projects commonly word them, and the permission texts of short licences.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD + _BSD_END],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", _BSD + _BSD_NAMES + _BSD_END],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the "
        "authors be held liable for any damages arising from the use of this software. Permission is granted "
        "to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions:"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0"],
    "GPL-1.0": ["This work is licensed under the GNU General Public License, version 1.",
                _GNU.format("program", ";", "", "1")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                _GNU.format("program", ":", "", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                _GNU.format("program", ":", "", "3")],
    "LGPL-2.0": ["This work is licensed under the GNU Library General Public License, version 2.",
                 _GNU.format("library", ";", "Library ", "2")],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 _GNU.format("library", ";", "Lesser ", "2.1")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 _GNU.format("library", ":", "Lesser ", "3")],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 _GNU.format("program", ":", "Affero ", "3")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  _CC.format("")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", _CC.format("-ShareAlike")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", _CC.format("-NonCommercial")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", _CC.format("-NoDerivatives")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", _CC.format("-NonCommercial-ShareAlike")],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", _CC.format("-NonCommercial-NoDerivatives")],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this work.", "Released under CC0 1.0 Universal."],
}
# Pairs of words that tell the members of a family of licences apart.
MARKS = ("gnu general", "library general", "lesser general", "affero general", "version 1", "version 2", "version 3",
         "attribution 4", "attribution noncommercial", "attribution sharealike", "attribution noderivatives",
         "noncommercial 4", "noncommercial sharealike", "noncommercial noderivatives", "by 4", "by nc", "by sa",
         "by nd", "nc 4", "nc sa", "nc nd", "2 clause", "3 clause",
         *[f"{part} {version}" for part in ("attribution", "noncommercial", "sharealike", "noderivatives", "by", "nc",
                                            "sa", "nd") for version in (1, 2, 3)])
# Longer templates quote other licences, and have enough words of their own.
NOTICE_BIGRAMS = 80
_TERMS = "TERMS AND CONDITIONS"
_FOUND = "array<struct<licence:string,dice:double,start:int,end:int>>"


@cache
def all_templates() -> dict[str, list[str]]:
    """The notices and short texts, and the full texts of the longer licences."""
    texts = {name: list(notices) for name, notices in TEMPLATES.items()}
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        texts[path.stem].append(path.read_text(encoding="utf-8"))
    # The AGPL's terms are those of the GPL under another name, but for one section.
    terms = texts["GPL-3.0"][-1].partition(_TERMS)[2]
    texts["GPL-3.0"].append(terms)
    texts["AGPL-3.0"].append(terms.replace("GNU General", "GNU Affero General"))
    return texts


class Templates:
    """Bigram counts of licence templates, ready to scan texts."""

    def __init__(self, templates: Mapping[str, Sequence[str]], dice: float = DICE):
        self.dice, self.items = dice, []
        for name, texts in templates.items():
            for text in texts:
                hashes = split_words([text.encode()]).hashes
                if len(hashes) > 1:
                    self.items.append((name, Counter(shingles(hashes, 2).tolist())))
        marks = np.concatenate([shingles(split_words([mark.encode()]).hashes, 2) for mark in MARKS])
        self.others = [marks[[m not in bigrams for m in marks.tolist()]] if sum(bigrams.values()) <= NOTICE_BIGRAMS
                       else marks[:0] for _, bigrams in self.items]
        self.known = np.unique(np.array([b for _, c in self.items for b in c], np.uint64))
        self.members = np.array([np.isin(self.known, np.array(list(c), np.uint64)) for _, c in self.items])

    def scan(self, hashes: np.ndarray) -> list[tuple[str, float, int, int]]:
        """Licence, Dice similarity, and first and past-last word of each passage found.

        Passages of one licence don't overlap; of overlapping passages of several licences
        the most similar stays.
        """
        if len(hashes) < 2:
            return []
        bigrams = shingles(hashes, 2)
        at = np.minimum(np.searchsorted(self.known, bigrams), len(self.known) - 1)
        marks = np.flatnonzero(self.known[at] == bigrams)
        found = []
        for (name, template), members, others in zip(self.items, self.members, self.others, strict=True):
            size = sum(template.values())
            least = self.dice * size / (2 - self.dice)
            if min(len(bigrams), len(marks)) < least:
                continue
            places = marks[members[at[marks]]]
            if len(places) < least:
                continue
            places, own = places.tolist(), bigrams[places].tolist()
            held, common, end, done = Counter(), 0, 0, -1
            for order, first in enumerate(places):
                while end < len(places) and places[end] < first + size:
                    held[own[end]] += 1
                    common += held[own[end]] <= template[own[end]]
                    end += 1
                length = min(size, len(bigrams) - first)
                score = 2 * common / (length + size)
                if first > done and score >= self.dice and not np.isin(
                        bigrams[first:first + size], others).any():
                    found.append((name, score, first, first + length + 1))
                    done = first + length - 1
                common -= held[own[order]] <= template[own[order]]
                held[own[order]] -= 1
        kept = []
        for one in sorted(found, key=lambda f: (-f[1], f[2], f[0])):
            if all(one[3] <= k[2] or k[3] <= one[2] for k in kept):
                kept.append(one)
        return sorted(kept, key=lambda f: f[2])


def with_licences(docs: DataFrame, templates: Mapping[str, Sequence[str]] | None = None,
                  dice: float = DICE, text_column: str = "text",
                  found_column: str = "licences") -> DataFrame:
    """Add the licence passages of every whole text, by place; NULL texts have none."""
    ship_package(docs.sparkSession)
    templates = templates or all_templates()

    @F.pandas_udf(_FOUND)
    def scan(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ready = Templates(templates, dice)
        for column in columns:
            texts, out = column.tolist(), []
            for part in batches(texts):
                words = split_words(texts[part])
                out += [[dict(zip(("licence", "dice", "start", "end"), found, strict=True))
                         for found in ready.scan(words.hashes[low:high])]
                        for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            yield pd.Series(out, dtype=object)

    return docs.withColumn(found_column, scan(F.col(text_column).cast("binary")))
