"""Licence statements in documents.

Paragraphs are classified by a multinomial logistic regression over sparse
word n-grams.  It is trained on the notices below, whole, cut and with words
lost, against an unknown class: paragraphs of the corpus itself, sentences that use
the same words for other things, and notices of licences outside the families.  Its
probabilities are calibrated on variants it was not trained on.  A
prediction counts as confirmed when the paragraph also shares enough of its n-grams
with a notice of the predicted family, one that no other family has among them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.batches import append_columns, read_documents

# Customary wordings of licence notices, by family.
NOTICES = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.", "Published under the MIT licence.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
        "SPDX-License-Identifier: MIT"),
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "SPDX-License-Identifier: Apache-2.0"),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Distributed under the GNU GPL, version 3.", "Licensed under the GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "Distributed under the GNU LGPL, version 3.", "Licensed under the LGPL v3.",
        "SPDX-License-Identifier: LGPL-2.1-only"),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Distributed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0"),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.", "Text is available under the Creative Commons Attribution License."),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License."),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.", "Shared under CC BY-NC-SA 4.0, for non-commercial use only."),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0).",
        "This work is in the public domain."),
    "reserved": (
        "Copyright (c) 2020 The Authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "© 2019 All rights reserved. Unauthorized copying is prohibited."),
}
UNKNOWN = "unknown"
# Sentences that use the same words for other things.
NOT_LICENCES = (
    "He lost his driving license last year.", "The restaurant was refused a liquor license by the city.",
    "She asked for permission to enter the building.", "The warranty covers repairs for two years.",
    "The public was not admitted to the domain.", "The general public was told to stay at home.",
    "A license plate was found near the road.", "The software was slow and the version was old.",
    "Copyright law was the subject of the lecture.", "The conditions for redistribution of land were debated.",
    "All rights to the book were sold to another publisher.", "All seats were reserved by the authors of the work.",
    "The Apache helicopter landed near the village.", "He studied at MIT and released a record.")
# Notices of licences that belong to none of the families.
OTHER_LICENCES = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "This software is provided 'as-is', without any express or implied warranty.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "This font software is licensed under the SIL Open Font License, version 1.1.",
    "Use of this software is subject to the terms of the license agreement.")

# Words that tell nothing about licences.
FUNCTION_WORDS = frozenset(
    b"a all along an and any as at be by can could did do either express following for free from has have he hereby if "
    b"in including is it kind later more near no not of on only option or other others part person purpose she should "
    b"source terms than that the these they this to under use using was were will with within without work you your 0"
    .split())

BACKGROUND_PARAGRAPHS = 2_000  # of the corpus, for the unknown class
UNCONFIRMED_CHANCE = 0.8  # least probability of a family that no notice confirms
CONFIRM_SHARE = 0.5  # of the paragraph's or the notice's n-grams, whichever has fewer
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words_of(paragraph: bytes) -> list[bytes]:
    """Lower-case words; numbers are all alike."""
    return [b"0" if w.isdigit() else w for w in paragraph.translate(_WORD_BYTES).split()]


def ngrams(words: list[bytes], telling: frozenset[bytes]) -> set[bytes]:
    """The distinct runs of one to three words that hold a telling word."""
    near = {i for k, w in enumerate(words) if w in telling for i in range(k - 2, k + 1)}
    return {b" ".join(words[i:i + n]) for i in near for n in (1, 2, 3)
            if 0 <= i <= len(words) - n and not telling.isdisjoint(words[i:i + n])}


def paragraphs(text: bytes) -> Iterator[list[tuple[int, int]]]:
    """Each paragraph as the byte spans of its lines; a blank line ends a paragraph."""
    lines, at = [], 0
    for line in text.split(b"\n"):
        if line.strip():
            lines.append((at, at + len(line)))
        elif lines:
            yield lines
            lines = []
        at += len(line) + 1
    if lines:
        yield lines


@dataclass
class LicenceClassifier:
    families: list[str]  # the last is UNKNOWN
    telling: frozenset[bytes]  # every n-gram of the model holds one of these words
    columns: dict[bytes, int]
    weights: np.ndarray  # one row per n-gram, and a last one for the bias
    sharpness: float  # calibration of the log-odds
    notices: dict[str, list[set[bytes]]]
    marks: dict[str, set[bytes]]  # n-grams that only one family's notices have

    def probabilities(self, grams: set[bytes]) -> np.ndarray:
        rows = [self.columns[g] for g in grams if g in self.columns]
        odds = self.weights[rows].sum(axis=0) / max(1.0, len(rows)) ** 0.5 + self.weights[-1]
        odds = np.exp(self.sharpness * (odds - odds.max()))
        return odds / odds.sum()

    def confirmed(self, family: str, grams: set[bytes]) -> bool:
        """Whether the paragraph resembles a notice of the family, or holds one among other text."""
        return any(len(grams & notice) >= CONFIRM_SHARE * min(len(grams), len(notice))
                   and not self.marks[family].isdisjoint(grams & notice) for notice in self.notices.get(family, ()))

    def classify(self, paragraph: bytes) -> tuple[str, float, bool]:
        grams = ngrams(words_of(paragraph), self.telling)
        if not grams:
            return UNKNOWN, 1.0, False
        chance = self.probabilities(grams)
        best = int(chance.argmax())
        return self.families[best], float(chance[best]), self.confirmed(self.families[best], grams)

    def _statements(self, text: bytes, lines: list[tuple[int, int]]) -> Iterator[tuple[int, int, str, float, bool]]:
        """A paragraph's statements: the lines that notices confirm, with what continues them, or else all of it."""
        judged = [self.classify(text[a:b]) for a, b in lines]
        runs: list[list] = []  # first line, last line, family
        for i, (family, _, sure) in enumerate(judged):
            if sure and runs and runs[-1][2] == family and runs[-1][1] == i - 1:
                runs[-1][1] = i
            elif sure:
                runs.append([i, i, family])
        for k, (first, last, family) in enumerate(runs):
            # Lines of a wrapped notice may be too short to be confirmed alone.
            floor = runs[k - 1][1] + 1 if k else 0
            ceiling = runs[k + 1][0] if k + 1 < len(runs) else len(lines)
            while first > floor and self._continues(family, text[lines[first - 1][0]:lines[first - 1][1]]):
                first -= 1
            while last + 1 < ceiling and self._continues(family, text[lines[last + 1][0]:lines[last + 1][1]]):
                last += 1
            runs[k] = [first, last, family]
            yield lines[first][0], lines[last][1], family, *self.classify_as(family, text[lines[first][0]:lines[last][1]])
        if not runs:
            begin, end = lines[0][0], lines[-1][1]
            family, chance, sure = self.classify(text[begin:end])
            if family != UNKNOWN and (sure or chance >= UNCONFIRMED_CHANCE):
                yield begin, end, family, chance, sure

    def _continues(self, family: str, line: bytes) -> bool:
        """Whether all that a line says about licences is in one of the family's notices."""
        grams = ngrams(words_of(line), self.telling)
        return bool(grams) and any(grams <= notice for notice in self.notices[family])

    def classify_as(self, family: str, paragraph: bytes) -> tuple[float, bool]:
        """The family's probability, and whether a notice confirms it."""
        grams = ngrams(words_of(paragraph), self.telling)
        return float(self.probabilities(grams)[self.families.index(family)]), self.confirmed(family, grams)

    def find(self, text: bytes) -> list[tuple[int, int, str, float, bool]]:
        """Licence statements: byte span, family, probability, confirmed by a notice.

        A paragraph without a telling word shares no n-gram with the model and is unknown.
        """
        if self.telling.isdisjoint(text.translate(_WORD_BYTES).split()):
            return []
        return [found for lines in paragraphs(text)
                if not self.telling.isdisjoint(text[lines[0][0]:lines[-1][1]].translate(_WORD_BYTES).split())
                for found in self._statements(text, lines)]


def _variants(notice: str, rng: np.random.Generator, n: int) -> list[bytes]:
    """A notice as it may be found: cut at either end, with words lost."""
    words = notice.split()
    out = [notice.encode()]
    for _ in range(n):
        begin = int(rng.integers(0, max(1, len(words) // 4)))
        end = len(words) - int(rng.integers(0, max(1, len(words) // 4)))
        kept = [w for w in words[begin:end] if rng.random() > 0.08]
        out.append(" ".join(kept).encode())
    return out


def _words_that_tell() -> frozenset[bytes]:
    return frozenset(w for notices in NOTICES.values() for n in notices for w in words_of(n.encode())) - FUNCTION_WORDS


def train_classifier(background: Sequence[set[bytes]] = (), variants: int = 12, seed: int = 7) -> LicenceClassifier:
    """Fit the classifier; ``background`` holds the n-grams of paragraphs without licences."""
    rng = np.random.default_rng(seed)
    families, telling = [*NOTICES, UNKNOWN], _words_that_tell()

    def grams_of(text: bytes) -> set[bytes]:
        return ngrams(words_of(text), telling)

    notices = {f: [grams_of(n.encode()) for n in NOTICES[f]] for f in NOTICES}
    others = [(grams_of(v), len(NOTICES)) for s in NOT_LICENCES + OTHER_LICENCES for v in _variants(s, rng, variants)]
    data = [(grams_of(v), k) for k, f in enumerate(NOTICES) for n in NOTICES[f] for v in _variants(n, rng, variants)]
    data += others + [(s, len(NOTICES)) for s in background]
    grams = [s for s, _ in data]
    columns = {g: i for i, g in enumerate(sorted(set().union(*grams)))}
    marks = {f: set().union(*notices[f]).difference(*[s for s, _ in others], *[s for o in notices if o != f for s in notices[o]])
             for f in notices}
    x = np.zeros((len(data), len(columns) + 1), "f4")
    for i, s in enumerate(grams):
        rows = [columns[g] for g in s]
        x[i, rows] = 1 / max(1.0, len(rows)) ** 0.5
    x[:, -1] = 1
    y = np.eye(len(families), dtype="f4")[[k for _, k in data]]
    share = y.sum(axis=0)
    held = np.arange(len(data)) % 5 == 0
    importance = (y @ (len(data) / (len(families) * share)))[:, None].astype("f4") * ~held[:, None]
    weights = np.zeros((x.shape[1], len(families)), "f4")
    speed = np.zeros_like(weights)
    for _ in range(300):
        odds = x @ weights
        p = np.exp(odds - odds.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - 2.0 * (x.T @ (importance * (p - y)) / len(data) + 1e-5 * weights)
        weights += speed
    odds = (x @ weights)[held]

    def loss(sharpness: float) -> float:
        z = sharpness * (odds - odds.max(axis=1, keepdims=True))
        return float((np.log(np.exp(z).sum(axis=1)) - (z * y[held]).sum(axis=1)).mean())

    sharpness = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)
    return LicenceClassifier(families, telling, columns, weights, sharpness, notices, marks)


def _background(docs: DataFrame, text_column: str, most: int) -> list[set[bytes]]:
    """Licence n-grams of corpus paragraphs that no notice confirms, from the texts with the smallest hashes.

    A text lends one paragraph, picked by its hash among those with a telling word.
    """
    start = train_classifier(variants=2)
    known = set().union(*[s for notices in start.notices.values() for s in notices])

    def pick(text: bytes) -> tuple[int | None, list[bytes]]:
        if start.telling.isdisjoint(text.translate(_WORD_BYTES).split()):
            return None, []
        place = zlib.crc32(text)
        found = [s for lines in paragraphs(text)
                 if (s := ngrams(words_of(text[lines[0][0]:lines[-1][1]]), start.telling) & known)
                 and not any(start.confirmed(f, s) for f in NOTICES)]
        return (place, sorted(found[place % len(found)])) if found else (None, [])

    picked = append_columns(docs.select(F.col(text_column).alias("text")), "text",
                            [("place", "bigint"), ("grams", "array<binary>")],
                            lambda: lambda texts: list(zip(*map(pick, texts), strict=True)) or [[], []])
    rows = picked.where("place IS NOT NULL").select("place", "grams").orderBy("place", "grams").limit(most).collect()
    return [set(map(bytes, r.grams)) for r in rows]


def find_licences(docs: DataFrame, text_column: str = "text",
                  background_paragraphs: int = BACKGROUND_PARAGRAPHS) -> DataFrame:
    """Add the licence statements in each text.

    New columns, one element per statement: ``licence_starts`` and
    ``licence_ends`` (UTF-8 byte offsets), ``licence_families``,
    ``licence_chances`` (calibrated probability) and ``licence_confirmed`` (1 where a notice of the
    family confirms it).  A missing or empty text has empty lists.  A paragraph with notices of
    several families has a statement for each.  At most
    ``background_paragraphs`` texts lend a paragraph to train the unknown class.
    """
    background = _background(docs, text_column, background_paragraphs)
    shared = docs.sparkSession.sparkContext.broadcast(train_classifier(background))

    def prepare():
        model = shared.value

        def find(texts: list[bytes]):
            found = [model.find(t) for t in texts]
            columns = [[[s[k] for s in one] for one in found] for k in range(4)]
            return [*columns, [[int(s[4]) for s in one] for one in found]]
        return find

    return append_columns(docs, text_column, [
        ("licence_starts", "array<int>"), ("licence_ends", "array<int>"), ("licence_families", "array<string>"),
        ("licence_chances", "array<double>"), ("licence_confirmed", "array<int>")], prepare)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence statements of all documents, with the confirmed family that is likeliest."""
    found = find_licences(read_documents(spark, source_dir).select("doc_id", "text"))
    every = F.arrays_zip("licence_confirmed", "licence_chances", "licence_families")
    best = F.array_max(F.filter(every, lambda s: s["licence_confirmed"] == 1))
    return found.select("doc_id", best["licence_families"].alias("licence"), best["licence_chances"].alias("chance"),
                        "licence_families", "licence_confirmed", "licence_starts", "licence_ends")
