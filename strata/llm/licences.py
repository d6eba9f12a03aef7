"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression over hashed words and word pairs tells for each
line of text, and for each line with those that a notice wrapped there can reach, which licence family it names, if any.  It learns from
the notices below, with words left out and other text around them, and from notices of
made-up licences, against paragraphs of the corpus.  Names and paragraphs that it has not seen
calibrate how sure it is.  What it takes for a licence is then compared with the notices
of the families, likeliest first: most of a notice's words must be there, and the whole
name of the family with nothing added that makes it another licence.  If no notice
fits, the text must have the wording of some licence notice to count, as one of an
unknown licence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.labelled import rising_rates
from strata.llm.tables import read
from strata.llm.words import MARKS, hash_words, mix, slices

#: Licence families and notices that name them.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Released under the Apache License",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Licensed under the BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Licensed under the GPL",
        "GNU General Public License version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "Licensed under the LGPL",
        "GNU Lesser General Public License version 2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "MIT": [
        "Released under the MIT License",
        "MIT License",
        "Licensed under the MIT license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "Licensed under the Mozilla Public License",
        "Mozilla Public License version 2.0",
    ],
    "proprietary": [
        "All rights reserved. Unauthorized copying of this file is strictly prohibited",
        "This document is proprietary and confidential",
    ],
}
#: Names of the families.  A notice above that has one counts only where the text has one too.
NAMES = {
    "Apache": ["Apache License", "Apache 2.0", "Apache Software License"],
    "BSD": ["BSD License", "BSD style", "BSD 2 Clause", "BSD 3 Clause"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-NC": ["CC BY NC", "Creative Commons Attribution NonCommercial"],
    "CC-BY-SA": ["CC BY SA", "Creative Commons Attribution ShareAlike"],
    "GPL": ["GNU General Public License", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "LGPL"],
    "MIT": ["MIT License", "License Identifier MIT"],
    "MPL": ["Mozilla Public License", "MPL"],
}
#: Words that make a name followed by them that of another licence.
ADDED = ["NC", "ND", "SA", "NonCommercial", "NoDerivatives", "NoDerivs", "ShareAlike"]
#: Notices of licences outside these families.
OTHERS = [
    "This work is licensed under the terms of the license in the file LICENSE",
    "This program is licensed under the GNU Affero General Public License, version 3", "Licensed under CC BY-ND 4.0",
]
#: Notices that are completed with names made of words of the corpus.
UNNAMED = [
    "Licensed under the {} License", "Released under the {} License, version 1.0", "Distributed under the {} Public License",
    "SPDX-License-Identifier: {}", "under the terms of the {} License",
]
#: What a notice of an unknown licence says at least.
WORDINGS = [
    "licensed under", "released under license", "distributed under license", "under the terms of the license",
    "released under licence", "distributed under licence", "under the terms of the licence",
    "spdx license identifier", "subject to the license", "all rights reserved",
]
UNKNOWN = "unknown"
CLASSES = ["", *NOTICES, UNKNOWN]
WIDTH = 1 << 16
SAMPLE_PARAGRAPHS = 6000
COPIES, ROUNDS = 40, 60
#: Made-up licence names for each notice without one, and the share of them and of the paragraphs kept for calibration.
MADE_UP, KEPT_BACK = 80, 0.2
#: A notice is there if more than this share of its words is found in the paragraph.
SIMILAR = 0.75


def _features(hashes: np.ndarray) -> np.ndarray:
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) else hashes
    return np.concatenate([hashes, pairs]) & np.uint64(WIDTH - 1)


def _hashes(text: str) -> np.ndarray:
    return hash_words(pa.array([text]), MARKS).hashes


def _names(hashes: np.ndarray, names: list[np.ndarray], added: np.ndarray) -> bool:
    """Whether one of the names stands in a text, without an added word behind it."""
    for name in names:
        for at in np.flatnonzero(hashes == name[0]).tolist():
            end = at + len(name)
            if np.array_equal(hashes[at:end], name) and not np.isin(hashes[end : end + 1], added).any():
                return True
    return False


class Classifier:
    """Scores of all classes for the words of a paragraph."""

    def __init__(self, paragraphs: list[str]) -> None:
        draw = np.random.default_rng(11)
        templates = [_hashes(n) for notices in [*NOTICES.values(), OTHERS, UNNAMED] for n in notices]
        known = np.unique(np.concatenate(templates))
        plain = [h for h in map(_hashes, paragraphs) if len(h)]
        plain = [h for h in plain if np.isin(h, known).sum() < 3]
        rows, labels = [], []
        for label, notices in enumerate([*NOTICES.values(), OTHERS], start=1):
            for words in map(_hashes, notices):
                for copy in range(COPIES):
                    kept = words[draw.random(len(words)) > 0.1 * (copy % 3)]
                    around = plain[draw.integers(len(plain))][: draw.integers(12)] if plain and copy % 2 else kept[:0]
                    rows.append(np.concatenate([around, kept]) if copy % 4 == 1 else np.concatenate([kept, around]))
                    labels.append(label)
        for before, after in (map(_hashes, notice.split("{}")) for notice in UNNAMED if plain):
            for _ in range(MADE_UP):
                name = draw.choice(plain[draw.integers(len(plain))], draw.integers(1, 4))
                rows.append(np.concatenate([before, name, after]))
                labels.append(len(CLASSES) - 1)
        made_up = np.arange(len(rows)) >= len(rows) - MADE_UP * len(UNNAMED) * bool(plain)
        # Single words of notices occur in ordinary text as well.
        scattered = [np.concatenate([h[:20], draw.choice(known, 2)]) for h in plain[:1000]]
        rows += [*plain, *scattered, known[:0]]
        labels += [0] * (len(plain) + len(scattered) + 1)
        label = np.array(labels)
        back = np.append(made_up, np.ones(len(rows) - len(made_up), dtype=bool)) & (draw.random(len(rows)) < KEPT_BACK)
        back[-1] = False
        self._fit([_features(r) for k, r in enumerate(rows) if not back[k]], label[~back])
        self._calibrate([r for k, r in enumerate(rows) if back[k]], label[back] > 0)
        self.longest = max(map(len, templates))
        self.added = np.concatenate([_hashes(word) for word in ADDED])
        self.names = {family: [_hashes(name) for name in names] for family, names in NAMES.items()}
        self.notices = []
        for family, notices in [*NOTICES.items(), (UNKNOWN, WORDINGS)]:
            words = [_hashes(n) for n in notices]
            self.notices.append([(np.unique(w), self._named(family, w)) for w in words])

    def _named(self, family: str, hashes: np.ndarray) -> bool:
        return _names(hashes, self.names.get(family, []), self.added)

    def _calibrate(self, rows: list[np.ndarray], licence: np.ndarray) -> None:
        """Learn how often a text is a licence notice by what the model makes of it, where half of all are."""
        if not licence.any() or licence.all():
            self.ends = self.rates = np.linspace(0, 1, 101)
            return
        ends = np.cumsum([len(r) for r in rows])
        chance = 1 - self.chances(np.concatenate(rows), np.append(0, ends[:-1]), ends)[:, 0]
        often = max(1, round(float((~licence).sum() / licence.sum())))
        times = np.where(licence, often, 1)
        self.ends, self.rates = rising_rates(np.repeat(chance, times), np.repeat(licence, times).astype(int))

    def _fit(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        """Gradient steps on the classes' log-likelihood, every class with the same weight."""
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        used, at = np.unique(np.concatenate(rows), return_inverse=True)
        size = np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(rows))))
        share = (1 / np.bincount(labels, minlength=len(CLASSES)).clip(1))[labels][:, None]
        weight, bias = np.zeros((len(used), len(CLASSES))), np.zeros(len(CLASSES))
        pace = np.full((len(used), len(CLASSES)), 1e-8)
        wanted = np.eye(len(CLASSES))[labels]
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        order = np.argsort(at, kind="stable")
        firsts = np.flatnonzero(np.append(True, np.diff(at[order]) > 0))
        for _ in range(ROUNDS):
            total = np.zeros_like(wanted)
            total[owner[starts]] = np.add.reduceat(weight[at], starts, axis=0)
            total = total / size[:, None] + bias
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            slope = share * (wanted - chance / chance.sum(axis=1, keepdims=True))
            part = np.add.reduceat((slope / size[:, None])[owner][order], firsts, axis=0) - 1e-5 * weight
            pace += part**2
            weight += 0.3 * part / np.sqrt(pace)
            bias += slope.sum(axis=0)
        self.weight = np.zeros((WIDTH, len(CLASSES)), dtype=np.float32)
        self.weight[used], self.bias = weight, bias.astype(np.float32)

    def chances(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of each class for the stretches ``hashes[starts[i]:ends[i]]``; they may overlap, and none is empty."""
        double = np.zeros((len(hashes) + 1, len(CLASSES)), dtype=np.float32)
        double[: max(0, len(hashes) - 1)] = self.weight[mix(hashes[:-1] * np.uint64(3) + hashes[1:]) & np.uint64(WIDTH - 1)]
        both = double.copy()
        both[:-1] += self.weight[hashes & np.uint64(WIDTH - 1)]
        total = np.add.reduceat(both, np.column_stack([starts, ends]).ravel(), axis=0)[::2] - double[ends - 1]
        total = total / np.sqrt(2 * (ends - starts)[:, None] - 1) + self.bias
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def sure(self, chance: np.ndarray) -> np.ndarray:
        """Calibrated probability that a text states a licence."""
        return self.rates[np.maximum(np.searchsorted(self.ends, chance, side="right") - 1, 0)]

    def confirmed(self, family: int, hashes: np.ndarray) -> tuple[int, float]:
        """How many words the paragraph has of the longest notice that is there, and what share of it; zeros if none is."""
        named = self._named(CLASSES[family], hashes)
        there = [np.isin(words, hashes) for words, names in self.notices[family - 1] if named or not names]
        return max(((int(t.sum()), float(t.mean())) for t in there if t.mean() > SIMILAR), default=(0, 0.0))

    def judge(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: float) -> dict[int, tuple[int, float, float, int]]:
        """``(family, probability, similarity, words of the notice)`` by number of each stretch that states a licence."""
        found = {}
        if not len(starts):
            return found
        chances = self.chances(hashes, starts, ends)
        sure = self.sure(1 - chances[:, 0])
        unknown = len(CLASSES) - 1
        for k in np.flatnonzero(sure >= least).tolist():
            own = hashes[starts[k] : ends[k]]
            likeliest = (1 + np.argsort(-chances[k, 1:unknown], kind="stable")).tolist()
            for family in [*likeliest, unknown]:
                size, near = self.confirmed(family, own)
                if size:
                    found[k] = family, float(sure[k]), near, size
                    break
        return found

    def notices_by_line(self, hashes: np.ndarray, bounds: np.ndarray, follows: np.ndarray, least: float) -> dict[int, tuple[int, float, float, int]]:
        """What ``judge`` finds, by the line where a notice begins.  Line ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``,
        and ``follows[i]`` tells whether the next line goes on with its paragraph."""
        unknown = len(CLASSES) - 1
        found = self.judge(hashes, bounds[:-1], bounds[1:], least)
        # A line that names a family by itself is no part of a wrapped notice.
        follows = follows.copy()
        for k in (k for k, notice in found.items() if notice[0] != unknown):
            follows[max(0, k - 1) : k + 1] = False
        lines = np.arange(len(follows))
        last = np.flatnonzero(~follows)
        stop = np.minimum(last[np.searchsorted(last, lines)] + 1, np.searchsorted(bounds, bounds[1:] + self.longest - 1))
        begin = np.flatnonzero(stop > lines + 1)
        wrapped: dict[int, tuple[int, int, tuple[int, float, float, int]]] = {}
        kept = []
        for k, notice in self.judge(hashes, bounds[begin], bounds[stop[begin]], least).items():
            line, before = int(begin[k]), wrapped.get(notice[0])
            if before and line < before[1]:
                # Stretches that overlap hold the same notice: it begins in the last one that has all of it.
                if notice[3] < before[2][3]:
                    continue
            elif before:
                kept.append(before)
            wrapped[notice[0]] = line, int(stop[line]), notice
        kept += wrapped.values()
        for line, end, _ in (x for x in kept if x[2][0] != unknown):
            for k in range(line, end):
                found.pop(k, None)
        named = [(line, end) for line, end, notice in kept if notice[0] != unknown]
        for line, end, notice in kept:
            if notice[0] != unknown:
                found[line] = notice
            elif not any(k in found for k in range(line, end)) and not any(a < end and line < b for a, b in named):
                found[line] = notice
        return found


def licence_notices(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Notices that state a licence, on one line or wrapped over several without a blank one.

    Returns ``doc_id``, ``paragraph`` (number of the notice's first line in the text, from 0),
    ``family`` (``unknown`` for licences of no known family), ``probability`` (that
    the paragraph states any licence) and ``similarity`` to the closest notice of the
    family.  NULL and empty texts have none; repeated rows are searched each.
    Negative examples come from about ``SAMPLE_PARAGRAPHS`` documents at most."""
    documents = documents.select("doc_id", "text")
    share = min(1.0, SAMPLE_PARAGRAPHS / max(1, documents.count()))
    drawn = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    lines = F.slice(F.shuffle(F.split("text", "\n"), 3), 1, 4)
    model = Classifier([r[0] for r in drawn.select(F.explode(lines)).collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch["text"], MARKS)
            rows = []
            if len(words.hashes):
                breaks = np.flatnonzero(words.data == 10)
                lines = np.searchsorted(breaks, words.starts)
                owner = np.searchsorted(words.offsets, words.starts, side="right") - 1
                new = np.append(True, (np.diff(lines) > 0) | (np.diff(owner) > 0))
                bounds = np.append(np.flatnonzero(new), len(words.hashes))
                at = bounds[:-1]
                follows = np.append((np.diff(lines[at]) == 1) & (np.diff(owner[at]) == 0), False)
                for k, (family, chance, near, _) in sorted(model.notices_by_line(words.hashes, bounds, follows, least).items()):
                    first = bounds[k]
                    row = int(owner[first])
                    number = int(lines[first] - np.searchsorted(breaks, words.offsets[row]))
                    rows.append((batch["doc_id"][row].as_py(), number, CLASSES[family], chance, near))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "paragraph", "family", "probability", "similarity"])

    return documents.mapInArrow(run, "doc_id long, paragraph long, family string, probability double, similarity double")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_notices(read(spark, folder, "documents"))
