"""Licence notices found by a trained paragraph classifier.

A logistic regression on sparse word n-grams names the licence family of each
line, an unknown licence, or none. A line counts only if it also shares enough
n-grams with a template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.llm import texts as tx

#: Opening words of well-known licence notices, by family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution-ShareAlike License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Released under the GNU Lesser General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright 2020 by the authors. All rights reserved.",
    ],
    "unknown": [
        "Released under the {} License.",
        "Licensed under the {} License, version 2.0.",
        "Licensed under {} 1.0.",
        "This work is licensed under the {} Public License.",
        "This program and the accompanying materials are made available under the terms of the {} License.",
        "Use of this software is subject to the terms of the {} license agreement.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: {}",
    ],
}

FAMILIES = sorted(TEMPLATES)
#: Notices of licences outside the other families; ``{}`` stands for any name.
UNKNOWN = FAMILIES.index("unknown")

#: Lines of the corpus that the classifier learns as no licence, at most.
TRAINING_LINES = 2000
#: Variants of each template with words left out, and how many words.
VARIANTS = 30
DROPPED = 0.2
#: Hashed n-grams have this many bits.
BUCKET_BITS = 16
#: Share of the n-grams of a line, or of a template, that must be common to both.
MIN_SHARED = 0.5
#: So many n-grams must be common at least: two words and their pair.
LEAST_SHARED = 3

#: Punctuation separates words; letters are compared in lower case.
NORMAL = tx.ASCII_LOWER.copy()
NORMAL[[code for code in range(33, 127) if not chr(code).isalnum()]] = 0x20


@dataclass
class Grams:
    """Words and word pairs of every line, and where each line's begin."""

    hashes: np.ndarray
    bounds: np.ndarray
    lines: tx.Spans


def line_grams(part: tx.Texts) -> Grams:
    lines = tx.line_spans(part)
    words = tx.word_spans(tx.Texts(part.first, np.where(part.data == 0x0A, part.data, NORMAL[part.data]), part.bounds))
    single = tx.span_hashes(NORMAL[part.data], words.starts, words.ends)
    first = np.append(np.searchsorted(words.starts, lines.starts), len(words.starts))
    pairs, at = tx.window_hashes(single, np.diff(first), 2)
    merged = np.zeros(2 * len(single), dtype=np.uint64)
    filled = np.zeros(len(merged), dtype=bool)
    merged[::2], filled[::2] = single, True
    merged[2 * at + 1], filled[2 * at + 1] = pairs, True
    bounds = np.concatenate(([0], np.cumsum(filled)))[2 * first]
    return Grams(merged[filled], bounds, lines)


def grams_of(lines: list[str]) -> Grams:
    column = pa.array([" ".join(line.split()) for line in lines], pa.string())
    return line_grams(next(tx.slices(column, 1 << 40)))


@dataclass
class LicenceModel:
    """Weights per bucket and class (the last is no licence), a temperature that
    makes probabilities match held-out lines, and the n-grams of each template."""

    weights: np.ndarray
    temperature: float
    templates: list[list[np.ndarray]]

    def chances(self, grams: Grams) -> np.ndarray:
        sums = np.concatenate((np.zeros((1, self.weights.shape[1])), np.cumsum(self.weights[buckets(grams.hashes)], axis=0)))
        sizes = np.maximum(np.diff(grams.bounds), 1)[:, None]
        return softmax((sums[grams.bounds[1:]] - sums[grams.bounds[:-1]]) / np.sqrt(sizes) / self.temperature)

    def confirmed(self, family: int, hashes: np.ndarray) -> bool:
        """Whether the n-grams are close to a template of the family."""
        own = np.unique(hashes)
        return any(len(np.intersect1d(own, known, assume_unique=True)) >= max(LEAST_SHARED, MIN_SHARED * min(len(own), len(known)))
                   for known in self.templates[family])

    def licences(self, part: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, line number and family of every licence line.

        A line that is more likely a notice than not, but of no family that is
        likely by itself, is of an unknown licence.
        """
        grams = line_grams(part)
        chances = self.chances(grams)
        family = chances[:, :-1].argmax(axis=1)
        family[chances[:, :-1].max(axis=1) < 0.5] = UNKNOWN
        likely = np.flatnonzero((chances[:, -1] < 0.5) & (np.diff(grams.bounds) > 0))
        sure = np.array([at for at in likely.tolist()
                         if self.confirmed(int(family[at]), grams.hashes[grams.bounds[at]:grams.bounds[at + 1]])], dtype=np.int64)
        owners = grams.lines.owners[sure]
        return owners, sure - grams.lines.firsts[owners], family[sure]


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_licences(ordinary: list[str], steps: int = 80, penalty: float = 1e-4) -> LicenceModel:
    """Fit on variants of the templates and on ``ordinary`` lines.

    Ordinary lines that are close to a template are left out, as they may be
    notices. Every fifth line is held out to set the temperature.
    """
    random = np.random.default_rng(7)
    templates = []
    for family in FAMILIES:
        grams = grams_of([notice.replace("{}", "") for notice in TEMPLATES[family]])
        templates.append([np.unique(grams.hashes[a:b]) for a, b in zip(grams.bounds[:-1], grams.bounds[1:])])
    model = LicenceModel(np.zeros((1 << BUCKET_BITS, len(FAMILIES) + 1)), 1.0, templates)
    lines, labels = [], []
    for label, family in enumerate(FAMILIES):
        for words in (notice.split() for notice in TEMPLATES[family]):
            variants = [words] + [[word for word in words if random.random() > DROPPED] for _ in range(VARIANTS)]
            lines += [" ".join(variant).replace("{}", f"name{random.integers(1 << 30)}") for variant in variants]
            labels += [label] * (VARIANTS + 1)
    if ordinary:
        grams = grams_of(ordinary)
        known = np.isin(grams.hashes, np.concatenate([notice for family in templates for notice in family]))
        hits = tx.text_sums(known, grams.bounds)
        for line, a, b, hit in zip(ordinary, grams.bounds[:-1].tolist(), grams.bounds[1:].tolist(), hits.tolist()):
            if b > a and not (hit and any(model.confirmed(label, grams.hashes[a:b]) for label in range(len(FAMILIES)))):
                lines.append(line)
                labels.append(len(FAMILIES))
    grams, truth = grams_of(lines), np.eye(len(FAMILIES) + 1)[labels]
    sizes = np.diff(grams.bounds)
    owners, places = np.repeat(np.arange(len(lines)), sizes), buckets(grams.hashes)
    held = np.arange(len(lines)) % 5 == 4
    share = (1 / np.sqrt(np.maximum(sizes, 1)))[owners]
    # Every class weighs the same, however many lines it has.
    weight = np.where(held, 0, 1 / np.maximum(truth[~held].sum(axis=0), 1)[labels])
    for _ in range(steps):
        slope = ((truth - model.chances(grams)) * weight[:, None])[owners] * share[:, None]
        moved = np.column_stack([np.bincount(places, column, minlength=1 << BUCKET_BITS) for column in slope.T])
        model.weights += 2.0 * (moved - penalty * model.weights)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -float(np.log(np.maximum((model.chances(grams) * truth).sum(axis=1)[held], 1e-12)).mean())

    model.temperature = min((0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.5, 2.0), key=loss)
    return model


def train_licence_model(documents: DataFrame, text: str = "text") -> LicenceModel:
    """Fit the classifier with at most ``TRAINING_LINES`` lines of the corpus as ordinary text."""
    lines = documents.select(F.explode(F.split(F.substring(text, 1, 20_000), "\n")).alias("line")).where(F.length("line") < 2000)
    return fit_licences([row[0] for row in lines.limit(TRAINING_LINES).collect()])


def find_licences(documents: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence families and notices per text.

    ``licences`` lists the families in alphabetical order, ``notices`` the
    licence lines as ``line:family`` with lines counted from 0; both are
    comma-joined. Reserved rights and unknown licences are families too. A null or empty text has none. Repeated rows are scanned one
    by one; other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column(1)):
                families, notices = [set() for _ in range(len(part))], [[] for _ in range(len(part))]
                for owner, line, family in zip(*(column.tolist() for column in shared.value.licences(part))):
                    families[owner].add(FAMILIES[family])
                    notices[owner].append(f"{line}:{FAMILIES[family]}")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(part)), pa.array([len(found) for found in notices], pa.int64()),
                    pa.array([",".join(sorted(found)) for found in families]), pa.array([",".join(found) for found in notices]),
                ], ["key", "n_notices", "licences", "notices"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"key {kind}, n_notices bigint, licences string, notices string").withColumnRenamed("key", key)
