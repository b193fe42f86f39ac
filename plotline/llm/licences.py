"""Licence notices in documents, by a classifier of paragraphs that is trained here.

Each line of a text is a paragraph. Lines up to one without words are also judged together, in
overlapping pieces, so that wrapped notices and licence texts are found. The words of a paragraph and pairs of successive words are hashed into sparse features of a logistic regression over licence families and an unknown class. The classifier learns
from the notices and passages of licence texts below, in several wordings and with noise, and from ordinary lines of the corpus
for the unknown class. Its probabilities are calibrated on rows that were held back. A prediction
only counts if enough of a notice's distinctive words are in the paragraph too.

Null and empty texts have no paragraphs and no licences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.toxicity import words_of
from plotline.llm.words import SPREAD, as_bytes, map_texts, mixed, sampled_texts, word_hashes
from plotline.session import read_table

# Usual wordings of licence notices by family.
NOTICES = {
    "Apache-2.0": ("Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"),
    "BSD": ("the BSD 3-Clause License", "a BSD-style license", "the 2-clause BSD license", "the New BSD License"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "CC-BY-3.0"),
    "CC-BY-NC": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-3.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-3.0"),
    "CC0": ("CC0 1.0", "the Creative Commons CC0 public domain dedication", "CC0-1.0 Universal"),
    "GPL": ("the GNU General Public License, version 3", "the GNU General Public License, version 2", "GPLv3", "GPL-2.0-or-later"),
    "LGPL": ("the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "MIT": ("the MIT License", "the MIT license (MIT)", "the Expat (MIT) licence"),
    "MPL": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License, version 2.0", "MPL-2.0"),
}
# Passages of licence texts and headers that tell the family without its name, of up to `PIECE_WORDS` / 2 words.
PASSAGES = {
    "Apache-2.0": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
        "reproduce, prepare Derivative Works of"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    "CC-BY": ("You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License",),
    "CC-BY-NC": ("You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International "
                 "Public License",),
    "CC-BY-SA": ("You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International "
                 "Public License",),
    "CC0": (
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright"),
    "GPL": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of "
        "the License, or (at your option) any later version",
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of "
        "the License, or (at your option) any later version",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works",
        "You may copy and distribute verbatim copies of the Program's source code as you receive it, in any medium"),
    "LGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of "
        "the License, or (at your option) any later version",
        "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of "
        "the License, or (at your option) any later version",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License",
        "You may copy and distribute verbatim copies of the Library's complete source code as you receive it, in any medium"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
        "Covered Software is provided under this License on an \"as is\" basis, without warranty of any kind, either expressed, implied, or statutory"),
}
PIECE_WORDS = 80
FRAMES = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This file is subject to the terms of {}.",
          "SPDX-License-Identifier: {}", "This program is free software, distributed under {}.", "You may use this software under {}.",
          "Published under {}. See the LICENSE file for details.", "License: {}")
FAMILIES = (*NOTICES, "unknown")
UNKNOWN = len(NOTICES)
BUCKETS = 1 << 16
# Ordinary lines of the corpus that the unknown class is learnt from, at most.
PLAIN_LINES = 1500
STEPS = 120
RATE = 0.5
LEAST_PROBABILITY = 0.5
# Share of a notice's words that its paragraph must hold.
LEAST_SHARED = 0.7
# The same for passages, which other licences word alike.
LEAST_SHARED_PASSAGE = 0.85
# By family, the distinctive words of each notice or passage and how many of them must be there.
WANTED = [[(words, share * len(words)) for share, texts in ((LEAST_SHARED, NOTICES[family]), (LEAST_SHARED_PASSAGE, PASSAGES[family]))
           for text in texts for words in [frozenset(words_of(text.encode())) - {b"the", b"a"}]] for family in NOTICES]


def features(words: list[bytes]) -> np.ndarray:
    """Buckets of the words and of pairs of successive words."""
    hashes = word_hashes(words)
    pairs = mixed(hashes[:-1] * SPREAD + hashes[1:])
    return (np.concatenate([mixed(hashes), pairs]) & np.uint64(BUCKETS - 1)).astype(np.int64)


@dataclass
class LicenceModel:
    weights: np.ndarray  # (bucket, family)
    bias: np.ndarray
    heat: float = 1.0

    def probabilities(self, rows: list[np.ndarray]) -> np.ndarray:
        """Of each family for each paragraph, given its features."""
        sizes = np.array([len(r) for r in rows])
        sums = np.zeros((len(rows), len(FAMILIES)))
        if sizes.any():
            found = np.flatnonzero(sizes)
            starts = np.append(0, np.cumsum(sizes[found])[:-1])
            sums[found] = np.add.reduceat(self.weights[np.concatenate(rows)], starts) / np.sqrt(sizes[found])[:, None]
        logit = (sums + self.bias) / self.heat
        odds = np.exp(logit - logit.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(plain: list[bytes], seed: int = 1) -> LicenceModel:
    """Train on the notices, each in all frames and beside ordinary words, and on `plain` lines."""
    rng = np.random.default_rng(seed)
    lines = [words_of(line) for line in plain]
    some = lambda: (x := lines[int(rng.integers(len(lines)))])[:int(rng.integers(0, 12))] if lines and rng.random() < 0.5 else []
    plain_words = [word for line in lines for word in line]
    rows, marks = [], []
    for number, family in enumerate(NOTICES):
        rows += [[*some(), *words_of(frame.format(notice).encode()), *some()] for notice in NOTICES[family] for frame in FRAMES]
        for passage in map(words_of, map(str.encode, PASSAGES[family])):
            for _ in range(2 * len(FRAMES)):
                # a piece can hold up to as many other words as fit into it
                at, n = int(rng.integers(len(plain_words) + 1)), int(rng.integers(PIECE_WORDS - len(passage) + 1))
                before = int(rng.integers(n + 1))
                rows.append([*plain_words[at:at + before], *passage, *plain_words[at + before:at + n]])
        marks += [number] * (len(rows) - len(marks))
    # frames without a notice, and words like license in ordinary lines, belong to no family
    rows += lines + [[*some(), *words_of(frame.format(word).encode()), *some()] for frame in FRAMES for word in ("", "our terms", "pressure", "contract")]
    marks += [UNKNOWN] * (len(rows) - len(marks))
    rows, marks = [features(r) for r in rows], np.array(marks)
    back = rng.random(len(rows)) < 0.2
    model = LicenceModel(np.zeros((BUCKETS, len(FAMILIES))), np.zeros(len(FAMILIES)))
    learn = [r for r, x in zip(rows, back) if not x]
    used, place = np.unique(np.concatenate([*learn, np.zeros(1, np.int64)]), return_inverse=True)
    owner = np.repeat(np.arange(len(learn)), [len(r) for r in learn])
    place, share = place[:-1], 1 / np.sqrt(np.array([max(len(r), 1) for r in learn]))
    hot = np.eye(len(FAMILIES))[marks[~back]]
    squares = np.full((len(used), len(FAMILIES)), 1e-6)
    for _ in range(STEPS):
        error = (model.probabilities(learn) - hot) / len(learn)
        pull = error * share[:, None]
        grad = np.stack([np.bincount(place, pull[owner, k], len(used)) for k in range(len(FAMILIES))], axis=1) + 1e-6 * model.weights[used]
        squares += grad ** 2
        model.weights[used] -= RATE * grad / np.sqrt(squares)
        model.bias -= RATE * error.sum(axis=0)
    # one temperature for all families makes the probabilities fit the held-back rows
    held, wanted = [r for r, x in zip(rows, back) if x], marks[back]

    def loss(heat: float) -> float:
        model.heat = heat
        return -float(np.log(model.probabilities(held)[np.arange(len(held)), wanted] + 1e-12).mean()) if held else 0.0
    model.heat = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
    return model


def _confirmed(family: int, there: set[bytes]) -> bool:
    """Whether a paragraph of these words holds most of the words of one of a family's notices or passages."""
    return any(len(words & there) >= least for words, least in WANTED[family])


def _pieces(lines: list[tuple[int, list[bytes]]]) -> list[tuple[int, int, list[bytes]]]:
    """First line, last line and words of overlapping pieces of successive lines, where they may hold a notice."""
    pieces, start = [], 0
    for end in range(1, len(lines) + 1):
        if end < len(lines) and lines[end][0] == lines[end - 1][0] + 1:
            continue
        words = [word for _, line in lines[start:end] for word in line]
        there = set(words)
        if (end - start > 1 or len(words) > PIECE_WORDS) and any(_confirmed(k, there) for k in range(UNKNOWN)):
            owner = [i for i, line in lines[start:end] for _ in line]
            for at in range(0, max(len(words) - PIECE_WORDS // 2, 1), PIECE_WORDS // 2):
                piece = words[at:at + PIECE_WORDS]
                pieces.append((owner[at], owner[at + len(piece) - 1], piece))
        start = end
    return pieces


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """doc_id, n_paragraphs and notices (paragraph number, family, probability) of every row of `docs`."""
    def make(batch: pa.RecordBatch) -> dict:
        notices, sizes = [], []
        for text in as_bytes(batch["text"]):
            lines = [(i, words) for i, line in enumerate(text.split(b"\n")) if (words := words_of(line))]
            judged = [(i, i, words) for i, words in lines] + _pieces(lines)
            likely = model.probabilities([features(words) for *_, words in judged])
            best = likely.argmax(axis=1) if lines else []
            found = []
            for place, ((first, last, words), k, p) in enumerate(zip(judged, best, likely)):
                if k != UNKNOWN and p[k] >= LEAST_PROBABILITY and _confirmed(k, set(words)):
                    # a piece adds nothing where a line or the piece before it names the family
                    if place < len(lines) or not any(x == k and a <= last and first <= b for a, b, x, _ in found):
                        found.append((first, last, k, float(p[k])))
            notices.append([{"paragraph": i, "family": FAMILIES[k], "probability": p} for i, _, k, p in sorted(found)])
            sizes.append(len(lines))
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64())]))
        return {"doc_id": batch["doc_id"], "n_paragraphs": pa.array(sizes, pa.int64()), "notices": pa.array(notices, kind)}
    schema = "doc_id long, n_paragraphs long, notices array<struct<paragraph:int,family:string,probability:double>>"
    return map_texts(docs.select("doc_id", "text"), make, schema)


def train_licence_model(docs: DataFrame, most: int = PLAIN_LINES) -> LicenceModel:
    """Train with one ordinary line from each of up to `most` documents, chosen by a hash of the text."""
    lines = F.split("text", "\n")
    line = F.left(F.get(lines, F.pmod(F.xxhash64("text", F.lit(2)), F.size(lines)).cast("int")), F.lit(600))
    plain = F.when(~F.lower(line).rlike("licen[cs]e|copyright|spdx"), line)
    return fit([line.encode() for line in sampled_texts(docs, plain, most)])


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that every document names, with the paragraphs that name them."""
    docs = read_table(spark, folder, "documents")
    found = licence_notices(docs, train_licence_model(docs))
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda x: x.family)))
    return found.select("doc_id", "n_paragraphs", F.array_join(families, ",").alias("families"), "notices")
