"""Licence detection with a positional index of rare licence words.

Known licence texts are indexed by word: each word has its postings
``(template, position)`` and an inverse document frequency over the templates.
A file looks up only its rarest licence words; postings that agree on the
relative position between file and template, up to a few words added or left
out, propose a licence there, which counts only if the template's mandatory key
phrases stand around that place.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from backstop.llm.staging import column, utf8

# Words: letters and digits of ASCII and every character beyond it.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that name a licence wherever they stand, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licence notices and the openings of licence texts: label, text, key phrases
# that must stand near the matched place.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so", ("permission is hereby granted free of charge",)),
    ("mit", "Released under the MIT License", ("mit license",)),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies", ("with or without fee",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
     "conditions and the following disclaimer", ("redistribution and use in source and binary forms",)),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
     ("apache license",)),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
     "version", ("gnu general public license",)),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license",)),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation", ("gnu lesser general public license",)),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/", ("mozilla public license",)),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution",)),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
     "work", ("waived all copyright",)),
    ("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software",)),
)

# Share of a template's rare words that must agree on one relative position, and
# by how many words it may shift within the text: conditions are numbered, names
# of holders are longer than the template's.
ALIGNED_SHARE = 0.6
MAX_SHIFT = 8


def words(text: bytes) -> list[bytes]:
    """The text's words with A-Z in lower case."""
    return WORD.findall(text.lower())


class LicenseIndex:
    """Positional postings of the templates' rare words, and the key phrases."""

    def __init__(self, templates=TEMPLATES, phrases=PHRASES):
        texts = [words(text.encode()) for _, text, _ in templates]
        self.labels = [label for label, _, _ in templates]
        self.lengths = [len(t) for t in texts]
        self.keys = [[words(k.encode()) for k in keys] for _, _, keys in templates]
        spread = Counter(w for t in texts for w in set(t))
        self.idf = {w: math.log((1 + len(texts)) / n) for w, n in spread.items()}
        # A template's rare words are those at or above its median rarity.
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.weight = []
        for t, text in enumerate(texts):
            floor = sorted(self.idf[w] for w in text)[len(text) // 2]
            rare = [(i, w) for i, w in enumerate(text) if self.idf[w] >= floor]
            for i, w in rare:
                self.postings[w].append((t, i))
            self.weight.append(sum(self.idf[w] for _, w in rare))
        self.phrases: dict[bytes, list[tuple[list[bytes], str]]] = defaultdict(list)
        for phrase, label in phrases.items():
            parts = words(phrase.encode())
            self.phrases[parts[0]].append((parts, label))
        self.known = frozenset(self.postings) | frozenset(self.phrases)

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str]], dict[str, float]]:
        """Number of words, places of naming phrases, and score by template label."""
        found = words(text)
        known = self.known
        votes: list[dict[int, float]] = [defaultdict(float) for _ in self.labels]
        places = []
        for i, w in [(i, w) for i, w in enumerate(found) if w in known]:
            for parts, label in self.phrases.get(w, ()):
                if found[i : i + len(parts)] == parts:
                    places.append((i, label))
            for t, at in self.postings.get(w, ()):
                votes[t][i - at] += self.idf[w]
        scores: dict[str, float] = {}
        for t, near in enumerate(votes):
            for shift in self._proposed(near, ALIGNED_SHARE * self.weight[t]):
                share = self._aligned(found, t, shift) / self.weight[t]
                if share >= ALIGNED_SHARE and share > scores.get(self.labels[t], 0) and self._has_keys(found, t, shift):
                    scores[self.labels[t]] = min(1.0, share)
        return len(found), places, scores

    @staticmethod
    def _proposed(votes: dict[int, float], needed: float) -> Iterator[int]:
        """Relative positions that may reach the needed weight with those up to ``MAX_SHIFT`` after them."""
        if sum(votes.values()) < needed - 1e-6:
            return
        shifts, total, end = sorted(votes), 0.0, 0
        for shift in shifts:
            while end < len(shifts) and shifts[end] <= shift + MAX_SHIFT:
                total += votes[shifts[end]]
                end += 1
            if total >= needed - 1e-6:
                yield shift
            total -= votes[shift]

    def _around(self, found: list[bytes], t: int, shift: int) -> tuple[int, int]:
        return max(0, shift), max(0, min(len(found), shift + MAX_SHIFT + self.lengths[t]))

    def _aligned(self, found: list[bytes], t: int, shift: int) -> float:
        """Weight of the template's rare words found there, each word of either text counted once."""
        taken, weight = set(), 0.0
        for i in range(*self._around(found, t, shift)):
            for owner, at in self.postings.get(found[i], ()):
                if owner == t and at not in taken and shift <= i - at <= shift + MAX_SHIFT:
                    taken.add(at)
                    weight += self.idf[found[i]]
                    break
        return weight

    def _has_keys(self, found: list[bytes], t: int, shift: int) -> bool:
        start, end = self._around(found, t, shift)
        around = b" ".join(found[start:end])
        return all(b" ".join(k) in around for k in self.keys[t])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, n_words, places, phrase_labels, labels, score``.

    ``places`` are the word positions (from 0) where a phrase of ``PHRASES``
    stands, ``phrase_labels`` their labels, ``labels`` those and the labels
    found through the index; both sorted and distinct.  ``score`` is the largest
    share of a template's rare words found in place, at least 0.5 where a phrase
    names a licence, else 0.  Null texts count as empty: no words, no labels,
    score 0.  Other columns are ignored.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("n_words", T.LongType()),
        T.StructField("places", T.ArrayType(T.LongType())),
        T.StructField("phrase_labels", T.ArrayType(T.StringType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("score", T.DoubleType()),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex()
        for batch in batches:
            rows = [index.scan(text) for text in utf8(batch, text_col)]
            named = [sorted({label for _, label in places}) for _, places, _ in rows]
            yield pa.RecordBatch.from_arrays([
                column(batch, id_col),
                pa.array([n for n, _, _ in rows], pa.int64()),
                pa.array([[i for i, _ in places] for _, places, _ in rows], pa.list_(pa.int64())),
                pa.array(named, pa.list_(pa.string())),
                pa.array([sorted({*own, *scores}) for own, (_, _, scores) in zip(named, rows)], pa.list_(pa.string())),
                pa.array([max([0.5 if places else 0.0, *scores.values()]) for _, places, scores in rows], pa.float64()),
            ], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
