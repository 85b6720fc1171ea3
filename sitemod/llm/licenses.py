"""License scans: find notices of known licenses inside documents, also when slightly changed.

A notice may stand anywhere in a long text, so texts are read in overlapping windows about
twice as long as the notices sought. The minima of hash functions over a window's shingles
retrieve notices; those that share one are confirmed by counting the shingles they share.

Notices of two versions of a license may differ in a number only, so both are found at one
place. The better match wins there.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sitemod.llm.ragged import Texts, annotate, over_slices, slices, windows
from sitemod.llm.toxicity import LETTERS

SHINGLE_WORDS = 5
#: A notice is found if at least this share of its shingles lies within one window.
MIN_CONTAINMENT = 0.8
#: Greatest probability that all minima miss a notice at that share.
MAX_MISS = 1e-6
#: Notices up to so many times as long as the shortest one are sought with the same windows.
LENGTH_RATIO = 1.5

#: Notices as projects put them into files and pages.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation"
    ),
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation"
    ),
    "AGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Unlicense text": "This is free and unencumbered software released into the public domain.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "This work is marked with CC0 1.0 Universal.",
}


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words; first word, row and hash of every shingle."""
    starts, ends, rows = texts.words(LETTERS)
    return starts, ends, *windows(texts.hashes(starts, ends), rows, SHINGLE_WORDS)


def _drawn(n: int) -> np.ndarray:
    return np.random.default_rng(9).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class LengthClass:
    """Notices of similar length, with the windows and hash functions that find them."""

    step: int  # windows begin at every so many shingles
    span: int  # and hold so many: any run of ``step`` shingles lies whole in one of them
    factors: np.ndarray
    names: list[str]
    shingles: list[np.ndarray]
    minima: np.ndarray  # notices x hash functions


def length_classes(notices: dict[str, str]) -> list[LengthClass]:
    """Notices by length, with as many hash functions as ``MAX_MISS`` asks for."""
    names = list(notices)
    sets = {}
    for start, _, texts in slices(pa.array([notices[name] for name in names]), lower=True):
        _, _, _, row, grams = _shingles(texts)
        sets |= {names[start + i]: np.unique(grams[row == i]) for i in range(len(texts))}
    if short := [name for name in names if not len(sets[name])]:
        raise ValueError(f"notices of fewer than {SHINGLE_WORDS} words can't be sought: {short}")
    groups: dict[int, list[str]] = defaultdict(list)
    least = 0
    for name in sorted(names, key=lambda name: len(sets[name])):
        if not least or len(sets[name]) > LENGTH_RATIO * least:
            least = len(sets[name])
        groups[least].append(name)
    found = []
    for least, group in groups.items():
        step = max(len(sets[name]) for name in group)
        span, shared = 2 * step - 1, math.ceil(MIN_CONTAINMENT * least)
        similarity = shared / (span + least - shared)
        n = 1 if similarity == 1 else math.ceil(math.log(MAX_MISS) / math.log(1 - similarity))
        factors = _drawn(n)
        minima = np.array([[(sets[name] * a).min() for a in factors] for name in group])
        found.append(LengthClass(step, span, factors, group, [sets[name] for name in group], minima))
    return found


def similar_notices(classes: list[LengthClass]) -> dict[str, set[str]]:
    """For each notice those that would be found where it stands, or it where they stand, though both differ."""
    sets = {name: shingles for sought in classes for name, shingles in zip(sought.names, sought.shingles)}

    def alike(a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b))
        # A notice that stands whole inside another one is no version of it.
        return MIN_CONTAINMENT * min(len(a), len(b)) <= shared < min(len(a), len(b))

    return {name: {other for other in sets if other != name and alike(own, sets[other])} for name, own in sets.items()}


def best_matches(found: list[tuple[float, int, int, str]], similar: dict[str, set[str]]) -> dict[str, tuple[float, int, int]]:
    """The best place of each notice, among those (share, start, end, notice) where no similar notice matches better."""
    taken: list[tuple[float, int, int, str]] = []
    best: dict[str, tuple[float, int, int]] = {}
    for share, start, end, name in sorted(set(found), key=lambda m: (-m[0], *m[1:])):
        if any(other in similar[name] and better > share and start < b and a < end for better, a, b, other in taken):
            continue
        if similar[name]:
            taken.append((share, start, end, name))
        best.setdefault(name, (share, start, end))
    return best


class LicenseScanner:
    """Finds the broadcast notices in a string column."""

    def __init__(self, classes: Broadcast):
        self.classes = classes

    def _scan(self, texts: Texts) -> tuple[pa.Array]:
        starts, ends, places, row, grams = _shingles(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        bounds = np.searchsorted(row, np.arange(len(texts) + 1))
        for sought in self.classes.value:
            # Windows begin at multiples of the step from the start of their text.
            begins = np.flatnonzero((np.arange(len(row)) - bounds[row]) % sought.step == 0)
            if not len(begins):
                continue
            stops = np.minimum(begins + sought.span, bounds[row[begins] + 1])
            cuts = np.column_stack([begins, stops]).ravel()
            near = np.zeros((len(sought.names), len(begins)), dtype=bool)
            work = np.zeros(len(grams) + 1, dtype=np.uint64)
            for i, a in enumerate(sought.factors):
                np.multiply(grams, a, out=work[:-1])
                near |= np.minimum.reduceat(work, cuts)[::2] == sought.minima[:, i, None]
            for notice, window in np.argwhere(near):
                shingles = sought.shingles[notice]
                inside = np.flatnonzero(np.isin(grams[begins[window] : stops[window]], shingles)) + begins[window]
                share = len(np.unique(grams[inside])) / len(shingles)
                text, name = int(row[begins[window]]), sought.names[notice]
                if share >= MIN_CONTAINMENT:
                    matches[text].append((share, int(starts[places[inside[0]]]), int(ends[places[inside[-1]] + SHINGLE_WORDS - 1]), name))
        similar = similar_notices(self.classes.value) if any(matches) else {}
        heads = (texts.data & 0xC0) != 0x80
        found = [
            [
                {"license": name, "containment": share, "start": int(heads[at:a].sum()), "end": int(heads[at:b].sum())}
                for name, (share, a, b) in sorted(best_matches(own, similar).items())
            ]
            for at, own in zip(texts.bounds, matches)
        ]
        kind = pa.struct([("license", pa.string()), ("containment", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
        return (pa.array(found, type=pa.list_(kind)),)

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        return over_slices(column, self._scan, lower=True)


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with ``licenses``: the notices in every whole text.

    Each has the share of its shingles that was found and the characters from the first to the
    last of them, at the place where most were found. Shingles are five words of letters, digits
    and characters beyond ASCII, in lower case. Null, empty and very short texts have none.
    """
    classes = docs.sparkSession.sparkContext.broadcast(length_classes(NOTICES if notices is None else notices))
    return annotate(docs, text, "licenses array<struct<license:string,containment:double,start:int,end:int>>", LicenseScanner(classes), keep)
