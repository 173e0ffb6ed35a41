"""Finds licence notices in texts by comparing them with templates.

Words count without case and punctuation. Parts of a text are compared with each template by
the Dice coefficient of their word pairs. A part that is much longer than a template, or
shares too few pairs with it, cannot reach the limit, so counts of shared pairs rule most
places out before any comparison.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.words import LOWER, hashes, slices, spans, windows

LEAST_DICE = 0.75

GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
GNU_TERMS = "under the terms of the GNU {name} Public License as published by the Free Software Foundation"

# Notices and file headers as projects write them, by SPDX licence identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("GPL-2.0", GNU_HEADER.format(work="program", name="General", version="2")),
    ("GPL-3.0", GNU_HEADER.format(work="program", name="General", version="3")),
    ("LGPL-2.1", GNU_HEADER.format(work="library", name="Lesser General", version="2.1")),
    ("LGPL-3.0", GNU_HEADER.format(work="library", name="Lesser General", version="3")),
    ("AGPL-3.0", GNU_HEADER.format(work="program", name="Affero General", version="3")),
    ("GPL", GNU_TERMS.format(name="General")),
    ("LGPL", GNU_TERMS.format(name="Lesser General")),
    ("AGPL", GNU_TERMS.format(name="Affero General")),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
        "available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "EPL-1.0",
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
)
# Full texts, one file for each licence.
FULL_TEXTS = tuple(
    (file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in sorted((files("saldo.llm") / "licenses").iterdir(), key=lambda file: file.name)
)
TEMPLATES = NOTICES + FULL_TEXTS

# White space, and ASCII characters other than letters and digits.
BREAKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Match(NamedTuple):
    """Word pairs ``begin`` to ``end`` of a text, ``shared`` of them from a template."""

    begin: int
    end: int
    template: int
    dice: float
    shared: int


def apart(matches: Iterable[Match]) -> list[Match]:
    """The matches, best first, that have no word in common with a better one; in text order."""
    kept: list[Match] = []
    for match in matches:
        at = bisect(kept, match)
        if (at == 0 or kept[at - 1].end < match.begin) and (at == len(kept) or match.end < kept[at].begin):
            kept.insert(at, match)
    return kept


def earlier(values: np.ndarray) -> np.ndarray:
    """Where each value occurred last before, or -1."""
    order, last = np.argsort(values, kind="stable"), np.full(len(values), -1)
    same = values[order[1:]] == values[order[:-1]]
    last[order[1:][same]] = order[:-1][same]
    return last


class Notices:
    """Word pairs of all templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names, pairs = [name for name, _ in templates], []
        for texts in slices(pa.array([text for _, text in templates])):
            found = spans(texts, BREAKS)
            runs, at = windows(hashes(LOWER[texts.data], found.starts, found.ends), found.bounds, 2)
            cuts = np.searchsorted(at, found.bounds)
            pairs += [runs[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        self.known = np.unique(np.concatenate(pairs))
        self.has = np.array([np.isin(self.known, p) for p in pairs])
        self.sizes = self.has.sum(axis=1)
        # No longer part of a text can reach the limit, unless it repeats itself.
        self.longest = [int(len(p) * (2 - LEAST_DICE) / LEAST_DICE) for p in pairs]

    def search(self, runs: np.ndarray, cuts: np.ndarray) -> list[Match]:
        """All notices in the word pairs of several texts, which begin at ``cuts``."""
        known = np.flatnonzero(np.isin(runs, self.known))
        pair = np.searchsorted(self.known, runs[known])
        found: list[Match] = []
        for template in range(len(self.names)):
            own = self.has[template][pair]
            found += apart(sorted(self.compare(template, runs, cuts, known[own], pair[own]), key=lambda m: (-m.dice, -m.shared, m.begin)))
        return apart(sorted(found, key=lambda m: (-m.shared, -m.dice, m.template, m.begin)))

    def compare(self, template: int, runs: np.ndarray, cuts: np.ndarray, hits: np.ndarray, pair: np.ndarray) -> Iterator[Match]:
        """The best match from each place on; ``hits`` are the places of the template's pairs."""
        size, longest = int(self.sizes[template]), self.longest[template]
        if not len(hits):
            return
        # A pair counts for the places before it that are near enough and not before its last copy.
        text = np.searchsorted(cuts, hits, "right")
        low = np.maximum(np.searchsorted(hits, np.maximum(hits - longest + 1, cuts[text - 1])), earlier(pair) + 1)
        change = np.bincount(low, minlength=len(hits) + 1) - np.concatenate(([0], np.ones(len(hits), np.int64)))
        good = np.flatnonzero(np.cumsum(change)[:-1] >= LEAST_DICE / (2 - LEAST_DICE) * size - 1e-9)
        begins, ends = hits[good], np.minimum(hits[good] + longest, cuts[text[good]])
        groups = np.flatnonzero(begins[1:] >= ends[:-1]) + 1
        for starts, stops in zip(np.split(begins, groups), np.split(ends, groups), strict=True):
            if not len(starts):
                continue
            first, last = int(starts[0]), int(stops[-1])
            part = runs[first:last]
            before, own = earlier(part), np.isin(part, self.known[self.has[template]])
            for a, b in zip((starts - first).tolist(), (stops - first).tolist(), strict=True):
                new = before[a:b] < a
                shared = np.cumsum(new & own[a:b])
                dice = 2 * shared / (np.cumsum(new) + size)
                at = int(np.argmax(dice))
                if dice[at] >= LEAST_DICE:
                    yield Match(first + a, first + a + at + 1, template, float(dice[at]), int(shared[at]))


def find_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``(doc_id, license, dice, first_word, words)``: every licence notice in the texts.

    Where matches overlap, the one that shares most word pairs with its template counts.
    ``first_word`` counts words between ASCII punctuation and white space. Null and empty
    texts have no notice; repeated rows and notices are all returned. Other columns are
    ignored.
    """
    notices = Notices(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in slices(batch.column("text")):
                words = spans(texts, BREAKS)
                runs, at = windows(hashes(LOWER[texts.data], words.starts, words.ends), words.bounds, 2)
                for match in notices.search(runs, np.searchsorted(at, words.bounds)):
                    owner = int(np.searchsorted(words.bounds, at[match.begin], "right")) - 1
                    first = int(at[match.begin] - words.bounds[owner])
                    found.append((texts.first + owner, notices.names[match.template], match.dice, first, match.end - match.begin + 1))
            if found:
                rows, *columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), *map(pa.array, columns)], ["doc_id", "license", "dice", "first_word", "words"]
                )

    schema = "doc_id long, license string, dice double, first_word long, words long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
