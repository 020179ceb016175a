"""Licence notices in texts: which one, how much of it, and where.

Notices are known as templates. Winnowed fingerprints of the templates stand in an index;
a text that shares one is aligned with the template around the place where they met, word
by word within a band, which tolerates changed, missing and added words. The words that name
a licence and its version must all be there, though: a notice that fits but for those is one
of an unknown licence.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import inputs, words

_GNU = (("GPL", "", ("3", "2", "1")), ("LGPL", "Lesser ", ("3", "2.1")), ("LGPL", "Library ", ("2",)), ("AGPL", "Affero ", ("3",)))
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Common licence notices by the licence's SPDX name. Of notices that fit equally well, the first counts.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
                   "or implied."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *((f"MPL-{version}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}.")
      for version in ("2.0", "1.1")),
    *((f"MPL-{version}", f"Licensed under the Mozilla Public License, version {version}.") for version in ("2.0", "1.1")),
    *((f"GFDL-{version}", f"This work is licensed under the GNU Free Documentation License, version {version}.") for version in ("1.3", "1.2", "1.1")),
    *((name + "-" + (version if "." in version else version + ".0"), notice.format(kind, version))
      for name, kind, versions in _GNU for version in versions for notice in (
          "This work is licensed under the GNU {}General Public License, version {}.",
          "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
          "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
          "option) any later version.") if (name, version) != ("GPL", "3")),
    *((f"CC-{short}-{version}", notice) for short, long in _COMMONS.items()
      for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic"))
      for notice in (
          f"Licensed under CC {short} {version}.",
          f"This work is licensed under a Creative Commons {long} {version} {area} License.")
      if (short, version, notice[:8]) not in (("BY-NC", "4.0", "Licensed"), ("BY", "4.0", "This wor"))),
)
UNKNOWN = "LicenseRef-Unknown"
#: Words of short notices that many licences share, and names that stand in long notices too.
SHARED = frozenset("""a code form generic international is license licensed of released source subject terms the this to
    under unported v version work""".split())
NAMES = frozenset("affero general gnu lesser library mozilla public".split())
SHORT = 20
GRAM = 3
WINDOW = 3
BAND = 8


def telling(text: str) -> str:
    """The words of a notice without which it is not that licence's: numbers and names, and in
    a short notice all words but those that others share."""
    found = re.findall("[a-z0-9]+", text.lower())
    short = len(found) < SHORT
    return " ".join(word for word in found if word.isdigit() or (word not in SHARED if short else word in NAMES))


def winnow(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which grams are least in a window of WINDOW neighbours.

    Two texts that share GRAM + WINDOW - 1 words in a row share a chosen gram. Near the
    ends of a row, windows are shorter.
    """
    chosen = np.zeros(len(grams), bool)
    for before in range(WINDOW):
        least = np.ones(len(grams), bool)
        for step in range(-before, WINDOW - before):
            if step:
                other = np.arange(len(grams)) + step
                inside = (other >= 0) & (other < len(grams))
                other = np.where(inside, other, 0)
                least &= ~(inside & (at[other] == at + step) & (grams[other] < grams))
        chosen |= least
    return chosen


def _hashes(text: str) -> np.ndarray:
    block = next(words.blocks(pa.array([text])))
    return words.plain_words(block).hashes


@lru_cache(maxsize=4)
def index(templates: tuple[tuple[str, str], ...]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Words of each template and those that tell it; and sorted fingerprints with their
    template and place.

    Templates too short for a full window keep all of their grams.
    """
    texts = [_hashes(text) for _, text in templates]
    rows = []
    for number, found in enumerate(texts):
        grams, at = words.windows(words.Words(np.arange(len(found)), found, np.array([0, len(found)])), GRAM)
        chosen = winnow(grams, at) | (len(found) < GRAM + WINDOW - 1)
        rows += [(int(grams[i]), number, int(at[i])) for i in np.flatnonzero(chosen)]
    rows.sort()
    return (texts, [_hashes(telling(text)) for _, text in templates], np.array([g for g, _, _ in rows], np.uint64), np.array([n for _, n, _ in rows], np.int64),
            np.array([p for _, _, p in rows], np.int64))


def align(template: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Matched words and the span in ``text`` of the best local alignment of ``template``
    whose places differ by ``shift``, give or take BAND."""
    known, best = template.tolist(), (0, 0, 0, 0)
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(known):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - BAND), min(len(text), i + shift + BAND + 1)):
            same = word == text[j]
            score, matched, start = above.get(j - 1, (0, 0, j))
            options = [(score + (2 if same else -1), matched + same, start)]
            for score, matched, start in filter(None, (above.get(j), row.get(j - 1))):
                options.append((score - 1, matched, start))
            top = max(options)
            if top[0] > 0:
                row[j] = top
                if top[0] > best[0]:
                    best = (*top, j + 1)
        above = row
    return best[1:]


def _best(found: list[tuple[int, int, int, int, int, bool]], sizes: list[int]) -> list[tuple[int, int, int, int, int, bool]]:
    """Of (row, template, matched words, first and last word, named) that overlap in a row,
    those that fit best.

    A notice that names its licence comes first. Words that match count for a template, and
    words that either side lacks against it.
    """
    kept: dict[int, list[tuple[int, int, int, int, int, bool]]] = {}
    for one in sorted(found, key=lambda x: (not x[5], sizes[x[1]] + x[4] - x[3] - 3 * x[2], x[1])):
        if all(one[4] <= other[3] or other[4] <= one[3] for other in kept.setdefault(one[0], [])):
            kept[one[0]].append(one)
    return sorted((one for row in kept.values() for one in row), key=lambda x: (x[0], x[3]))


def _found(block: words.Block, templates: tuple[tuple[str, str], ...], coverage: float):
    """(row, template, named, coverage, first and last character, first and last word) of a block."""
    texts, names, prints, owners, places = index(templates)
    found = words.plain_words(block)
    grams, at = words.windows(found, GRAM)
    near = np.minimum(np.searchsorted(prints, grams), len(prints) - 1)
    hits = np.flatnonzero((prints[near] == grams))
    if not len(hits):
        return
    row_of = np.searchsorted(found.bounds, at[hits], "right") - 1
    shifts = sorted({(int(row), int(owners[k]), int(at[hit] - found.bounds[row] - places[k]))
                     for hit, row in zip(hits, row_of)
                     for k in range(np.searchsorted(prints, grams[hit]), np.searchsorted(prints, grams[hit], "right"))})
    ends: dict[tuple[int, int], int] = {}
    matches = []
    for row, owner, shift in shifts:
        if ends.get((row, owner), -1) > shift + len(texts[owner]) // 2:
            continue
        low, high = found.bounds[row], found.bounds[row + 1]
        begin = max(ends.get((row, owner), 0), shift - BAND)
        some = found.hashes[low + begin: min(high, low + shift + len(texts[owner]) + BAND)]
        matched, first, last = align(texts[owner], some, shift - begin)
        if matched < coverage * len(texts[owner]):
            continue
        named = bool(np.isin(names[owner], some[first:last]).all())
        first, last = first + begin, last + begin
        ends[row, owner] = last
        matches.append((row, owner, matched, first, last, named))
    for row, owner, matched, first, last, named in _best(matches, [len(text) for text in texts]):
        low = found.bounds[row]
        start = found.starts[low + first]
        stop = found.starts[low + last - 1]
        while stop < block.bounds[row + 1] and not words.MARKS[block.data[stop]]:
            stop += 1
        letters = (block.data[block.bounds[row]: stop] & 0xC0) != 0x80
        yield (row, owner, named, matched / len(texts[owner]), int(letters[: start - block.bounds[row]].sum()), int(letters.sum()), first, last)


def scan(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """One row per notice found: doc_id, licence, template (its number), coverage (share of
    the template's words matched), and the span in characters and in words.

    Notices whose matched share is under ``coverage`` are left out, and so are null texts. A
    notice like a template that names another licence or version is ``LicenseRef-Unknown``.
    """

    def search(batches):
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            rows = [(names[block.first + row], templates[owner][0] if named else UNKNOWN, owner, *rest)
                    for block in words.blocks(batch.column("text")) for row, owner, named, *rest in _found(block, templates, coverage)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("licence", pa.string()), ("template", pa.int64()), ("coverage", pa.float64()),
                        *((name, pa.int64()) for name in ("first_char", "last_char", "first_word", "last_word"))])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, licence string, template long, coverage double, first_char long, last_char long, "
                "first_word long, last_word long")


def report(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in the documents."""
    return scan(inputs.read(spark, base, "documents"))
