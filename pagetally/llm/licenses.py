"""License texts and notices inside documents.

An inverted index holds winnowed fingerprints of the templates: of every few successive
word sequences the one with the smallest hash. Where a document has enough of a
template's fingerprints in place, the template is aligned with a band of words there,
which tolerates changed, missing and extra words and tells what part of the template is
found. Notices too short for fingerprints are found by so many of their words that every
match has one of them.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OF_GNU = "as published by the Free Software Foundation; either version"
#: Notices by SPDX identifier; one identifier may have several, told apart by what follows a slash.
NOTICES = {
    "MIT/notice": "Released under the MIT License.",
    "MIT/grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "Apache-2.0/notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0/header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "GPL-2.0/notice": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0/notice": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1/notice": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0/notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0/notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "GPL-2.0/header": f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License {_OF_GNU} 2 of the License, or (at your option) any later version.",
    "GPL-3.0/header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-2.0/header": f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License {_OF_GNU} 2 of the License, or (at your option) any later version.",
    "LGPL-2.1/header": f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License {_OF_GNU} 2.1 of the License, or (at your option) any later version.",
    "LGPL-3.0/header": f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License {_OF_GNU} 3 of the License, or (at your option) any later version.",
    "AGPL-3.0/header": f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License {_OF_GNU} 3 of the License, or (at your option) any later version.",
    # The opening that all BSD licenses share, for texts that end after it.
    "BSD/grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "ISC/grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MPL-2.0/header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
} | {f"CC-{kind}-{version}/notice": f"Licensed under CC {kind} {version}." for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")}
#: The notices, and the whole texts of licenses.
TEMPLATES = NOTICES | {
    file.name.removesuffix(".txt") + "/text": file.read_text(encoding="utf-8")
    for file in sorted(files("pagetally.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name) if file.name.endswith(".txt")
}
#: Words of a fingerprint, and how many successive ones winnowing takes one from.
GRAM, WINDOW = 3, 4
#: Templates with fewer words have so few fingerprints that a changed word can spoil all, so words are indexed instead.
SHORT = 32
#: A copy may have this many extra words, or a quarter of the template's words if that is more.
BAND = 8
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
FOUND = "doc_id long, license string, template string, coverage double, start long, end long"


def word_codes(data: bytes) -> np.ndarray:
    tokens = WORD.findall(data)
    return np.fromiter(map(crc32, tokens), np.uint32, len(tokens)).astype(np.uint64)


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of each word sequence of length ``GRAM``."""
    n = max(0, len(codes) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    for i in range(GRAM):
        out = (out ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ out >> np.uint64(32)


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """The places of the smallest hash of each ``WINDOW`` successive ones, the first of equals."""
    if len(hashes) <= WINDOW:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.arange(0)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class Scanner:
    """Finds templates in texts.

    The same rule holds for templates of any size: a match has at least the share
    ``least`` of the template's words in order, among them those of the license's name
    that the template has (list numbers aside), as another license may differ in them alone.
    """

    def __init__(self, templates: Mapping[str, str], least: float):
        self.least = least
        self.words = {name: word_codes(text.lower().encode()) for name, text in templates.items()}
        self.slack = {name: max(BAND, len(codes) // 4) for name, codes in self.words.items()}
        self.named = {
            name: set(word_codes(re.sub(r"\b0\b", "", name.partition("/")[0].lower()).encode()).tolist())
            & set(word_codes(re.sub(r"(?m)^\s*\d+\.(?=\s)", "", text).lower().encode()).tolist())
            for name, text in templates.items()
        }
        #: The templates that have a fingerprint or indexed word, and where.
        self.index: dict[int, list[tuple[str, int]]] = {}
        #: How many of them a text must have in place to be aligned: a fifth of the fingerprints beyond the first 20.
        self.need = dict.fromkeys(templates, 1)
        common = Counter(word for codes in self.words.values() for word in codes.tolist())
        for name, codes in self.words.items():
            if len(codes) < SHORT:
                # A match lacks fewer words than these; rare ones start few vain alignments.
                lacking = len(codes) - ceil(least * len(codes) - 1e-9)
                keys, places = codes, sorted(range(len(codes)), key=lambda at: common[int(codes[at])])[: lacking + 1]
            else:
                keys = grams(codes)
                places = winnowed(keys).tolist()
                self.need[name] = max(1, (len(places) - 20) // 5)
            for at in places:
                self.index.setdefault(int(keys[at]), []).append((name, at))
        self.maybe = np.zeros(1 << 22, bool)  # by a key's low bits: most of a text ends here
        self.maybe[[key & 0x3FFFFF for key in self.index]] = True

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(template, coverage, start, end)`` of matches that don't overlap, in code points."""
        data = text.encode().lower()
        codes = word_codes(data)
        hits: dict[str, list[tuple[int, int]]] = {}
        for keys in (codes, grams(codes)):
            for at in np.flatnonzero(self.maybe[keys & np.uint64(0x3FFFFF)]).tolist():
                for name, offset in self.index.get(int(keys[at]), ()):
                    hits.setdefault(name, []).append((at, at - offset))
        matches = [(name, n, first, end) for name, own in hits.items() for first, end, n in self._copies(name, codes, self._places(name, own))]
        if not matches:
            return []
        # Where several overlap, the best aligned wins: most words matched, less those missing and extra.
        matches.sort(key=lambda m: (len(self.words[m[0]]) + m[3] - m[2] - 3 * m[1], m[2], m[0]))
        kept: list[tuple[int, int, str, int]] = []
        for name, n, first, end in matches:
            after = bisect_right(kept, (first, end))
            if (not after or kept[after - 1][1] <= first) and (after == len(kept) or end <= kept[after][0]):
                kept.insert(after, (first, end, name, n))
        spots = [m.span() for m in WORD.finditer(data)]
        # Code points before each byte: all bytes but those that continue a character.
        points = np.cumsum(np.frombuffer(b"\x80" + data, np.uint8) & 0xC0 != 0x80)
        return [(name, n / len(self.words[name]), int(points[spots[first][0]]), int(points[spots[end - 1][1]])) for first, end, name, n in kept]

    def _places(self, name: str, hits: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """Words that may be in a copy of the template, each with the bounds of that copy.

        ``hits`` are places of the template's keys, and where the template would begin
        by each. Copies are looked for where enough of them agree on the beginning.
        """
        at, start = np.array(hits).T
        slack, order = self.slack[name], np.sort(start)
        agree = np.searchsorted(order, start + slack, "right") - np.searchsorted(order, start - slack)
        at, start = at[agree >= self.need[name]], start[agree >= self.need[name]]
        # Hits of one copy get the same few bounds, which need to be searched but once.
        step = slack // 2
        low = start // step * step - slack
        return list(zip(at.tolist(), low.tolist(), (low + 2 * slack + step + len(self.words[name])).tolist()))

    def _copies(self, name: str, codes: np.ndarray, places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """First word, end and words matched of each copy of a template around ``places``."""
        taken: list[tuple[int, int, int]] = []
        # Close copies come first, so that none is made up of parts of its neighbours.
        for worth in (2, BAND + 1):
            aligned: dict[tuple[int, int], tuple[int, int, int, bool] | None] = {}
            for at, low, high in places:
                after = bisect_right(taken, (at, len(codes) + 1))
                low = max(low, taken[after - 1][1] if after else 0)
                high = min(high, taken[after][0] if after < len(taken) else len(codes))
                # The best copy within the bounds may be a neighbour; then what is left around the word is searched.
                while low <= at < high:
                    if (low, high) not in aligned:
                        aligned[low, high] = self._align(name, codes[low:high], worth)
                    if not (found := aligned[low, high]):
                        break
                    first, end, n, named = low + found[0], low + found[1], *found[2:]
                    if named:
                        insort(taken, (first, end, n))
                    low, high = (end, high) if end <= at else (low, first)
        return taken

    def _align(self, name: str, text: np.ndarray, worth: int) -> tuple[int, int, int, bool] | None:
        """First word, end and words matched of the best copy in ``text``, and whether it has the license's name.

        A matched word makes up for ``worth`` extra ones.
        """
        template, words = self.words[name].tolist(), text.tolist()
        present = set(words)
        if sum(word in present for word in template) < self.least * len(template):
            return None
        end, _ = _reach(template, words, worth)
        back, n = _reach(template[::-1], words[:end][::-1], worth)
        if not n or n < self.least * len(template) - 1e-9:
            return None
        return end - back, end, n, self.named[name] <= set(words[end - back : end])


def _reach(template: list[int], text: list[int], worth: int) -> tuple[int, int]:
    """How many words of ``text`` to take for the best alignment from its first word on, and the words matched.

    The bits of one number stand for the template's words, so each word of the text takes a few operations.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << i
    size = len(template)
    full = free = (1 << size) - 1
    n, best, reach = 0, 0, (0, 0)
    for end, word in enumerate(text, 1):
        if word in places:
            hits = free & places[word]
            moved = free + hits
            free = (moved | free - hits) & full
            if moved >> size:  # one more word in order
                n += 1
                if (worth + 1) * n - end > best or n == 1:
                    best, reach = (worth + 1) * n - end, (end, n)
    return reach


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Every license notice in the texts of ``docs(doc_id, text)``; ``FOUND`` has the columns.

    ``coverage`` is the share of the template's words found in order, at least ``least``;
    ``start`` and ``end`` are its span in code points. A match must have the words of the
    license's name that its template has. Where matches overlap, the best aligned counts. Null and empty texts have none; repeated rows repeat theirs.
    """
    templates = dict(templates)

    def scanned(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, least)
        names = ["doc_id", "license", "template", "coverage", "start", "end"]
        schema = pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()))))
        for batch in it:
            rows = [
                dict(zip(names, (doc_id.as_py(), name.partition("/")[0], name, *rest)))
                for doc_id, text in zip(batch["doc_id"], batch["text"]) for name, *rest in scanner.scan(text.as_py() or "")
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scanned, FOUND)
