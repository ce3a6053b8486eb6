"""Licence notices in texts by patience alignment with templates.

Words that occur once in both a passage and a template anchor the alignment;
the longest run of anchors in the same order stays, and the gaps between them
are aligned in the same way, after what matches at their edges.  The share of
the template that is matched is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from importlib import resources

import numpy as np
from pyspark.sql import DataFrame

from verdant.llm.decontaminate import words_of
from verdant.llm.shared import map_batches

COVERAGE = 0.8

KIN = {"nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike", "commercial", "derivatives",
       "derivs", "alike", "lesser", "affero", "neither", "advertising", "isc", "bsd", "apache", "mozilla", "cc0",
       "gpl", "lgpl", "agpl", "mpl"}
NUMBERED = {"version", "v", "license", "licence", "by", "attribution", *KIN}
"""Words that tell related licences apart, and words before version numbers."""


def _notices() -> dict[str, str]:
    """Short notices and standard headers of common licences."""
    found = {
        "MIT": "Released under the MIT License.",
        "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                    "and associated documentation files, to deal in the Software without restriction",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                             "except in compliance with the License.",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are "
               "permitted provided that the following conditions are met",
        "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
        "MPL-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MPL-1.1-header": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
                          "License); you may not use this file except in compliance with the License.",
        "ISC": "Released under the ISC License.",
        "BSD-2-Clause": "Released under the BSD 2-Clause License.",
        "BSD-3-Clause": "Released under the BSD 3-Clause License.",
        "CC0-1.0": "Licensed under CC0 1.0 Universal.",
        "CC0-1.0-header": "has waived all copyright and related or neighboring rights to this work",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    for short, kind, versions in (("GPL", "", ("1", "2", "3")), ("LGPL", "Library ", ("2",)),
                                  ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))):
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            licence = f"GNU {kind}General Public License"
            free = "This program is free software: you can redistribute it and/or modify it under the terms of the"
            found |= {
                name: f"This work is licensed under the {licence}, version {version}.",
                f"{name}-header": f"{free} {licence} as published by the Free Software Foundation, either version "
                                  f"{version} of the License, or (at your option) any later version.",
                f"{name}-only-header": f"{free} {licence} version {version} as published by the Free Software "
                                       "Foundation",
            }
    for terms, long in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                        ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            if version < "4":
                long = long.replace("NoDerivatives", "NoDerivs")
            else:
                long = long.replace("NoDerivs", "NoDerivatives")
            found |= {f"CC-{terms}-{version}": f"Licensed under CC {terms} {version}.",
                      f"CC-{terms}-{version}-name": f"licensed under a Creative Commons Attribution{long} {version}"}
    return found


def _full_texts() -> dict[str, str]:
    """The licences themselves, without the advice on how to apply them."""
    folder = resources.files("verdant.llm") / "licence_texts"
    return {f"{file.name.removesuffix('.txt')}-full": file.read_text(encoding="utf-8")
            for file in sorted(folder.iterdir(), key=lambda f: f.name) if file.name.endswith(".txt")}


TEMPLATES = _notices() | _full_texts()


def telling(words: list[str]) -> set[int]:
    """Places of the words that tell a licence from its relatives: terms such
    as NC or Lesser, and the parts of version numbers."""
    found: set[int] = set()
    for i, word in enumerate(words):
        before = words[i - 1] if i else ""
        if word in KIN or (word == "library" and before == "gnu"):
            found.add(i)
        elif word.isdigit() and (before in NUMBERED or (before.isdigit() and i - 1 in found)):
            found.add(i)
    return found


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence."""
    tails, piles, before = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tails, value)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tails):
            tails.append(value)
            piles.append(i)
        else:
            tails[pile], piles[pile] = value, i
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of matching places in both word lists, in order."""
    found, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1 and there[w] == 1}
        anchors = [(place[w], j) for j, w in enumerate(template[c:d], c) if w in place]
        chain = [anchors[i] for i in longest_increasing([i for i, _ in anchors])]
        for (i, j), (k, m) in zip([(a - 1, c - 1), *chain], [*chain, (b, d)]):
            if chain:
                todo.append((i + 1, k, j + 1, m))
        found += chain
    return sorted(found)


def dense(pairs: list[tuple[int, int]], coverage: float) -> list[tuple[int, int]]:
    """``pairs`` without stray ones at the ends, so that they make up at least
    ``coverage`` of the words they span."""
    a, b = 0, len(pairs)
    while b - a > 1 and b - a < coverage * (pairs[b - 1][0] - pairs[a][0] + 1):
        if pairs[a + 1][0] - pairs[a][0] >= pairs[b - 1][0] - pairs[b - 2][0]:
            a += 1
        else:
            b -= 1
    return pairs[a:b]


class Finder:
    """Templates ready to be looked for in texts."""

    def __init__(self, templates: dict[str, str], coverage: float):
        self.templates = {name: words_of(text) for name, text in templates.items() if words_of(text)}
        self.coverage = coverage
        self.telling = {name: telling(words) for name, words in self.templates.items()}
        self.bags = {name: Counter(words) for name, words in self.templates.items()}
        self.numbers = {w: n for n, w in enumerate(sorted({w for ws in self.templates.values() for w in ws}), 1)}
        self.held = np.zeros((len(self.numbers) + 1, len(self.templates)), np.int32)
        for column, bag in enumerate(self.bags.values()):
            for word, times in bag.items():
                self.held[self.numbers[word], column] = times
        self.needed = coverage * np.array([len(words) for words in self.templates.values()])

    def found(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """``(licence, first word, words, coverage)`` of every notice.  Where
        notices overlap, the one with the most matched words stays, of equals
        the one with the shortest template."""
        words = words_of(text)
        get = self.numbers.get
        numbers = np.fromiter((get(w, 0) for w in words), np.int32, len(words))
        if np.count_nonzero(numbers) == 0:
            return []
        present, times = np.unique(numbers, return_counts=True)
        enough = np.minimum(self.held[present], times[:, None]).sum(axis=0) >= self.needed
        names = list(self.templates)
        proposed = []
        for column in np.flatnonzero(enough).tolist():
            proposed += self._matches(names[column], self.held[:, column] > 0, words, numbers)
        taken: list[tuple[int, int]] = []
        kept = []
        for matched, start, end, name in sorted(
                proposed, key=lambda p: (-p[0], len(self.templates[p[3]]), p[1], p[2], p[3])):
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                kept.append((name, start, end - start, matched / len(self.templates[name])))
        return sorted(kept, key=lambda k: k[1])

    def _matches(self, name: str, member: np.ndarray, words: list[str], numbers: np.ndarray):
        """Alignments in windows of twice the template's length, every half
        window, passing over those that hold too few of its words."""
        template = self.templates[name]
        size, need = 2 * len(template), self.coverage * len(template)
        held = np.r_[0, np.cumsum(member[numbers])]
        starts = np.arange(0, max(1, len(words) - len(template) + 1), max(1, len(template) // 2))
        enough = held[np.minimum(starts + size, len(words))] - held[starts] >= need
        for start in starts[enough].tolist():
            window = words[start:start + size]
            if (Counter(window) & self.bags[name]).total() < need:
                continue
            pairs = dense(aligned(window, template), self.coverage)
            if len(pairs) >= need and self._same_licence(name, window, pairs):
                yield len(pairs), start + pairs[0][0], start + pairs[-1][0] + 1, name

    def _same_licence(self, name: str, window: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether all words that tell relatives apart match."""
        here, there = {i for i, _ in pairs}, {j for _, j in pairs}
        return self.telling[name] <= there and all(
            i in here for i in telling(window) if pairs[0][0] <= i <= pairs[-1][0])


def licence_notices(docs: DataFrame, templates: dict[str, str] | None = None,
                    coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, licence, first_word, n_words, coverage`` for every licence
    notice in a text: the words of a template, at least ``coverage`` of them,
    with at most as small a share of other words in between.  Version numbers
    and terms that tell related licences apart must all match.

    Case and punctuation don't count.  Documents without a notice, null texts
    among them, have no row; templates without words match nothing.
    """
    finder = Finder(TEMPLATES if templates is None else templates, coverage)

    def rows(batch):
        made = [(doc_id, *notice) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                for notice in finder.found(text)]
        return dict(enumerate(zip(*made))) if made else {n: [] for n in range(5)}

    return map_batches(docs.select("doc_id", "text"), rows,
                       "doc_id long, licence string, first_word int, n_words int, coverage double")
