"""Licence scan: find passages that state a licence, by word-bigram Dice against known notices.

Every line, every paragraph and the whole text is a passage, and so is every stretch of a notice's size near a rare word pair
of that notice, wherever it stands: in a longer line or in a source file's comment. A passage and a notice are normalised (lower case,
words of letters and digits, version numbers apart) and compared by twice the shared word pairs over the sum of both
counts. That value can only reach the threshold if the counts are close, so a passage is compared with the notices of
matching size alone, and most passages with none. Some licences' notices differ in a word or two, so a passage must also have its
notice's telling words, and a passage that denies a licence doesn't state it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import map_slices

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions:")
_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met:")
_BSD_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
    "the documentation and/or other materials provided with the distribution.")
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
    "the above copyright notice and this permission notice appear in all copies.")


def _gnu(name: str, thing: str = "program", version: int = 3) -> tuple[str, ...]:
    """The notices of a GNU licence: in one line, and as its authors recommend for source files."""
    return (
        f"This work is licensed under the {name}, version {version}.", f"Licensed under the {name}, version {version}.",
        f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
        f"Software Foundation, either version {version} of the License, or (at your option) any later version.")


def _creative_commons(short: str, long: str) -> tuple[str, ...]:
    return (f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {long} 4.0 International License.",
            f"This work is licensed under Creative Commons {long} 4.0.")


#: Notices by licence: the short forms found in documents and source files, and the texts of the licences that are short themselves.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.", _PERMISSION,
        f"{_PERMISSION} The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        f"Software. {_AS_IS}"),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL": _gnu("GNU General Public License"),
    "LGPL": _gnu("GNU Lesser General Public License", "library"),
    "AGPL": _gnu("GNU Affero General Public License"),
    "BSD": ("Licensed under the BSD License.", _REDISTRIBUTION, f"{_REDISTRIBUTION} {_BSD_CLAUSES}"),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "EPL": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0/"),
    "ISC": ("Licensed under the ISC License.", _ISC),
    "Zlib": (
        "Licensed under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions:"),
    "Unlicense": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
        "means."),
    "CC0": (
        "Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    "CC-BY": _creative_commons("BY", "Attribution"),
    "CC-BY-SA": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
#: Words that tell licences with nearly the same notices apart: a passage must have those of its notice and no others.
TELLING = frozenset("affero apache bsd eclipse isc lesser mit mozilla nc nd noderivatives noncommercial sa sharealike zlib".split())
#: Words that deny what follows them; the last is left of "isn't".
DENYING = frozenset(("not", "never", "t"))
THRESHOLD = 0.8
_WORD = re.compile(r"[^\W_]+")
_NUMBER = re.compile(r"\b\d+(?:\.\d+)*\b")
_PARAGRAPH = re.compile(r"\n[^\S\n]*\n")


def normal_words(passage: str) -> list[str]:
    """Lower-case words of letters and digits; every version number counts as the same word."""
    return _WORD.findall(_NUMBER.sub(" 0 ", passage.lower()))


def bigrams(words: list[str]) -> Counter:
    return Counter(zip(words, words[1:]))


def dice(one: Counter, other: Counter) -> float:
    total = one.total() + other.total()
    return 2 * (one & other).total() / total if total else 0.0


class Notices:
    """The notices, ready to be compared: by the number of word pairs that a passage must have."""

    def __init__(self, notices: dict[str, tuple[str, ...]], threshold: float):
        self.threshold = threshold
        words = [(name, normal_words(text)) for name in sorted(notices) for text in notices[name]]
        self.all = [(name, bigrams(w)) for name, w in words]
        self.telling = [TELLING.intersection(w) for _, w in words]
        self.denials = [sum(x in DENYING for x in w) for _, w in words]
        reach = threshold / (2 - threshold)
        sizes = [(b.total() * reach, b.total() / reach) for _, b in self.all]
        self.bounds = list(zip(self.all, sizes))
        self.least, self.most = min(s[0] for s in sizes), max(s[1] for s in sizes)
        self.pairs = {pair for _, b in self.all for pair in b}
        #: By word pair, the notices that it may give away. A stretch that reaches the threshold has one of these pairs at least.
        self.rare: dict[tuple[str, str], list[int]] = {}
        for i, (_, b) in enumerate(self.all):
            missing = 0
            for pair in sorted(b, key=lambda p: (-len(p[0]) - len(p[1]), p)):
                self.rare.setdefault(pair, []).append(i)
                missing += b[pair]
                if missing > (1 - threshold) * b.total() + 1e-9:
                    break

    def names(self, i: int, words: list[str]) -> bool:
        """Whether words that are close to notice `i` also have its telling words."""
        return TELLING.intersection(words) == self.telling[i]

    def denies(self, i: int, words: list[str]) -> bool:
        return sum(w in DENYING for w in words) > self.denials[i]

    def best(self, passage: str) -> tuple[float, str]:
        """The highest likeness to a notice and its licence; (0.0, '') below the threshold. Of equal ones, the first name."""
        words = normal_words(passage)
        n = len(words) - 1
        if not self.least <= n <= self.most:
            return 0.0, ""
        found = bigrams(words)
        if found.keys().isdisjoint(self.pairs):
            return 0.0, ""
        scores = [(dice(found, b), name) for i, ((name, b), (low, high)) in enumerate(self.bounds)
                  if low <= n <= high and self.names(i, words) and not self.denies(i, words)]
        score, name = max(scores, key=lambda s: s[0], default=(0.0, ""))
        return (score, name) if score >= self.threshold else (0.0, "")

    def within(self, text: str) -> list[tuple[float, str]]:
        """The stretches of a text that state a licence, with their likeness: of overlapping ones, the most alike."""
        words = normal_words(text)
        pairs = list(zip(words, words[1:]))
        near: dict[int, list[int]] = {}
        if not self.rare.keys().isdisjoint(pairs):
            for at, pair in enumerate(pairs):
                for i in self.rare.get(pair, ()):
                    near.setdefault(i, []).append(at)
        found = []
        for i, places in near.items():
            name, notice = self.all[i]
            found += [(score, size, name, first, i) for score, size, first in stretches(pairs, notice, places)
                      if score >= self.threshold and self.names(i, words[first:first + size + 1])]
        hits: list[tuple[float, str]] = []
        taken: set[int] = set()
        for score, size, name, first, i in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if taken.isdisjoint(range(first, first + size)):
                taken.update(range(first, first + size))
                # A denial stands within the stretch or right before it.
                if not self.denies(i, words[max(0, first - 1):first + size + 1]):
                    hits.append((score, name))
        return hits


def stretches(pairs: list[tuple[str, str]], notice: Counter, places: list[int]) -> Iterator[tuple[float, int, int]]:
    """Likeness, size and first pair of each stretch of the notice's size around the places (ascending); each is compared once."""
    size = notice.total()
    while places:
        # Places whose stretches overlap are gone through together.
        last = next((k for k in range(1, len(places)) if places[k] - places[k - 1] >= size), len(places))
        low, end = max(0, places[0] - size + 1), min(len(pairs), places[last - 1] + size)
        places = places[last:]
        have: Counter = Counter()
        shared = 0
        for at in range(low, end):
            pair = pairs[at]
            if pair in notice:
                shared += have[pair] < notice[pair]
                have[pair] += 1
            if at - size >= low and pairs[at - size] in notice:
                gone = pairs[at - size]
                have[gone] -= 1
                shared -= have[gone] < notice[gone]
            if at - size + 1 >= low:
                yield shared / size, size, at - size + 1


def passages(text: str) -> set[str]:
    """The distinct lines and paragraphs of a text, and the whole text."""
    return {*text.split("\n"), *_PARAGRAPH.split(text), text}


def license_scan(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None,
                 threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: `doc_id`, `licenses` (sorted names), `best_license`, `best_score`, `n_passages` that match.

    A licence that is only stated within larger passages counts once for each stretch that states it. Without a match (or text) the
    list is empty, the best licence null, the score and count 0. Rows are handled one by one, so repeated rows give repeated results; other columns of `docs` are ignored.
    """
    chosen = notices or NOTICES

    def start():
        known = Notices(chosen, threshold)

        def scan(ids, texts):
            rows = []
            for text in texts:
                hits = [h for h in map(known.best, passages(text or "")) if h[0]]
                alone = {name for _, name in hits}
                hits += [h for h in known.within(text or "") if h[1] not in alone]
                top = max(hits, key=lambda h: (h[0], [-ord(c) for c in h[1]]), default=(0.0, None))
                rows.append((sorted({name for _, name in hits}), top[1], top[0], len(hits)))
            return [ids, *zip(*rows)]

        return scan

    return map_slices(docs.select("doc_id", F.col("text")), start,
                      "doc_id long, licenses array<string>, best_license string, best_score double, n_passages long")
