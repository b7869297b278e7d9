"""Licence notices in texts: winnowed fingerprints pick candidates, alignment confirms them.

Every template's word 3-grams are thinned to the least of each window
(winnowing), which keeps at least one of any run that is long enough.  A text's
3-grams are looked up in the index of those fingerprints; each hit proposes a
template at a position, and an alignment that may drift a few words from there
measures how much of the template is present.  Where several templates fit, the
one with the fewest missing and added words for its matches wins.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import text_function
from quarry.llm.word_grams import GramIndex
from quarry.sources.tables import read_table

GRAM_WORDS = 3
WINDOW = 4
MIN_COVERAGE = 0.8

_GNU = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the
Free Software Foundation"""
_VERSION = "; either version {0} of the License, or (at your option) any later version."
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Customary notices by licence, one or several: the licences' own wording.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "MIT reference": "Released under the MIT License.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:""",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    **{f"{short}-{version}": (f"This work is licensed under the GNU {name}, version {number}.",
                              _GNU.format(what, name) + _VERSION.format(version.removesuffix(".0")))
       for short, name, what, versions in (("GPL", "General Public License", "program", ("2.0", "3.0")),
                                           ("LGPL", "Lesser General Public License", "library", ("2.1", "3.0")),
                                           ("AGPL", "Affero General Public License", "program", ("3.0",)))
       for version in versions for number in (version.removesuffix(".0"),)},
    "LGPL": _GNU.format("library", "Lesser General Public License"),
    "AGPL": _GNU.format("program", "Affero General Public License"),
    "GPL": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{f"CC-{code}-{version}": (f"This work is licensed under a Creative Commons {name} {version} {area} License.",
                                f"Creative Commons {name} {version} {area} License", f"Licensed under CC {code} {version}.")
       for code, name in _CC.items() for version, area in (("4.0", "International"), ("3.0", "Unported"))},
    "CC0-1.0": ("CC0 1.0 Universal", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.""",
    "All rights reserved": "All rights reserved.",
}


def winnow(grams: np.ndarray, window: int = WINDOW) -> list[int]:
    """Positions of the least number in every window, the rightmost of equals."""
    last = max(len(grams) - window, 0)
    return sorted({max(range(i, min(i + window, len(grams))), key=lambda p: (-grams[p], p)) for i in range(last + 1)
                   if len(grams)})


def banded_alignment(template: np.ndarray, words: np.ndarray, begin: int, band: int) -> tuple[int, int, int]:
    """Most template words that stand in ``words`` in order, drifting at most ``band`` words from ``begin``.

    Returns the number and the span they cover.  The longest common
    subsequence within the band; of equally good ones the shortest span.
    """
    before: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template.tolist()):
        now: dict[int, tuple[int, int, int]] = {}
        for at in range(max(0, begin + i - band), min(len(words), begin + i + band + 1)):
            options = [o for o in (before.get(at), now.get(at - 1)) if o]
            if words[at] == word:
                count, start, _ = before.get(at - 1, (0, at, at))
                options.append((count + 1, start if count else at, at + 1))
            if options:
                now[at] = max(options, key=lambda o: (o[0], o[1] - o[2]))
        before = now
    return max(before.values(), key=lambda o: (o[0], o[1] - o[2]), default=(0, 0, 0))


class LicenseIndex:
    """Inverted index from winnowed fingerprints to templates."""

    def __init__(self, templates: Mapping[str, str | tuple[str, ...]]) -> None:
        notices = [(name, text) for name, own in templates.items() for text in ((own,) if isinstance(own, str) else own)]
        self.names = [name for name, _ in notices]
        self.index = GramIndex([text for _, text in notices], GRAM_WORDS)
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for template, grams in enumerate(self.index.places):
            for place in winnow(grams):
                self.postings.setdefault(int(grams[place]), []).append((template, place))

    def scan(self, text: str, min_coverage: float) -> list[tuple[str, float, int, int]]:
        """``(license, coverage, first_word, end_word)`` of every notice, in text order; each place has one licence."""
        words = self.index.read(text)
        starts = {(template, at - place) for at, gram in zip(*(x.tolist() for x in self.index.find(words)), strict=True)
                  for template, place in self.postings.get(gram, ())}
        found = []
        for template, begin in starts:
            own = self.index.words[template]
            matched, first, end = banded_alignment(own, words, begin, 2 + len(own) // 10)
            if matched >= min_coverage * len(own):
                fit = 3 * matched - len(own) - (end - first)  # matched words less the missing and the added ones
                found.append((fit, self.names[template], matched / len(own), first, end))
        kept: list[tuple[str, float, int, int]] = []
        end_of_last = []
        for _, name, coverage, first, end in sorted(found, key=lambda f: (-f[0], f[3], f[1])):
            if all(end <= a or first >= b for a, b in end_of_last):
                end_of_last.append((first, end))
                kept.append((name, coverage, first, end))
        return sorted(kept, key=lambda k: k[2])


def license_notices(docs: DataFrame, templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES, id_col: str = "doc_id",
                    text_col: str = "text", min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per notice found: ``doc_id, license, coverage, first_word, end_word``.

    ``coverage`` is the share of the template's words that are present in
    order.  Case and punctuation don't matter.  Null and empty texts have no
    notices; repeated rows each return theirs; templates of fewer than three
    words are never found.
    """
    index = LicenseIndex(templates)
    scan = text_function(lambda: lambda text: (index.scan(text, min_coverage),),
                         notices="array<struct<license:string,coverage:double,first_word:int,end_word:int>>")
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(scan(F.col(text_col))["notices"]).alias("n")).select("doc_id", "n.*")


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, root, "documents"))
