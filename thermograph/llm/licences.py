"""Licence scans: known licence sentences become identifiers, and identifier sequences match rules.

Each sentence of a text is normalised (lower case, words only) and looked up as a whole, also where it
is wrapped over several lines, indented or behind comment signs. A licence is recognised where its
sentence identifiers occur in the order that its rule gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.tables import with_results

GPL_TERMS = "you can redistribute it and/or modify it under the terms of the GNU General Public License"
BSD_TERMS = "Redistribution and use in source and binary forms, with or without modification, are permitted"

# Known sentences by identifier, some in several wordings. `#` stands for a version number.
SENTENCES = {
    "apache-licensed": (
        "Licensed under the Apache License, Version #.",
        'Licensed under the Apache License, Version # (the "License")',
        'The ASF licenses this file to you under the Apache License, Version # (the "License")',
    ),
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-#",
        "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-#",
    ),
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-title": ("The MIT License", "MIT License", "The MIT License (MIT)"),
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "gpl-licensed": "This work is licensed under the GNU General Public License, version #.",
    "gpl-free": "This program is free software",
    "gpl-redistribute": (
        GPL_TERMS,
        f"{GPL_TERMS} as published by the Free Software Foundation",
        f"{GPL_TERMS} as published by the Free Software Foundation, either version # of the License, or (at your option) any later version.",
        f"{GPL_TERMS} as published by the Free Software Foundation, version #.",
        f"{GPL_TERMS} version # as published by the Free Software Foundation.",
    ),
    "cc-by-nc": ("Licensed under CC BY-NC #.", "This work is licensed under a Creative Commons Attribution-NonCommercial # International License."),
    "cc-by-sa": ("Licensed under CC BY-SA #.", "This work is licensed under a Creative Commons Attribution-ShareAlike # International License."),
    "cc-by": ("Licensed under CC BY #.", "This work is licensed under a Creative Commons Attribution # International License."),
    "bsd-redistribution": (BSD_TERMS, f"{BSD_TERMS} provided that the following conditions are met:"),
    "reserved": "All rights reserved.",
}

# Ordered rules: the licence and the sentence identifiers that must follow each other in a text.
RULES = (
    ("Apache-2.0", ("apache-licensed",)),
    ("Apache-2.0", ("apache-compliance", "apache-copy")),
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-title", "mit-grant")),
    ("GPL", ("gpl-licensed",)),
    ("GPL", ("gpl-free", "gpl-redistribute")),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY", ("cc-by",)),
    ("BSD", ("bsd-redistribution",)),
    ("proprietary", ("reserved",)),
)

# Notices of other licences reserve all rights too, so this name only counts where it is the only one.
RESERVED = "proprietary"

_SENTENCE_END = re.compile(r"[.;:!?]\s+")
_WORD = re.compile(r"\w+")
_VERSION = re.compile(r"\b\d+(?:\.\d+)*\b")
_OTHER = re.compile(r"[^\w#]+")


def normalise(sentence: str) -> str:
    """Lower case, version numbers as ``#``, words separated by one space."""
    return _OTHER.sub(" ", _VERSION.sub("#", sentence.lower())).strip()


def known_sentences(text: str, known: Mapping[str, str]) -> list[str]:
    """Identifiers of the sentences in ``text`` that ``known`` has in normalised form, in text order.

    A sentence begins and ends at a line's bounds or a sentence mark; of several from one place the longest counts.
    """
    starts, longest, found = {s.split(" ", 1)[0] for s in known}, max(map(len, known), default=0), []
    for part in _SENTENCE_END.split(text.replace("#", " ")):
        lines = [(line, word[0].lower()) for line in part.split("\n") if (word := _WORD.search(line))]
        at = 0
        while at < len(lines):
            end, name, sentence = at + 1, None, ""
            if lines[at][1] in starts:
                for i in range(at, len(lines)):
                    sentence = f"{sentence} {normalise(lines[i][0])}".strip()
                    if len(sentence) > longest:
                        break
                    if sentence in known:
                        end, name = i + 1, known[sentence]
            if name:
                found.append(name)
            at = end
    return found


def matches(found: Sequence[str], rules: Sequence[tuple[str, Sequence[str]]]) -> list[int]:
    """Positions in ``rules`` of those whose identifiers all occur in ``found`` in their order."""
    out = []
    for i, (_, wanted) in enumerate(rules):
        left = iter(found)
        if all(any(x == w for x in left) for w in wanted):
            out.append(i)
    return out


def scan_licences(
    df: DataFrame,
    sentences: Mapping[str, str | Sequence[str]] = SENTENCES,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
    column: str = "text",
) -> DataFrame:
    """Adds ``licences`` (sorted names) and ``licence_sentences`` (identifiers in text order).

    Every sentence of every whole text is looked up. Texts without a known sentence, empty and null
    texts have two empty arrays. Columns of ``df`` with these names are replaced. The sentences and
    rules are a hand-kept list that is sent to every task.
    """
    known = {normalise(text): name for name, texts in sentences.items() for text in ([texts] if isinstance(texts, str) else texts)}

    @F.pandas_udf("licences array<string>, licence_sentences array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(text: str | None) -> tuple[list[str], list[str]]:
            found = known_sentences(text or "", known)
            names = {rules[i][0] for i in matches(found, rules)}
            return sorted(names - {RESERVED} or names), found

        for texts in batches:
            yield pd.DataFrame([one(text) for text in texts], columns=["licences", "licence_sentences"])

    return with_results(df, scan(F.col(column)), ["licences", "licence_sentences"])
