"""Search for licence notices by template.

A template is licence wording with two kinds of markup: ``[...]`` may be missing and
``{n}`` stands for up to n words of any kind, such as a name. It is compiled into an
automaton over words. A notice is accepted where all other wording stands exactly as
written, whatever the case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import textarrays as ta
from churnwise.llm.workspace import documents

# Phrases that name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Public licence notices, with optional and replaceable parts marked.
TEMPLATES = {
    "mit-notice": "[released] [distributed] [licensed] under the [terms of the] mit license",
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions"
    ),
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-notice": "licensed under the [terms of the] gnu general public license [as published by {6}] [either] version {1}",
    "cc-by": "licensed under [a] [the] cc by {1} 0",
    "cc-by-nc": "licensed under [a] [the] cc by nc",
    "creative-commons": "licensed under a creative commons {8} license",
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met"
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee "
        "is hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-no-endorsement": (
        "neither the name of {8} nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission"
    ),
    "gpl-text": "under the terms of the gnu general public license as published by the free software foundation",
    "lgpl": "under the terms of the gnu lesser general public license [as published by the free software foundation]",
    "agpl": "under the terms of the gnu affero general public license [as published by the free software foundation]",
    "gfdl": (
        "permission is granted to copy distribute and or modify this document under the terms of the gnu free "
        "documentation license"
    ),
    "mpl-2.0": "source code form is subject to the terms of the mozilla public license v 2 0",
    "epl": "under the terms of the eclipse public license",
    "ofl": "licensed under the sil open font license [version] {2}",
    "boost": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license"
    ),
    "zlib": (
        "provided as is without any express or implied warranty in no event will the authors be held liable for "
        "any damages arising from the use of this software"
    ),
    "unlicense": "unencumbered software released into the public domain",
    "cc0": "waived all copyright and related or neighboring rights",
}

WORD = ta.byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class Automaton:
    """Word automaton of one template: ``moves[state]`` lists (word or None for any, next state)."""

    def __init__(self, template: str) -> None:
        self.moves: list[list[tuple[str | None, int]]] = [[]]
        self.skips: dict[int, set[int]] = {}
        parts = re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template)
        opened = []
        for part in parts:
            here = len(self.moves) - 1
            if part == "[":
                opened.append(here)
            elif part == "]":
                self.skips.setdefault(opened.pop(), set()).add(here)
            else:
                for _ in range(int(part[1:-1]) if part[0] == "{" else 1):
                    self._add(None if part[0] == "{" else part)
                if part[0] == "{":
                    for state in range(here, len(self.moves) - 1):
                        self.skips.setdefault(state, set()).add(len(self.moves) - 1)
        if opened:
            raise ValueError(f"an optional part isn't closed: {template}")
        self.end = len(self.moves) - 1
        self.first = {w for s in self._open({0}) for w, _ in self.moves[s]}
        if None in self.first or self.end in self._open({0}):
            raise ValueError(f"a template must begin with fixed wording: {template}")

    def _add(self, word: str | None) -> None:
        self.moves[-1].append((word, len(self.moves)))
        self.moves.append([])

    def _open(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def match(self, words: list[str], start: int) -> int | None:
        """End of the longest notice that begins at ``start``, or None."""
        states, end = self._open({0}), None
        for at in range(start, len(words)):
            states = self._open({to for s in states for w, to in self.moves[s] if w is None or w == words[at]})
            if not states:
                break
            if self.end in states:
                end = at + 1
        return end


def longest(notices: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """``notices`` (start, end, label) in order of start, but the longest alone where those of one label overlap."""
    kept: dict[str, list[tuple[int, int, str]]] = {}
    for start, end, label in notices:
        own = kept.setdefault(label, [])
        if own and start < own[-1][1]:
            own[-1] = max(own[-1], (start, end, label), key=lambda n: n[1] - n[0])
        else:
            own.append((start, end, label))
    return [n for own in kept.values() for n in own]


def scan(docs: DataFrame, *keep: str, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Per row of ``docs``: words, phrase places, notices found by template, labels and score.

    Words are runs of digits, letters and all characters beyond ASCII. ``score`` is the
    number of notices among notices and bare phrases, or 0.25 where there are phrases alone;
    null and empty texts have no words, no labels and a score of 0. Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    automata = {label: Automaton(t) for label, t in templates.items()}
    split = {tuple(p.split()): label for p, label in phrases.items()}
    # A word that every match must begin with; texts without any are only counted.
    starters = sorted({w for a in automata.values() for w in a.first} | {p[0] for p in split})
    types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
    found = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    schema = docs.select(*keep).schema
    for part in found.split(", "):
        schema = schema.add(*part.split())

    def look(words: list[str], at: list[int]) -> tuple:
        base, notices = [], []
        for i in at:
            base += [(i, label) for p, label in split.items() if tuple(words[i : i + len(p)]) == p]
            for label, automaton in automata.items():
                if words[i] in automaton.first and (end := automaton.match(words, i)):
                    notices.append((i, end, label))
        notices, places = longest(notices), [i for i, _ in base]
        own = {label for _, label in base}
        bare = sum(not any(a <= i < b for a, b, _ in notices) for i in places)
        return (
            len(base),
            min(places, default=None),
            max(places, default=None),
            ",".join(sorted(own)),
            ",".join(sorted(own | {label for *_, label in notices})),
            len(notices) / (len(notices) + bare) if notices else 0.25 * bool(base),
        )

    def matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum([len(w.encode()) for w in starters])
        spans = ta.Spans(np.frombuffer("".join(starters).encode(), np.uint8))
        known = spans.hash(np.concatenate([[0], ends[:-1]]), ends)
        for rows, data, bounds in ta.slices(batches, "_text"):
            data = _LOWER[data]
            starts, stops, text = ta.words(data, bounds, WORD)
            first = np.searchsorted(text, np.arange(len(bounds)))
            hits = np.flatnonzero(np.isin(ta.Spans(data).hash(starts, stops), known))
            result = [(0, None, None, "", "", 0.0)] * (len(bounds) - 1)
            for t in np.unique(text[hits]):
                a, b = first[t], first[t + 1]
                words = [data[x:y].tobytes().decode() for x, y in zip(starts[a:b], stops[a:b])]
                result[t] = look(words, (hits[(hits >= a) & (hits < b)] - a).tolist())
            columns = [pa.array(c, t) for c, t in zip(zip(*result), types)]
            counts = pa.array(np.diff(first).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], counts, *columns], names=schema.names)

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(matches, schema)


def run_license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan(documents(spark, source), "doc_id")
