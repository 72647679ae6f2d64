"""Find license notices by matching templates whose markup allows for variation.

A template is the wording of a notice with two kinds of markup:

* ``<<beginOptional>> ... <<endOptional>>``: words that may be left out;
* ``<<var;N>>``: a replaceable region of up to N words of any wording, such as
  a name, a year or a version.

All other words are mandatory and must appear in this order, compared without
case and punctuation.  The templates are compiled together into one automaton
over words whose states are worked out when a text first reaches them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import id_and_text, plain_words, texts_of

# Names of licenses: a text that says them mentions the license.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of notices that put a text under a license.
NOTICES = {
    "apache": [
        "Licensed under the Apache License <<beginOptional>>Version 2.0<<endOptional>> <<beginOptional>>(the License)"
        "<<endOptional>> you may not use this file except in compliance with the License",
        "Licensed under the Apache License Version <<var;2>> <<beginOptional>>(the License)<<endOptional>>",
    ],
    "gpl": [
        "This <<var;3>> is free software <<beginOptional>>you can<<endOptional>> redistribute it and/or modify it under "
        "the terms of the GNU General Public License as published by the Free Software Foundation",
        "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License "
        "<<beginOptional>>version <<var;2>><<endOptional>>",
    ],
    "lgpl": ["under the terms of the GNU <<beginOptional>>Lesser<<endOptional>> <<beginOptional>>Library<<endOptional>> "
             "General Public License as published by the Free Software Foundation either version <<var;6>> of the "
             "<<beginOptional>>GNU<<endOptional>> Lesser General Public License",
             "licensed under the GNU Lesser General Public License"],
    "mit": [
        "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files <<beginOptional>>(the Software)<<endOptional>> to deal in the Software without restriction",
        "<<beginOptional>>is<<endOptional>> released under the <<beginOptional>>terms of the<<endOptional>> MIT License",
    ],
    "bsd": ["Redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"],
    "isc": ["Permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby "
            "granted"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License v <<var;2>>"],
    "cc-by": ["licensed under <<beginOptional>>a<<endOptional>> CC BY <<beginOptional>>NC<<endOptional>> "
              "<<beginOptional>>SA<<endOptional>> <<beginOptional>>ND<<endOptional>> <<var;2>>",
              "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> Creative Commons "
              "Attribution <<var;4>> License"],
    "cc0": ["To the extent possible under law <<var;12>> waived all copyright and related or neighboring rights to"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;(\d+))>>")

SCHEMA = ("doc_id long, n_words long, "
          "matches array<struct<kind:string, label:string, first_word:long, last_word:long>>")


class TemplateAutomaton:
    """One word automaton for many templates; each template has a ``(kind, label)`` tag."""

    def __init__(self, templates: Iterable[tuple[tuple[str, str], str]]):
        self.on_word: list[dict[bytes, list[int]]] = []
        self.on_any: list[list[int]] = []
        self.free: list[list[int]] = []
        self.tags: dict[int, tuple[str, str]] = {}
        starts = []
        for tag, markup in templates:
            start = self._state()
            self.tags[self._compile(start, markup)] = tag
            starts.append(start)
        self.start = self._closed(starts)
        self.first_words = {w for s in self.start for w in self.on_word[s]}
        self.steps: dict[tuple[frozenset, bytes | None], frozenset] = {}
        self.known = {w for state in self.on_word for w in state}
        if any(self.on_any[s] for s in self.start) or self.start & self.tags.keys():
            raise ValueError("a template must begin with a mandatory or optional word")

    def _state(self) -> int:
        self.on_word.append({})
        self.on_any.append([])
        self.free.append([])
        return len(self.free) - 1

    def _compile(self, at: int, markup: str) -> int:
        """Add the states of one template behind state ``at``; return its last state."""
        opened: list[int] = []
        end = 0
        for part in [*_MARKUP.finditer(markup), None]:
            for word in plain_words(markup[end:part.start() if part else None].encode()):
                after = self._state()
                self.on_word[at].setdefault(word, []).append(after)
                at = after
            if part is None:
                break
            end = part.end()
            if part[1] == "beginOptional":
                opened.append(at)
            elif part[1] == "endOptional":
                after = self._state()
                self.free[at].append(after)
                self.free[opened.pop()].append(after)
                at = after
            else:
                after = self._state()
                for _ in range(int(part[2])):
                    self.free[at].append(after)
                    step = self._state()
                    self.on_any[at].append(step)
                    at = step
                self.free[at].append(after)
                at = after
        if opened:
            raise ValueError(f"unclosed optional region in template: {markup}")
        return at

    def _closed(self, states: Iterable[int]) -> frozenset:
        found, todo = set(), list(states)
        while todo:
            s = todo.pop()
            if s not in found:
                found.add(s)
                todo += self.free[s]
        return frozenset(found)

    def _step(self, states: frozenset, word: bytes) -> frozenset:
        key = states, word if word in self.known else None
        if (after := self.steps.get(key)) is None:
            after = self.steps[key] = self._closed(
                t for s in states for t in (*self.on_word[s].get(word, ()), *self.on_any[s]))
        return after

    def matches(self, words: list[bytes]) -> Iterator[tuple[str, str, int, int]]:
        """``(kind, label, first word, last word)`` of every place where a template fits.

        A template that fits several ways from one word counts once there, with its shortest fit.
        """
        first = self.first_words
        for i in [i for i, w in enumerate(words) if w in first]:
            states, j, seen = self.start, i, set()
            while states and j < len(words):
                states = self._step(states, words[j])
                for tag in {self.tags[s] for s in states if s in self.tags} - seen:
                    seen.add(tag)
                    yield *tag, i, j
                j += 1


@lru_cache(maxsize=4)
def _automaton(templates: tuple) -> TemplateAutomaton:
    return TemplateAutomaton(templates)


def default_templates() -> tuple:
    """License names (kind ``name``) and notices (kind ``notice``)."""
    return (*((("name", label), phrase) for phrase, label in NAMES.items()),
            *((("notice", label), text) for label, texts in NOTICES.items() for text in texts))


def find_licenses(docs: DataFrame, templates: tuple | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place of every document where a template fits: ``doc_id, n_words, matches``.

    One row per input row, repeated rows included.  A null or empty text has no
    words and no matches.  Other columns of ``docs`` are ignored.
    """
    chosen = templates or default_templates()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(chosen)
        for batch in batches:
            ids, counts, found = [], [], []
            for doc_id, body in texts_of([batch]):
                words = plain_words(body.as_py())
                ids.append(doc_id)
                counts.append(len(words))
                found.append([dict(zip(("kind", "label", "first_word", "last_word"), m, strict=True))
                              for m in automaton.matches(words)])
            place = pa.struct([("kind", pa.string()), ("label", pa.string()),
                               ("first_word", pa.int64()), ("last_word", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(found, pa.list_(place))],
                ["doc_id", "n_words", "matches"])

    return id_and_text(docs, id_col, text_col).mapInArrow(scan, SCHEMA)


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: where licenses are named, the labels found and how sure the finding is.

    ``score`` is 1 where the whole mandatory wording of a notice was found, 0.5
    where only a license name appears and 0 otherwise.
    """
    found = find_licenses(docs)
    names = F.filter("matches", lambda m: m.kind == "name")
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda m: m.label))), ",")
    starts = F.transform(names, lambda m: m.first_word)
    return found.select(
        "doc_id", "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.when(F.exists("matches", lambda m: m.kind == "notice"), 1.0)
        .when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"))
