"""Finding licence notices by an exact set-similarity join with notice templates."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A-Z to a-z; digits, a-z and bytes of non-ASCII letters stay; all else separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
#: Share of a template's distinct words that a block of text must hold.
CONTAINMENT = 0.8


@dataclass(frozen=True)
class Template:
    """Words to look for; a phrase must stand word for word, a notice may be reworded but for the words it ``needs``."""

    label: str
    text: str
    phrase: bool = False
    needs: str = ""


PHRASES = (Template("mit", "mit license", True), Template("apache", "apache license", True),
           Template("gpl", "general public license", True))

#: Opening words of common public licence notices.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("mit", "released under the MIT license", needs="MIT"),
    Template("bsd", "released under the BSD license", needs="BSD"),
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                       "with the License. You may obtain a copy of the License at", needs="Apache"),
    Template("apache", "licensed under the Apache license, version 2.0", needs="Apache"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation", needs="General Public"),
    Template("gpl", "licensed under the GNU general public license, version 3", needs="general public"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("cc", "This work is licensed under a Creative Commons Attribution International License",
             needs="Creative Commons"),
    Template("cc", "licensed under CC BY-NC 4.0", needs="CC"),
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Matcher:
    """Templates with their distinct words in order of frequency, rarest first."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int], containment: float):
        self.templates = []
        self.by_prefix: dict[bytes, list[int]] = {}
        for number, t in enumerate(templates):
            words = words_of(t.text.encode())
            ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            least = len(ordered) if t.phrase else math.ceil(containment * len(ordered) - 1e-9)
            self.templates.append((t, words, frozenset(ordered), least))
            for word in ordered[:len(ordered) - least + 1]:
                self.by_prefix.setdefault(word, []).append(number)

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """(label, first word, words, containment, whether a phrase) of every matching place.

        A block is as long as its template. One that shares enough words with the
        template holds one of its rarest words (prefix filter), so only blocks around
        those are looked at, if the text has enough words (length filter) and enough of
        the template's stand near (positional filter).
        """
        rare = self.by_prefix.keys() & set(words) if len(words) < 64 else self.by_prefix.keys() & frozenset(words)
        if not rare:
            return []
        at: dict[int, list[int]] = {}
        for position, word in enumerate(words):
            if word in rare:
                for number in self.by_prefix[word]:
                    at.setdefault(number, []).append(position)
        found = []
        for number, positions in sorted(at.items()):
            template, wanted, distinct, least = self.templates[number]
            if len(words) >= least:
                search = self._phrases if template.phrase else self._blocks
                found += [(template.label, *place, template.phrase) for place in search(words, positions, wanted, distinct, least, frozenset(words_of(template.needs.encode())))]
        return found

    def _phrases(self, words, positions, wanted, distinct, least, needed) -> Iterator[tuple[int, int, float]]:
        size = len(wanted)
        offsets = [i for i, w in enumerate(wanted) if w == words[positions[0]]]
        for start in sorted({p - i for p in positions for i in offsets}):
            if start >= 0 and words[start:start + size] == wanted:
                yield start, size, 1.0

    def _blocks(self, words, positions, wanted, distinct, least, needed) -> Iterator[tuple[int, int, float]]:
        """Every matching block; those at the text's end may be shorter."""
        size, done = len(wanted), 0
        for position in positions:
            first, end = max(done, position - size + 1), min(len(words), position + size)
            if first > position or len(distinct.intersection(words[first:end])) < least:
                continue
            inside = Counter(w for w in words[first:first + size] if w in distinct)
            for start in range(first, position + 1):
                if len(inside) >= least and needed <= inside.keys():
                    yield start, size, len(inside) / len(distinct)
                if (leaving := words[start]) in distinct:
                    inside[leaving] -= 1
                    if not inside[leaving]:
                        del inside[leaving]
                if start + size < len(words) and (entering := words[start + size]) in distinct:
                    inside[entering] += 1
            done = position + 1


def template_word_frequency(docs: DataFrame, templates: tuple[Template, ...], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each template word stands, over the whole corpus."""
    wanted = frozenset(w for t in templates for w in words_of(t.text.encode()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(wanted.intersection(words_of(text.as_py() or b"")))
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    rows = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, containment: float = CONTAINMENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_words`` and all ``matches`` of every whole text.

    A match has a ``label``, ``first_word`` (from 0), ``n_words``, the ``containment``
    reached and ``phrase``, whether it is a phrase found word for word. Null, empty
    and wordless texts have none. Other columns are ignored and rows that repeat an
    id are scanned each.
    """
    frequency = template_word_frequency(docs, templates, text_col)
    match_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                                     ("containment", pa.float64()), ("phrase", pa.bool_())]))
    fields = [f.name for f in match_type.value_type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates, frequency, containment)
        for batch in batches:
            sizes, matches = [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or b"")
                sizes.append(len(words))
                matches.append([dict(zip(fields, m)) for m in matcher.matches(words)])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(matches, match_type)],
                                  [id_col, "n_words", "matches"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words long, matches array<struct<"
                                "label string, first_word long, n_words long, containment double, phrase boolean>>")
