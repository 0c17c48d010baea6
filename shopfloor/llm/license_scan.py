"""Licence notices in texts: exact phrases, and blocks that hold most of a template.

The words of a template are ordered by how many documents of the corpus have them,
rarest first. A block can hold the wanted share of a template only if it has one of
its first few words, has enough template words at all, and at each match enough words
are left in both the block and the template. Blocks that fail a test are given up at
once; the others are compared in full, so every block that meets the threshold is
found and no other one.

Blocks are twice as long as the template and start every template length, so each
notice up to that length lies in one block as a whole. Time grows with a text's
length, however many notices and phrases it has. Null text counts as empty.
Rows that repeat are answered alike. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.documents import map_batches, read_documents, text_bytes, text_slices

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The notices that licences ask to be put into works, by label.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}
#: Share of a template's distinct words that a block must hold.
THRESHOLD = 0.8

_IN_WORDS = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Lower-cases A-Z and turns every other ASCII character outside words into a space.
_WORDS = bytes(c if c >= 128 or c in _IN_WORDS else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and all characters beyond ASCII, in lower case."""
    return text.translate(_WORDS).split()


def common_words(block: list[int], place: dict[int, int], least: int) -> int:
    """How many of a template's words a block has, or 0 as soon as they can't reach ``least``.

    ``block`` has the ranks of its words in ascending order, ``place`` the place of each
    rank among the template's words in the same order."""
    held = 0
    for i, rank in enumerate(block):
        if rank in place:
            if held + min(len(block) - i, len(place) - place[rank]) < least:
                return 0
            held += 1
    return held if held >= least else 0


class TemplateJoin:
    """Finds the blocks of a text that hold ``threshold`` of a template's distinct words."""

    def __init__(self, templates: dict[str, str], threshold: float, frequency: dict[bytes, int]):
        texts = {label: words_of(text.encode()) for label, text in templates.items()}
        order = sorted({x for words in texts.values() for x in words}, key=lambda x: (frequency.get(x, 0), x))
        self.ranks, self.templates = {x: i for i, x in enumerate(order)}, []
        for label, words in texts.items():
            own = sorted({self.ranks[x] for x in words})
            least = math.ceil(threshold * len(own) - 1e-9)
            self.templates.append((label, len(words), {x: i for i, x in enumerate(own)}, least,
                                   frozenset(own[:len(own) - least + 1])))
        self.firsts = frozenset(order[i] for x in self.templates for i in x[4])

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Label, first and last matching word, and share held, for each block."""
        found, present = [], {self.ranks[x] for x in self.firsts.intersection(words)}
        hits = [(i, self.ranks[x]) for i, x in enumerate(words) if x in self.ranks] if present else []
        for label, length, place, least, first in self.templates:
            if first.isdisjoint(present):
                continue
            begin = end = 0
            for start in range(0, max(1, len(words) - length), length):
                while begin < len(hits) and hits[begin][0] < start:
                    begin += 1
                while end < len(hits) and hits[end][0] < start + 2 * length:
                    end += 1
                block = {rank for _, rank in hits[begin:end]}
                if len(block) < least or first.isdisjoint(block):
                    continue
                held = common_words(sorted(block), place, least)
                if held:
                    own = [i for i, rank in hits[begin:end] if rank in place]
                    found.append((label, own[0], own[-1], held / len(place)))
        return found


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[str, int]]:
    """Label and first word of every place where a phrase's words stand in a row."""
    found, text = [], b" " + b" ".join(words) + b" "
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at, counted, word = text.find(wanted), 0, 0
        while at >= 0:
            word += text.count(b" ", counted, at)
            found.append((label, word))
            counted, at = at, text.find(wanted, at + 1)
    return sorted(found, key=lambda x: x[1])


def word_frequency(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each of a few words occurs."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for b in text_slices(batch):
                for text in text_bytes(b):
                    counts.update(words.intersection(words_of(text)))
        yield {"word": list(counts), "n": list(counts.values())}

    return {bytes(x.word): x.n for x in map_batches(docs.select("text"), "word binary, n long", rows)
            .groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``n_words``, ``n_base`` places of phrases, ``first_word`` and
    ``last_word`` where the first and last of them start, ``base_labels``, ``labels`` (those of
    template blocks too), ``score`` (1 with a phrase, else the largest share of a template
    held) and ``blocks``, each as label:first word:last word."""
    tokens = frozenset(x for text in templates.values() for x in words_of(text.encode()))
    join = TemplateJoin(templates, threshold, word_frequency(docs, tokens))

    def judge(words: list[bytes]) -> tuple:
        places, blocks = phrase_places(words, phrases), join.find(words)
        base = {label for label, _ in places}
        return (len(words), len(places), places[0][1] if places else None, places[-1][1] if places else None,
                ",".join(sorted(base)), ",".join(sorted(base | {x[0] for x in blocks})),
                1.0 if places else max((x[3] for x in blocks), default=0.0),
                ",".join(f"{label}:{start}:{end}" for label, start, end, _ in blocks))

    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for b in text_slices(batch):
                yield {"doc_id": b.column("doc_id")} | dict(zip(names, zip(*(judge(words_of(x)) for x in text_bytes(b)))))

    return map_batches(docs.select("doc_id", "text"), "doc_id long, n_words long, n_base long, first_word long, "
                       "last_word long, base_labels string, labels string, score double, blocks string", rows)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``scan_licenses`` of the documents table."""
    return scan_licenses(read_documents(spark, tables_dir))
