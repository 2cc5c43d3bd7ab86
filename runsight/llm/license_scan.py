"""Find licence notices in documents through a positional index of rare words.

Licence notices and phrases are templates: lists of words. Each template is
looked up by its rarest words, those that the fewest documents hold. Where such
words stand in a document at the same distances as in the template, they agree
on where the template would start. At those places only, its key phrase is
verified word by word and the share of its words in place is measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsight.llm import textarrays as ta


class Template(NamedTuple):
    """A licence label, the words of a notice, the phrase in it that must be there, and whether it is a bare phrase."""

    label: str
    text: str
    key: str
    phrase: bool = False


#: Phrases that name a licence wherever they stand.
PHRASES = (
    Template("mit", "mit license", "mit license", True),
    Template("apache", "apache license", "apache license", True),
    Template("gpl", "general public license", "general public license", True),
)
#: Opening sentences and short notices of common licences, in words.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", "except in compliance with the license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu", "free software you can redistribute it"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
    Template("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
)
#: Rare words by which a notice is looked up, and how many of them must agree on its place.
RARE_WORDS = 4
AGREEING = 2
#: The share of a notice's words that must stand in place.
COVERAGE = 0.7


def _hashes(text: str) -> np.ndarray:
    data, offsets = ta.text_bytes(pa.array([text]))
    return ta.words(data, offsets, ta.ALPHANUMERIC).hash


def vocabulary(templates: tuple[Template, ...]) -> np.ndarray:
    """The sorted hashes of all words in the templates."""
    return np.unique(np.concatenate([_hashes(t.text) for t in templates]))


class WordLookup:
    """Finds which of many word hashes belong to a small vocabulary."""

    def __init__(self, known: np.ndarray):
        self.known, self.seen = known, np.zeros(1 << 16, bool)
        self.seen[known >> np.uint64(48)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of known words, and the number of each in the vocabulary."""
        place = np.flatnonzero(self.seen[hashes >> np.uint64(48)])
        number = np.minimum(np.searchsorted(self.known, hashes[place]), len(self.known) - 1)
        same = self.known[number] == hashes[place]
        return place[same], number[same]


def document_frequencies(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How many documents hold each word of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, total = WordLookup(known), np.zeros(len(known), np.int64)
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column("text"))
            for first, last in ta.blocks(offsets):
                found = ta.words(data, offsets[first : last + 1], ta.ALPHANUMERIC)
                place, number = lookup(found.hash)
                pairs = np.unique(found.row[place] * len(known) + number)
                total += np.bincount(pairs % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "documents"])

    frequencies = np.zeros(len(known), np.int64)
    # One row per word of the fixed vocabulary.
    for r in docs.select("text").mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents")).collect():
        frequencies[r[0]] = r[1]
    return frequencies


class TemplateIndex:
    """The templates with the positions of their rare words and of their key phrase."""

    def __init__(self, templates: tuple[Template, ...], known: np.ndarray, frequencies: np.ndarray):
        self.lookup, self.entries = WordLookup(known), []
        for t in templates:
            words, key = _hashes(t.text), _hashes(t.key)
            at = next(k for k in range(len(words)) if (words[k : k + len(key)] == key).all())
            number = np.searchsorted(known, words)
            rare = np.argsort(frequencies[number], kind="stable")[: 1 if t.phrase else RARE_WORDS]
            self.entries.append((t, words, at, key, [(int(number[k]), int(k)) for k in rare]))

    def find(self, found: ta.Words) -> list[tuple[int, int, Template, float]]:
        """(row, start word, template, share of its words in place) for each place where a template stands."""
        place, number = self.lookup(found.hash)
        order = np.argsort(number, kind="stable")
        place, ends = place[order], np.searchsorted(number[order], np.arange(len(self.lookup.known) + 1))
        result = []
        for t, words, at, key, rare in self.entries:
            starts = np.concatenate([place[ends[n] : ends[n + 1]] - k for n, k in rare])
            starts, votes = np.unique(starts, return_counts=True)
            starts = starts[votes >= min(AGREEING, len(rare))]
            spots = starts[:, None] + np.arange(len(words))
            within = (spots >= 0) & (spots < len(found.hash))
            spots = np.clip(spots, 0, max(0, len(found.hash) - 1))
            anchor = np.clip(starts + at, 0, max(0, len(found.hash) - 1))
            row = found.row[anchor]
            match = within & (found.row[spots] == row[:, None]) & (found.hash[spots] == words)
            share = match.mean(axis=1)
            good = match[:, at : at + len(key)].all(axis=1) & (share >= COVERAGE)
            result += [(int(r), int(s - found.first[r]), t, float(x)) for r, s, x in zip(row[good], starts[good], share[good])]
        return result


FOUND_SCHEMA = "doc_id long, n_words long, phrase_starts array<int>, phrase_labels array<string>, labels array<string>, score double"


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """The licences that each document names or quotes.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as
    a-z. Columns: ``doc_id``, ``n_words``, ``phrase_starts`` (where phrases
    start, in words from 0, sorted; a place where two start counts twice),
    ``phrase_labels`` and ``labels`` (those of phrases, and of phrases and
    notices; each once, sorted) and ``score`` (the largest share of a
    template's words found in place, 0 without any). Null and empty texts have
    no words and no labels; other columns are ignored.
    """
    templates = phrases + notices
    known = vocabulary(templates)
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates, known, document_frequencies(docs, known)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column("text"))
            for first, last in ta.blocks(offsets):
                found = ta.words(data, offsets[first : last + 1], ta.ALPHANUMERIC)
                rows = range(last - first)
                starts, named, labels, score = [[] for _ in rows], [set() for _ in rows], [set() for _ in rows], [0.0 for _ in rows]
                for row, start, t, share in index.value.find(found) if len(found.hash) else []:
                    labels[row].add(t.label)
                    score[row] = max(score[row], share)
                    if t.phrase:
                        starts[row].append(start)
                        named[row].add(t.label)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(np.diff(found.first), pa.int64()),
                        pa.array([sorted(x) for x in starts], pa.list_(pa.int32())),
                        pa.array([sorted(x) for x in named], pa.list_(pa.string())),
                        pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
                        pa.array(score, pa.float64()),
                    ],
                    ["doc_id", "n_words", "phrase_starts", "phrase_labels", "labels", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND_SCHEMA)
