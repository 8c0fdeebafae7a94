"""Licence statements in texts, found through a positional index of their rarest words.

A template is a licence's wording with a mandatory key phrase; a short phrase is a template that is all key phrase.
The templates' words are the only ones looked at:

1. Every text is split into words once. Kept are the places of licence words, as two small arrays per text.
2. All texts together give each licence word its inverse document frequency. A template is indexed by its words of
   highest frequency weight: one more than may differ from the text, so that no match can be missed.
3. A text looks up these words. Shifted by its place in the template, each posting names the place where the template
   would start; there, all its words are compared. A template counts if its key phrase stands in full and enough of
   the other words, by weight, stand in their places.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. Defined results for unusual
input: null and empty texts have no words and no licence; very long texts are read whole; rows without an id, or with
the same one, are each judged on their own; other columns are ignored; an empty table stays empty.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.llm import tables, words
from tenantfold.runtime import cut_lineage

# Names under which licences are cited.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further wordings of licences: (label, key phrase, whole sentence). Sentences are those of the published licences.
WORDINGS = (
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
    ("apache", "except in compliance with the license",
     "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "creative commons attribution", "creative commons attribution"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("gpl", "free software foundation",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "this software for any purpose",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "mozilla public license", "mozilla public license"),
)
MIN_SHARE = 0.6  # of a wording's weight that must stand in place

# all ASCII characters but digits and letters separate words
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOUND = "doc_id long, n_words long, places binary, terms binary"
_RESULT = "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, labels array<string>, score double"


@dataclass(frozen=True)
class Template:
    label: str
    terms: tuple[int, ...]   # its words, as numbers of the licence vocabulary
    key: range               # where its key phrase stands
    phrase: bool             # one of the phrases whose places are counted
    anchors: tuple[int, ...] = ()  # places of its rarest words, by which it is looked up


def _templates(phrases: dict[str, str], wordings: tuple) -> tuple[list[str], list[Template]]:
    """The licence vocabulary, and all phrases and wordings over it."""
    texts = [(label, phrase, phrase, True) for phrase, label in phrases.items()] + [(*wording, False) for wording in wordings]
    vocabulary = sorted({word for _, _, text, _ in texts for word in text.split()})
    number, templates = {word: i for i, word in enumerate(vocabulary)}, []
    for label, key, text, phrase in texts:
        own, wanted = text.split(), key.split()
        start = next(i for i in range(len(own)) if own[i : i + len(wanted)] == wanted)
        templates.append(Template(label, tuple(number[w] for w in own), range(start, start + len(wanted)), phrase))
    return vocabulary, templates


def _anchored(template: Template, weights: np.ndarray, min_share: float) -> Template:
    """The template with its heaviest words as anchors: without all of them, less than ``min_share`` of it is left."""
    own = weights[list(template.terms)]
    order = np.argsort(-own, kind="stable")
    if len(template.key) == len(own):
        return Template(template.label, template.terms, template.key, template.phrase, (int(order[0]),))
    left = 1 - np.cumsum(own[order]) / own.sum()
    return Template(template.label, template.terms, template.key, template.phrase, tuple(int(i) for i in order[: 1 + int(np.argmax(left < min_share))]))


def _licence_words(batches, vocabulary: list[str]):
    """For every text, where it has licence words and which."""
    joined = np.frombuffer("".join(vocabulary).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in vocabulary])
    known = words.hashes(joined, ends - [len(w) for w in vocabulary], ends)
    order = np.argsort(known)
    for batch in words.slices(batches):
        data, offsets = words.buffer(batch.column("text"))
        data = words.lower_ascii(data)
        starts, stops, counts = words.spans(data, offsets, SEPARATORS)
        _, position = words.places(counts)
        short = np.flatnonzero(stops - starts <= max(map(len, vocabulary)))
        hashed = words.hashes(data, starts, stops)[short]
        slot = order[np.searchsorted(known[order], hashed).clip(0, len(order) - 1)]
        hits, term = short[known[slot] == hashed], slot[known[slot] == hashed]
        for number in np.unique(term):  # equal hashes are confirmed letter by letter
            own, word = np.flatnonzero(term == number), np.frombuffer(vocabulary[number].encode(), np.uint8)
            fits = stops[hits[own]] - starts[hits[own]] == len(word)
            fits[fits] = (data[starts[hits[own[fits]], None] + np.arange(len(word))] == word).all(axis=1)
            term[own[~fits]] = len(vocabulary)
        hits, term = hits[term < len(vocabulary)], term[term < len(vocabulary)]
        text_of = np.searchsorted(np.cumsum(counts), hits, "right")
        sizes = np.bincount(text_of, minlength=len(counts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts.astype(np.int64)), words.packed(position[hits].astype(np.uint32).view(np.uint8), 4 * sizes),
             words.packed(term.astype(np.uint16).view(np.uint8), 2 * sizes)],
            ["doc_id", "n_words", "places", "terms"],
        )


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, place and number of every licence word of a batch."""
    places, terms = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind) for c, kind in (("places", np.uint32), ("terms", np.uint16)))
    sizes = np.array([len(x) // 2 for x in batch.column("terms").to_pylist()], np.int64)
    return np.repeat(np.arange(batch.num_rows), sizes), places.astype(np.int64), terms.astype(np.int64)


def _frequencies(batches, size: int):
    """How many texts of each batch have each licence word."""
    for batch in batches:
        text, _, term = _unpacked(batch)
        counts = np.bincount(np.unique(text * size + term) % size, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(counts)], ["term", "n"])


def _judged(batches, templates: list[Template], weights: np.ndarray, min_share: float):
    """Which templates stand in each text."""
    for batch in batches:
        n = batch.num_rows
        text, place, term = _unpacked(batch)
        spot = (text << 40) + place + (1 << 20)  # one ascending number for text and place, with room for starts before the text
        phrases, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        score, labels, base = np.zeros(n), [set() for _ in range(n)], [set() for _ in range(n)]
        for template in templates:
            terms = np.array(template.terms)
            starts = np.unique(np.concatenate([spot[term == terms[a]] - a for a in template.anchors]))
            at = starts[:, None] + np.arange(len(terms))
            found = np.searchsorted(spot, at).clip(0, max(len(spot) - 1, 0))
            same = (spot[found] == at) & (term[found] == terms) if len(starts) else np.zeros(at.shape, bool)
            share = same @ weights[terms] / weights[terms].sum()
            good = same[:, template.key].all(axis=1) & (share >= min_share)
            owner, start = starts[good] >> 40, (starts[good] & ((1 << 40) - 1)) - (1 << 20)
            np.maximum.at(score, owner, share[good].clip(0, 1))
            if template.phrase:
                np.add.at(phrases, owner, 1)
                np.minimum.at(first, owner, start)
                np.maximum.at(last, owner, start)
            for i in np.unique(owner):
                labels[i].add(template.label)
                if template.phrase:
                    base[i].add(template.label)
        none = phrases == 0
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(phrases), pa.array(first, mask=none), pa.array(last, mask=none),
             pa.array(map(sorted, base), pa.list_(pa.string())), pa.array(map(sorted, labels), pa.list_(pa.string())), pa.array(score)],
            [field.split()[0] for field in _RESULT.split(", ")],
        )


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, wordings: tuple = WORDINGS, min_share: float = MIN_SHARE) -> DataFrame:
    """The licences of every row of ``docs``.

    Columns: ``doc_id``, ``n_words``, ``n_phrases`` (places of the phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start), ``phrase_labels``, ``labels`` (with those of the wordings) and ``score``, the greatest
    share of a template that stands in the text.
    """
    if any(re.search("[^a-z0-9 ]", text) for text in [*phrases, *(text for _, _, text in wordings)]):
        raise ValueError("phrases and wordings are lower-case words with single spaces")
    vocabulary, templates = _templates(phrases, wordings)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = cut_lineage(texts.mapInArrow(lambda batches: _licence_words(batches, vocabulary), _FOUND))
    size = len(vocabulary)
    counts = found.mapInArrow(lambda batches: _frequencies(batches, size), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    seen, total = {r.term: r.n for r in counts.collect()}, found.count()  # one row per licence word
    weights = np.array([math.log((2 + total) / (1 + seen.get(i, 0))) for i in range(size)])
    anchored = [_anchored(template, weights, min_share) for template in templates]
    return found.mapInArrow(lambda batches: _judged(batches, anchored, weights, min_share), _RESULT)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its licence phrases and the licences that it names or quotes."""
    found = find_licenses(tables.documents(spark, root))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
