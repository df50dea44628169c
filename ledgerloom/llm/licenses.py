"""Licence scan: find licence phrases and notices in texts by their rarest words.

Every licence text has a mandatory key phrase, which has to stand in a file
word for word.  A positional index lists, for the rarest words of each key
phrase, where in the licence text they stand.  Looking up those words in a
file gives candidate starts; a candidate counts where all postings of a
licence text agree on it, which no place with the key phrase can fail.  The
words around it are then compared with the licence text.  How rare a word is
comes from the documents themselves, all of which are counted.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import LETTERS_AND_DIGITS, schema_with, with_columns, word_blocks
from ledgerloom.session import ship_package
from ledgerloom.tables import read_table

#: Short phrases that name a licence; every place where one stands is counted.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of common licence notices: label, sentence, mandatory key phrase.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike", "creative commons attribution sharealike"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge to any person obtaining a copy"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
]

#: Words of each key phrase that are looked up: its rarest ones.
RARE_WORDS = 3
#: Share of a notice's words that have to stand in place.
NOTICE_SHARE = 0.8

_FOUND = "n_words bigint, licenses array<struct<label:string,phrase:boolean,start:bigint,words:bigint,score:double>>"


@dataclass
class Template:
    label: str
    phrase: bool
    words: np.ndarray  # numbers in the index's vocabulary
    key: np.ndarray    # places of the mandatory words


@dataclass
class RareWordIndex:
    vocabulary: pa.Array
    templates: list[Template]
    postings: dict[int, list[tuple[int, int]]]  # word: (template, place in it)
    needed: list[int]  # by template: postings that have to agree on a start


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def licence_words(phrases: dict[str, str], notices: list[tuple[str, str, str]]) -> list[str]:
    return sorted({w for text in [*phrases, *(n[1] for n in notices)] for w in _words(text)})


def build_index(phrases: dict[str, str], notices: list[tuple[str, str, str]], rarity: dict[str, float],
                rare_words: int = RARE_WORDS) -> RareWordIndex:
    """Index the licence texts by the rarest words of their key phrases; ``rarity`` is each word's IDF."""
    vocabulary = licence_words(phrases, notices)
    number = {w: i for i, w in enumerate(vocabulary)}
    templates, postings, needed = [], defaultdict(list), []
    for label, text, key in [*((label, text, text) for text, label in phrases.items()), *notices]:
        words, key_words = _words(text), _words(key)
        at = next(i for i in range(len(words)) if words[i:i + len(key_words)] == key_words)
        rare = sorted(range(at, at + len(key_words)), key=lambda i: (-rarity.get(words[i], math.inf), i))[:rare_words]
        for place in rare:
            postings[number[words[place]]].append((len(templates), place))
        needed.append(len(rare))
        templates.append(Template(label, text in phrases, np.array([number[w] for w in words]), np.arange(at, at + len(key_words))))
    return RareWordIndex(pa.array([w.encode() for w in vocabulary], pa.binary()), templates, dict(postings), needed)


def look_up(ids: np.ndarray, first: np.ndarray, index: RareWordIndex, share: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each licence text: the words where it starts, and how much of it stands there."""
    starts = defaultdict(list)
    text_end = np.repeat(first[1:], np.diff(first))
    text_start = np.repeat(first[:-1], np.diff(first))
    for word, places in index.postings.items():
        at = np.flatnonzero(ids == word)
        for template, place in places:
            starts[template].append(at - place)
    for template, found in starts.items():
        known = index.templates[template]
        begin, agree = np.unique(np.concatenate(found), return_counts=True)
        begin = begin[(agree >= index.needed[template]) & (begin + known.key[0] >= 0) & (begin + known.key[-1] < len(ids))]
        if not len(begin):
            continue
        place = begin[:, None] + np.arange(len(known.words))
        # Words beyond the text that holds the key phrase don't count.
        home = begin + known.key[0]
        inside = (place >= text_start[home][:, None]) & (place < text_end[home][:, None])
        same = inside & (ids[np.clip(place, 0, len(ids) - 1)] == known.words)
        score = same.mean(axis=1)
        good = same[:, known.key].all(axis=1) & (score >= (1 if known.phrase else share))
        yield template, np.maximum(begin, text_start[home])[good], score[good]


def _word_numbers(words, vocabulary: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.index_in(words.array(), value_set=vocabulary), -1).to_numpy(zero_copy_only=False)


def word_rarity(docs: DataFrame, words: list[str], text: str = "text") -> dict[str, float]:
    """IDF of each of ``words`` over all texts: log of texts per text that holds the word."""
    vocabulary = pa.array([w.encode() for w in words], pa.binary())

    def count(batches):
        total, holding = 0, np.zeros(len(words), np.int64)
        for batch in batches:
            total += batch.num_rows
            for _, _, split in word_blocks(batch.column(0), LETTERS_AND_DIGITS, lower=True):
                ids = _word_numbers(split, vocabulary)
                row = np.repeat(np.arange(len(split.first) - 1), split.counts)
                pairs = np.unique(row[ids >= 0] * len(words) + ids[ids >= 0])
                holding += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_pydict({"word": pa.array([*range(len(words)), -1]), "n": pa.array([*holding.tolist(), total])})

    # One row for each licence word.
    counts = dict(docs.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").sum("n").toLocalIterator())
    return {w: math.log((1 + counts.get(-1, 0)) / (1 + counts.get(i, 0))) for i, w in enumerate(words)}


def find_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str, str]] = NOTICES, notice_share: float = NOTICE_SHARE) -> DataFrame:
    """Add ``n_words`` and ``licenses``, every place where a licence text stands.

    A place has the licence's ``label``, whether it is a short ``phrase`` or
    a notice, its ``start`` in words from 0, its length in ``words`` and a
    ``score``, the share of the licence text found there.  Places are sorted
    by start.  The added columns replace input columns of the same name.  A
    null text is an empty one and has no places; repeated rows are each
    scanned alike.
    """
    ship_package(docs.sparkSession)
    index = build_index(phrases, notices, word_rarity(docs, licence_words(phrases, notices), text))

    def scan(batches):
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            places: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, last, words in word_blocks(batch.column(text), LETTERS_AND_DIGITS, lower=True):
                n_words[row:last] = words.counts
                for template, starts, scores in look_up(_word_numbers(words, index.vocabulary), words.first, index, notice_share):
                    known = index.templates[template]
                    owner = np.searchsorted(words.first, starts, "right") - 1
                    for at, start, score in zip(owner.tolist(), (starts - words.first[owner]).tolist(), scores.tolist()):
                        places[row + at].append({"label": known.label, "phrase": known.phrase, "start": start, "words": len(known.words), "score": score})
            for found in places:
                found.sort(key=lambda p: (p["start"], p["label"], p["words"]))
            kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("words", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_pydict(with_columns(batch, {"n_words": pa.array(n_words), "licenses": pa.array(places, kind)}))

    return docs.mapInArrow(scan, schema_with(docs, _FOUND))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda p: p["phrase"])
    labels = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["score"])), F.lit(0.0)).alias("score"), "licenses")
