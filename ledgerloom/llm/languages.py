"""Language identification by rank-order profiles of character n-grams.

A language's profile lists the n-grams that are most frequent in its texts.
A text is compared with each profile by how far its own most frequent
n-grams are out of place there, and takes the language with the least
distance.  N-grams are runs of two to four UTF-8 bytes of lower-cased words
with the blank around them, counted in a fixed number of slots.  Profiles
are counted from all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import BLOCK_BYTES, put_back, quoted, schema_with, set_aside, text_bytes, with_columns
from ledgerloom.session import ship_package
from ledgerloom.tables import read_table

#: The answer for a text without letters.
UNDETERMINED = "und"
SIZES = (2, 3, 4)
SLOTS = 1 << 15
#: N-grams in a profile.
PROFILE = 400

_CODES = np.arange(256)
#: Lower-cased letters; all other ASCII characters count as a blank.
_LETTERS = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, np.where((_CODES >= 0x80) | ((_CODES >= 0x61) & (_CODES <= 0x7A)), _CODES, 0x20)).astype(np.uint8)


def gram_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every n-gram of the texts, text by text, and where each text's begin."""
    padded = np.full(len(data) + 2 * (len(offsets) - 1) + 3, 0x20, np.uint8)  # a blank on either side of each text
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    padded[np.arange(len(data)) + 2 * text + 1] = _LETTERS[data]
    capital = (padded[1:] >= 0x80) & (padded[1:] <= 0x9E) & (padded[:-1] == 0xC3)  # À to Þ
    padded[1:][capital] += 32
    n = len(padded) - 3
    blank = padded == 0x20
    codes, slots, kept = padded[:n].astype(np.uint32), [], []
    double = np.zeros(n, bool)
    for size in range(2, max(SIZES) + 1):
        codes = (codes << np.uint32(8)) | padded[size - 1:size - 1 + n]
        double = double | (blank[size - 2:size - 2 + n] & blank[size - 1:size - 1 + n])
        if size in SIZES:
            slots.append(((codes * np.uint32(0x9E3779B1) + np.uint32(size)) * np.uint32(0x85EBCA6B)) >> np.uint32(17))
            kept.append(~double)
    slots, kept = np.stack(slots, axis=1), np.stack(kept, axis=1)
    counts = np.r_[0, np.cumsum(kept.sum(axis=1))]
    return slots[kept].astype(np.int64), counts[offsets + 2 * np.arange(len(offsets))]


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        last = min(max(int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES)), row + 1), len(offsets) - 1)
        part = offsets[row:last + 1]
        yield row, last, data[part[0]:part[-1]], part - part[0]
        row = last


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", profile: int = PROFILE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-gram slots, in order, from all texts with a label."""
    ship_package(docs.sparkSession)
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            labels = batch.column("lang").to_pylist()
            for row, _, data, offsets in _blocks(batch.column("text")):
                slots, first = gram_slots(data, offsets)
                for i in range(len(first) - 1):
                    total = totals.setdefault(labels[row + i], np.zeros(SLOTS, np.int64))
                    total += np.bincount(slots[first[i]:first[i + 1]], minlength=SLOTS)
            for label, total in totals.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([label] * len(used), pa.string()), "slot": pa.array(used), "n": pa.array(total[used])})

    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = labelled.mapInArrow(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "slot"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= profile).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "slot"))).alias("slots"))
    # A row for each language.
    return {r["lang"]: np.array([s["slot"] for s in r["slots"]]) for r in top.orderBy("lang").toLocalIterator()}


def _places(profiles: dict[str, np.ndarray], profile: int) -> np.ndarray:
    """For each language, the rank of every slot; slots outside the profile come last."""
    places = np.full((len(profiles), SLOTS), profile, np.int32)
    for row, slots in zip(places, profiles.values()):
        row[slots] = np.arange(len(slots))
    return places


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", profile: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every text; only the text itself is looked at.

    ``score`` is 1 for n-grams ranked exactly as in the profile and 0 for
    none in common.  A text that is null or has no letter is ``und`` with
    score 0, as is any text if there is no profile.  Of equally near
    languages the first by name is taken.  The added columns replace input
    columns of the same name.
    """
    ship_package(docs.sparkSession)
    names, places = list(profiles), _places(profiles, profile)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text)
            found, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            for row, _, data, offsets in _blocks(column):
                slots, first = gram_slots(data, offsets)
                plain = np.r_[0, np.cumsum((_LETTERS[data] != 0x20) & (data < 0x80))][offsets]
                for i in range(len(first) - 1 if names else 0):
                    if first[i] == first[i + 1] or plain[i] == plain[i + 1] and not any(map(str.isalpha, column[row + i].as_py())):
                        continue
                    times = np.bincount(slots[first[i]:first[i + 1]], minlength=SLOTS)
                    used = np.flatnonzero(times)
                    top = used[np.argsort(-times[used], kind="stable")[:profile]]
                    apart = np.abs(places[:, top] - np.arange(len(top))).sum(axis=1)
                    best = int(apart.argmin())
                    found[row + i], scores[row + i] = names[best], 1 - apart[best] / (profile * len(top))
            yield pa.RecordBatch.from_pydict(with_columns(batch, {"lang_pred": pa.array(found, pa.string()), "score": pa.array(scores)}))

    return docs.mapInArrow(identify, schema_with(docs, "lang_pred string, score double"))


def is_held_out(doc_id: str = "doc_id"):
    """A fixed third of the documents, by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def drop_unidentified(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The texts with letters, with the columns they had; a null ``lang`` becomes the language found.

    Profiles come from all texts with a label.  If there are none, no
    language can be told: texts with letters stay, and so does their null.
    """
    profiles = learn_profiles(docs, text, lang)
    if not profiles:
        return docs.where(F.col(quoted(text)).rlike(r"\p{L}"))
    found = identify_languages(set_aside(docs, text, lang), profiles, text).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn(lang, F.coalesce(F.col(quoted(lang)), "lang_pred")).select(*put_back(docs.columns, text, lang))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~is_held_out()))
    return identify_languages(docs.select("doc_id", is_held_out().alias("held_out"), "text"), profiles).drop("text")
