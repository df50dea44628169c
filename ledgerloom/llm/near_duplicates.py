"""N-gram Jaccard join: texts that share most of their runs of five words.

1. Every text becomes the set of its five-word shingles; texts with equal
   sets form one class and go on as one.
2. MinHash values are combined into bands.  Classes that agree on a band
   are linked through the least of them; rows and bands follow from the
   wanted recall at the threshold.
3. Classes linked so, directly or over others, are compared on their whole
   shingle sets, block by block (see ``links``).  All pairs at or over the
   threshold count, also those that no band had brought together.
4. Confirmed links are joined into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.links import count_links, deal_blocks
from ledgerloom.llm.words import LETTERS_AND_DIGITS, Words, mix, put_back, random_values, run_hashes, run_starts, set_aside, word_blocks
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import ship_package
from ledgerloom.storage import Scratch
from ledgerloom.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Share of the pairs at the threshold that the bands have to bring together.
RECALL = 0.999
#: Share of the pairs half as similar that they may bring together.
NOISE = 0.2


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, noise: float = NOISE) -> tuple[int, int]:
    """Bands and rows in a band: the fewest rows that keep both promises."""
    rows = 1
    while True:
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)) if threshold < 1 else 1
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= noise:
            return bands, rows
        rows += 1


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and where each text's begin (one entry more).

    A text with fewer words than ``size`` is one shingle, one without words none.
    """
    own = words.hashes()
    starts = np.flatnonzero(run_starts(words.first, size))
    values = run_hashes(own, size)[starts] if len(starts) else np.empty(0, np.uint64)
    row = np.searchsorted(words.first, starts, "right") - 1
    for short in np.flatnonzero((words.counts > 0) & (words.counts < size)).tolist():
        whole = run_hashes(own[words.first[short]:words.first[short + 1]], int(words.counts[short]))
        values, row = np.r_[values, whole], np.r_[row, short]
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.r_[True, (values[1:] != values[:-1]) | (row[1:] != row[:-1])] if len(values) else np.empty(0, bool)
    return values[new], np.searchsorted(row[new], np.arange(len(words.first)))


def _signer(size: int, bands: int, rows: int):
    scale, shift = random_values(bands * rows, 11) | np.uint64(1), random_values(bands * rows, 12)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in word_blocks(batch.column("text"), LETTERS_AND_DIGITS, lower=True):
                values, first = shingles(words, size)
                full = np.flatnonzero(np.diff(first))
                begins = first[full]
                signs = np.zeros((len(full), bands), np.uint64)
                for k in range(bands * rows if len(full) else 0):
                    least = np.minimum.reduceat(values * scale[k] + shift[k], begins)
                    signs[:, k // rows] = mix(signs[:, k // rows] * np.uint64(3) + least + np.uint64(k))
                classes = np.zeros(high - low, np.int64)
                if len(full):
                    classes[full] = np.add.reduceat(mix(values ^ scale[0]), begins).view(np.int64)
                lists = np.zeros(high - low + 1, np.int32)
                lists[1:][full] = bands
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(low, high - low), "text_key": batch.column("text_key").slice(low, high - low),
                    "class": pa.array(classes, mask=np.diff(first) == 0),
                    "bands": pa.ListArray.from_arrays(pa.array(np.cumsum(lists, dtype=np.int32)), pa.array(signs.ravel().view(np.int64)))})
    return sign


def _shingle_sets(size: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in word_blocks(batch.column("text"), LETTERS_AND_DIGITS, lower=True):
                values, first = shingles(words, size)
                sets = [values[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_pydict({
                    **{c: batch.column(c).slice(low, high - low) for c in ("group", "member", "weight")}, "shingles": pa.array(sets, pa.binary())})
    return collect


def jaccard_matrix(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Exact Jaccard similarity of all pairs of sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    keep = times[place] > 1  # what only one set has can't be common to two
    owner, place = owner[keep], shared[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        low, high = np.searchsorted(place, (begin, begin + columns))
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[low:high], place[low:high] - begin] = 1
        common += held @ held.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per text: ``doc_id``, ``group_id``, ``n_links``, ``n_copies`` and ``kept``.

    ``group_id`` is the least doc_id that a text reaches over links; a link
    joins texts whose sets of ``size``-word shingles have a Jaccard
    similarity of at least ``threshold``.  ``n_links`` counts the different
    other texts linked directly, ``n_copies`` the rows with the very same
    text, itself included.  ``kept`` marks the text that stands for its
    group; if rows repeat it with the same doc_id, each is marked.  A text
    without words, or a null one, is a group of its own.  A null doc_id
    stands after all others.  ``text_key`` is Spark's xxhash64 of the text.
    """
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    bands, rows = choose_bands(threshold, recall)
    keyed = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    signed = scratch.store(keyed.mapInArrow(_signer(size, bands, rows), "doc_id bigint, text_key bigint, class bigint, bands array<bigint>"))

    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    texts = signed.where("class is not null").groupBy("class", "text_key").agg(first, F.count(F.lit(1)).alias("n_copies"), F.first("bands").alias("bands"))
    texts = scratch.store(texts)
    classes = texts.groupBy("class").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("weight"))

    banded = texts.select("class", F.posexplode("bands").alias("band", "sign")).distinct()
    least = banded.groupBy("band", "sign").agg(F.min("class").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = connected_components(banded.join(least, ["band", "sign"]).select("class", "least"), "class", "least")

    members = classes.join(candidates.withColumnRenamed("node", "class"), "class").select(
        "group", F.col("class").alias("member"), "weight", F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"))
    found = keyed.join(members, keyed["doc_id"].eqNullSafe(members["doc_id"]) & (keyed["text_key"] == members["text_key"]))
    sets = scratch.store(found.select("group", "member", "weight", "text").mapInArrow(_shingle_sets(size), "group bigint, member bigint, weight bigint, shingles binary"))

    def similar(some: pa.Table) -> np.ndarray:
        return jaccard_matrix([np.frombuffer(s.as_py(), np.uint64) for s in some.column("shingles")]) >= threshold

    links = scratch.store(count_links(deal_blocks(sets), similar))
    groups = connected_components(links, "member", "reaches").withColumnRenamed("node", "class")
    linked = links.groupBy(F.col("member").alias("class")).agg(F.sum("links").alias("links"))
    classes = classes.join(groups, "class", "left").join(linked, "class", "left").select(
        "class", "first", "weight", "links", F.coalesce("group", "class").alias("group"))
    heads = classes.groupBy("group").agg(F.min("first").alias("head"))
    known = classes.join(heads, "group").select("class", "head", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    known = texts.select("class", "text_key", "n_copies").join(known, "class")

    out = signed.select("doc_id", "text_key", "class").join(known, ["class", "text_key"], "left")
    head = F.col("head.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("head.text_key") == F.col("text_key"))
    return out.select("doc_id", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("group_id"),
                      F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
                      (F.col("head").isNull() | head).alias("kept"), "text_key")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One text of each group of near duplicates, with the columns it had.

    Texts without words all stay.  Of rows that repeat a kept doc_id and text,
    one stays.
    """
    marked = near_duplicates(docs, doc_id, text, **options)
    gone = marked.where("not kept").select("doc_id", "text_key").distinct()
    apart = set_aside(docs, doc_id, text).withColumn("text_key", F.xxhash64(text))
    stay = apart.join(gone, apart[doc_id].cast("bigint").eqNullSafe(gone["doc_id"]) & (apart["text_key"] == gone["text_key"]), "left_anti")
    return stay.dropDuplicates([doc_id, "text_key"]).select(*put_back(docs.columns, doc_id, text))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and its links."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_key")
