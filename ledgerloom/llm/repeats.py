"""Substring deduplication: cut long passages that occur more than once.

Every run of ``length`` words is an edge of a de Bruijn graph whose nodes
are runs one word shorter.  The job works in three steps:

1. Texts are dealt into chunks of bounded size.  A chunk sends each of its
   distinct edges once, as packed 64-bit hashes, to the bucket that owns
   that range of hashes.  A passage held by a third of all texts therefore
   reaches its bucket once per chunk, not once per text.
2. A bucket finds the edges that came from several chunks and answers each
   chunk with one bit per edge.
3. A join on the chunk brings the answers back to the words they came from.
   Consecutive repeated edges compact into one path, the passage to cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import (
    BETWEEN_BLANKS, Words, joined, put_back, quoted, run_hashes, run_starts, schema_with, set_aside, with_columns,
    without_words, word_blocks,
)
from ledgerloom.session import ship_package
from ledgerloom.tables import read_table

#: A passage of this many words is cut wherever it occurs more than once.
PASSAGE_WORDS = 35
#: Text in a chunk and words in a bucket, which bound the memory of a task.
CHUNK_BYTES = 12 << 20
BUCKET_WORDS = 2_000_000


def _edges(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Words at which an edge starts, and the edges' hashes."""
    starts = np.flatnonzero(run_starts(words.first, length))
    return starts, run_hashes(words.hashes(), length)[starts] if len(starts) else np.empty(0, np.uint64)


def _bucket_bounds(edges: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range begins in sorted hashes, and the end."""
    borders = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.r_[0, np.searchsorted(edges, borders), len(edges)]


def _send_edges(length: int, buckets: int, text: str):
    def send(chunk: pa.Table) -> pa.Table:
        parts = [_edges(words, length)[1] for _, _, words in word_blocks(chunk.column(text), BETWEEN_BLANKS, lower=False)]
        edges = np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64)
        bounds = _bucket_bounds(edges, buckets)
        full = np.flatnonzero(np.diff(bounds))
        return pa.table({
            "chunk": pa.array(np.full(len(full), chunk.column("_chunk")[0].as_py()), pa.int64()),
            "bucket": pa.array(full, pa.int64()),
            "edges": pa.array([edges[bounds[b]:bounds[b + 1]].tobytes() for b in full], pa.binary())})
    return send


def _answer(bucket: pa.Table) -> pa.Table:
    sent = [np.frombuffer(e.as_py(), np.uint64) for e in bucket.column("edges")]
    edges = np.sort(np.concatenate(sent))
    repeated = np.unique(edges[1:][edges[1:] == edges[:-1]])
    return pa.table({"chunk": bucket.column("chunk"), "bucket": bucket.column("bucket"),
                     "repeated": pa.array([np.packbits(_among(e, repeated)).tobytes() for e in sent], pa.binary())})


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _cut(length: int, buckets: int, text: str, keep_blanks: bool):
    def cut(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        blocks = [(row, last, words, *_edges(words, length)) for row, last, words in word_blocks(chunk.column(text), BETWEEN_BLANKS, lower=False)]
        edges, times = np.unique(np.concatenate([b[4] for b in blocks]), return_counts=True) if blocks else (np.empty(0, np.uint64), np.empty(0, int))
        bounds, again = _bucket_bounds(edges, buckets), times > 1
        for bucket, bits in zip(answers.column("bucket").to_pylist(), answers.column("repeated")):
            low, high = bounds[bucket], bounds[bucket + 1]
            again[low:high] |= np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=high - low).astype(bool)
        repeated = edges[again]
        n_words, n_removed, kept = np.zeros(chunk.num_rows, np.int64), np.zeros(chunk.num_rows, np.int64), []
        for row, last, words, starts, own in blocks:
            path = starts[_among(own, repeated)]
            cover = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(cover, path, 1)
            np.add.at(cover, path + length, -1)
            gone = np.cumsum(cover[:-1]) > 0
            before = np.r_[0, np.cumsum(gone)]
            n_words[row:last] = words.counts
            n_removed[row:last] = before[words.first[1:]] - before[words.first[:-1]]
            kept.append(without_words(words, gone) if keep_blanks else joined(words, ~gone))
        new = {"n_words": pa.array(n_words), "n_removed": pa.array(n_removed),
               "kept_text": pa.concat_arrays(kept) if kept else pa.array([], pa.string())}
        return pa.table(with_columns(chunk.drop_columns(["_chunk"]), new))
    return cut


def cut_repeats(docs: DataFrame, text: str = "text", length: int = PASSAGE_WORDS,
                chunk_bytes: int = CHUNK_BYTES, bucket_words: int = BUCKET_WORDS, keep_blanks: bool = False) -> DataFrame:
    """Remove every word inside a run of ``length`` words that also starts elsewhere.

    Words are what stands between blanks.  Runs are judged on the texts as
    given, so all copies of a passage go, also within one text.  Added
    columns: ``n_words``, ``n_removed`` and ``kept_text``, the words that
    stay, joined by one blank, or with ``keep_blanks`` the text with all its
    line breaks and blanks outside the passages; they replace input columns
    of the same name.
    A null or blank text has no words and an empty ``kept_text``.  Repeated
    rows are copies of each other like any other texts.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    buckets = size // 5 // bucket_words + 1
    # A chunk follows from a row's content, so a task that runs again gets the same rows.
    content = [F.col(quoted(c)) for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    dealt = docs.withColumn("_chunk", F.pmod(F.xxhash64(*content), F.lit(chunks))).repartition(int(chunks), "_chunk")
    # Both uses of ``dealt`` take all its columns, so Spark shuffles the texts once.
    sent = dealt.groupBy("_chunk").applyInArrow(_send_edges(length, buckets, text), "chunk bigint, bucket bigint, edges binary")
    answers = sent.groupBy("bucket").applyInArrow(_answer, "chunk bigint, bucket bigint, repeated binary")
    return dealt.groupBy("_chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _cut(length, buckets, text, keep_blanks), schema_with(docs, "n_words bigint, n_removed bigint, kept_text string"))


def without_repeats(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The texts without their repeated passages; everything else in them stays as it is."""
    cut = cut_repeats(set_aside(docs, text), text, keep_blanks=True, **options)
    return cut.withColumn(text, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(text))).select(*put_back(docs.columns, text))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages found elsewhere are cut."""
    cut = cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
