"""Importance resampling: draw the texts that look most like a target collection.

Texts and target are described by their words and word pairs, hashed into
buckets.  A bucket that the target uses more than the texts do is worth more,
and a text weighs as much as its features are worth on average.  Adding
Gumbel noise to the weights and taking the highest sums draws without
replacement, in proportion to the weights.

The lowest sum that still is among the highest k is found by selection, not
by sorting everything: in each round every task reports the median of the
keys it has left, and the median of these, weighted by how many keys each
stands for, splits all keys.  At least a fixed share of them lies on the
wrong side and is out, until a split falls on the k-th key itself.  Only the
winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import LETTERS_AND_DIGITS, Words, schema_with, with_columns, word_blocks
from ledgerloom.operators.windows import number_rows
from ledgerloom.session import checkpoint_folder, ship_package
from ledgerloom.storage import Scratch
from ledgerloom.tables import read_table

BUCKETS = 10_000
#: Words a text needs to be drawn, and the share of such texts that is drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7


def _crc_steps() -> list[np.ndarray]:
    """What 1, 2, 4, ... zero bytes do to a CRC-32, as one table for each of its four bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    byte = np.arange(256, dtype=np.uint32)
    # One zero byte moves all bits down by eight and folds the lowest byte back in.
    steps = [np.stack([table, byte, byte << 8, byte << 16])]
    for _ in range(30):
        steps.append(_moved(steps[-1], steps[-1]))
    return steps


def _moved(crc: np.ndarray, step: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][crc >> 8 & 255] ^ step[2][crc >> 16 & 255] ^ step[3][crc >> 24]


_STEPS = _crc_steps()


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from the CRC of each and the length of the second."""
    moved = left.copy()
    for bit, step in enumerate(_STEPS):
        if not (right_bytes >> bit).any():
            break
        on = np.flatnonzero(right_bytes >> bit & 1)
        moved[on] = _moved(moved[on], step)
    return moved ^ right


def feature_buckets(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, then those of all word pairs, and the text of each."""
    coded = words.array().dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary.to_pylist()
    alone = np.array([zlib.crc32(w) for w in distinct], np.uint32)[ids] if len(ids) else np.empty(0, np.uint32)
    with_blank = np.array([zlib.crc32(w + b" ") for w in distinct], np.uint32)[ids] if len(ids) else alone
    text = np.repeat(np.arange(len(words.first) - 1), words.counts)
    pair = np.flatnonzero(text[1:] == text[:-1])
    pairs = joined_crc(with_blank[pair], alone[pair + 1], (words.ends - words.starts)[pair + 1])
    return np.concatenate([alone, pairs]) % np.uint32(buckets), np.concatenate([text, text[pair]])


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, words in word_blocks(batch.column(0), LETTERS_AND_DIGITS, lower=True):
                total += np.bincount(feature_buckets(words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used), "n": pa.array(total[used])})

    counts = np.zeros(buckets, np.int64)
    # One row for each bucket, however many texts there are.
    for bucket, n in docs.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").sum("n").toLocalIterator():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket is worth: the log of its share in the target over that in the source, in thousandths."""
    s_all, t_all, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean gain of a text's features rounded down; drop the text.

    A text without words has no features and weighs 0.
    """
    ship_package(docs.sparkSession)
    buckets = len(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, batch.num_rows), np.int64)
            for row, last, words in word_blocks(batch.column(text), LETTERS_AND_DIGITS, lower=True):
                bucket, owner = feature_buckets(words, buckets)
                worth = np.zeros(last - row, np.int64)
                np.add.at(worth, owner, gains[bucket])
                n_words[row:last] = words.counts
                n_features[row:last] = np.bincount(owner, minlength=last - row)
                weight[row:last] = worth // np.maximum(n_features[row:last], 1)
            new = {"n_words": pa.array(n_words), "n_features": pa.array(n_features), "weight": pa.array(weight)}
            yield pa.RecordBatch.from_pydict(with_columns(batch.drop_columns([text]), new))

    return docs.mapInArrow(score, schema_with(docs.drop(text), "n_words bigint, n_features bigint, weight bigint"))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that follows from ``key`` and ``seed`` alone."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def _middle(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The weighted median of ``keys`` (rows of score and id), highest score and lowest id first."""
    order = np.lexsort((keys[:, 1], -keys[:, 0]))
    return keys[order[np.searchsorted(np.cumsum(sizes[order]), (int(sizes.sum()) + 1) // 2)]]


def _before(keys: np.ndarray, pivot: np.ndarray | tuple) -> np.ndarray:
    return (keys[:, 0] > pivot[0]) | ((keys[:, 0] == pivot[0]) & (keys[:, 1] < pivot[1]))


def cutoff_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The ``k``-th of all ``(score, id)`` rows, highest score and lowest id first.

    Every round is one pass over the keys.  A task holds one batch at a time:
    its median is the weighted median of its batches' medians.  A task's
    report covers the keys on both sides of the current split, so that the
    next round can begin on either.
    """
    ship_package(keys.sparkSession)
    low: tuple | None = None     # all keys up to this one are known to be winners
    high: tuple | None = None    # all keys from this one on are out
    pivot: tuple | None = None

    while True:
        def report(batches, low=low, high=high, pivot=pivot):
            sides: list[list] = [[], []]
            equal = 0
            for batch in batches:
                left = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1)], axis=1)
                if low is not None:
                    left = left[~_before(left, low) & ~(left == low).all(axis=1)]
                if high is not None:
                    left = left[_before(left, high)]
                first = _before(left, pivot) if pivot else np.zeros(len(left), bool)
                same = (left == pivot).all(axis=1) if pivot else first
                equal += int(same.sum())
                for side, part in zip(sides, (left[first], left[~first & ~same])):
                    if len(part):
                        side.append((*_middle(part, np.ones(len(part), np.int64)), len(part)))
            rows = [(2, 0, 0, equal)]
            for number, side in enumerate(sides):
                if side:
                    table = np.array(side, np.int64)
                    rows.append((number, *_middle(table[:, :2], table[:, 2]).tolist(), int(table[:, 2].sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["side", "score", "id", "n"])

        # Three rows from each task.
        told = np.array(keys.mapInArrow(report, "side bigint, score bigint, id bigint, n bigint").collect(), np.int64).reshape(-1, 4)
        sizes = [int(told[told[:, 0] == side, 3].sum()) for side in range(3)]
        if pivot and sizes[0] < k <= sizes[0] + sizes[2]:
            return pivot
        if pivot and k <= sizes[0]:
            high, side = pivot, 0
        elif pivot:
            low, side, k = pivot, 1, k - sizes[0] - sizes[2]
        else:
            side = 1
        medians = told[told[:, 0] == side]
        pivot = tuple(_middle(medians[:, 1:3], medians[:, 3]).tolist())


def resample(docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", buckets: int = BUCKETS,
             percent: float = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the texts with at least ``least_words`` words, in proportion to their likeness to ``target``.

    Returns ``docs`` without the text, with ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``, which is 1, 2, 3
    ... by falling score for the drawn texts and null for all others; they
    replace input columns of the same name.  ``id`` is a whole number; equal
    scores go by the smaller one, and a null one counts as -1.  A null text is
    an empty one.  Repeated rows are drawn each on its own, but have the same
    score.  Without a target all texts weigh by how rare their features are.
    """
    spark = docs.sparkSession
    checkpoint_folder(spark)
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    key = F.coalesce(F.col(id).cast("bigint"), F.lit(-1).cast("bigint"))
    scored = weigh(docs, gains, text).withColumn("score", F.col("weight") + gumbel_noise(key.cast("string"), seed))
    scored = Scratch(spark, "resample").store(scored)
    able = F.col("n_words") >= least_words
    k = int(Fraction(str(percent)) * scored.where(able).count() // 100)
    unranked = F.lit(None).cast("bigint")
    if not k:
        return scored.withColumn("rank", unranked)
    score, last = cutoff_key(scored.where(able).select("score", key.alias("id")), k)
    # Repeated rows can share the last key; those past the k-th get no rank.
    drawn = able & ((F.col("score") > score) | ((F.col("score") == score) & (key <= last)))
    winners = number_rows(scored.where(drawn), [], [F.desc("score"), key], "rank")
    return winners.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank"))).unionByName(scored.where(~drawn).withColumn("rank", unranked))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    drawn = resample(docs, read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
