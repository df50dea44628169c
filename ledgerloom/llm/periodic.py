"""Periodic runs: find stretches where the same few words come again and again, and collapse them.

The search is the online one for squares (a stretch of words followed by its
copy).  Whenever two neighbouring blocks of a power-of-two length are
complete, a catcher keeps their fingerprint.  Each word appended after them
is one suffix comparison: does the text now end in what the catcher holds?
A catcher of ``size`` words listens for shifts from ``size / 2 + 1`` to
``size`` and is then relieved by the next one, so at any time one catcher
listens for each size, and a text of n words takes n log n comparisons.

A shift at which a catcher answers is the period of a new square.  Squares
of one period that overlap merge into one run, whose ends are then found word
by word, on the words themselves and not on their fingerprints.  What a word
meets on being appended depends on earlier words only, so the comparisons of
one size are made for all words of a batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import BETWEEN_BLANKS, Words, joined, mix, schema_with, with_columns, word_blocks
from ledgerloom.session import ship_package

#: A run has at least this many words, and its period at least this many times.
RUN_WORDS = 6
RUN_COPIES = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Number equal words alike, with a number of its own before and after each text.

    Also returns where in the sequence each text begins.
    """
    texts = len(words.first) - 1
    sequence = -1 - np.arange(len(words.starts) + texts + 1)
    place = np.arange(len(words.starts)) + np.repeat(np.arange(1, texts + 1), words.counts)
    sequence[place] = words.array().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return sequence, words.first[:-1] + np.arange(1, texts + 1)


def _agreement(sequence: np.ndarray, at: np.ndarray, shift: np.ndarray, step: int) -> np.ndarray:
    """For how many words from ``at`` on, forwards or backwards, the word ``shift`` later is the same."""
    length, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
    last = len(sequence) - 1
    while len(open_):
        width = max(16, (1 << 16) // len(open_))
        place = at[open_, None] + step * (length[open_, None] + np.arange(width))
        # The numbers around a text differ from all others, so no agreement reaches beyond it.
        same = sequence[np.clip(place, 0, last)] == sequence[np.clip(place + shift[open_, None], 0, last)]
        same &= (place >= 0) & (place + shift[open_, None] <= last)
        agreed = np.where(same.all(axis=1), width, same.argmin(axis=1))
        length[open_] += agreed
        open_ = open_[agreed == width]
    return length


def _catch(prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the catchers of one size begin that answered, and at which shift."""
    stride, below = max(size // 2, 1), size // 2
    suffixes = prints[below + 1:]
    listening = np.repeat(prints[::stride], stride)[:len(suffixes)]
    heard = np.flatnonzero(suffixes == listening)
    begin = heard // stride * stride
    return begin, heard - begin + below + 1


def find_runs(sequence: np.ndarray, longest: int) -> np.ndarray:
    """All runs of four or more copies as rows of start, end and smallest period.

    Shorter runs may be among them.  ``longest`` is the length of the longest text.
    """
    runs = np.empty((0, 3), np.int64)
    prints, size = mix(sequence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), 1
    while len(prints) and RUN_COPIES * (size // 2 + 1) <= longest:
        begin, shift = _catch(prints, size)
        if len(runs) and len(begin):
            # A square inside a run of a shorter period only repeats that run.
            before = np.searchsorted(runs[:, 0], begin, "right")
            reach = np.r_[0, np.maximum.accumulate(runs[:, 1])]
            new = reach[before] < begin + shift + size
            begin, shift = begin[new], shift[new]
        # Catchers side by side that answer at one shift have found the same run.
        fresh = np.r_[True, (np.diff(begin) != max(size // 2, 1)) | (np.diff(shift) != 0)][:len(begin)]
        begin, shift = begin[fresh], shift[fresh]
        found = [runs]
        for part in range(0, len(begin), 4096):
            at, period = begin[part:part + 4096], shift[part:part + 4096]
            start = at - _agreement(sequence, at - 1, period, -1)
            end = at + _agreement(sequence, at, period, 1) + period
            square = end - start >= 2 * period
            found.append(np.stack([start, end, period], axis=1)[square])
        runs = np.unique(np.concatenate(found), axis=0)
        prints = mix(prints[:-size] * np.uint64(0xD6E8FEB86659FD93) + prints[size:])
        size *= 2
    return runs


def _runs_of(words: Words, min_words: int, min_copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs by text and start (rows of start, length, period), runs up to each text, and the words to keep."""
    sequence, begins = _sequence(words)
    runs = find_runs(sequence, int(words.counts.max(initial=0)))
    start, end, period = runs.T
    long = end - start >= np.maximum(min_words, min_copies * period)
    start, end, period = start[long], end[long], period[long]
    text = np.searchsorted(begins, start, "right") - 1
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, start + period - text - 1, 1)
    np.add.at(cover, end - text - 1, -1)
    table = np.stack([start - begins[text], end - start, period], axis=1)
    return table, np.searchsorted(text, np.arange(len(begins) + 1)), np.cumsum(cover[:-1]) == 0


def collapse_runs(docs: DataFrame, text: str = "text", min_words: int = RUN_WORDS, min_copies: int = RUN_COPIES) -> DataFrame:
    """Find every periodic run of a text and keep only the first period of each.

    Words are what stands between blanks.  A run is a stretch of at least
    ``min_words`` words that repeats its shortest period ``min_copies`` times
    or more (four at least) and can't be made longer.  Added columns, which
    replace input columns of the same name: ``n_words``; ``runs``, sorted by
    ``start`` (in words from 0) and ``period``; ``collapsed``, the words that
    are not in a run after its first period, joined by one blank.  A null or
    blank text has no words, no runs and an empty ``collapsed``.  Rows are
    judged one by one, so repeated rows give the same result each time.
    """
    if min_copies < RUN_COPIES:
        raise ValueError(f"runs of fewer than {RUN_COPIES} copies aren't all found")
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, kept = [np.empty(0, np.int64)], [pa.array([], pa.list_(_RUN))], [pa.array([], pa.string())]
            for _, _, words in word_blocks(batch.column(text), BETWEEN_BLANKS, lower=False):
                table, ends, keep = _runs_of(words, min_words, min_copies)
                counts.append(words.counts)
                fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table.T], fields=list(_RUN))
                runs.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields))
                kept.append(joined(words, keep))
            new = {"n_words": pa.array(np.concatenate(counts)), "runs": pa.concat_arrays(runs), "collapsed": pa.concat_arrays(kept)}
            yield pa.RecordBatch.from_pydict(with_columns(batch, new))

    return docs.mapInArrow(collapse, schema_with(docs, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"))


def run_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of runs of the same length the first counts, then the one of the shorter period.
    """
    found = collapse_runs(docs.select("doc_id", text), text)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
