"""Benchmark decontamination: find test passages in training texts with suffix arrays.

Each task builds a suffix array over its shard of the training texts and
looks up every suffix of the test set in it by binary search.  The words of
both sides are numbered by the test set's own vocabulary, so comparisons are
exact, and a training word that no test text uses ends a match.  Stretches
of a training text too short to hold any test window are left out before
sorting, which keeps the array to the few places where a match is possible.

The test set is shipped to the tasks, so its size is measured first.  A
larger set is cut into parts of at most ``part_words`` words, and the
training texts are read once for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import (
    LETTERS_AND_DIGITS, put_back, schema_with, set_aside, split_words, text_bytes, with_columns, word_blocks,
)
from ledgerloom.session import shared_root, ship_package
from ledgerloom.tables import read_table

#: Consecutive words of a test text that count as a leak.
WINDOW_WORDS = 10
#: Words of the test set that one pass over the training texts looks for.
PART_WORDS = 4_000_000

_FOUND = "leak_spans array<struct<start:bigint,end:bigint>>, leaked_items array<string>, longest_match bigint"


@dataclass
class TestSet:
    """A part of the test set: its vocabulary and its distinct windows.

    ``places`` holds the positions in ``words`` where windows start, in the
    order of the suffixes there, so equal windows stand together.
    ``borders`` tells where each distinct window's places begin, and the end;
    ``suffixes`` holds its first place, ``owners`` the items in which it occurs.
    """

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray       # for each word, where its item ends
    places: np.ndarray
    borders: np.ndarray
    suffixes: np.ndarray
    sizes: np.ndarray      # words in the window at each suffix
    owners: list[np.ndarray]
    items: list[str]
    shortest: np.ndarray   # by first word: the fewest words of a window that starts with it


def index_test_set(items: list[str], texts: pa.Array, window: int) -> TestSet:
    """Number the words of the test texts and list their distinct windows."""
    data, offsets = text_bytes(texts)
    split = split_words(data, offsets, LETTERS_AND_DIGITS, lower=True)
    coded = split.array().dictionary_encode()
    words = coded.indices.to_numpy(zero_copy_only=False).astype(np.int32)
    ends = np.repeat(split.first[1:], split.counts)
    owner = np.repeat(np.arange(len(items)), split.counts)
    short = np.repeat(split.counts < window, split.counts)
    sizes = np.where(short, np.repeat(split.counts, split.counts), window)
    starts = np.flatnonzero(np.arange(len(words)) + sizes <= ends)
    # Suffixes end with their item: a separator follows each.
    slots = np.arange(len(words)) + owner
    spaced = np.full(len(words) + len(items), -1, np.int32)
    spaced[slots] = words
    rank = np.empty(len(spaced), np.int64)
    rank[suffix_array(spaced)] = np.arange(len(spaced))
    starts = starts[np.argsort(rank[slots[starts]])]
    windows: dict[bytes, list[int]] = {}
    for at in starts.tolist():
        windows.setdefault(words[at:at + sizes[at]].tobytes(), []).append(at)
    borders = np.cumsum([0, *map(len, windows.values())])
    suffixes = starts[borders[:-1]]
    shortest = np.full(len(coded.dictionary) + 1, np.iinfo(np.int32).max, np.int64)
    np.minimum.at(shortest, words[suffixes], sizes[suffixes])
    return TestSet(coded.dictionary, words, ends, starts, borders, suffixes, sizes[suffixes],
                   [np.unique(owner[places]) for places in windows.values()], items, shortest)


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Positions of ``words`` in the order of the suffixes that start there.

    Prefix doubling: a suffix is ranked by its first 1, 2, 4, ... words until
    all ranks differ.  Negative words are separators, each unlike any other.
    """
    n = len(words)
    cut = words < 0
    keys = words.astype(np.int64) + int(cut.sum())
    keys[cut] = np.arange(int(cut.sum()))
    span = 1
    while True:
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]]) if n else 0
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:-span] = rank[span:] + 1
        keys = rank * (n + 1) + after
        span *= 2


def _order(shard: np.ndarray, places: np.ndarray, test: TestSet, wanted: np.ndarray) -> np.ndarray:
    """-1, 0 or 1: how the shard's suffix at each place compares with a test window."""
    result = np.zeros(len(wanted), np.int8)
    open_ = np.arange(len(wanted))
    step = 0
    while len(open_):
        open_ = open_[test.sizes[wanted[open_]] > step]
        at = places[open_] + step
        ours = np.where(at < len(shard), shard[np.minimum(at, len(shard) - 1)], -1)
        theirs = test.words[test.suffixes[wanted[open_]] + step]
        result[open_] = np.sign(ours - theirs)
        open_ = open_[ours == theirs]
        step += 1
    return result


def find_windows(shard: np.ndarray, order: np.ndarray, test: TestSet) -> tuple[np.ndarray, np.ndarray]:
    """The range of the suffix array that starts with each test window, by binary search."""
    wanted = np.arange(len(test.suffixes))
    bounds = []
    for upper in (False, True):
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            compared = _order(shard, order[middle], test, wanted[open_])
            right = compared <= 0 if upper else compared < 0
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        bounds.append(low)
    return bounds[0], bounds[1]


def _narrow(test: TestSet, low: np.ndarray, high: np.ndarray, length: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The first of the test places ``low`` to ``high`` that goes on, after ``length`` words, with ``word`` or a later one."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        start = test.places[middle]
        at = start + length[open_]
        goes_on = np.where(at < test.ends[start], test.words[np.minimum(at, len(test.words) - 1)], -1)
        before = goes_on < word[open_]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


def _longest(shard: np.ndarray, test: TestSet, place: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Words over which each located match goes on, beyond its window, in the item that follows it furthest."""
    length = test.sizes[window].copy()
    low, high = test.borders[window], test.borders[window + 1]
    open_ = np.arange(len(place))
    while len(open_):
        at = place[open_] + length[open_]
        word = np.where(at < len(shard), shard[np.minimum(at, len(shard) - 1)], -1)
        open_, word = open_[word >= 0], word[word >= 0]
        known = low[open_], high[open_], length[open_]
        first, last = _narrow(test, *known, word), _narrow(test, *known, word + 1)
        fits = first < last
        open_ = open_[fits]
        low[open_], high[open_] = first[fits], last[fits]
        length[open_] += 1
    return length


def _search_block(first: np.ndarray, ids: np.ndarray, test: TestSet) -> Iterator[tuple[int, np.ndarray, np.ndarray, set[int], int]]:
    """For each text with a leak: its row, span starts and ends, items and longest match."""
    stops = np.flatnonzero(np.r_[ids < 0, True])
    text_end = np.repeat(first[1:], np.diff(first))
    position = np.arange(len(ids))
    run = np.minimum(stops[np.searchsorted(stops, position)], text_end) - position
    able = np.flatnonzero((ids >= 0) & (run >= test.shortest[ids]))
    if not len(able):
        return
    # Whole stretches from a possible start to the end of its run, one separator after each.
    cover = np.zeros(len(ids) + 1, np.int64)
    np.add.at(cover, able, 1)
    np.add.at(cover, able + run[able], -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    last = np.r_[(np.diff(kept) > 1) | (text_end[kept[1:]] != text_end[kept[:-1]]), True]
    slot = np.arange(len(kept)) + np.r_[0, np.cumsum(last[:-1])]
    shard = np.full(len(kept) + int(last.sum()), -1, np.int32)
    source = np.zeros(len(shard), np.int64)
    shard[slot], source[slot] = ids[kept], kept
    order = suffix_array(shard)
    low, high = find_windows(shard, order, test)
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    place = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))]
    start, length = source[place], _longest(shard, test, place, window)
    row = np.searchsorted(first, start, "right") - 1
    by_row = np.lexsort((start, row))
    for part in np.split(by_row, np.flatnonzero(np.diff(row[by_row])) + 1):
        if len(part):
            at = int(row[part[0]])
            begin = start[part] - first[at]
            yield at, begin, begin + test.sizes[window[part]], {int(i) for w in np.unique(window[part]) for i in test.owners[w]}, int(length[part].max())


def _join_spans(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Overlapping or touching spans as one, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > ends[:-1]]
    return [{"start": int(s), "end": int(e)} for s, e in zip(starts[new], ends[np.r_[new[1:], True]])]


def mark_leaks(docs: DataFrame, tests: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", window: int = WINDOW_WORDS, part_words: int = PART_WORDS) -> DataFrame:
    """Add to every text the test windows that occur in it.

    A window is ``window`` consecutive words of a test text; a shorter text
    is one window, and one without words has none.  Added columns: ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``leak_spans`` (word
    ranges, end excluded), ``leaked_items`` (ids as strings, sorted, each
    once), ``longest_match`` (words of the longest verbatim match).  They
    replace input columns of the same name.  A null text has no words; a test
    item with a null id counts under the id ``''``; repeated rows are each
    marked alike; without test texts nothing is hit.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = docs.withColumns({"n_words": F.lit(0).cast("bigint"), "leak_spans": F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"),
                              "leaked_items": F.expr("cast(array() as array<string>)"), "longest_match": F.lit(0).cast("bigint")})
    tests = tests.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    # A word takes two bytes with its blank, so this bounds the words from above.
    size = tests.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    parts = int(size // part_words) + 1
    for k in range(parts):
        part = (tests if parts == 1 else tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k)).distinct().toArrow()
        test = spark.sparkContext.broadcast(index_test_set(part["item"].to_pylist(), part["text"], window))
        found = found.mapInArrow(_marker(test, text), schema_with(found, f"n_words bigint, {_FOUND}"))
        if k + 1 < parts:
            shared_root(spark)
            found = found.checkpoint()
            test.unpersist()
    hit = F.aggregate("leak_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hit)


def _marker(test, text: str):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: TestSet = test.value
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            spans, items, longest = (batch.column(c).to_pylist() for c in ("leak_spans", "leaked_items", "longest_match"))
            for row, last, words in word_blocks(batch.column(text), LETTERS_AND_DIGITS, lower=True):
                n_words[row:last] = words.counts
                if not len(known.suffixes) or not len(words.starts):
                    continue
                ids = pc.fill_null(pc.index_in(words.array(), value_set=known.vocabulary), -1).to_numpy(zero_copy_only=False)
                for at, start, end, owners, length in _search_block(words.first, ids, known):
                    at += row
                    start = np.r_[start, [s["start"] for s in spans[at]]].astype(np.int64)
                    end = np.r_[end, [s["end"] for s in spans[at]]].astype(np.int64)
                    spans[at] = _join_spans(start, end)
                    items[at] = sorted({known.items[i] for i in owners} | set(items[at]))
                    longest[at] = max(length, longest[at])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            new = {"n_words": pa.array(n_words), "leak_spans": pa.array(spans, span),
                   "leaked_items": pa.array(items, pa.list_(pa.string())), "longest_match": pa.array(longest, pa.int64())}
            yield pa.RecordBatch.from_pydict(with_columns(batch, new))
    return mark


def drop_leaked(docs: DataFrame, tests: DataFrame, text: str = "text", **options) -> DataFrame:
    """The texts in which no test window occurs, with the columns they had."""
    marked = mark_leaks(set_aside(docs, text), tests, text=text, **options)
    return marked.where("n_hit = 0").select(*put_back(docs.columns, text))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied from the benchmark, and from which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_leaks(docs, read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("leaked_items").cast("bigint").alias("n_items"),
                         F.sha2(F.concat_ws(",", "leaked_items"), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "leak_spans")
