"""Splitting Arrow text columns into words and hashing runs of words, on whole batches.

Texts are handled as UTF-8 bytes.  A byte of 0x80 or more never occurs in an
ASCII character, so a word pattern that accepts every non-ASCII character is
a table over the 256 byte values, and a whole Arrow batch splits into words
with a few NumPy passes and no Python loop over its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CODES = np.arange(256)

#: Digits, a-z and all non-ASCII characters: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` of lower-cased text.
LETTERS_AND_DIGITS = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)
#: Everything between blanks: ``[^\x20\x09-\x0D]+``.
BETWEEN_BLANKS = ~((_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D)))

_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)

#: Texts are split into words this many bytes at a time, which bounds a task's memory.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, so that related inputs give unrelated outputs."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_values(n: int, seed: int) -> np.ndarray:
    """``n`` fixed 64-bit values for one seed, equal on every executor."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_VALUES = random_values(256, 1)


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data`` and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray    # one more entry than there are texts
    offsets: np.ndarray  # where each text begins in ``data``, and the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """The words' bytes without what lies between them, and where each word begins."""
        lengths = self.ends - self.starts
        begins = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) + np.repeat(self.starts - begins, lengths)
        return self.data[place], begins

    def array(self) -> pa.Array:
        """The words as an Arrow binary array."""
        data, begins = self.letters()
        offsets = np.append(begins, len(data)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        data, begins = self.letters()
        lengths = self.ends - self.starts
        place = np.arange(len(data)) - np.repeat(begins, lengths)
        by_place = random_values(int(lengths.max()), 2) | np.uint64(1)
        return mix(np.add.reduceat(_BYTE_VALUES[data] * by_place[place], begins) + lengths.astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, lower: bool) -> Words:
    """Words of the texts at ``offsets``; a word never runs from one text into the next."""
    data = _LOWER[data] if lower else data
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opened, closed = inside.copy(), inside.copy()
    opened[1:] &= ~inside[:-1] | edge[1:-1]
    closed[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opened), np.flatnonzero(closed) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def word_blocks(column: pa.Array, is_word: np.ndarray, lower: bool) -> Iterator[tuple[int, int, Words]]:
    """Split a column block by block: first row, row after the last, and their words.

    A block ends after the text that takes it past ``BLOCK_BYTES``, so every
    text stays whole however long it is.
    """
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "left"))
        last = min(max(last, row + 1), len(offsets) - 1)
        part = offsets[row:last + 1]
        yield row, last, split_words(data[part[0]:part[-1]], part - part[0], is_word, lower)
        row = last


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    starts, ends = words.starts[keep], words.ends[keep]
    before = np.r_[0, np.cumsum(keep)]
    first = before[words.first]
    lengths = ends - starts + 1  # each with the blank after it
    begins = np.cumsum(lengths) - lengths
    total = int(lengths.sum())
    place = np.arange(total) + np.repeat(starts - begins, lengths)
    data = words.data[np.minimum(place, max(len(words.data) - 1, 0))] if total else np.empty(0, np.uint8)
    data[begins + lengths - 1] = 0x20
    # The last word of a text has no blank after it.
    last = first[1:][np.diff(first) > 0] - 1
    stays = np.ones(total, bool)
    stays[begins[last] + lengths[last] - 1] = False
    offsets = np.r_[begins, total][first] - np.r_[0, np.cumsum(np.diff(first) > 0)]
    return pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[stays])])


def without_words(words: Words, gone: np.ndarray) -> pa.Array:
    """Each text as it was but for the words that are ``gone`` and what stands between two of them."""
    taken = np.flatnonzero(gone)
    text = np.searchsorted(words.first, taken, "right")
    ends = words.ends[taken]
    on = np.flatnonzero((np.diff(taken) == 1) & (np.diff(text) == 0))
    ends[on] = words.starts[taken[on + 1]]
    cover = np.zeros(len(words.data) + 1, np.int32)
    np.add.at(cover, words.starts[taken], 1)
    np.add.at(cover, ends, -1)
    stays = np.cumsum(cover[:-1]) == 0
    offsets = np.r_[0, np.cumsum(stays)][words.offsets]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[stays])])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes.

    Runs double in length from pass to pass, so the cost grows with the
    logarithm of ``length``.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    whole, covered, part, span = None, 0, words, 1
    while True:
        if length & span:
            piece = part[covered:covered + n]
            whole = piece.copy() if whole is None else mix(whole * np.uint64(0x9E3779B97F4A7C15) + piece)
            covered += span
        if covered == length:
            return whole
        part = mix(part[:-span] * np.uint64(0xD6E8FEB86659FD93) + part[span:])
        span *= 2


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """For every word, whether a run of ``length`` words of the same text starts there."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(len(ends)) + length <= ends


def with_columns(batch: pa.RecordBatch | pa.Table, new: dict[str, pa.Array]) -> dict[str, pa.Array]:
    """The batch's columns and the new ones, which replace columns of the same name."""
    taken = {name.lower() for name in new}
    return {name: batch.column(name) for name in batch.schema.names if name.lower() not in taken} | new


def schema_with(df: DataFrame, new: str) -> str:
    """DDL of ``df``'s columns followed by ``new`` ones, which replace columns of the same name."""
    taken = {part.split()[0].lower() for part in new.split(", ")}
    kept = [f"{quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in taken]
    return ", ".join([*kept, new])


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others inside one struct ``rest`` where no name can clash."""
    others = [c for c in df.columns if c not in used]
    rest = F.struct(*[F.col(quoted(c)) for c in others]) if others else F.lit(None).cast("struct<none:int>")
    return df.select(*[F.col(quoted(c)) for c in used], rest.alias("rest"))


def put_back(columns: list[str], *used: str) -> list[Column]:
    """Expressions that restore ``columns`` after ``set_aside``."""
    return [F.col(quoted(c)) if c in used else F.col("rest").getField(c).alias(c) for c in columns]


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
