"""Byte-level BPE: texts to token ids by a finite-state transducer, and back.

The merge table is compiled into a transducer that reads a word byte by
byte.  It rests on one fact about byte-pair encoding: a word's encoding is
the encoding of some prefix followed by one token, and a token may follow
another exactly when the two stay apart if merged alone.  A state therefore
holds the prefixes that a longer token could still start from, each with its
last token; none is further back than the longest token.  Each step writes
the token with which the bytes so far end.  Going back over these markers
from each open prefix leads to a place that all of them share, and the tokens
up to there are settled: they are emitted after a bounded lookahead, however
long the word.

States are built when a text first needs them and then kept, so the
transducer is determinised only as far as the texts go.  Decoding feeds the
tokens' bytes to an incremental UTF-8 decoder, which holds back a character
cut by a token border until its last byte arrives.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain, islice
from operator import getitem

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import quoted
from ledgerloom.session import ship_package
from ledgerloom.tables import read_table

#: How these vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What a task remembers before it starts afresh: memory for encoded parts of texts (twice), and transitions.
KEPT_BYTES = 40 << 20
KEPT_STEPS = 400_000
#: A longer part is encoded each time it comes up; a shorter one takes about so much memory besides its characters.
KEPT_LENGTH = 40
ENTRY_BYTES = 200
#: Bytes of a word read before its settled tokens are emitted.
LOOKAHEAD = 1024
#: Results are handed on after so many bytes or characters, as an Arrow array of their own.
PART_LENGTH = 2 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class State(dict):
    """A state of the transducer, as a table from the next byte to the next state, built when first read."""

    __slots__ = ("open", "token", "length", "build")

    def __init__(self, prefixes: tuple[int, ...], token: int, length: int, build: Callable[[State, int], State]):
        self.open = prefixes  # the place in the trie and the last token of each, in turn
        self.token = token  # with which the bytes so far end
        self.length = length  # of that token
        self.build = build

    def __missing__(self, byte: int) -> State:
        return self.build(self, byte)


class Transducer:
    """Encodes single words; see the module's description."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token_at = [-1]
        self.depth = [0]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][byte]
            self.token_at[node] = rank
        self.apart: dict[int, bool] = {}
        self.made_of: dict[int, tuple[int, int] | None] = {}
        self.steps: list[State] = []  # where each transition starts
        self.forget()

    def forget(self) -> None:
        """Drop all states and begin with the first one again."""
        for state in self.steps:
            state.clear()  # states lead back to each other
        start = (0, -1)
        self.start = State(start, -1, 0, self.step)
        self.states = {start: self.start}
        self.steps = []

    def merge(self, word: bytes, down_to: int = 1) -> list[int]:
        """Plain byte-pair merging: the lowest-ranked neighbours first, from the left."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none if no merge leads to it."""
        if token not in self.made_of:
            parts = self.merge(self.bytes_of[token], down_to=2)
            self.made_of[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.made_of[token]

    def may_follow(self, last: int, token: int) -> bool:
        """Whether ``token`` can stand right after ``last`` (-1: at the start of a word)."""
        known = self.apart.get(last << 32 | token)
        if known is None:
            known = self.apart[last << 32 | token] = self.stay_apart(last, token)
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Go back through the merges at the border of two tokens.

        At each stage the tokens that met there would have merged if their
        rank came before the next merge on either side; of equal ranks, the
        one further left comes first.
        """
        bytes_of, ranks = self.bytes_of, self.ranks
        if len(bytes_of[right]) > 1 and not self.halves(right):
            return False
        if left < 0:
            return True
        next_left = next_right = 1 << 60
        while True:
            a, b = bytes_of[left], bytes_of[right]
            rank = ranks.get(a + b)
            if rank is not None and rank < next_left and rank <= next_right:
                return False
            if len(a) > 1 and (len(b) == 1 or left > right):
                next_left, left = left, self.halves(left)[1]
            elif len(b) > 1:
                next_right, right = right, self.halves(right)[0]
            else:
                return True

    def step(self, state: State, byte: int) -> State:
        """Build one transition: to the open prefixes and the token with which the bytes so far end."""
        children, going, ended = self.children, [], -1
        prefixes = iter(state.open)
        for node, last in zip(prefixes, prefixes):
            node = children[node].get(byte)
            if node is None:
                continue
            if ended < 0:
                token = self.token_at[node]
                if token >= 0 and self.may_follow(last, token):
                    ended = token
            if children[node]:
                going += node, last
        going += 0, ended
        reached = tuple(going)
        following = self.states.get(reached)
        if following is None:
            following = self.states[reached] = State(reached, ended, len(self.bytes_of[ended]), self.step)
        state[byte] = following
        self.steps.append(state)
        return following

    def encode(self, word: bytes) -> list[int]:
        rank = self.ranks.get(word)
        if rank is not None:
            return [rank]
        if len(self.steps) > KEPT_STEPS or len(self.apart) > KEPT_STEPS:
            self.forget()
            self.apart.clear()
        if len(word) <= LOOKAHEAD:
            return self.back(list(accumulate(word, getitem, initial=self.start)))
        tokens, path = [], [self.start]  # the states between the bytes
        for begin in range(0, len(word), LOOKAHEAD):
            if begin:
                settled = self.settled(path)
                tokens += self.back(path[:settled + 1])
                del path[:settled]
            path += accumulate(word[begin:begin + LOOKAHEAD], getitem, initial=path.pop())
        return tokens + self.back(path)

    def settled(self, path: list[State]) -> int:
        """The last place that lies on the way back from every open prefix."""
        places = {len(path) - 1 - self.depth[node] for node in path[-1].open[::2]}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - path[last].length)
        return places.pop()

    def back(self, path: list[State]) -> list[int]:
        """The tokens that the states name, from the last one back to the first."""
        at, tokens = len(path) - 1, []
        while at:
            state = path[at]
            tokens.append(state.token)
            at -= state.length
        tokens.reverse()
        return tokens


class UnevenBlanks(Exception):
    """A text has blanks that belong together, so it can't be cut at each of them."""


class Encoder(dict):
    """Encodes texts; remembers the token ids, packed as bytes, of what stood between two blanks.

    A blank between two other characters always begins a new piece of the
    split pattern.  A text with only such blanks is therefore cut at them,
    and the pattern runs once for each distinct part instead of on every text.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.held = 0
        self.transducer = Transducer(ranks)
        # The pattern's white space is Unicode's, which leaves out the separators U+001C to U+001F.
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall

    def __missing__(self, part: str) -> bytes:
        packed = self.earlier.get(part)
        if packed is None:
            if part.strip() != part or not part:
                raise UnevenBlanks
            packed = self.whole(" " + part)
            if len(part) > KEPT_LENGTH:
                return packed
        if self.held >= KEPT_BYTES:
            # Parts still in use move over from the earlier half as they come up again.
            self.earlier = dict(self)
            self.clear()
            self.held = 0
        self[part] = packed
        self.held += ENTRY_BYTES + 2 * len(part) + len(packed)
        return packed

    def whole(self, text: str) -> bytes:
        encode = self.transducer.encode
        return array("i", chain.from_iterable([encode(piece.encode()) for piece in self.pieces(text)])).tobytes()

    def encode(self, text: str) -> bytes:
        head, *parts = text.split(" ")
        if head and head[-1].isspace():
            return self.whole(text)
        try:
            return self.whole(head) + b"".join(map(self.__getitem__, parts))
        except UnevenBlanks:
            return self.whole(text)


def decode_stream(tokens: Iterable[int], bytes_of: dict[int, bytes], at_once: int = 1 << 16) -> Iterator[str]:
    """Decode tokens as they come; each piece ends with a whole character."""
    tokens = iter(tokens)
    return whole_characters(iter(lambda: b"".join(map(bytes_of.__getitem__, islice(tokens, at_once))), b""))


def decode_array(tokens: pa.Array, vocabulary: pa.Array, at_once: int = 1 << 16) -> Iterator[str]:
    """The same for an Arrow array of tokens; ``vocabulary`` holds the bytes of each token at its id."""
    def parts() -> Iterator[bytes]:
        for begin in range(0, len(tokens), at_once):
            part = vocabulary.take(tokens.slice(begin, at_once))
            if part.null_count:
                raise KeyError("a token is null or not in the vocabulary")
            yield part.buffers()[2].to_pybytes()
    return whole_characters(parts())


def whole_characters(parts: Iterable[bytes]) -> Iterator[str]:
    """Decode UTF-8 part by part, holding back a character until its last byte arrives."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in parts:
        yield decoder.decode(part)
    yield decoder.decode(b"", final=True)


def in_parts(results: Iterable[bytes | str], build: Callable[[list], pa.Array]) -> Iterator[pa.Array]:
    """Arrays of consecutive results, each handed on before the next one is begun.

    A batch of texts can have far more bytes of tokens than of text.  Given
    back whole, it would be held several times over, here and by Spark.
    """
    part, length = [], 0
    for result in results:
        part.append(result)
        length += len(result)
        if length >= PART_LENGTH:
            yield build(part)
            part, length = [], 0
    if part:
        yield build(part)


def token_lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode_column(texts: pa.Array, encoder: Encoder, read_back: bool = False) -> Iterator[pa.Array]:
    """The token ids of each text, in arrays of a bounded size; see ``encode_texts``."""
    def packed() -> Iterator[bytes]:
        for value in texts:
            value = value.as_py() or ""
            ids = encoder.encode(value)
            if read_back and "".join(decode_stream(np.frombuffer(ids, np.int32).tolist(), encoder.transducer.bytes_of)) != value:
                raise ValueError(f"the tokens of a text of {len(value)} characters don't give it back")
            yield ids
    return in_parts(packed(), token_lists)


def decode_column(tokens: pa.Array, vocabulary: pa.Array) -> Iterator[pa.Array]:
    """The text of each list of tokens, in arrays of a bounded size."""
    texts = ("".join(decode_array(t.values, vocabulary)) if t.is_valid else "" for t in tokens)
    return in_parts(texts, lambda part: pa.array(part, pa.string()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT_PATTERN, read_back: bool = False) -> DataFrame:
    """Add ``tokens``, the ids of every whole text; strings of special tokens are ordinary text.

    A null text is an empty one and has no tokens.  ``tokens`` replaces an
    input column of that name.  Only the texts go to Python.  With
    ``read_back`` the tokens of every text are decoded at once, and the job
    fails if they don't give the text again.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, pattern)
        for column in columns:
            pa.default_memory_pool().release_unused()  # left over from earlier batches and steps in the same process
            yield from encode_column(column, encoder, read_back)

    return docs.withColumn("tokens", encode(quoted(text)))


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text that the tokens stand for; null tokens give an empty text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = {rank: token for token, rank in shared.value.items()}
        vocabulary = pa.array(map(bytes_of.get, range(max(bytes_of, default=-1) + 1)), pa.binary())
        for column in columns:
            pa.default_memory_pool().release_unused()  # left over from earlier batches and steps in the same process
            yield from decode_column(column, vocabulary)

    return encoded.withColumn("decoded", decode(quoted(tokens)))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and digest both.

    ``tokenizers`` is the folder that holds the rank file, by default the
    one that the environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    encoded = encoded.select("doc_id", "tokens", F.size("tokens").cast("bigint").alias("n_tokens"),
                             F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"))
    return decode_texts(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
