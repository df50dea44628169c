import hashlib
import os
import random
import sys

import pyarrow as pa
import pytest
import tiktoken

from ledgerloom.llm.bpe import (
    ENTRY_BYTES, KEPT_BYTES, KEPT_STEPS, PART_LENGTH, SPLIT_PATTERN, Encoder, Transducer, decode_column, decode_stream, decode_texts,
    document_tokens, encode_column, encode_texts, read_ranks,
)
from tests.llm.conftest import texts_of


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_documents_match_tiktoken(spark, odd, encoding):
    expected = []
    for doc, text in texts_of(spark, odd).collect():
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, document_tokens(spark, odd).collect()), key=repr) == sorted(expected, key=repr)


def test_random_texts_match_tiktoken(spark, ranks, encoding):
    draw = random.Random(5)
    signs = "aaabbetTh  \n\t'sé漢字🙂12.,!\x1c\x85 　ßΩж<|end|>\r"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(80))) for _ in range(3000)]
    texts += ["".join(chr(draw.randrange(1, 0xD7FF)) for _ in range(50)) for _ in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in decode_texts(encode_texts(frame, ranks), ranks).collect()}
    for i, text in enumerate(texts):
        assert got[i]["tokens"] == encoding.encode_ordinary(text), text
        assert got[i]["decoded"] == text


def test_transducer_equals_plain_merging(ranks):
    draw, transducer = random.Random(7), Transducer(ranks)
    for _ in range(3000):
        word = bytes(draw.choice(b"aeinrst\xc3\xa9 ") for _ in range(draw.randrange(1, 30)))
        if word not in ranks:
            assert list(transducer.encode(word)) == transducer.merge(word), word


def test_long_words_emit_settled_tokens(ranks, encoding):
    """Made-up words far longer than the lookahead, among them one that keeps long tokens open."""
    draw, transducer = random.Random(9), Transducer(ranks)
    for letters in ("a", "aeinrst", "漢字日本語文", "=-"):
        word = "".join(draw.choice(letters) for _ in range(9000))
        assert transducer.encode(word.encode()) == encoding.encode_ordinary(word)


def test_known_words_are_read_without_a_call_for_each_byte(ranks):
    transducer, calls = Transducer(ranks), []
    word = b"internationalisation" * 40
    expected = transducer.encode(word)
    sys.setprofile(lambda frame, event, value: calls.append(event) if event in ("call", "c_call") else None)
    try:
        tokens = transducer.encode(word)
    finally:
        sys.setprofile(None)
    assert tokens == expected and len(calls) < len(word)


def test_memory_stays_level_on_texts_without_blanks(ranks):
    draw, encoder = random.Random(3), Encoder(ranks)
    held = []
    for part in range(3):
        for _ in range(120):
            encoder.encode("".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(2000)))
        held.append((len(encoder) + len(encoder.earlier), max(len(encoder.transducer.steps), len(encoder.transducer.apart))))
    assert all(parts == 0 and steps <= KEPT_STEPS + 20_000 for parts, steps in held)
    for i in range(300_000):
        encoder.encode(f"x word{i}")
    assert encoder.held <= KEPT_BYTES + 1000 and len(encoder) < KEPT_BYTES // ENTRY_BYTES


def test_results_of_a_large_batch_come_in_parts(ranks):
    text = "so many words in one text " * 400
    texts = pa.array([text, None, ""] * 600)
    tokens = list(encode_column(texts, Encoder(ranks)))
    vocabulary = pa.array(sorted(ranks, key=ranks.get), pa.binary())
    decoded = [part for column in tokens for part in decode_column(column, vocabulary)]
    for parts in (tokens, decoded):
        assert len(parts) > 2 and all(part.nbytes < 1.1 * PART_LENGTH for part in parts)
    assert pa.chunked_array(decoded).to_pylist() == [text, "", ""] * 600


def test_decoding_waits_for_whole_characters(ranks):
    tokens = [ranks[bytes([b])] for b in "é漢🙂".encode()]
    pieces = list(decode_stream(tokens, {r: t for t, r in ranks.items()}, at_once=1))
    assert "".join(pieces) == "é漢🙂" and "�" not in "".join(pieces)


def test_odd_rows(spark, odd_texts, ranks):
    rows = decode_texts(encode_texts(odd_texts, ranks), ranks).collect()
    assert len(rows) == odd_texts.count() and all(r["decoded"] == (r["text"] or "") for r in rows)
    assert encode_texts(odd_texts, ranks, read_back=True).where("size(tokens) > 0").count() == sum(bool(r["text"]) for r in rows)
    assert encode_texts(odd_texts.limit(0), ranks).count() == 0
