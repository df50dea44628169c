import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from ledgerloom.llm.resample import benchmark_like_documents, cutoff_key, joined_crc, resample
from tests.llm.conftest import texts_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(w), [zlib.crc32(f.encode()) % 10000 for f in [*w, *map(" ".join, zip(w, w[1:]))]]


def expected(docs, tests):
    """Every feature hashed alone, all scores sorted."""
    found = {doc: features(text) for doc, text in docs}
    s, t = Counter(), Counter()
    for _, f in found.values():
        s.update(f)
    for text in tests:
        t.update(features(text)[1])
    s_all, t_all = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000)))) for b in range(10000)]
    rows, able = {}, []
    for doc, (n, f) in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc] = [doc, len(f), weight, score, None]
        if n >= 20:
            able.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(able)[:25 * len(able) // 100], 1):
        rows[doc][4] = rank
    return sorted(map(tuple, rows.values()))


def test_draw_matches_sorting_all_scores(spark, odd, sf001):
    for folder in (odd, sf001):
        docs = [tuple(r) for r in texts_of(spark, folder).collect()]
        tests = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        assert sorted(map(tuple, benchmark_like_documents(spark, folder).collect())) == expected(docs, tests)


def test_crc_of_joined_words():
    words = [b"", b"a", "é".encode(), b"x" * 300, b"word", bytes(70_000)]
    pairs = [(a, b) for a in words for b in words]
    got = joined_crc(np.array([zlib.crc32(a) for a, _ in pairs], np.uint32), np.array([zlib.crc32(b) for _, b in pairs], np.uint32),
                     np.array([len(b) for _, b in pairs]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_cutoff_with_ties_and_uneven_parts(spark):
    draw = random.Random(2)
    keys = sorted([(draw.choice([5, 5, 5, draw.randrange(-50, 50)]), draw.randrange(400)) for _ in range(1500)], key=lambda x: (-x[0], x[1]))
    frame = spark.createDataFrame(sorted(keys), "score bigint, id bigint").coalesce(3)
    for k in (1, 2, 700, 1499, 1500):
        assert cutoff_key(frame, k) == keys[k - 1]


def test_odd_rows(spark, odd_texts):
    drawn = resample(odd_texts, odd_texts.limit(0), least_words=1, percent=50)
    rows = drawn.collect()
    assert len(rows) == odd_texts.count() and "kept_text" in drawn.columns and "text" not in drawn.columns
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert all(r["weight"] == 0 and not r["rank"] for r in rows if r["n_features"] == 0)
    assert resample(odd_texts.limit(0), odd_texts).count() == 0
