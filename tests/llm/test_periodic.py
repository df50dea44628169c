import hashlib
import random
import re

import pytest

from ledgerloom.llm.periodic import collapse_runs, run_report
from tests.llm.conftest import texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(w):
    """Every period tried at every place; a run's smallest period counts."""
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def expected(docs):
    out = []
    for doc, text in docs:
        w = WORD.findall(text or "")
        runs = runs_of(w)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        out.append((doc, len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
                    digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)), digest(" ".join(x for i, x in enumerate(w) if i not in gone))))
    return sorted(out, key=repr)


def test_runs_match_every_period_tried(spark):
    """Made-up texts: few different words, planted runs inside runs, and cut copies."""
    draw = random.Random(5)
    docs = []
    for i in range(600):
        w = [draw.choice("abc"[:draw.choice([1, 2, 3])]) for _ in range(draw.randrange(50))]
        for _ in range(draw.randrange(4)):
            unit = [draw.choice(["a", "b", "ж", "日本", "long" * 9]) for _ in range(draw.randrange(1, 40))]
            w += unit * draw.randrange(1, 8) + unit[:draw.randrange(len(unit))]
            w = w * draw.choice([1, 1, 1, 4, 5])
        docs.append((i, draw.choice([" ", "\n", "  \t"]).join(w[:1500])))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    assert sorted(map(tuple, run_report(frame).collect()), key=repr) == expected(docs)


def test_runs_of_given_documents(spark, odd):
    docs = [tuple(r) for r in texts_of(spark, odd).collect() if len(r["text"] or "") < 8000]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    assert sorted(map(tuple, run_report(frame).collect()), key=repr) == expected(docs)


def test_odd_rows(spark, odd_texts):
    rows = collapse_runs(odd_texts).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == odd_texts.count()
    assert (by_id[1]["n_words"], by_id[1]["runs"], by_id[1]["collapsed"]) == (0, [], "")
    assert (by_id[6]["n_words"], [tuple(r) for r in by_id[6]["runs"]], by_id[6]["collapsed"]) == (30000, [(0, 30000, 1)], "x")
    assert collapse_runs(odd_texts.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(odd_texts, min_copies=2)
