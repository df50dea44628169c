import hashlib
import random
import re
from collections import Counter

from ledgerloom.llm.repeats import cut_repeats, repeated_passages, without_repeats
from tests.llm.conftest import texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, length=35):
    """Every run of words counted in one dictionary."""
    split = [WORD.findall(text or "") for _, text in docs]
    runs = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for (doc, _), w in zip(docs, split):
        gone = {j for i in range(len(w) - length + 1) if runs[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_cut_matches_counting_every_run(spark, odd):
    docs = [tuple(r) for r in texts_of(spark, odd).collect()]
    assert sorted(map(tuple, repeated_passages(spark, odd).collect()), key=repr) == expected(docs)


def test_many_chunks_and_buckets(spark):
    draw = random.Random(1)
    docs = [(i % 90, " ".join(draw.choice(["a", "b", "çà"]) for _ in range(draw.randrange(40)))) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = cut_repeats(frame, length=7, chunk_bytes=2000, bucket_words=500)
    rows = got.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept_text, 256)").collect()
    assert sorted(map(tuple, rows), key=repr) == expected(docs, 7)


def test_odd_rows(spark, odd_texts):
    rows = cut_repeats(odd_texts).collect()
    assert len(rows) == odd_texts.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[1]["n_words"], by_id[1]["kept_text"]) == (0, "")
    assert (by_id[6]["n_words"], by_id[6]["n_removed"]) == (30000, 30000)
    kept = without_repeats(odd_texts)
    assert kept.columns == odd_texts.columns and kept.where("kept_text = 'mine'").count() == len(rows)
    assert cut_repeats(odd_texts.limit(0)).count() == 0


def test_text_outside_a_passage_stays_as_it_was(spark):
    passage = "\n".join(f"shared line {i}" for i in range(20))
    code = "def f(x):\n    if x:\n        return  1\n\n"
    rows = [(1, code + passage + "\n\tlast  line\n"), (2, "é\n" + passage), (3, code)]
    kept = without_repeats(spark.createDataFrame(rows, "doc_id int, text string"))
    assert dict(map(tuple, kept.collect())) == {1: code + "\n\tlast  line\n", 2: "é\n", 3: code}
