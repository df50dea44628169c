import hashlib
import random
import re

from ledgerloom.llm.decontaminate import benchmark_leaks, drop_leaked, mark_leaks
from tests.llm.conftest import texts_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, tests, window=10):
    """Every window looked up at every place of every text."""
    items = {}
    for item, text in tests:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            items.setdefault(tuple(w[i:i + window]), set()).add(item)
    lengths = {len(k) for k in items}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in lengths:
            for i in range(len(w) - size + 1):
                if owners := items.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        names = ",".join(sorted(map(str, found)))
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def test_leaks_match_an_exhaustive_search(spark, odd, sf001):
    for folder in (odd, sf001):
        docs = [tuple(r) for r in texts_of(spark, folder).collect()]
        tests = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        got = [tuple(r)[:6] for r in benchmark_leaks(spark, folder).collect()]
        assert sorted(got, key=repr) == expected(docs, tests)


def test_short_repeated_and_missing_test_texts(spark, odd_texts):
    draw = random.Random(3)
    docs = [(i, " ".join(draw.choice("abcd") for _ in range(draw.randrange(60)))) for i in range(300)]
    tests = [(i, " ".join(draw.choice("abcd") for _ in range(draw.choice([1, 4, 6, 10, 14])))) for i in range(12)]
    tests += [(3, "a b a b a b a b a b a b"), (3, "a b a b a b a b a b a b"), (20, None), (21, "?!")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    items = spark.createDataFrame(tests, "item_id bigint, text string")
    for parts in ({}, {"part_words": 60}):
        marked = mark_leaks(frame, items, **parts).selectExpr(
            "doc_id", "n_words", "n_hit", "size(leaked_items)", "sha2(array_join(leaked_items, ','), 256)", "n_hit > 0")
        assert sorted(map(tuple, marked.collect()), key=repr) == expected(docs, tests)
    clean = drop_leaked(odd_texts, items)
    assert clean.columns == odd_texts.columns and clean.where("text = 'one'").count() == 2
    assert clean.where("n_words <> -1").count() == 0
    assert mark_leaks(odd_texts, items.limit(0)).where("n_hit > 0").count() == 0
    assert mark_leaks(odd_texts.limit(0), items).count() == 0


def test_longest_match_goes_past_the_window(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "x y " + passage[:-4] + " z")], "doc_id bigint, text string")
    tests = spark.createDataFrame([("q", passage)], "item_id string, text string")
    row = mark_leaks(docs, tests).first()
    assert row["longest_match"] == 39 and [tuple(s) for s in row["leak_spans"]] == [(2, 41)]


def test_longest_match_over_all_places_of_a_window(spark):
    """Few different words, so windows occur in many items that then go on differently."""
    draw = random.Random(5)
    tests = [(f"q{i}", " ".join(draw.choices("abc", k=draw.randint(0, 30)))) for i in range(12)]
    docs = [(i, " ".join(draw.choices("abcd", [5, 5, 5, 1], k=draw.randint(0, 60)))) for i in range(60)]
    docs += [(60, "d " + tests[0][1] + " d"), (61, None)]

    def longest(text, window=4):
        doc, best = f" {text or ''} ", 0
        for item in (t.split() for _, t in tests):
            for i in range(len(item)):
                for j in range(i + 1, len(item) + 1):
                    if j - i >= min(window, len(item)) and f" {' '.join(item[i:j])} " in doc:
                        best = max(best, j - i)
        return best

    found = mark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                       spark.createDataFrame(tests, "item_id string, text string"), window=4)
    assert {r["doc_id"]: r["longest_match"] for r in found.collect()} == {i: longest(t) for i, t in docs}
