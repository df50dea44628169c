import random

import pytest

from ledgerloom.llm.near_duplicates import choose_bands, document_near_duplicates, keep_one_of_each, near_duplicates
from tests.llm.conftest import texts_of
from tests.llm.test_decontaminate import words


def shingle_set(text):
    w = words(text)
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def expected(docs, threshold=0.8):
    """Every pair of different texts compared, groups by union-find."""
    texts = sorted({t for _, t in docs if shingle_set(t)})
    sets = [shingle_set(t) for t in texts]
    parent, links = list(range(len(texts))), [0] * len(texts)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if min(len(a), len(b)) >= threshold * max(len(a), len(b)) and (n := len(a & b)) >= threshold * (len(a) + len(b) - n):
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    at = {t: i for i, t in enumerate(texts)}
    least = {}
    for doc, t in docs:
        if t in at:
            least[root(at[t])] = min(doc, least.get(root(at[t]), doc))
    return sorted((doc, least[root(at[t])] if t in at else doc, links[at[t]] if t in at else 0) for doc, t in docs)


def test_documents_match_comparing_all_pairs(spark, sf0001):
    docs = [tuple(r) for r in texts_of(spark, "sf0.001").collect()]
    got = document_near_duplicates(spark, sf0001).select("doc_id", "group_id", "n_links").collect()
    assert sorted(map(tuple, got)) == expected(docs)


@pytest.fixture(scope="module")
def changed_copies():
    """Many copies of one text, each with a few changed words, among other texts."""
    draw = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(700):
        own = list(base)
        for _ in range(draw.randrange(4)):
            own[draw.randrange(120)] = f"x{draw.randrange(9)}"
        docs.append((i, " ".join(own)))
    return docs + [(1000 + i, f"a text number {i} that is like no other {i * i}") for i in range(50)] + [(2000, "hi"), (2001, "Hi!")]


def test_large_group_is_compared_in_blocks(spark, changed_copies):
    frame = spark.createDataFrame(changed_copies, "doc_id bigint, text string")
    got = near_duplicates(frame).select("doc_id", "group_id", "n_links").collect()
    assert sorted(map(tuple, got)) == expected(changed_copies)


def test_pairs_exactly_at_the_threshold_are_linked(spark):
    """Texts that share 40 of 50 shingles: one with a word replaced, one with ten words added."""
    replaced, added = [f"a{i}" for i in range(49)], [f"b{i}" for i in range(44)]
    texts = [replaced, [*replaced[:24], "other", *replaced[25:]], added, [*added, *(f"c{i}" for i in range(10))]]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = near_duplicates(frame).select("doc_id", "group_id", "n_links").collect()
    assert sorted(map(tuple, got)) == expected(docs) == [(0, 0, 1), (1, 0, 1), (2, 2, 1), (3, 2, 1)]
    assert sorted(r["doc_id"] for r in keep_one_of_each(frame).collect()) == [0, 2]


def test_one_of_each_group_stays(spark, odd_texts):
    kept = keep_one_of_each(odd_texts)
    assert kept.columns == odd_texts.columns
    ids = sorted((r["doc_id"] is None, r["doc_id"]) if r["doc_id"] is not None else (True, 0) for r in kept.collect())
    assert ids == [(False, i) for i in (1, 2, 3, 4, 5, 6, 7, 8, 9)] + [(True, 0)]
    assert keep_one_of_each(odd_texts.limit(0)).count() == 0


def test_bands_follow_from_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999
