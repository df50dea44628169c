import re

from ledgerloom.llm.licenses import NOTICES, PHRASES, document_licenses, find_licenses
from tests.llm.conftest import texts_of
from tests.llm.test_decontaminate import words


def test_phrases_match_an_exhaustive_search(spark, odd, sf001):
    for folder in (odd, sf001):
        expected = []
        for doc, text in texts_of(spark, folder).collect():
            w = words(text)
            places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split())
            at = [i for i, _ in places]
            expected.append((doc, len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
        found = document_licenses(spark, folder)
        assert sorted((tuple(r)[:6] for r in found.collect()), key=repr) == sorted(expected, key=repr)
        assert found.where("score not between 0 and 1 or (n_base > 0 and score < 1)").count() == 0


def test_notices_allow_small_changes_but_not_in_the_key_phrase(spark):
    """Notices as they open real licence files, with changed words."""
    rows = [(label, "Intro words. " + sentence.upper() + " more") for label, sentence, _ in NOTICES]
    rows += [("changed", NOTICES[6][1].replace("documentation", "manual")), ("other", NOTICES[6][1].replace("charge", "cost"))]
    found = {r["name"]: r for r in find_licenses(spark.createDataFrame(rows, "name string, text string")).collect()}
    for label, _, _ in NOTICES:
        assert label in {p["label"] for p in found[label]["licenses"]}, label
    assert [p["label"] for p in found["changed"]["licenses"]] == ["mit"] and found["changed"]["licenses"][0]["score"] < 1
    assert found["other"]["licenses"] == []


def test_notices_are_found_whichever_other_words_changed(spark):
    """Notices with each pair of words outside the key phrase replaced, as far as the share allows."""
    rows = []
    for label, sentence, key in NOTICES:
        own, at = sentence.split(), len(sentence.partition(key)[0].split())
        free = [i for i in range(len(own)) if not at <= i < at + len(key.split())]
        for i in free:
            for j in free:
                if i < j and len(own) - 2 >= 0.8 * len(own):
                    rows.append((label, " ".join("other" if k in (i, j) else w for k, w in enumerate(own))))
    found = find_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert len(found) > 500
    assert all(r["name"] in {p["label"] for p in r["licenses"] if not p["phrase"]} for r in found)


def test_odd_rows(spark, odd_texts):
    rows = find_licenses(odd_texts).collect()
    assert len(rows) == odd_texts.count() and not any(r["licenses"] for r in rows)
    assert {r["doc_id"]: r["n_words"] for r in rows}[1] == 0
    assert find_licenses(odd_texts.limit(0)).count() == 0
    assert re.match("doc_id", find_licenses(odd_texts).columns[0])
