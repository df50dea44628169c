from ledgerloom.llm.languages import document_languages, drop_unidentified, identify_languages, learn_profiles


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    rows = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null and text rlike '[a-z]'").collect()
    right = sum(r["lang"] == r["lang_pred"] for r in rows)
    assert len(rows) > 250 and right > 0.97 * len(rows), right / len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_prediction_looks_at_the_text_only(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = learn_profiles(docs)
    one = identify_languages(docs.selectExpr("doc_id", "text"), profiles)
    other = identify_languages(docs.selectExpr("doc_id", "text", "'xx' lang", "'here' source").repartition(5), profiles)
    assert sorted(map(tuple, one.drop("text").collect())) == sorted(map(tuple, other.select(*one.drop("text").columns).collect()))


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([("the cat and the dog " * 5, "en"), ("der Hund und die Katze " * 5, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    profiles = learn_profiles(docs)
    assert sorted(profiles) == ["de", "en"]
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(odd_texts, profiles).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {1, 2, 3, 7}
    assert identify_languages(docs, {}).where("lang_pred = 'und' and score = 0").count() == 4
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert drop_unidentified(empty).columns == empty.columns and drop_unidentified(empty).count() == 0


def test_texts_stay_without_labels_and_get_a_missing_one(spark):
    """Texts made up for this test."""
    texts = ["the cat and the dog " * 5, "der Hund und die Katze " * 5, "the dog and a cat", "der Hund und eine Katze", "текст", "12 ?!", None]
    docs = lambda langs: spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate(zip(texts, langs))], "doc_id bigint, text string, lang string")
    assert sorted((r["doc_id"], r["lang"]) for r in drop_unidentified(docs([None] * 7)).collect()) == [(i, None) for i in range(5)]
    found = {r["doc_id"]: r["lang"] for r in drop_unidentified(docs(["en", "de", None, None, "ru", None, None])).collect()}
    assert found == {0: "en", 1: "de", 2: "en", 3: "de", 4: "ru"}
