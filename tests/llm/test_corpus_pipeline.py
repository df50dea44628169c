import corpus_pipeline
from ledgerloom.llm.decontaminate import mark_leaks


def test_stages_keep_clean_documents_and_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, sf0001)
    assert kept.columns == [*docs.columns, "tokens"]
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.6 * docs.count() < len(ids) < docs.count()
    assert mark_leaks(kept, benchmark).where("n_hit > 0").count() == 0


def test_stages_take_odd_rows(spark, sf0001, odd_texts):
    docs = odd_texts.selectExpr("*", "'en' lang", "'src' source", "length(text) n_chars")
    for name, stage in corpus_pipeline.STAGES:
        last = stage is corpus_pipeline.STAGES[-1][1]
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns + ["tokens"] * last and (not last or out.where("tokens is not null").count() == docs.count()), name
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
