import corpus_pipeline
from tests.llm.corpora import frame


def test_stages_over_stored_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tokens = corpus_pipeline.run(spark, root)
    assert tokens.where("not exact").count() == 0
    assert tokens.count() > 100


def test_rows_repeated_whole_count_once(spark, data_dir):
    docs = corpus_pipeline.documents(spark, f"{data_dir}/sf0.001")
    nameless = docs.limit(3).selectExpr("null doc_id", "text", "lang", "source", "n_chars")
    once = corpus_pipeline.drop_near_copies(spark, docs, "")
    twice = corpus_pipeline.drop_near_copies(spark, docs.union(docs), "")
    assert twice.columns == docs.columns
    assert sorted(r.doc_id for r in twice.collect()) == sorted(r.doc_id for r in once.collect())
    assert corpus_pipeline.drop_near_copies(spark, nameless.selectExpr("cast(doc_id as long) doc_id", *docs.columns[1:]), "").count() == 3


def test_a_near_copy_does_not_take_another_text_of_its_id(spark):
    copied, clean = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    docs = frame(spark, [copied, copied])
    docs = docs.union(docs.where("doc_id = 1").selectExpr("doc_id", f"'{clean}' text", *docs.columns[2:]))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(0, copied), (1, clean)]
