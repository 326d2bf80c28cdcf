"""The stages of the corpus pipeline in their order, on a table of test documents."""

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, odd_dir).checkpoint()
        assert docs_after.columns == docs.columns
        left = {r.doc_id for r in docs_after.select("doc_id").collect()}
        assert left <= ids and len(left) > len(ids) / 3, name
        docs, ids = docs_after, left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
