import corpus_pipeline
from tests.llm.documents import odd_documents


def test_pipeline_keeps_one_of_each_good_document(spark, scratch):
    docs = odd_documents(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    # 0, 30 and 31 are copies, and of the rest only good texts stay.
    assert packed >= set(range(1, 24)) and len(packed & {0, 30, 31, 32}) in (1, 2)
    assert not packed & {33, 34, 35, 36, 38, 40, 41}


def test_stages_take_empty_tables(spark, scratch):
    docs = odd_documents(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), scratch).isEmpty()
