"""The corpus pipeline over the sf0.01 documents, with a few made-up rows added."""

import corpus_pipeline
from crewbrief.llm.mixing import in_training_order, mix_sources


def test_stages_keep_clean_documents_and_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "12 34", "en", "src1", 5),
                                 (10**6 + 2, "The thing that was said of the other.", "en", None, 37)], docs.schema)
    table, counts = docs.unionByName(odd), []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, table, sf001).checkpoint()
        if name != "token encoding":
            assert result.schema.names == docs.schema.names
        table = result
        counts.append(table.count())
    assert docs.count() - 10 <= counts[0] <= docs.count() + 1
    assert counts[2] == counts[3] == counts[4] < counts[1] <= counts[0]
    assert {r.doc_id for r in table.where("doc_id >= 1000000").collect()} == {10**6 + 2}


def test_token_ids_carry_the_training_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300).checkpoint()
    ordered = [r.doc_id for r in in_training_order(mix_sources(docs)).collect()]
    got = corpus_pipeline.encoded(spark, docs.repartition(7), sf001).select("position", "doc_id").collect()
    assert sorted(map(tuple, got)) == list(enumerate(ordered))
