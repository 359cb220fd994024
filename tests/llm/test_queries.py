"""Corpus jobs over small made-up folders."""

from playrank.llm import queries


def test_leaks_in_documents_without_id_are_reported(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(None, f"so {passage} it goes"), (1, passage), (2, "nothing")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = queries.find_benchmark_leaks(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in rows} == {None: (10, 1, True), 1: (10, 1, True), 2: (0, 0, False)}
