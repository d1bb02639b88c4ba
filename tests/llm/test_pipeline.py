import os

import pytest

import corpus_pipeline


def test_each_stage_keeps_the_rest(spark, tmp_path):
    """All texts are made up, the password included."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    english = lambda k: " ".join(f"the thing{(k * 37 + j * j) % 9973} and" for j in range(60))
    item = " ".join(f"question{j}" for j in range(20))
    rows = [(k, english(k), "en", "a", 1) for k in range(20)]
    rows += [(30, english(3), "en", "a", 1), (31, english(4) + " " + item, "en", "a", 1), (32, "123 456", None, None, None), (33, None, "en", "a", 1), (34, english(5000) + " password=hunter22", None, "a", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert [len(k) for k in kept.values()] == [23, 22, 21, 21]
    assert kept["secret scans"][34].endswith(" [secret]")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 21
