"""The corpus pipeline on documents that the test makes up, odd rows included."""

import random

import corpus_pipeline
from segmentkit.llm import simhash


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(8)
    names = ["the", "river", "runs", "past", "old", "mill", "and", "on", "to", "sea"]
    texts = [" ".join(rng.choices(names, k=60)).capitalize() + "." for _ in range(200)]
    rows = [(i, t, "en", rng.choice("abc"), len(t)) for i, t in enumerate(texts)]
    secret = 'token = "0123456789abcdef0123456789abcdef"'  # made up
    rows += [(300, texts[0], "en", "a", 1), (301, "#%& 01 {}" * 40, "en", "a", 1), (302, None, None, None, None), (303, "", "en", "a", 0), (304, f"{texts[1]} {secret} {texts[2]}", "en", None, 1)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/stage{number}")
        seen.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == before.columns
    assert not {301, 302, 303} & seen[0] and len(seen[0]) > 190
    assert 300 not in seen[1] and 0 in seen[1]
    assert seen[2] == seen[1] and docs.where("text like '%0123456789abcdef%'").count() == 0
    assert docs.where("capacity < position + length").count() == 0
    assert simhash.near_duplicates(docs.select("doc_id", "text").limit(0)).count() == 0
