"""Stages of the corpus pipeline that drop documents, on small made-up texts."""

import random

import corpus_pipeline

RNG = random.Random(3)
SCHEMA = "doc_id long, text string, source string, component_id long"


def made_up_text(words=80):
    return " ".join("".join(RNG.choices("abcdefghijklmnop", k=6)) for _ in range(words))


def test_one_copy_of_each_group_stays(spark):
    first, second = made_up_text(), made_up_text()
    rows = [(4, first, "a", 9), (2, first + " end", "a", 9), (2, first + " end", "a", 9), (7, second, "b", None),
            (None, first, "c", 1), (8, None, "c", 1), (9, "", None, 1)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "source", "component_id"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    item = made_up_text(30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{made_up_text()} {item} {made_up_text()}", "a", 0), (2, made_up_text(), "a", 0), (None, None, "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:], key=str)
    assert corpus_pipeline.drop_leaks(spark, docs.limit(0), str(tmp_path)).count() == 0
