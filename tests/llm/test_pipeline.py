"""The corpus pipeline as a whole, over made-up documents with and without ids."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_one_copy_of_clean_texts_with_or_without_ids(spark, tmp_path):
    pick = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    clean = [" ".join("".join(pick.choices(letters, k=6)) for _ in range(120)) for _ in range(12)]
    rows = [(None if i % 3 == 0 else i, text, "en", "web") for i, text in enumerate(clean)]
    # Copies with and without ids, near copies in other letters' case, and rows too short to keep.
    rows += [(100, clean[0], "en", "web"), (None, clean[1], "en", "web"), (None, clean[3], "en", "web"), (101, clean[4].upper(), "en", "web")]
    rows += [(None, clean[5].upper(), "en", "web"), (102, "too short", "en", "web"), (103, None, None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "source"]
    assert sorted(r.text.lower() for r in docs.collect()) == sorted(clean)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("start = 0").count() == len(clean)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
