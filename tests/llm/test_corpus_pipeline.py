"""The corpus pipeline on a few documents, each with one reason to change or go."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline


def sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the river runs over old stones and under tall trees while birds sing".split()) + str(rng.randrange(50))
                    for _ in range(60))


def test_each_reason(spark, tmp_path):
    # The credential is made up for the test.
    texts = {1: sentence(1), 2: sentence(2), 3: sentence(2) + " end", 4: sentence(4) + " password=hunter2secret done", 5: sentence(5),
             6: "12 !", 7: None, 8: sentence(8)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", texts[5])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{1, 2, 3, 4, 5, 8}, {1, 2, 4, 5, 8}, {1, 2, 4, 8}, {1, 2, 4, 8}]
    cleaned = {r.doc_id: r for r in docs.collect()}
    assert cleaned[4].text == sentence(4) + " [secret] done" and cleaned[4].n_chars == len(cleaned[4].text)
    assert cleaned[1].text == texts[1]

    result = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} == kept[-1] and all(r.decodes and r.n_tokens > 60 for r in result)
