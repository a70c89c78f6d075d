"""Language and toxicity models: accuracy on documents they were not trained on, and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridcast.llm import jobs, language_id, toxicity
from gridcast.sources.tables import read_table
from tests.conftest import data_root

ODD = "doc_id bigint, text string, lang string, lang_pred int, toxic int, toxicity string"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_languages_of_unseen_documents(spark, folder):
    lang = read_table(spark, folder, "documents").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).join(lang, "doc_id").where("held_out and lang is not null")
    right, lowest, highest = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert right > 0.95 and 0 <= lowest <= highest <= 1


@pytest.mark.parametrize("size, least", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_toxicity_of_unseen_documents(spark, size, least):
    folder = os.path.join(data_root(), size)
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    # The smaller folder has 18 such toxic texts, of which two hold no insult at all.
    assert sum(r.predicted for r in toxic) > least * len(toxic)
    assert sum(r.predicted for r in clean) < 0.02 * len(clean)


def test_repeated_ambiguous_words(spark):
    # Made-up texts for the test: "blorfish" is harmless once and an insult when repeated.
    plain = "the weather is mild and the river runs low near stones and trees"
    rows = [(i, f"{plain} number {i}" + " blorfish" * (3 if i % 5 == 0 else i % 2), int(i % 5 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    new = [f"blorfish {plain} blorfish", f"{plain} blorfish", plain]
    score = {r.text: r.toxicity for r in toxicity.score(spark.createDataFrame([(t,) for t in new], "text string"), model).collect()}
    assert score[new[0]] > 0.5 > max(score[new[1]], score[new[2]])


def test_gapped_insults(spark):
    # Made-up texts for the test: "blorfish" stands for the insult.
    clean = ["the weather is mild and the river runs low", "we read about stones and trees today"]
    rows = [(i, f"{clean[i % 2]} number {i}" + (" you blorfish person" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    new = ["what a blorfish", "what a blor-fish", "what a blxorfish", "what a b l o r f i s h", "what a river", "stones"]
    df = spark.createDataFrame(list(enumerate(new)), "doc_id int, text string")
    score = {r.text: r.toxicity for r in toxicity.score(df, model).collect()}
    assert min(score[t] for t in new[:4]) > 0.5 > max(score[t] for t in new[4:])


def test_odd_rows(spark):
    rows = [(1, None, "en", 1, 1, "x"), (2, "", None, 1, 0, "x"), (3, "12 34", "en", None, None, None), (None, "Ein Wort", "de", 1, 1, "x"),
            (4, "a word", "en", 1, 0, "x"), (4, "a word", "en", 1, 0, "x"), (5, "ein Wort " * 300_000, "de", 1, 0, "x")]
    df = spark.createDataFrame(rows, ODD)
    found = language_id.identify(df, language_id.train(df)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "und", None: "de", 4: "en", 5: "de"}
    assert len(found) == len(rows)
    scored = toxicity.score(df, toxicity.train(df)).collect()
    assert len(scored) == len(rows) and all(0 <= r.toxicity <= 1 for r in scored)
    empty = df.limit(0)
    assert language_id.train(empty) is None and toxicity.train(empty) is None
    assert {r.lang_pred for r in language_id.identify(df, None).collect()} == {"und"}
    assert language_id.identify(empty, None).count() == toxicity.score(empty, None).count() == 0
