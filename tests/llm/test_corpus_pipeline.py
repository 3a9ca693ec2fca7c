"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from corpus_pipeline import known_languages


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None, 10), (2, "слова", None, 5), (3, "12 !?", None, 5), (4, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars bigint")
    assert sorted(map(tuple, known_languages(spark, docs, "").collect())) == rows[:2]
