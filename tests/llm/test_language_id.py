"""Languages of held-out texts, and code lengths against their definition."""

from __future__ import annotations

import random
from math import log2

import pytest
from pyspark.sql import functions as F

from tidemark.llm.language_id import LanguageCoder, byte_bits, context_tree, identify_languages, learn_languages


def test_code_length():
    coder = LanguageCoder([context_tree({b"ab": 1}, order=1)], order=1)
    # "a" after a space: once of 2 with the escape; "b" after "a" and the space after "b" alike.
    assert coder.bits([b"ab"])[0] == pytest.approx(3)
    # "c" was never seen: escapes after the space and after nothing, then any byte; then the space after nothing.
    assert coder.bits([b"c"])[0] == pytest.approx(1 + log2(6 / 3) + 8 + log2(6 / 1))


def test_equal_words_are_added_up_once(monkeypatch):
    """Each word costs the sum of its runs, to the last bit, whatever else is in the text."""
    rng = random.Random(2)
    made = [bytes(rng.choices(b"abcdxyz", k=k)) for k in (*range(1, 60), 297, 298, 299, 300, 5000)]
    coder = LanguageCoder([context_tree({word: 1 for word in made[i::3]}) for i in range(2)])
    padded = [b" " + word + b" " for word in made]
    right = [[sum(byte_bits(text[max(0, i - 4):i + 1], tree) for i in range(1, len(text))) for tree in coder.trees]
             for text in padded]
    added, add_up = [], LanguageCoder._different_bits
    monkeypatch.setattr(LanguageCoder, "_different_bits",
                        lambda self, words: added.extend(words.to_pylist()) or add_up(self, words))
    assert coder.word_bits(made * 3).tolist() == right * 3
    assert sorted(added) == sorted(set(made))
    assert coder.word_bits([]).shape == (0, 2)


def test_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2  # labels of the other part are partly wrong
    languages = learn_languages(docs.where(~held_out))
    tested = docs.where(held_out)
    out = identify_languages(tested, languages).join(tested.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in out) >= 0.97 * len(out) and len(out) > 200
    assert all(0 <= r.score <= 1 for r in out)


def test_odd_rows(spark):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(80))
    rows = [(i, make("abcd" if i % 2 else "wxyz"), "x" if i % 2 else "y", 1) for i in range(20)]
    rows += [(30, None, "x", 1), (31, "abc", None, 1), (None, "zzz", "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, score int")
    languages = learn_languages(docs)
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? ½²③"), (4, "abcd"), (4, "ZYX " * 50_000)],
                                  "doc_id int, text string")
    got = sorted((r.doc_id, r.lang_pred) for r in identify_languages(texts, languages).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "x"), (4, "y")]
    assert identify_languages(texts.limit(0), languages).collect() == []
    assert {r.lang_pred for r in identify_languages(texts, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_whole_texts_are_learned(spark):
    """A language that shows only far behind in its texts is still known; copies of a key count once."""
    texts = [("x", "abcd " * 9000 + "qrst " * 9000), ("y", "wxyz " * 18000)]
    rows = [(key, text, lang) for lang, text in texts for key in (None, None, 1, 2)]
    languages = learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    unknown = spark.createDataFrame([(1, "qrst qrst"), (2, "wxyz")], "doc_id int, text string")
    assert sorted((r.doc_id, r.lang_pred) for r in identify_languages(unknown, languages).collect()) == [(1, "x"), (2, "y")]
