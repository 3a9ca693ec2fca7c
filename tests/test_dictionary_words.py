"""Dictionary words against a search over all cuts."""

from __future__ import annotations

import random

import regex

import models as M
from compare import assert_same
from tidemark.operators import keywords
from tidemark.plans import clickstream

HAN = regex.compile(r"\p{Han}+")
TOKEN = regex.compile(r"\p{Han}+|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)


def cut(token, entries):
    """The best of all cuts, from the least to the most text."""
    best = {len(token): ((0, 0), [])}
    for at in range(len(token) - 1, -1, -1):
        choices = []
        for end in range(at + 1, len(token) + 1):
            word = token[at:end]
            if end == at + 1 or word in entries:
                (unknown, words), rest = best[end]
                choices.append(((unknown + (word not in entries), words + 1), [at - end, *(-len(w) for w in rest)], [word, *rest]))
        cost, _, words = min(choices)
        best[at] = cost, words
    return best[0][1]


def expected(phrases):
    tokens = [(i, ts, TOKEN.findall(text.lower())) for i, ts, text in phrases]
    entries = {t for _, _, found in tokens for t in found if HAN.fullmatch(t) and not all(map(HAN.fullmatch, found))}
    for i, ts, found in tokens:
        words = [w for t in found for w in (cut(t, entries) if HAN.fullmatch(t) else [t])]
        yield from ((i, pos, ts, w, w in entries) for pos, w in enumerate(words, 1))


def test_search_phrases_of_the_log(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    phrases = [(r.record_id, r.ts, r.phrase) for r in clickstream.search_phrases(spark, base).collect()]
    want = list(expected(phrases))
    assert any(w[-1] for w in want)
    assert_same(clickstream.dictionary_words(spark, base).collect(), want)


def test_overlapping_entries(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("红茶绿叶杯", k=rng.randint(1, 4))) for _ in range(25)]
    phrases = [(i, i, f"{w} Tea") for i, w in enumerate(words)]
    phrases += [(i, 0, "".join(rng.choices("红茶绿叶杯新", k=rng.randint(1, 12)))) for i in range(100, 200)]
    phrases += [(300, 0, "红" * 600), (301, 0, "茶 TEA 茶 x9"), (302, 0, " !")]
    frame = spark.createDataFrame(phrases, "record_id int, ts int, phrase string")
    got = keywords.dictionary_words(frame, keywords.phrase_dictionary(frame))
    assert_same(got.select("record_id", "word_pos", "ts", "keyword", "in_dictionary").collect(), list(expected(phrases)))
