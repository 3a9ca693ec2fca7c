"""Ranked search against scores computed for every pair of item and document."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from tidemark.llm.lexical_search import Best, blocks, search, search_postings, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def plain_search(docs, items, k=10):
    words = [(i, Counter(plain_terms(t))) for i, t in docs]
    words = [(i, tf, tf.total()) for i, tf in words if tf]
    n_all, df = sum(n for _, _, n in words), Counter(t for _, tf, _ in words for t in tf)
    for item, text in items:
        scores = []
        for i, tf, n in words:
            m = 100 - 75 + (75 * n * len(words)) // n_all
            score = sum(floor(1000 * log((2 * len(words) + 2) / (2 * df[t] + 1)))
                        * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in plain_terms(text) if t in tf)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def sample():
    rng = random.Random(6)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 300])))) for i in range(600)]
    docs += [(i + 1000, docs[i % 5][1].upper()) for i in range(40)]  # many equal scores
    docs += [(5000, None), (5001, ""), (5002, " .!"), (5003, "É é ÉCOLE_école 中文 x"), (5004, "a" * 200_000 + " w1")]
    items = [(i, " ".join(rng.choices(vocabulary, k=20))) for i in range(30)]
    items += [(90, None), (91, ""), (92, "école É nowhere W1 w1"), (93, "unseen"), (94, docs[0][1])]
    return docs, items


def test_terms():
    for text in [t for _, t in sample()[0]] + ["".join(map(chr, range(0x250)))]:
        assert [t.decode() for t in terms(text)] == plain_terms(text)


def test_same_ranks_and_scores(spark, monkeypatch):
    docs, items = sample()
    want = sorted(plain_search(docs, items))
    frames = (spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS score").repartition(5),
              spark.createDataFrame(items + items[:3], "item_id bigint, text string"))
    assert sorted(map(tuple, search(*frames).collect())) == want
    monkeypatch.setattr(blocks, "__defaults__", (900,))
    assert sorted(map(tuple, search(*frames).collect())) == want


def test_accumulators_are_limited():
    """Documents that hold only the frequent word never get one, as they can't reach the best."""
    rare, common = np.arange(20), np.arange(1000)
    lists = {0: (rare, np.full(20, 900), 900), 1: (common, np.arange(1000) % 90, 89)}
    best = Best(10)
    assert search_postings([(0, 5000), (1, 100)], lists.get, common, best) == 20
    assert best.scores.tolist() == [4_500_000 + 100 * n for n in range(19, 9, -1)]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "w x"), (None, "w x"), (1, "w"), (1, "w")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "w"), (2, "w"), (2, "x"), (3, None)], "item_id bigint, text string")
    want = [(2, r, d) for r, d in enumerate([None, None, 1, 1], 1)]
    assert [tuple(r)[:3] for r in sorted(search(docs, items).collect(), key=lambda r: r.rank)] == want
    assert search(docs.limit(0), items).collect() == search(docs, items.limit(0)).collect() == []
