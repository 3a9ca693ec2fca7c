"""Passage removal against a brute-force count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidemark.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id bigint, text string, key string, row1 int"


def expected(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
                for j in range(i, i + window)}
        yield len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()


def rows():
    rng = random.Random(5)
    make = lambda n: [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) + "é" * (rng.random() < .1) for _ in range(n)]
    passages = [make(n) for n in (8, 9, 12, 30, 60)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            parts += rng.choice(passages) if rng.random() < .5 else make(rng.randint(0, 25))
        if rng.random() < .3 and parts:
            parts[rng.randrange(len(parts))] = "edit"
        texts.append("".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in parts))
    texts += [None, "", " \n ", "one", "x " * 500, "y " * 8, "y " * 7, texts[0], texts[0], "a b c " * 20]
    return [(i if i % 9 else None, t, "k", 1) for i, t in enumerate(texts)] + [(3, texts[3], "k", 1), (3, texts[4], "k", 2)]


@pytest.mark.parametrize("window,anchor", [(8, 3), (8, 8), (12, 5)])
def test_matches_brute_force(spark, window, anchor):
    data = rows()
    out = remove_repeated_passages(spark.createDataFrame(data, SCHEMA).repartition(5), window, anchor).collect()
    got = Counter((r.doc_id, r.text, r.n_words, r.n_removed, " ".join(
        x.decode() for x in (r.kept_text or "").encode().split())) for r in out)
    want = Counter((d[0], d[1], *e) for d, e in zip(data, expected([d[1] for d in data], window)))
    assert got == want


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
