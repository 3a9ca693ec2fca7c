"""The Merkle manifest against one built row by row."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

from tidemark.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, received string, root int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(digests):
    """The root over some digests, and for each of them its siblings on the way up."""
    level, paths = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for run in runs:
            for slot, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append((slot, [d for d, _ in run]))
        level = [(digest(*(d for d, _ in run)), [m for _, ms in run for m in ms]) for run in runs]
    return level[0][0], paths


def expected(rows):
    order = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r, r[4]))
    groups = [list(g) for _, g in groupby(sorted(rows, key=order), key=lambda r: r[1])]
    inner = [proofs([leaf(r, r[4]) for r in g]) for g in groups]
    root, upper = proofs([subroot for subroot, _ in inner])
    for g, (subroot, paths), above in zip(groups, inner, upper):
        for row, path in zip(g, paths):
            folded, siblings = leaf(row, row[5]), []
            for slot, run in path + above:
                siblings += run[:slot] + run[slot + 1:]
                folded = digest(*run[:slot], folded, *run[slot + 1:])
            yield (row[0], leaf(row, row[4]), subroot, root, digest(*siblings), folded, folded == root)


def found(spark, rows, parts=5):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return [tuple(r) for r in manifest.check_rows(docs, {"text": "received"}).collect()]


def many_rows():
    rng = random.Random(4)
    sources = [None, "", "é", "Z"] + [f"s{i}" for i in range(20)]
    rows = [(i, "big" if i % 3 else rng.choice(sources), rng.choice(["de", None]), i % 7 or None, f"Text {i % 90} ü")
            for i in range(700)]
    rows += [(None, "big", None, None, None), (3, "lone", None, 1, ""), (5, "big", "de", 5, "x")] * 2
    return [r + (r[4].lower() if r[4] and rng.random() < 0.3 else r[4], 0) for r in rows]


def test_every_column_matches(spark, monkeypatch):
    rows = many_rows()
    want = sorted(expected(rows), key=str)
    assert sorted(found(spark, rows), key=str) == want
    assert {w[-1] for w in want} == {True, False}
    monkeypatch.setattr(manifest, "STRETCH", 16)  # many copies of the upper nodes give the same climbs
    assert sorted(found(spark, rows, 2), key=str) == want


def test_small_tables(spark):
    one = (1, "a", None, None, "X", "x", 0)
    for rows in ([one], [one, (2, "a", None, None, None, None, 0)], [one, (1, None, None, None, "X", "X", 0)], []):
        assert sorted(found(spark, rows), key=str) == sorted(expected(rows) if rows else [], key=str)
