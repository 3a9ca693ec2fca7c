"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from tidemark.llm.simhash import keep_one_per_group, linked_fingerprints, near_duplicate_groups, simhash


def plain_simhash(text, shingle=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or [b" ".join(words)][:len(words)]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def least_reachable(items, linked):
    label = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def texts():
    rng = random.Random(3)
    base = [[f"w{rng.randrange(900)}" for _ in range(300)] for _ in range(12)]
    out = [None, "", "  \n", "One", "one", "A b", "É b c", "é b c"]
    for words in base:
        for _ in range(6):
            edited = list(words)
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(300)] = "Edit"
            out.append(" ".join(edited))
    return out


def test_fingerprint_bits():
    for text in texts():
        assert simhash(text) == plain_simhash(text)


def test_links_match_all_pairs(spark):
    rng = random.Random(8)
    points = {rng.getrandbits(64) for _ in range(300)} | {0}
    for p in list(points):
        for _ in range(rng.randrange(4)):
            points.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    rows = spark.createDataFrame([(signed(p),) for p in points], "fingerprint bigint")
    found = {(r.a, r.b) for r in linked_fingerprints(rows, 3, shard_size=4).collect()}
    want = {(min(signed(a), signed(b)), max(signed(a), signed(b)))
            for a in points for b in points if a < b and (a ^ b).bit_count() <= 3}
    assert found == want and len(want) > 100


def test_groups_match_all_pairs(spark):
    data = [(100 - i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, root string").repartition(4)
    data.sort()
    label = least_reachable([plain_simhash(t) for _, t, _ in data], lambda a, b: (a ^ b).bit_count() <= 3)
    want = {d[0]: data[k][0] for d, k in zip(data, label)}
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == want
    kept = keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_odd_rows(spark):
    schema = "doc_id bigint, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(None, "a b c d"), (None, "x y z w"), (None, "x y z w"), (1, "x y z w")], schema)
    assert sorted(keep_one_per_group(rows).collect(), key=str) == sorted([(1, "x y z w"), (None, "a b c d")], key=str)
