"""Text counts against plain Python, and the verdicts on typical texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidemark.llm.quality_rules import measure_quality

SCHEMA = "doc_id bigint, text string, words string, n_words int"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\n ", "a", "a b", "a a a a", "x y z x y z q", "x\x0by\x0cz\r\nx", "é#*$ %&|<> 🙂\n \n ",
             "l one\nl one\n l one\n\n\nl one", "ab c a bc ab c"]
    texts += ["".join(rng.choice("ab#é") + rng.choice([" ", "", "\n", "\t"]) for _ in range(rng.randint(1, 400)))
              for _ in range(60)]
    rows = spark.createDataFrame([(i, t, "w", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in measure_quality(rows).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    rng = random.Random(4)
    good = " ".join(rng.choice(["the", "of", "and"]) if i % 4 == 0 else f"word{rng.randrange(5000)}" for i in range(200))
    texts = {"good": good, "symbols": re.sub(r"(\w) ", r"\1### ", good), "lists": re.sub(r"\b(the|of|and)\b", "item", good),
             "lines": "\n".join([good[:400], *[good[400 + 9 * i:409 + 9 * i] + "\nFooter line" for i in range(40)]])}
    rows = spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id string, text string")
    got = {r.doc_id: r.broken for r in measure_quality(rows).collect()}
    assert got["good"] == [] and "symbols" in got["symbols"]
    assert got["lists"] == ["stop_words"] and "repeated_lines" in got["lines"]
    assert measure_quality(rows.limit(0)).collect() == []
