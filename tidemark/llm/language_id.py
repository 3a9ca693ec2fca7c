"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of varying length holds how often
each byte followed.  A word costs as many bits as an ideal coder would need
with that tree: a byte unseen after a long context costs an escape and is
looked up after a shorter one.  The language whose frozen statistics encode
the whole text in the fewest bits wins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import Memo, chunks, fields, words

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
ORDER = 4
#: Longer words are added up one by one: too few words have a byte so far back to handle them together.
LONG_WORD = 300


def context_tree(counts: dict[bytes, int], order: int = ORDER) -> dict[bytes, dict]:
    """Bits of each byte after each context of up to ``order`` bytes; under None, those of an escape."""
    seen: dict[bytes, dict] = defaultdict(lambda: defaultdict(int))
    for word, n in counts.items():
        text = b" " + word + b" "
        for i in range(1, len(text)):
            for start in range(max(0, i - order), i + 1):
                seen[text[start:i]][text[i]] += n
    tree = {}
    for context, after in seen.items():
        total = sum(after.values()) + len(after)  # as many escapes as different bytes
        tree[context] = {byte: log2(total / n) for byte, n in after.items()} | {None: log2(total / len(after))}
    return tree


def byte_bits(run: bytes, tree: dict[bytes, dict]) -> float:
    """Bits of the last byte of a run after the ones before it."""
    byte, bits = run[-1], 0.0
    for start in range(len(run)):
        after = tree.get(run[start:-1])
        if after is not None:
            if (cost := after.get(byte)) is not None:
                return bits + cost
            bits += after[None]
    return bits + 8  # any byte at all


class LanguageCoder:
    """Code lengths in all languages at once.

    What a byte costs depends on the few bytes before it only, so each such
    run is looked up in the trees once; a worker keeps these from one task to
    the next.  Words are added up together, and equal ones only once.
    """

    def __init__(self, trees: list[dict[bytes, dict]], order: int = ORDER):
        self.trees, self.order = trees, order
        self.runs = Memo(self._run_bits)

    def __reduce__(self):
        return LanguageCoder, (self.trees, self.order)

    def _run_bits(self, run: bytes) -> tuple[float, ...]:
        return tuple(byte_bits(run, tree) for tree in self.trees)

    def _long_word_bits(self, text: bytes) -> tuple[float, ...]:
        runs, order = self.runs, self.order
        return tuple(map(sum, zip(*[runs[text[max(0, i - order):i + 1]] for i in range(1, len(text))])))

    def _different_bits(self, different: pa.Array) -> np.ndarray:
        """Bits of each word in each language, added up byte by byte for all words at once."""
        texts = pc.binary_join_element_wise(b"", different, b"", b" ")
        length = pc.binary_length(texts).to_numpy()
        long = length > LONG_WORD
        # For each place, the words that have a byte there, and the runs that end with it.
        places = [np.flatnonzero((length > i) & ~long) for i in range(1, length.max(where=~long, initial=2))]
        runs = pa.concat_arrays([pc.binary_slice(texts.take(pa.array(rows)), max(0, i - self.order), i + 1)
                                 for i, rows in enumerate(places, 1)]).dictionary_encode()
        run_bits = np.array([self.runs[run] for run in runs.dictionary.to_pylist()]).reshape(-1, len(self.trees))
        total = np.zeros((len(texts), len(self.trees)))
        lost = np.zeros_like(total)  # by rounding; added at the end, as sum() does
        ends = np.cumsum([len(rows) for rows in places])
        for rows, of_run in zip(places, np.split(runs.indices.to_numpy(), ends[:-1])):
            old, more = total[rows], run_bits[of_run]
            total[rows] = new = old + more
            lost[rows] += np.where(np.abs(old) >= np.abs(more), (old - new) + more, (more - new) + old)
        total += lost
        for i in np.flatnonzero(long):
            total[i] = self._long_word_bits(texts[i].as_py())
        return total

    def word_bits(self, text: list[bytes]) -> np.ndarray:
        """Bits of each word in each language."""
        encoded = pa.array(text, pa.binary()).dictionary_encode()
        parts = chunks([pa.record_batch([encoded.dictionary], ["word"])], "word")
        different = [self._different_bits(part.column("word")) for part in parts]
        return np.concatenate([np.empty((0, len(self.trees))), *different])[encoded.indices.to_numpy()]

    def bits(self, text: list[bytes]) -> np.ndarray:
        """Bits of a whole text in each language."""
        return self.word_bits(text).sum(axis=0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text and how often they occur in it."""
    for batch in chunks(batches):
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            counts = Counter(words(text.lower()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()),
                 pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])


def learn_languages(labelled: DataFrame, per_language: int = 400, key: str = "doc_id") -> dict[str, dict]:
    """A context tree for each value of ``lang``, learned from a bounded sample of labelled rows.

    The sample holds the whole texts of ``per_language`` keys of each language,
    drawn by a hash of the key before any text is read; of rows with the same key
    and language one counts.  Rows without a language or text are ignored.
    """
    draws = labelled.where("lang is not null and text is not null").withColumn(
        "draw", F.xxhash64(labelled[key], F.lit("sample")))
    # All but the least draws of each task are dropped before they are sent on.
    rank = F.dense_rank().over(Window.partitionBy("lang").orderBy("draw"))
    last = (draws.select("lang", "draw").distinct().withColumn("rank", rank).where(F.col("rank") <= per_language)
            .groupBy("lang").agg(F.max("draw").alias("last")))
    # One row a language, so texts stay where they are until they are drawn.
    drawn = draws.join(F.broadcast(last), "lang").where("draw <= last").groupBy("lang", "draw").agg(F.min("text").alias("text"))
    counted = drawn.select("lang", "text").mapInArrow(_count_words, "lang string, word binary, n bigint").groupBy(
        "lang", "word").agg(F.sum("n"))
    counts: dict[str, dict] = defaultdict(dict)
    for lang, word, n in counted.collect():
        counts[lang][bytes(word)] = n
    return {lang: context_tree(counts[lang]) for lang in sorted(counts)}


def identify_languages(docs: DataFrame, languages: dict[str, dict], key: str = "doc_id") -> DataFrame:
    """``key``, ``text``, ``lang_pred`` and ``score`` of every row of ``docs``.

    Only the whole text counts.  ``score`` is the chance of the best language
    against the others, judged cautiously for short texts; null texts and texts
    without a letter are ``und`` with score 0.  Repeated rows come back as
    often; other columns are ignored.
    """
    names = list(languages)
    coder = docs.sparkSession.sparkContext.broadcast(LanguageCoder(list(languages.values())))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            best, scores, end = [], [], 0
            found = [words(text.lower()) if languages and text and LETTER.search(text) else []
                     for text in batch.column("text").to_pylist()]
            word_bits = coder.value.word_bits([word for text in found for word in text])
            for text in found:
                if not text:
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                start, end = end, end + len(text)
                bits = word_bits[start:end].sum(axis=0)
                lead = (bits - bits.min()) / 8  # neighbouring bytes tell much the same
                best.append(names[int(bits.argmin())])
                scores.append(float(1 / np.exp2(-np.minimum(lead, 1000)).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best), pa.array(scores)],
                                             names=["key", "text", "lang_pred", "score"])

    rows = docs.select(docs[key].alias("key"), "text")
    return rows.mapInArrow(identified, fields(rows.schema["key"], "text string, "
                                       "lang_pred string, score double")).withColumnRenamed("key", key)
