"""Ranked search by the words of a text, term at a time with limited accumulators.

Documents are read twice: once to count the terms of the queries, which gives
their weights, and once more from those saved counts to score.  Each task scores
its own documents for all queries.  It takes a query's terms by falling weight,
rarest first, and keeps one accumulator for each document seen.  Once the terms
left can't lift a new document to the tenth-best score so far, it makes no more
accumulators; those that exist are still updated to their exact scores.  The
best of all tasks are then merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import chunks
from tidemark.session import materialize

#: Queries looked up at once, by the length of their texts; more are handled block after block.
BLOCK_CHARS = 1_000_000
_NO_ID = -1 << 63

#: Lowers A-Z and turns every ASCII character but letters and digits into a space, byte by byte.
_FOLD = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
              for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order, with repeats: runs of letters, digits and all characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


def _count_terms(ids: dict[bytes, int]):
    """Per document with a term: its length, and the ids and counts of the terms among ``ids``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            docs = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if words := terms(text):
                    tf = Counter(filter(ids.__contains__, words))
                    docs.append((doc_id, len(words), [ids[t] for t in tf], list(tf.values())))
            columns = zip(*docs) if docs else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32()),
                                                          pa.list_(pa.int64())))],
                names=["doc_id", "n_terms", "terms", "counts"])
    return counted


class Best:
    """The ``k`` highest scores of a query so far; of equal ones those of the least documents."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        if len(self.scores) == self.k:  # an equal score may still win by its document
            near = scores >= self.scores[-1]
            scores, docs = scores[near], docs[near]
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[:self.k]
        self.scores, self.docs = scores[order], docs[order]

    def floor(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 0


def search_postings(query: list[tuple[int, int]], postings, docs: np.ndarray, best: Best) -> int:
    """Add the scores of one query over some documents to ``best``; returns the number of accumulators.

    ``query`` holds term ids and their weights, times repeats, rarest first.
    ``postings(term)`` gives the places in ``docs`` that hold the term, what each
    gains per unit of weight, and the greatest such gain.
    """
    lists = [(weight, *postings(term)) for term, weight in query]
    left = sum(weight * most for weight, _, _, most in lists)
    scores, growing = np.zeros(len(docs), np.int64), True
    for weight, places, gains, most in lists:
        if growing:  # can a document without an accumulator still reach the k-th best partial score?
            kth = np.partition(scores, -best.k)[-best.k] if len(scores) >= best.k else 0
            growing = left >= max(kth, best.floor())
        if not growing:
            known = scores[places] > 0
            places, gains = places[known], gains[known]
        scores[places] += weight * gains
        left -= weight * most
    hit = np.flatnonzero(scores)
    best.add(scores[hit], docs[hit])
    return len(hit)


def _postings(batch: pa.RecordBatch, n_docs: int, n_all: int):
    """Documents of a batch, and a lookup of postings by term id."""
    docs, length = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n_terms"))
    found, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
    places = np.repeat(np.arange(len(docs)), np.diff(found.offsets.to_numpy()))
    norm = 25 + (75 * length * n_docs) // n_all
    gains = 1_000_000_000 * counts // (1000 * counts + 8 * norm[places])
    ids = found.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    places, gains = places[order], gains[order]
    names, starts = np.unique(ids[order], return_index=True)
    most = np.maximum.reduceat(gains, starts) if len(starts) else starts
    where = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], most.tolist())))

    def lookup(term: int):
        start, end, top = where.get(term, (0, 0, 0))
        return places[start:end], gains[start:end], top

    return docs, lookup


def _search_block(docs: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    wanted = [(item, Counter(terms(text))) for item, text in items]
    ids = {t: i for i, t in enumerate(sorted({t for _, tf in wanted for t in tf}))}
    index = materialize(docs.mapInArrow(
        _count_terms(ids), "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>"), "search-terms")
    n_docs, n_all = index.agg(F.count("*"), F.sum("n_terms")).first()
    df = dict(index.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # terms of this block only
    weight = {i: floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for i, n in df.items()}
    queries = [(item, sorted(((ids[t], weight[ids[t]] * n) for t, n in tf.items() if ids[t] in weight),
                             key=lambda q: -weight[q[0]])) for item, tf in wanted]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            if batch.num_rows:
                places, lookup = _postings(batch, n_docs, n_all)
                for (_, query), top in zip(queries, best):
                    search_postings(query, lookup, places, top)
        for (item, _), top in zip(queries, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(top.docs), pa.int64()), pa.array(top.docs),
                                              pa.array(top.scores)], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(searched, "item_id bigint, doc_id bigint, score bigint")


def blocks(items: Iterator[tuple[int, str]], limit: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Runs of queries whose texts hold about ``limit`` characters."""
    block, size = [], 0
    for item in items:
        block.append(item)
        size += len(item[1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each of ``items(item_id, text)``.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score`` (above 0), equal
    scores by rising ``doc_id``.  All documents with a term count towards the
    weights; null and empty texts have none.  Rows of ``docs`` that share an id
    are documents of their own; a null id comes before all others.  Repeated rows
    of ``items`` count once, and other texts under the same id add their terms;
    items without an id or a text find nothing.
    """
    texts = (items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
             .groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))
    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("bigint").alias("doc_id"), "text")
    found = [_search_block(rows, block, k) for block in blocks(map(tuple, texts.toLocalIterator()))]
    if not found:
        found = [_search_block(rows.limit(0), [], k)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
